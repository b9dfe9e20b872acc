"""Strict, type-aware parsing of JSON objects.

On its own, ``from_json`` ignores content after the first value, can't distinguish a null member
from a missing one, and doesn't show whether a member read as a string was quoted. These functions
preserve that information. They return each *member* as its JSON text, except that string content is
already unescaped. The ``as_`` functions convert members to typed columns.

Numbers, including unquoted NaN and Infinity, keep their original text. Names are case-sensitive,
and the last value is used for duplicate names.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java matches an explicit character class several times faster than a range or a negated class.
_PLAIN_CHARACTERS = "".join(
    chr(code) for code in range(32, 127) if chr(code) not in '"\\'
)
_PLAIN_TEXT = f"[{re.escape(_PLAIN_CHARACTERS)}]*"
_DIGIT = "[0123456789]"
_PLAIN_VALUE = (
    rf'"{_PLAIN_TEXT}"|-?+(?:[123456789]{_DIGIT}*|0)(?:\.{_DIGIT}+)?+|true|false|null'
)

# Rewrite escaped backslashes and quotes as Unicode escapes first, so that each remaining quote
# delimits a string.
_MARKER_REPLACEMENTS = (
    *[("\\" + char, rf"\u{ord(char):04x}") for char in '\\"'],
    ('"', ' "'),
)
_WRAPPER_SCHEMA = "items array<map<string, string>>, broken string"
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_NUMBER = r"NaN|-?+(?:Infinity|(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+)"
_UP_TO_NEXT_NUMBER = rf'\G((?:"[^"]*+"|[^"\dNI-]++)*+)({_NUMBER})(?!\s*+:)'

_QUOTED_NUMERAL = r'\A"\s*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*"\z'


def json_entries(text: Column) -> Column:
    """Parse a JSON object into ordered ``name`` and ``member`` pairs, including duplicates.

    Returns null unless ``text`` is exactly one JSON object.

    Two preprocessing steps let a single ``from_json`` call detect strings and trailing content.
    First, a space is inserted before every quote. It is ignored between tokens, but each string now
    ends in a space, unlike any other value. Second, the text is wrapped in an array that ends in a
    sentinel. The sentinel is the second element only if the text is exactly one value, and the
    input can't forge it because its key has no trailing space.

    Numbers pass through the parser as strings with a ``#`` suffix. The parser would otherwise
    reformat them, reject long ones, and accept more infinity literals than JSON writers emit.
    """
    marked = F.try_validate_utf8(text)
    for old, new in _MARKER_REPLACEMENTS:
        marked = F.replace(marked, F.lit(old), F.lit(new))
    marked = F.regexp_replace(marked, _UP_TO_NEXT_NUMBER, '$1"$2#"')
    wrapped = F.concat(F.lit('{"items":['), marked, F.lit(',{"end":""}]}'))

    def unwrap_object(parsed: Column) -> Column:
        is_valid = (
            parsed["broken"].isNull() & F.get(parsed["items"], 1)["end"].isNotNull()
        )
        return F.when(is_valid, F.get(parsed["items"], 0))

    # Bind the result to a lambda variable so Spark doesn't reparse it for each reference.
    parsed = F.array(F.from_json(wrapped, _WRAPPER_SCHEMA, _PARSER_OPTIONS))
    return F.transform(
        F.map_entries(F.transform(parsed, unwrap_object)[0]), _unmark_entry
    )


def _unmark_entry(entry: Column) -> Column:
    def strip_marker(marked: Column) -> Column:
        return F.left(marked, F.length(marked) - 1)

    value, quote = entry["value"], F.lit('"')
    nested = F.replace(
        F.regexp_replace(value, '"([^" #]++)#"', "$1"), F.lit(' "'), quote
    )
    member = (
        F.when(value.endswith(" "), F.concat(quote, strip_marker(value), quote))
        .when(value.endswith("#"), strip_marker(value))
        .otherwise(nested)
    )
    return F.struct(
        strip_marker(entry["key"]).alias("name"),
        F.coalesce(member, F.lit("null")).alias("member"),
    )


def object_members(text: Column, names: Sequence[str]) -> Column:
    """Return an array of the named members, with an empty string for each missing member.

    Returns null unless ``text`` is exactly one JSON object.
    """

    def select_members(reversed_entries: Column) -> Column:
        def get_member(name: Column) -> Column:
            index = F.array_position(reversed_entries["name"], name).cast("int") - 1
            return F.coalesce(F.get(reversed_entries["member"], index), F.lit(""))

        return F.when(
            reversed_entries.isNotNull(), F.transform(F.lit(list(names)), get_member)
        )

    return F.transform(F.array(F.reverse(json_entries(text))), select_members)[0]


def flat_object_members(text: Column, names: Sequence[str]) -> Column:
    """Extract the named members from a flat ASCII object without escapes.

    This fast path takes half the time of :func:`object_members`. A single regex validates the
    object and captures the members. The array has one extra element, which is the closing brace for
    a supported object. For any other input it is empty and the other elements must be ignored.
    """
    member_patterns = [rf'{re.escape(name)}": ?+({_PLAIN_VALUE})' for name in names]
    any_member = "|".join([*member_patterns, rf'{_PLAIN_TEXT}": ?+(?:{_PLAIN_VALUE})'])
    pattern = rf'(?s)\A(?:\{{(?:"(?:{any_member})(?:, ?+(?=")|(\}}\z)))*+)?+.*+'
    replacement = "\n".join(f"${i + 1}" for i in range(len(names) + 1))
    return F.split(F.regexp_replace(text, pattern, replacement), "\n")


def parse_single_value(text: Column) -> Column:
    """Parse ``text`` as a member; return null unless it is exactly one JSON value of any type."""
    entries = json_entries(F.concat(F.lit('{"value":'), text, F.lit("}")))
    return F.transform(
        F.array(entries),
        lambda parsed: F.when(F.size(parsed) == 1, parsed[0]["member"]),
    )[0]


def to_json_object(names: Column, members: Column) -> Column:
    """Serialize arrays of names and members as a JSON object."""

    def encode_string(content: Column) -> Column:
        return F.btrim(F.to_json(F.array(content)), F.lit("[]"))

    def to_entry(name: Column, member: Column) -> Column:
        value = F.when(is_string(member), encode_string(as_string(member))).otherwise(
            member
        )
        return F.concat(encode_string(name), F.lit(": "), value)

    return F.concat(
        F.lit("{"), F.array_join(F.zip_with(names, members, to_entry), ", "), F.lit("}")
    )


def is_string(member: Column) -> Column:
    """Check whether a member is a JSON string."""
    return member.startswith('"')


def json_type(member: Column) -> Column:
    """Return the JSON type of a member, which must be present."""
    return (
        F.when(is_string(member), "string")
        .when(member.startswith("{"), "object")
        .when(member.startswith("["), "array")
        .when(member.isin("true", "false"), "boolean")
        .when(member == "null", "null")
        .otherwise("number")
    )


def as_string(member: Column) -> Column:
    """Return the content of a string member, or null for any other type."""
    return F.when(is_string(member), F.substr(member, F.lit(2), F.length(member) - 2))


def as_text(member: Column) -> Column:
    """Return a string member's content, null for JSON null, or the JSON text of any other type."""
    return F.coalesce(as_string(member), F.when(member != "null", member))


def as_number(member: Column, data_type: str = "double") -> Column:
    """Cast a numeric member; null for other types or if it doesn't fit an integer ``data_type``."""
    return member.try_cast(data_type)


def as_lenient_number(member: Column) -> Column:
    """Coerce a number, a decimal numeric string or a boolean (1 or 0) to a double."""
    return as_number(
        F.when(
            is_string(member), F.when(member.rlike(_QUOTED_NUMERAL), as_string(member))
        )
        .when(member == "true", "1")
        .when(member == "false", "0")
        .otherwise(member)
    )
