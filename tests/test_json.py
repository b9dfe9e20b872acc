"""Tests comparing the strict JSON parser with Python's on synthetic valid and malformed payloads."""

import json
import random

from pyspark.sql import functions as F

from dustvane.functions.json_text import as_string, as_text, json_type
from dustvane.operators.json_objects import with_json_object
from tests.building import make_df
from tests.comparing import collect_rows

NAMES = ("a", "b")
KEYS = ('"a"', '"b"', '"A"', '"a "', '""', '"end"', '"items"', '"\\u0061"', '"é"')
VALUES = (
    *(
        "0",
        "-0.0",
        "21.40",
        "1e2",
        "-1.5E-3",
        "true",
        "false",
        "null",
        "NaN",
        "-Infinity",
    ),
    *(
        "+INF",
        "-INF",
        "+Infinity",
        "INF",
        "0.12345678901234567890123",
        '"+INF"',
        '"1#"',
    ),
    *('""', '" "', '"1.5"', '"true"', '"null"', '"a, b}"'),
    *('"屋上"', '"\\"a\\": 1"', '"\\\\"', '"\\n"'),
    *("[]", '[1, "x"]', '{"a": 1, "a": 2}', '{"b": {"end": ""}}'),
)
TYPES = {
    str: "string",
    bool: "boolean",
    list: "array",
    dict: "object",
    type(None): "null",
}


def make_random_json_object(rng: random.Random) -> str:
    colon, comma = rng.choice([(": ", ", "), (": ", ", "), (":", ","), (" :\t", "\n,")])
    fields = [
        rng.choice(KEYS) + colon + rng.choice(VALUES) for _ in range(rng.randrange(4))
    ]
    return "{" + comma.join(fields) + "}"


def corrupt_text(text: str, rng: random.Random) -> str:
    index = rng.randrange(len(text) + 1)
    return (
        text[:index]
        + rng.choice(["", *"{}[]\",:\\ \t0.-x'"])
        + text[index + rng.randrange(2) :]
    )


class NumberLiteral(str):
    """A JSON number preserved as its source text."""


def parse_with_python(text: str):
    try:
        parsed = json.loads(
            text,
            parse_int=NumberLiteral,
            parse_float=NumberLiteral,
            parse_constant=NumberLiteral,
        )
    except ValueError:
        return None
    if not isinstance(parsed, dict):
        return None
    fields = []
    for name in NAMES:
        value = parsed.get(name)
        value_type = TYPES.get(type(value), "number") if name in parsed else None
        number = value if value_type == "number" else None
        string = value if value_type == "string" else None
        fields.append({"type": value_type, "string": string, "number": number})
    return fields


def parse_with_spark(payloads: list[str]) -> list:
    def describe_field(field):
        return F.struct(
            F.when(field.isNotNull(), json_type(field)).alias("type"),
            as_string(field).alias("string"),
            F.when(json_type(field) == "number", field).alias("number"),
        )

    parsed_df = with_json_object(
        make_df("text string", zip(payloads)), "parsed", "text", NAMES
    )
    fields_col = F.array(*[describe_field(F.col("parsed")[name]) for name in NAMES])
    return [
        row
        for (row,) in collect_rows(
            parsed_df.select(F.when(F.col("parsed").isNotNull(), fields_col))
        )
    ]


def assert_parsers_agree(payloads: list[str]) -> None:
    for payload, actual in zip(payloads, parse_with_spark(payloads), strict=True):
        assert actual == parse_with_python(payload), payload[:200]


def test_parsers_agree_on_random_and_corrupted_objects():
    rng = random.Random(7)
    payloads = [make_random_json_object(rng) for _ in range(4000)]
    assert_parsers_agree(
        payloads + [corrupt_text(payload, rng) for payload in payloads * 3]
    )


def test_rejects_input_that_is_not_a_single_valid_object():
    payloads = [
        *(
            "",
            " ",
            "null",
            "5",
            '""',
            '"text"',
            "[]",
            '[{"a": 1}]',
            "{'a': 1}",
            '{"a": 1,}',
        ),
        *(
            '{"a": 1} x',
            '{"a": 1}{"a": 2}',
            '{"a": 1},{"a": 2}',
            '{"a": 1}]',
            '{"a": 1}}',
        ),
        *('{"a": 1},{"end":""}]}', '{"a": 1}],"items":[{"a": 2}', '{"a": "\\x,"b": 2}'),
        *(
            '{"a": 1, "x": +INF}',
            '{"x": [-INF]}',
            '{"x": +Infinity}',
            "{1: 2}",
            '{"a": 01}',
        ),
    ]
    assert parse_with_spark(payloads) == [None] * len(payloads)


def test_large_payloads_are_parsed_without_truncation():
    many_fields = "{" + "".join(f'"k{i}": {i}, ' for i in range(20_000)) + '"a": 1}'
    long_list = json.dumps({"trace": list(range(20_000)), "a": "x" * 100_000, "b": 2})
    long_number = f'{{"extra": [{"7" * 1200}], "a": 1}}'
    assert_parsers_agree([many_fields, long_list, long_number, many_fields[:-1]])


def test_non_string_fields_preserve_json_text():
    values = ["17", "1.50", "[1.50,NaN]", "true", "NaN", '["a b","\\""]', '{"x":"y "}']
    input_df = make_df(
        "text string",
        [(f'{prefix}{{"a": {value}}}',) for prefix in ("", " ") for value in values],
    )
    parsed_df = with_json_object(input_df, "parsed", "text", ["a"])
    assert collect_rows(parsed_df.select(as_text(F.col("parsed.a")))) == list(
        zip(values * 2)
    )
