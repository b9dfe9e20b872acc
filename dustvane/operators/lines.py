"""Convert lines from gateway files into keyed messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dustvane.feeds import Feed
from dustvane.functions.json_text import as_text, json_type, parse_single_value
from dustvane.operators.execution import evaluate_once
from dustvane.operators.json_objects import with_json_object

BLANK = "blank"
OBJECT = "object"
MALFORMED = "malformed"

# Unicode has no whitespace characters above the ideographic space (U+3000).
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3000 + 1))))


def trim_line(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    is_trimmed = text.startswith("{") & text.endswith("}")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(_WHITE_SPACE)))


def classify_lines(
    lines: DataFrame, members: Sequence[str] = ("sensor_id",)
) -> DataFrame:
    """Trim ``line_text``, then add ``line_kind`` and the ``parsed`` members of JSON objects."""
    raw = lines.withColumnRenamed("line_text", "raw")
    trimmed = evaluate_once(raw, line_text=trim_line(F.col("raw"))).drop("raw")
    kind = (
        F.when(F.col("parsed").isNotNull(), OBJECT)
        .when(F.col("line_text") == "", BLANK)
        .otherwise(MALFORMED)
    )
    objects = with_json_object(trimmed, "object", "line_text", members)
    parsed = evaluate_once(objects, parsed=F.col("object")).drop("object")
    return parsed.withColumn("line_kind", kind)


def to_messages(
    classified: DataFrame, feed: Feed, topic: str | None = None
) -> DataFrame:
    """Convert each JSON object line, unchanged and unvalidated, to a message keyed by sensor ID.

    A missing ``sensor_id`` falls back to the feed's default key. A null or empty ID gives a null key.
    """
    sensor_id = F.col("parsed.sensor_id")
    id_text = as_text(sensor_id)
    key = F.when(sensor_id.isNull(), feed.default_key).when(id_text != "", id_text)
    return classified.where(F.col("line_kind") == OBJECT).select(
        F.lit(topic or feed.topic).alias("topic"),
        key.cast("binary").alias("msg_key"),
        F.col("line_text").cast("binary").alias("msg_value"),
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return non-blank lines that are not a single JSON object, with ``reason`` and ``error``."""
    classified = classify_lines(lines.withColumn("untrimmed", F.col("line_text")))
    text = F.col("line_text")
    value = F.col("value")
    masked = F.col("bare")
    malformed = evaluate_once(
        classified.where(F.col("line_kind") == MALFORMED),
        value=parse_single_value(text),
        bare=F.regexp_replace(text, r'(?s)"(?:[^"\\]|\\.)*+"', "0"),
    )
    num_opening, num_closing = (
        F.regexp_count(masked, F.lit(pattern)) for pattern in (r"[{\[]", r"[}\]]")
    )
    type_error = F.concat(F.lit("expected an object, found a JSON "), json_type(value))
    error = (
        F.when(value.isNotNull(), type_error)
        .when(~F.is_valid_utf8(text), "the line is not UTF-8")
        .when(~masked.rlike(r"\A[{\[]"), "the line does not start with an object")
        .when(masked.contains('"'), "a string is not closed")
        .when(masked.contains("'"), "strings need double quotes")
        .when(num_opening > num_closing, "the line ends before its brackets are closed")
        .when(
            masked.rlike(r"[}\]]\s*+(?:[^,}\]]|,\z)"), "text follows a closing bracket"
        )
        .otherwise("a name, value or separator is missing or misspelled")
    )
    reason = F.when(value.isNull(), "invalid_json").otherwise("not_object")
    annotated = malformed.withColumns(
        {"reason": reason, "error": error, "line_text": F.col("untrimmed")}
    )
    return annotated.select(*lines.columns, "reason", "error")
