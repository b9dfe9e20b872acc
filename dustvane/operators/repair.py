"""Repair messages that were rejected only for formatting or routing errors."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dustvane.feeds import FEEDS, PM, WEATHER, Feed
from dustvane.functions.json_text import is_string, json_entries, to_json_object
from dustvane.functions.utc import format_utc
from dustvane.operators.execution import evaluate_once
from dustvane.operators.messages import (
    inspect_messages,
    is_accepted,
    is_from_feed,
    payload_text,
)

REPAIRED_TYPE = (
    "struct<topic: string, msg_value: binary, sensor_id: string, event_time: timestamp, "
    "value_a: double, value_b: double>"
)


def with_repairs(rejected: DataFrame) -> DataFrame:
    """Add ``repaired``: the corrected message and its reading, or null if it is still invalid.

    Only values that are exactly one JSON object are repaired. Repairs are limited to lowercasing
    the topic and top-level keys, rerouting messages that have only the other feed's measures,
    replacing decimal commas in measures with points, and formatting ten-digit epoch seconds as UTC.
    """
    original = F.struct(*rejected.columns).alias("original")
    parsed = evaluate_once(rejected, entries=json_entries(payload_text())).select(
        original,
        _lower_ascii(F.col("topic")).alias("topic"),
        F.transform("entries.name", _lower_ascii).alias("names"),
        F.col("entries.member").alias("members"),
    )
    reroutes = [
        F.when(_is_misrouted(target, source), target.topic)
        for source, target in (FEEDS, FEEDS[::-1])
    ]
    routed = evaluate_once(parsed, destination=F.coalesce(*reroutes, "topic"))
    value = to_json_object(
        F.col("names"), F.zip_with("names", "members", _repair_member)
    ).cast("binary")
    corrected = evaluate_once(
        routed.withColumn("topic", F.col("destination")), msg_value=value
    )

    measures = [F.coalesce(*pair) for pair in zip(WEATHER.measures, PM.measures)]
    reading = F.struct("topic", "msg_value", "sensor_id", "event_time", *measures).cast(
        REPAIRED_TYPE
    )
    repaired = F.when(is_accepted(), reading).alias("repaired")
    return inspect_messages(corrected).select("original.*", repaired)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _is_misrouted(target: Feed, source: Feed) -> Column:
    def count_measures(feed: Feed) -> Column:
        return F.size(F.array_intersect("names", F.lit(list(feed.measures))))

    return (
        is_from_feed(source)
        & (count_measures(source) == 0)
        & (count_measures(target) == 2)
    )


def _repair_member(name: Column, member: Column) -> Column:
    is_measure = F.coalesce(
        *[F.when(is_from_feed(feed), name.isin(*feed.measures)) for feed in FEEDS]
    )
    timestamp = F.format_string(
        '"%s"', format_utc(F.timestamp_seconds(member.try_cast("bigint")))
    )
    return (
        F.when(is_measure & is_string(member), F.translate(member, ",", "."))
        .when((name == "timestamp") & member.rlike(r"\A\d{10}\z"), timestamp)
        .otherwise(member)
    )
