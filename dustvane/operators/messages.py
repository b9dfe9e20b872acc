"""Parse raw messages into validated, typed readings. All steps support batch and streaming."""

from collections.abc import Sequence
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dustvane.feeds import FEEDS, PM, WEATHER, Feed
from dustvane.functions import json_text
from dustvane.functions.environment import air_quality_level, temperature_humidity_index
from dustvane.functions.utc import floor_time, parse_iso_time, format_utc
from dustvane.operators.execution import evaluate_once
from dustvane.operators.json_objects import with_json_object
from dustvane.operators.windows import WINDOW_SECONDS

# Values this large are transmission errors and would dominate their window's sums.
MEASURE_LIMIT = 1e19


def is_from_feed(feed: Feed) -> Column:
    """Check whether the message topic exactly matches the feed's topic."""
    return F.col("topic") == feed.topic


def feed_name() -> Column:
    """Return the message's feed name, or null for an unknown topic."""
    return F.coalesce(*[F.when(is_from_feed(feed), feed.name) for feed in FEEDS])


def filter_subscribed(messages: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Keep messages on the given feeds' topics."""
    return messages.where(F.col("topic").isin([feed.topic for feed in feeds]))


def payload_text() -> Column:
    """Cast the message value to a string."""
    return F.col("msg_value").cast("string")


def required_members(feed: Feed) -> tuple[str, ...]:
    """Return the JSON members required in every payload of the feed."""
    return ("sensor_id", "timestamp", *feed.measures)


def _parse_payload(
    messages: DataFrame, feeds: Sequence[Feed], output_col: str
) -> DataFrame:
    members = dict.fromkeys(name for feed in feeds for name in required_members(feed))
    return with_json_object(messages, output_col, "msg_value", list(members))


def with_payload(messages: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Add a ``payload`` struct of required members, null unless the value is one JSON object."""
    return evaluate_once(
        _parse_payload(messages, feeds, "object"), payload=F.col("object")
    ).drop("object")


def is_complete(feed: Feed) -> Column:
    """Check whether ``payload`` has all required members. A JSON null counts as present."""
    return reduce(
        and_, [F.col(f"payload.{name}").isNotNull() for name in required_members(feed)]
    )


def inspect_messages(messages: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Add typed columns and a rejection ``reason`` (null if valid) to every message.

    The typed columns are ``sensor_id``, ``timestamp_text``, ``event_time`` and the measures. Only
    the measures of the message's own feed are populated. Malformed payloads never raise an error.
    """
    feeds = tuple(feeds)
    # Use two steps, because one would generate a method too large for the JIT compiler.
    parsed = _parse_payload(messages, feeds, "payload").withColumns(_text_columns())
    timestamped = evaluate_once(parsed, event_time=_event_time())
    validated = evaluate_once(timestamped, **_validation_columns(feeds))
    return validated.withColumn("reason", _rejection_reason(feeds)).drop(
        "payload", "is_object", "complete"
    )


@cache
def _text_columns() -> dict[str, Column]:
    return {
        "sensor_id": json_text.as_text(F.col("payload.sensor_id")),
        "timestamp_text": json_text.as_string(F.col("payload.timestamp")),
    }


@cache
def _event_time() -> Column:
    return parse_iso_time(F.col("timestamp_text"))


@cache
def _validation_columns(feeds: tuple[Feed, ...]) -> dict[str, Column]:
    measures = {
        name: F.when(
            is_from_feed(feed), json_text.as_lenient_number(F.col(f"payload.{name}"))
        )
        for feed in feeds
        for name in feed.measures
    }
    complete = F.coalesce(
        *[F.when(is_from_feed(feed), is_complete(feed)) for feed in feeds]
    )
    return {"is_object": F.col("payload").isNotNull(), "complete": complete, **measures}


@cache
def _rejection_reason(feeds: tuple[Feed, ...]) -> Column:
    measures = [name for feed in feeds for name in feed.measures]
    num_valid = sum(
        F.when(F.abs(name) < MEASURE_LIMIT, 1).otherwise(0) for name in measures
    )
    return (
        F.when(F.col("complete").isNull(), "unknown_topic")
        .when(F.col("msg_value").isNull(), "no_value")
        .when(~F.col("is_object"), "not_json_object")
        .when(~F.col("complete"), "missing_field")
        .when(num_valid < 2, "bad_measure")
        .when(F.col("event_time").isNull(), "bad_timestamp")
    )


def is_accepted() -> Column:
    """Check whether a message passed validation in :func:`inspect_messages`."""
    return F.col("reason").isNull()


def accepted_readings(messages: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Return the given feeds' valid messages with their typed columns."""
    return (
        inspect_messages(filter_subscribed(messages, feeds), feeds)
        .where(is_accepted())
        .drop("reason")
    )


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Return invalid messages unchanged, with the first applicable rejection ``reason``."""
    return (
        inspect_messages(messages)
        .where(~is_accepted())
        .select(*messages.columns, "reason")
    )


def weather_readings(
    messages: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Return accepted weather messages with their window label and temperature-humidity index."""
    index = temperature_humidity_index(F.col("temperature"), F.col("humidity"))
    return _readings_with_window_label(messages, WEATHER, window_seconds).withColumn(
        "temperature_humidity_index", index
    )


def pm_readings(messages: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Return accepted particulate messages with their window label and air-quality level."""
    level = air_quality_level(F.col("pm2_5"))
    return _readings_with_window_label(messages, PM, window_seconds).withColumn(
        "air_quality_level", level
    )


def _readings_with_window_label(
    messages: DataFrame, feed: Feed, window_seconds: int
) -> DataFrame:
    label = format_utc(floor_time(F.col("event_time"), window_seconds))
    return accepted_readings(messages, [feed]).withColumn("window_start", label)
