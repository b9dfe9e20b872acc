"""Audits of the main job's input and processing outcomes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dustvane.feeds import FEEDS, PM, WEATHER
from dustvane.functions.json_text import json_entries, json_type
from dustvane.functions.utc import floor_time, format_utc
from dustvane.operators.execution import evaluate_once
from dustvane.operators.lines import BLANK, MALFORMED, OBJECT, classify_lines
from dustvane.operators.messages import (
    inspect_messages,
    is_accepted,
    is_from_feed,
    payload_text,
)
from dustvane.operators.windows import WINDOW_SECONDS
from dustvane.sources.scratch import materialize


def _sum_if(condition: Column, value: Column) -> Column:
    return F.sum(F.when(condition, value).otherwise(0))


def _count_by_batch_and_window(messages: DataFrame) -> DataFrame:
    """Count messages per batch and ``window``, which is null for messages that aren't accepted."""
    window = F.when(is_accepted(), floor_time(F.col("event_time"), WINDOW_SECONDS))
    return (
        inspect_messages(messages)
        .groupBy("batch_id", window.alias("window"))
        .agg(
            F.count("*").alias("messages"),
            F.count_if(F.col("reason") == "unknown_topic").alias("other_topic"),
            *[
                F.count_if(is_accepted() & is_from_feed(feed)).alias(feed.name)
                for feed in FEEDS
            ],
        )
        .withColumn("joined", (F.col(WEATHER.name) > 0) & (F.col(PM.name) > 0))
    )


def summarize_batches(messages: DataFrame) -> DataFrame:
    """Report received and accepted message counts per batch, and whether it produced output."""
    rejected = F.col("messages") - F.col("other_topic")
    return (
        _count_by_batch_and_window(messages)
        .groupBy("batch_id")
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("other_topic").alias("other_topic"),
            *[F.sum(feed.name).alias(f"{feed.name}_accepted") for feed in FEEDS],
            _sum_if(F.col("window").isNull(), rejected).alias("rejected"),
            F.count_if("joined").alias("joined_windows"),
            F.when(F.bool_or("joined"), "written")
            .otherwise("skipped")
            .alias("outcome"),
        )
    )


def compute_late_reading_loss(messages: DataFrame) -> DataFrame:
    """Count the batches each window spans and the readings dropped by the per-batch join.

    A loss is ``recoverable`` if joining across batches would have kept the readings.
    """
    lost_counts = {feed: _sum_if(~F.col("joined"), F.col(feed.name)) for feed in FEEDS}
    has_both_feeds = (F.sum(WEATHER.name) > 0) & (F.sum(PM.name) > 0)
    return (
        _count_by_batch_and_window(messages)
        .where(F.col("window").isNotNull())
        .groupBy(format_utc(F.col("window")).alias("window_start"))
        .agg(
            *[F.sum(feed.name).alias(f"{feed.name}_count") for feed in FEEDS],
            F.count("*").alias("batches_seen"),
            F.count_if("joined").alias("output_rows"),
            *[count.alias(f"{feed.name}_lost") for feed, count in lost_counts.items()],
            (has_both_feeds & ~F.bool_and("joined")).alias("recoverable"),
        )
    )


def profile_json_fields(messages: DataFrame) -> DataFrame:
    """Profile each topic's top-level JSON fields: type, frequency, and first and last arrival.

    Messages are first aggregated by shape (field names and types), so only the few distinct shapes
    need to be exploded.
    """

    def to_typed_field(entry: Column) -> Column:
        field_type = json_type(entry["member"])
        return F.struct(
            entry["name"].alias("field_name"), field_type.alias("json_type")
        )

    def is_last_occurrence(field: Column, index: Column) -> Column:
        position_from_end = F.array_position(
            F.reverse("shape.field_name"), field["field_name"]
        )
        return index == F.size("shape") - position_from_end

    shape = F.transform(json_entries(payload_text()), to_typed_field)
    arrival_aggs = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    shapes = materialize(
        evaluate_once(messages, shape=shape)
        .where(F.col("shape").isNotNull())
        .withColumns(dict.fromkeys(["first_seen", "last_seen"], F.col("arrived_at")))
        .groupBy("topic", "shape")
        .agg(F.count("*").alias("messages"), *arrival_aggs)
    )
    object_counts = shapes.groupBy("topic").agg(F.sum("messages").alias("objects"))
    fields = (
        shapes.select("*", F.inline(F.filter("shape", is_last_occurrence)))
        .groupBy("topic", "field_name", "json_type")
        .agg(F.sum("messages").alias("messages"), *arrival_aggs)
    )
    share = F.col("messages") / F.col("objects")
    return fields.join(object_counts, "topic").select(
        *fields.columns, share.alias("share")
    )


def audit_source_files(lines: DataFrame) -> DataFrame:
    """Count publishable and skipped lines per ``feed`` and file; find the first malformed line."""
    line_counts = (
        classify_lines(lines)
        .groupBy("feed", "file_name", "line_kind", "line_text")
        .agg(F.count("*").alias("copies"), F.min("line_no").alias("first_line"))
    )
    kind, copies = F.col("line_kind"), F.col("copies")
    return line_counts.groupBy("feed", "file_name").agg(
        F.sum(copies).alias("total_lines"),
        _sum_if(kind == BLANK, copies).alias("blank_lines"),
        _sum_if(kind == OBJECT, copies).alias("object_lines"),
        _sum_if(kind == MALFORMED, copies).alias("bad_lines"),
        F.min(F.when(kind == MALFORMED, F.col("first_line"))).alias("first_bad_line"),
        _sum_if(kind == OBJECT, copies - 1).alias("repeated_lines"),
    )
