"""Ingestion plans: file publishing, message validation and auditing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dustvane.analytics import sketches, traffic, triggers
from dustvane.feeds import FEEDS, PM, WEATHER, Feed
from dustvane.jobs import archive
from dustvane.jobs.publish import publish_files
from dustvane.jobs.republish import republish_repaired
from dustvane.operators.execution import repartition_if_small
from dustvane.operators.messages import pm_readings, weather_readings
from dustvane.sources.json_lines import export_lines
from dustvane.sources.scratch import new_scratch_path
from dustvane.sources.tables import Tables
from dustvane.sources.topics import MessageFolder

_READING_COLUMNS = (
    "message_id",
    "sensor_id",
    "timestamp_text",
    "event_time",
    "window_start",
)


def _publish(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    topics = MessageFolder(new_scratch_path(spark, "topics"))
    publish_files(
        spark, export_lines(Tables(spark, data_dir).lines(feed)), feed, topics
    )
    string_cols = [F.col(name).cast("string") for name in ("msg_key", "msg_value")]
    return topics.read(spark).select("topic", *string_cols)


def _lines_of_both_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    weather, pm = (
        tables.lines(feed).select(F.lit(feed.name).alias("feed"), "*") for feed in FEEDS
    )
    return repartition_if_small(weather.union(pm))


def publish_weather_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the weather gateways' files, unvalidated and keyed by sensor; return the messages."""
    return _publish(spark, data_dir, WEATHER)


def publish_pm_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the PM gateways' files, unvalidated and keyed by sensor; return the messages."""
    return _publish(spark, data_dir, PM)


def source_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit gateway files before publishing: lines to send or skip and the first malformed line."""
    return traffic.audit_source_files(_lines_of_both_feeds(spark, data_dir))


def skipped_source_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each malformed line skipped during publishing, with its file, line number and error."""
    lines = _lines_of_both_feeds(spark, data_dir)
    return archive.store_skipped_lines(lines, new_scratch_path(spark, "skipped"))


def enrich_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid weather messages to typed readings with window and temperature-humidity index."""
    readings = weather_readings(Tables(spark, data_dir).payloads)
    return readings.select(
        *_READING_COLUMNS, *WEATHER.measures, "temperature_humidity_index"
    )


def enrich_pm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid particulate messages to typed readings with window and air-quality level."""
    readings = pm_readings(Tables(spark, data_dir).payloads)
    return readings.select(*_READING_COLUMNS, *PM.measures, "air_quality_level")


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each message that the main job rejects, with the reason, for repair and replay."""
    quarantined = archive.quarantine(
        Tables(spark, data_dir).payloads, new_scratch_path(spark, "quarantine")
    )
    payload_bytes = F.length("msg_value").cast("bigint").alias("payload_bytes")
    return quarantined.select(
        "message_id", "topic", "batch_id", "reason", payload_bytes
    )


def replay_repaired_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and republish quarantined messages that only have formatting or routing errors."""
    scratch_dir = new_scratch_path(spark, "repair")
    archive.quarantine(Tables(spark, data_dir).payloads, f"{scratch_dir}/quarantine")
    topics = MessageFolder(f"{scratch_dir}/topics")
    repair_results = republish_repaired(
        spark, f"{scratch_dir}/quarantine", topics, f"{scratch_dir}/state"
    )
    recovered = F.isnotnull("repaired").alias("recovered")
    return repair_results.select("message_id", "reason", recovered, "repaired.*").drop(
        "msg_value"
    )


def trigger_interval_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare five trigger intervals by latency, lost readings and split windows."""
    return triggers.compare_trigger_intervals(Tables(spark, data_dir).payloads)


def batch_outcome_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each batch: messages received, messages rejected and whether output was written."""
    return traffic.summarize_batches(Tables(spark, data_dir).payloads)


def late_reading_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the split windows and dropped valid readings caused by joining within batches."""
    return traffic.compute_late_reading_loss(Tables(spark, data_dir).payloads)


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile schema drift: each topic's JSON fields and types, with frequency and first use."""
    return traffic.profile_json_fields(Tables(spark, data_dir).payloads)


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct senders per topic, hourly and overall, from stored hourly sketches."""
    messages = Tables(spark, data_dir).messages
    hourly_sketches = archive.store_sender_sketches(
        messages, new_scratch_path(spark, "sketches")
    )
    return sketches.estimate_distinct_senders(hourly_sketches)


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: senders whose message volume dominates the pooled window means."""
    return sketches.find_heavy_hitters(Tables(spark, data_dir).messages)
