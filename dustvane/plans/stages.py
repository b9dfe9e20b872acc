"""Intermediate output of each pipeline stage, from input files to reports.

Use these views to trace where a message was dropped or how a value was computed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dustvane.analytics import runs
from dustvane.feeds import FEEDS, PM, SINGLE_NODE, WEATHER, Feed
from dustvane.functions.json_text import as_string, as_text
from dustvane.functions.numeric import mean_from_sum, round_exact
from dustvane.functions.utc import floor_time, parse_iso_time, format_utc
from dustvane.jobs import report
from dustvane.operators import lines, messages, records, windows
from dustvane.operators.history import event_hour, hour_start, filter_measured
from dustvane.sources.json_lines import export_lines, read_lines
from dustvane.sources.results import (
    list_batch_folders,
    export_runs,
    read_result_lines,
    read_results,
)
from dustvane.sources.scratch import new_scratch_path
from dustvane.sources.tables import Tables
from dustvane.sources.topics import MessageFolder
from dustvane.streaming.correlation import start_window_correlation, write_batches
from dustvane.streaming.run import StreamRun


def _readings(spark: SparkSession, data_dir: str, *feeds: Feed) -> DataFrame:
    return messages.accepted_readings(Tables(spark, data_dir).payloads, feeds or FEEDS)


def _align_windows_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.aligned_windows(_readings(spark, data_dir), ["batch_id"])


def _load_run_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return runs.summarize_runs(tables.comparisons, tables.result_lines)


def jsonl_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the JSON objects from both feeds' files, skipping blank and malformed lines."""

    def read_json_objects(feed: Feed) -> DataFrame:
        raw_df = read_lines(spark, export_lines(Tables(spark, data_dir).lines(feed)))
        valid_df = lines.classify_lines(raw_df).where(
            F.col("line_kind") == lines.OBJECT
        )
        return valid_df.select(F.lit(feed.name).alias("feed"), "line_text")

    return read_json_objects(WEATHER).unionByName(read_json_objects(PM))


def keyed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both feeds to a shared sink and return the topic, key bytes and value bytes."""
    topics = MessageFolder(new_scratch_path(spark, "topics"))
    for feed in FEEDS:
        classified_df = lines.classify_lines(Tables(spark, data_dir).lines(feed))
        topics.publish(lines.to_messages(classified_df, feed))
    return topics.read(spark).select("topic", "msg_key", "msg_value")


def topic_stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe from the latest offset, publish the log and return the messages received."""
    scratch_dir = new_scratch_path(spark, "subscriber")
    topics = MessageFolder(f"{scratch_dir}/topics")
    run = StreamRun(f"{scratch_dir}/checkpoint", trigger_interval=None)
    subscription = topics.subscribe(spark, run.checkpoint_path)
    received_df = messages.filter_subscribed(subscription).select(
        "topic", "msg_key", "msg_value"
    )
    topics.publish(Tables(spark, data_dir).messages)
    run.append_to(received_df, f"{scratch_dir}/received").awaitTermination()
    return spark.read.schema(received_df.schema).parquet(f"{scratch_dir}/received")


def route_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each message to its feed, dropping messages from unsubscribed topics."""
    subscribed_df = messages.filter_subscribed(Tables(spark, data_dir).messages)
    return subscribed_df.select("message_id", messages.feed_name().alias("feed"))


def decode_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message value as UTF-8, returning null if it is missing or invalid."""
    text = F.try_validate_utf8(messages.payload_text()).alias("payload_text")
    return Tables(spark, data_dir).messages.select("message_id", text)


def parse_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages whose value is exactly one JSON object, with their sensor IDs."""
    parsed_df = messages.with_payload(Tables(spark, data_dir).payloads)
    sensor_id = as_text(F.col("payload.sensor_id")).alias("sensor_id")
    return parsed_df.where(F.col("payload").isNotNull()).select(
        "message_id", "topic", sensor_id
    )


def _load_complete_payloads(
    spark: SparkSession, data_dir: str, feed: Feed
) -> DataFrame:
    feed_df = messages.filter_subscribed(Tables(spark, data_dir).payloads, [feed])
    complete_df = messages.with_payload(feed_df, [feed]).where(
        messages.is_complete(feed)
    )
    return complete_df.select(
        "message_id", messages.payload_text().alias("payload_text")
    )


def valid_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weather payloads with all four required fields. Values are not validated."""
    return _load_complete_payloads(spark, data_dir, WEATHER)


def valid_pm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return particulate payloads with all four required fields. Values are not validated."""
    return _load_complete_payloads(spark, data_dir, PM)


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each timestamp string with its parsed event time, or null if it is invalid."""
    text = as_string(F.col("payload.timestamp")).alias("timestamp_text")
    raw_df = messages.with_payload(Tables(spark, data_dir).payloads).select(
        "message_id", text
    )
    return raw_df.dropna().withColumn(
        "event_time", parse_iso_time(F.col("timestamp_text"))
    )


def tumbling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each accepted reading to a 10-second tumbling window."""
    start = format_utc(floor_time(F.col("event_time"), windows.WINDOW_SECONDS)).alias(
        "window_start"
    )
    return _readings(spark, data_dir).select("message_id", "event_time", start)


def temp_humidity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct temperature and humidity pair with its index and reading count."""
    readings = messages.weather_readings(Tables(spark, data_dir).payloads)
    grouped = readings.groupBy(*WEATHER.measures, "temperature_humidity_index")
    return grouped.agg(F.count("*").alias("readings"))


def air_quality_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct PM2.5 value with its air-quality level and reading count."""
    readings = messages.pm_readings(Tables(spark, data_dir).payloads)
    return readings.groupBy("pm2_5", "air_quality_level").agg(
        F.count("*").alias("readings")
    )


def round_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly mean index, unrounded and at the precisions of means and correlations."""
    weather = filter_measured(Tables(spark, data_dir).weather, WEATHER)
    hourly_totals = windows.totals_by(weather, [event_hour().alias("hour")], (WEATHER,))
    mean = mean_from_sum(
        F.col("sum_temperature_humidity_index"), F.col(windows.count_column(WEATHER))
    )
    return hourly_totals.select(hour_start(), mean.alias("mean_index")).withColumns(
        {
            "to_three_places": round_exact(F.col("mean_index"), windows.MEAN_PLACES),
            "to_four_places": round_exact(
                F.col("mean_index"), windows.CORRELATION_PLACES
            ),
        }
    )


def weather_window_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weather means and counts per window over the full log, before alignment."""
    return windows.feed_window_means(_readings(spark, data_dir, WEATHER), WEATHER)


def pm_window_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute particulate means and counts per window over the full log, before alignment."""
    return windows.feed_window_means(_readings(spark, data_dir, PM), PM)


def align_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows present in both feeds within each batch, with their reading counts."""
    return _align_windows_by_batch(spark, data_dir).drop(*windows.MEAN_COLUMNS)


def flatten_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight columns of each aligned window, treating the full log as one batch."""
    return windows.aligned_windows(_readings(spark, data_dir))


def late_data_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partial rows that late data adds for windows written by an earlier batch."""
    return windows.recurring_windows(_align_windows_by_batch(spark, data_dir))


def window_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's aligned windows and compute the correlation across them."""
    return windows.correlate_windows(
        _align_windows_by_batch(spark, data_dir), ["batch_id"]
    )


def annotate_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each batch's aligned windows with the batch ID and execution mode."""
    return windows.with_execution_mode(
        _align_windows_by_batch(spark, data_dir), SINGLE_NODE
    )


def sorted_key_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact JSON lines the main job writes, with sorted keys and explicit nulls."""
    results_df = windows.correlated_batches(_readings(spark, data_dir), SINGLE_NODE)
    return records.to_json_lines(results_df)


def batch_json_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the output of all logged batches without a streaming query, and read it back."""
    output_path = new_scratch_path(spark, "output")
    write_batches(_readings(spark, data_dir), output_path)
    return read_results(spark, output_path)


def skip_empty_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the main job writes a directory for each logged batch, and its row count."""
    output_path = new_scratch_path(spark, "output")
    write_batches(_readings(spark, data_dir), output_path)
    batch_dirs = list_batch_folders(spark, output_path).withColumn(
        "has_folder", F.lit(True)
    )
    row_counts = (
        read_results(spark, output_path)
        .groupBy("batch_id")
        .agg(F.count("*").alias("rows_written"))
    )
    batch_ids = Tables(spark, data_dir).messages.select("batch_id").distinct()
    joined_df = batch_ids.join(batch_dirs, "batch_id", "left").join(
        row_counts, "batch_id", "left"
    )
    return joined_df.fillna({"has_folder": False, "rows_written": 0})


def micro_batch_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full log as a backlog and process it with the main job in a single trigger."""
    scratch_dir = new_scratch_path(spark, "backlog")
    topics = MessageFolder(f"{scratch_dir}/topics")
    topics.publish(Tables(spark, data_dir).messages)
    run = StreamRun(f"{scratch_dir}/checkpoint", trigger_interval=None)
    start_window_correlation(
        topics.stream(spark), f"{scratch_dir}/output", run
    ).awaitTermination()
    return read_results(spark, f"{scratch_dir}/output")


def result_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the output directories of the compared runs and return the parsed records."""
    tables = Tables(spark, data_dir)
    output_roots = runs.unpivot_comparisons(tables.comparisons).select("output_root")
    run_dirs = export_runs(tables.read("result_lines"), output_roots)
    return records.parse_records(read_result_lines(spark, run_dirs))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize modes, records, batches, windows and mean correlation per run, compared or not."""
    return runs.describe_runs(Tables(spark, data_dir).result_lines)


def run_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute records per second for each compared run, where its elapsed time is known."""
    columns = ["output_records", "elapsed_seconds", "throughput_records_per_second"]
    return _load_run_summaries(spark, data_dir).select(
        "comparison_id", "execution_name", *columns
    )


def run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two summary rows of each comparison, with the speedup added to both."""
    return runs.with_speedup(_load_run_summaries(spark, data_dir))


def summary_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the CSV reports and read them back, treating empty fields as nulls."""
    report_dir = new_scratch_path(spark, "reports")
    report.write_reports(_load_run_summaries(spark, data_dir), report_dir)
    return report.read_reports(spark, report_dir)
