"""Network-wide streaming jobs that, unlike the main job, aggregate windows across batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dustvane.feeds import MEASURES
from dustvane.functions.utc import MINUTE, floor_time, seconds_between, utc_date
from dustvane.operators import windows
from dustvane.operators.messages import accepted_readings, inspect_messages, is_accepted
from dustvane.sources.versioned import VersionedTable
from dustvane.streaming.run import StreamRun

GRACE_SECONDS = 60

_READING_COLUMNS = ("event_time", *MEASURES)
_HEALTH_COUNT_COLUMNS = ("messages", "payload_bytes", "keyless", "accepted")
_HEALTH_SCHEMA = (
    "topic string, minute_start timestamp, messages bigint, payload_bytes bigint, "
    "keyless bigint, accepted bigint"
)


def start_merged_windows(
    messages: DataFrame, table_path: str, run: StreamRun
) -> StreamingQuery:
    """Upsert one row of totals per window, accepting arbitrarily late readings.

    Totals are stored in the table because Spark's state store could never evict a window. Each
    batch rewrites only the affected date partitions.
    """
    table = VersionedTable(messages.sparkSession, table_path, windows.TOTALS_SCHEMA)
    date_col = utc_date(F.col("window_start"))

    def upsert_batch(readings: DataFrame, micro_batch_id: int) -> None:
        table.merge(
            micro_batch_id,
            windows.window_totals(readings),
            date_col,
            windows.merge_totals,
        )

    readings = accepted_readings(messages).select(*_READING_COLUMNS)
    return run.writer(readings, table_path).foreachBatch(upsert_batch).start()


def read_merged_windows(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the current means and counts for windows with data from both feeds."""
    totals = VersionedTable(spark, table_path, windows.TOTALS_SCHEMA).read()
    return windows.to_means(totals.where(windows.has_both_feeds()))


def start_windows_with_grace(
    messages: DataFrame,
    output_path: str,
    run: StreamRun,
    grace_seconds: int = GRACE_SECONDS,
) -> list[StreamingQuery]:
    """Append each window once, after its grace period, and quarantine readings that miss it.

    A reading is on time if it arrives within its window, plus or minus the grace period. This
    depends only on the reading, so results are independent of batch boundaries. Output goes to
    the ``windows`` and ``set-aside`` tables under ``output_path``.
    """
    window_seconds = windows.WINDOW_SECONDS
    readings = accepted_readings(messages)
    arrival_offset = seconds_between(
        floor_time(F.col("event_time"), window_seconds), F.col("arrived_at")
    )
    is_on_time = arrival_offset.between(-grace_seconds, window_seconds + grace_seconds)

    on_time_readings = readings.where(is_on_time).select(*_READING_COLUMNS)
    watermarked = run.with_watermark(
        on_time_readings, "on_time", window_seconds + grace_seconds
    )
    totals = windows.totals_by(
        watermarked, [F.window("event_time", f"{window_seconds} seconds")]
    )
    means = windows.to_means(totals.withColumn("window_start", F.col("window.start")))
    finalized = means.drop("avg_temperature_humidity_index")
    quarantined = readings.where(~is_on_time).select(*messages.columns, "event_time")
    tables = {"windows": finalized, "set-aside": quarantined}
    return [
        run.part(name).append_to(tables[name], f"{output_path}/{name}")
        for name in tables
    ]


def start_feed_health(
    messages: DataFrame, table_path: str, run: StreamRun
) -> StreamingQuery:
    """Maintain volume and acceptance counts per topic and arrival minute."""
    table = VersionedTable(messages.sparkSession, table_path, _HEALTH_SCHEMA)
    date_col = utc_date(F.col("minute_start"))
    per_message_counts = inspect_messages(messages).select(
        "topic",
        floor_time(F.col("arrived_at"), MINUTE).alias("minute_start"),
        F.lit(1).alias("messages"),
        F.coalesce(F.length("msg_value"), F.lit(0)).alias("payload_bytes"),
        F.col("msg_key").isNull().cast("int").alias("keyless"),
        is_accepted().cast("int").alias("accepted"),
    )

    def aggregate_counts(counts: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in _HEALTH_COUNT_COLUMNS]
        return counts.groupBy("topic", "minute_start").agg(*sums)

    def upsert_batch(counts: DataFrame, micro_batch_id: int) -> None:
        table.merge(micro_batch_id, counts, date_col, aggregate_counts)

    return run.writer(per_message_counts, table_path).foreachBatch(upsert_batch).start()


def read_feed_health(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the current feed health counts and add the message rejection rate."""
    counts = VersionedTable(spark, table_path, _HEALTH_SCHEMA).read()
    rejected_count = F.col("messages") - F.col("accepted")
    return counts.withColumn("reject_rate", rejected_count / F.col("messages"))
