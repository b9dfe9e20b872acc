"""Per-sensor streaming queries: deduplication, sessionization and latest status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dustvane.feeds import PM, WEATHER
from dustvane.functions.environment import air_quality_level
from dustvane.functions.utc import HOUR, seconds_between
from dustvane.session import scoped_settings
from dustvane.sources.versioned import VersionedTable
from dustvane.streaming.run import StreamRun, drain, filter_live_readings

SESSION_GAP = "90 minutes"
STALE_SECONDS = 3 * HOUR

_UNIQUE_SCHEMA = (
    "sensor_id string, event_time timestamp, temperature double, humidity double"
)
_STATUS_SCHEMA = "sensor_id string, event_time timestamp, received_at timestamp, pm2_5 double, pm10 double"


def start_drop_resends(
    weather: DataFrame, table_path: str, run: StreamRun
) -> StreamingQuery:
    """Deduplicate and append live weather readings. Corrections differ in value, so they are kept.

    A reading is new if it was first and last seen in the same micro-batch. Unlike
    ``dropDuplicates``, this partially aggregates within each task, so a burst of duplicates doesn't
    cause skew. A reading's state is evicted as soon as a duplicate would no longer count as live.
    """
    table = VersionedTable(weather.sparkSession, table_path, _UNIQUE_SCHEMA)

    def append_batch(readings: DataFrame, batch_id: int) -> None:
        if not table.append(batch_id, readings):
            drain(readings)

    new_readings = (
        run.live(weather, WEATHER)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("sensor_id", "event_time", *WEATHER.measures)
        .agg(
            F.min("batch_time").alias("first_batch"),
            F.max("batch_time").alias("last_batch"),
        )
        .where(F.col("first_batch") == F.col("last_batch"))
        .drop("first_batch", "last_batch")
    )
    return (
        run.writer(new_readings, table_path)
        .outputMode("update")
        .foreachBatch(append_batch)
        .start()
    )


def read_unique_readings(spark: SparkSession, table_path: str) -> DataFrame:
    """Return the deduplicated readings written so far."""
    return VersionedTable(spark, table_path, _UNIQUE_SCHEMA).read()


def start_sensor_sessions(
    weather: DataFrame, table_path: str, run: StreamRun, pause: str = SESSION_GAP
) -> StreamingQuery:
    """Append per-sensor session windows of live readings, with ``pause`` as the gap duration."""
    sessions = (
        run.live(weather, WEATHER)
        .groupBy("sensor_id", F.session_window("event_time", pause))
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            F.count("*").alias("readings"),
            F.avg("temperature").alias("avg_temperature"),
        )
        .drop("session_window")
    )
    # Merge sessions within each partition first, so a hot key shuffles only a few partial sessions.
    local_merge_conf = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }
    with scoped_settings(weather.sparkSession, local_merge_conf):
        return run.append_to(sessions, table_path)


def _get_latest_readings(readings: DataFrame) -> DataFrame:
    latest = F.max(F.struct("event_time", "received_at", *PM.measures)).alias("winner")
    return readings.groupBy("sensor_id").agg(latest).select("sensor_id", "winner.*")


def start_latest_status(
    pm: DataFrame, table_path: str, run: StreamRun
) -> StreamingQuery:
    """Upsert each particulate sensor's latest live reading, by event time, into a table.

    Each micro-batch writes one row per sensor in that batch. Superseded rows are filtered out on
    read and removed when the table is compacted.
    """
    table = VersionedTable(pm.sparkSession, table_path, _STATUS_SCHEMA)

    def upsert_batch(readings: DataFrame, batch_id: int) -> None:
        table.append(batch_id, _get_latest_readings(readings), _get_latest_readings)

    live_readings = filter_live_readings(pm, PM).select(
        "sensor_id", "event_time", "received_at", *PM.measures
    )
    return run.writer(live_readings, table_path).foreachBatch(upsert_batch).start()


def read_latest_status(
    spark: SparkSession, table_path: str, stale_seconds: int = STALE_SECONDS
) -> DataFrame:
    """Return each sensor's latest reading, air quality level and staleness flag.

    A sensor is stale if it lags the network's latest reading by more than ``stale_seconds``.
    """
    status = _get_latest_readings(
        VersionedTable(spark, table_path, _STATUS_SCHEMA).read()
    )
    max_event_time = status.select(F.max("event_time")).scalar()
    return status.select(
        "sensor_id",
        "event_time",
        *PM.measures,
        air_quality_level(F.col("pm2_5")).alias("air_quality_level"),
        (seconds_between(F.col("event_time"), max_event_time) > stale_seconds).alias(
            "stale"
        ),
    )
