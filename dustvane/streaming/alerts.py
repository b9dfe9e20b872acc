"""Per-sensor alerts, raised when air quality becomes unhealthy and cleared once it is moderate.

Hysteresis between the two thresholds prevents flapping. Per-sensor state handlers would send all
of a hot sensor's readings to one task, so the job uses skew-resistant operators instead: state
keyed by sensor *and* event time reorders late readings, and sliced running sums detect the
alerts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dustvane.feeds import PM
from dustvane.functions.environment import MODERATE_LIMIT, SENSITIVE_LIMIT
from dustvane.operators.execution import cached
from dustvane.operators.slicing import with_running_sums, with_slices
from dustvane.sources.versioned import VersionedTable
from dustvane.streaming.run import StreamRun

_SCHEMA = "sensor_id string, raised_at timestamp, cleared_at timestamp, points bigint, peak_pm2_5 double"
_OPEN, _CLEARED = "open", "cleared"


def find_alerts(points: DataFrame, open_alerts: DataFrame) -> DataFrame:
    """Detect alerts in each sensor's new data points and update alerts that are already open.

    ``points`` has one ``pm2_5`` per ``sensor_id`` and ``event_time``. Each open alert is carried
    forward as a single point with its peak value and accumulated point count.
    """
    open_alert_points = open_alerts.select(
        "sensor_id",
        F.col("raised_at").alias("event_time"),
        F.col("peak_pm2_5").alias("pm2_5"),
        "points",
    )
    event_time = F.col("event_time")
    pm2_5 = F.col("pm2_5")
    raises_alert = pm2_5 > SENSITIVE_LIMIT
    clears_alert = pm2_5 <= MODERATE_LIMIT
    series = open_alert_points.unionByName(
        points.withColumn("points", (~clears_alert).cast("bigint"))
    )
    sliced = with_slices(
        series.withColumn("clearings", clears_alert.cast("int")),
        ["sensor_id"],
        [F.unix_micros(event_time)],
    )
    running_sums = with_running_sums(
        sliced, ["sensor_id"], ["event_time"], ["points", "clearings"]
    )

    # Sessionize: a session ends at a clearing point (inclusive), so it has at most one alert.
    session_id = (F.col("running_clearings") - F.col("clearings")).alias("spell")
    prior_points = F.col("running_points") - F.col("points")
    return (
        running_sums.groupBy("sensor_id", session_id)
        .agg(
            F.min(F.when(raises_alert, event_time)).alias("raised_at"),
            F.min(F.when(clears_alert, event_time)).alias("cleared_at"),
            (F.max("running_points") - F.min(F.when(raises_alert, prior_points))).alias(
                "points"
            ),
            F.max(pm2_5).alias("peak_pm2_5"),
        )
        .where(F.col("raised_at").isNotNull())
        .drop("spell")
    )


def start_unhealthy_alerts(
    pm: DataFrame, table_path: str, run: StreamRun
) -> StreamingQuery:
    """Start a query that maintains a table of open and cleared alerts.

    A point is evaluated once the watermark passes it. Each batch atomically appends cleared alerts
    and overwrites the open ones, so a restart neither loses nor duplicates an alert.
    """
    table = VersionedTable(pm.sparkSession, table_path, _SCHEMA)

    def update_alerts(points: DataFrame, micro_batch_id: int) -> None:
        with cached(points):
            # count() evaluates the whole micro-batch, which is required to commit its state.
            if points.count() == 0 or table.holds(micro_batch_id):
                return
            alerts = find_alerts(points, table.read([_OPEN]))
            partition_col = F.when(F.col("cleared_at").isNull(), _OPEN).otherwise(
                _CLEARED
            )
            table.write(micro_batch_id, alerts, partition_col, emptied=[_OPEN])

    points = (
        run.live(pm, PM)
        .groupBy("sensor_id", "event_time")
        .agg(F.max("pm2_5").alias("pm2_5"))
    )
    return (
        run.writer(points, table_path)
        .outputMode("append")
        .foreachBatch(update_alerts)
        .start()
    )


def read_alerts(spark: SparkSession, table_path: str) -> DataFrame:
    """Read all alerts. ``cleared_at`` is null for open alerts."""
    return VersionedTable(spark, table_path, _SCHEMA).read()
