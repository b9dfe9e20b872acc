"""Impact of the main job's trigger interval on latency, dropped readings and split windows."""

from collections.abc import Sequence
from math import gcd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dustvane.functions.numeric import exact_sum, mean_from_sum, round_exact
from dustvane.functions.utc import MICROS, period_number
from dustvane.operators import windows
from dustvane.operators.messages import accepted_readings
from dustvane.operators.windows import CORRELATION, CORRELATION_PLACES

TRIGGER_SECONDS = (5, 10, 30, 60, 300)


def compare_trigger_intervals(
    messages: DataFrame, intervals: Sequence[int] = TRIGGER_SECONDS
) -> DataFrame:
    """Simulate micro-batching the log by arrival time and return one row of metrics per interval.

    Messages are parsed and pre-aggregated once, per window and arrival slot. The slot length
    divides every interval, so the batches for all intervals can be built from those partial sums.
    """
    slot_seconds = gcd(*intervals)
    slot = period_number(F.col("arrived_at"), slot_seconds) * slot_seconds
    slot_offset_sum = F.sum(
        (F.unix_micros("arrived_at") - F.col("slot") * MICROS) / MICROS
    )
    readings = accepted_readings(messages).withColumn("slot", slot)
    slots = windows.window_totals(
        readings, ["slot"], extras=[slot_offset_sum.alias("into_slot")]
    )

    exploded_intervals = F.explode(F.lit(list(intervals)))
    interval = F.col("trigger_seconds")
    count = sum(map(F.col, windows.COUNT_COLUMNS))
    batch_end = (F.floor(F.col("slot") / interval) + 1) * interval
    wait = F.sum(count * (batch_end - F.col("slot")) - F.col("into_slot")).alias(
        "waited"
    )
    slots_by_interval = slots.withColumn("trigger_seconds", exploded_intervals)
    batched = slots_by_interval.withColumn("batch", F.struct(interval, batch_end))
    means = windows.to_means(
        windows.merge_totals(batched, ["batch"], [wait]), ["batch", "waited"]
    )

    is_written = windows.has_both_feeds()
    batch = F.col("batch")
    series = {
        name: F.when(is_written, F.col(name))
        for name in ("avg_temperature", "avg_pm2_5")
    }
    correlated = windows.with_correlation(means.withColumns(series), "batch")
    correlated = correlated.withColumns(
        {
            "trigger_seconds": batch.trigger_seconds,
            "r": F.when(is_written, F.col(CORRELATION)),
        }
    )
    spine = messages.sparkSession.range(1).select(
        exploded_intervals.alias("trigger_seconds")
    )
    return (
        correlated.unionByName(spine, allowMissingColumns=True)
        .groupBy(interval)
        .agg(
            F.count_distinct(batch).alias("batches"),
            F.count_distinct(F.when(is_written, batch)).alias("written_batches"),
            F.count_if(is_written).alias("output_rows"),
            F.count_distinct(F.when(is_written, F.col("window_start"))).alias(
                "unique_windows"
            ),
            F.sum(F.when(~is_written, count).otherwise(0)).alias("lost_readings"),
            F.count_distinct(F.when(F.isnotnull("r"), batch)).alias(
                "correlated_batches"
            ),
            mean_from_sum(exact_sum(F.col("r")), F.count("r")).alias("avg_correlation"),
            F.try_divide(F.sum("waited"), F.sum(count)).alias("avg_wait_seconds"),
        )
        .withColumn(
            "avg_correlation", round_exact(F.col("avg_correlation"), CORRELATION_PLACES)
        )
    )
