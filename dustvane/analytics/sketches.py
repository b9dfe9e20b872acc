"""Approximate aggregations using bounded-size sketches that each task builds before the shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dustvane.feeds import PM
from dustvane.functions.utc import HOUR, floor_time, utc_date, format_utc
from dustvane.operators.history import filter_measured, or_unknown, sensor_locations
from dustvane.operators.joins import lookup_join

# 2^14 registers give a standard error of 0.8 percent in at most 16 kB.
_REGISTER_BITS = 14
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p98": 0.98}

HEAVY_HITTER_SHARE = 0.001


def estimate_pm_quantiles(
    pm: DataFrame, sensors: DataFrame, sites: DataFrame
) -> DataFrame:
    """Estimate daily PM2.5 percentiles over all readings for each land-use type."""
    estimates = F.percentile_approx(
        "pm2_5", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        lookup_join(
            filter_measured(pm, PM),
            sensor_locations(sensors, sites),
            ["sensor_id"],
            "left",
        )
        .groupBy(
            or_unknown("land_use"), utc_date(F.col("event_time")).alias("reading_date")
        )
        .agg(
            F.count("*").alias("readings"),
            *[estimates[i].alias(name) for i, name in enumerate(_QUANTILES)],
        )
    )


def build_hourly_sender_sketches(messages: DataFrame) -> DataFrame:
    """Count messages and build a HyperLogLog sketch of their keys per topic and arrival hour."""
    # Prefix every key with a byte because the sketch ignores empty keys.
    key = F.concat(F.lit(b"\x00"), "msg_key")
    hour = floor_time(F.col("arrived_at"), HOUR).alias("hour_start")
    return messages.groupBy("topic", hour).agg(
        F.count("*").alias("messages"),
        F.hll_sketch_agg(key, _REGISTER_BITS).alias("senders"),
    )


def estimate_distinct_senders(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct senders per topic, hourly and overall (``all``)."""
    hour_label = F.substring_index(format_utc(F.col("hour_start")), ":", 1)
    return (
        sketches.withColumn("period", F.explode(F.array(hour_label, F.lit("all"))))
        .groupBy("topic", "period")
        .agg(
            F.sum("messages").alias("messages"),
            F.hll_sketch_estimate(F.hll_union_agg("senders")).alias("active_sensors"),
        )
    )


def find_heavy_hitters(
    messages: DataFrame, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return the keys that account for more than ``share`` of all keyed messages.

    Partial aggregation already reduces each task's output to one row per sender, about the size of
    a frequent-items sketch, so the estimates are exact counts.
    """
    keyed = messages.where(F.col("msg_key").isNotNull())
    return (
        keyed.groupBy(
            F.make_valid_utf8(F.col("msg_key").cast("string")).alias("sender")
        )
        .agg(F.count("*").alias("estimated_messages"))
        .withColumn("keyed_messages", keyed.select(F.count("*")).scalar())
        .where(F.col("estimated_messages") > share * F.col("keyed_messages"))
    )
