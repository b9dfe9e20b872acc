"""Delivery audits for late, duplicate, invalid or missing readings and unregistered sensors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dustvane.feeds import FEEDS, PM, WEATHER
from dustvane.functions.numeric import is_finite
from dustvane.functions.utc import HOUR, period_number, seconds_between, utc_date
from dustvane.operators.execution import repartition_by_key
from dustvane.operators.history import (
    arrival_delay,
    has_plausible_values,
    has_plausible_timestamp,
    filter_identified,
    or_unknown,
    stack_feeds,
)
from dustvane.operators.joins import lookup_join
from dustvane.operators.quantiles import GROUP_SIZE, order_statistics
from dustvane.operators.slicing import SLICE, Slices
from dustvane.operators.windows import WINDOW_SECONDS
from dustvane.sources.scratch import materialize

OUTAGE_SECONDS = 3 * HOUR

_DELAY_PERCENTILES = (50, 95, 99)


def compute_delay_percentiles(
    weather: DataFrame, pm: DataFrame, sensors: DataFrame
) -> DataFrame:
    """Compute exact arrival delay percentiles per feed and device model.

    A reading is ``late`` if its delay exceeds the main job's window duration.
    """
    keys = ["feed", "device_model"]
    delay, frequency = F.col("delay"), F.col("copies")
    readings = stack_feeds(weather, pm).where(F.col("event_time").isNotNull())
    histogram = materialize(
        lookup_join(
            readings, sensors.select("sensor_id", "device_model"), ["sensor_id"], "left"
        )
        .groupBy("feed", or_unknown("device_model"), arrival_delay().alias("delay"))
        .agg(F.count("*").alias("copies"))
    )
    totals = histogram.groupBy(*keys).agg(
        F.sum(frequency).alias("readings"),
        F.sum(F.when(delay < 0, frequency).otherwise(0)).alias("early"),
        F.sum(F.when(delay > WINDOW_SECONDS, frequency).otherwise(0)).alias("late"),
        F.max(delay).alias("max_seconds"),
    )
    positions = {
        f"p{p}_seconds": F.ceil(F.col(GROUP_SIZE) * p / 100) for p in _DELAY_PERCENTILES
    }
    percentiles = order_statistics(histogram, keys, delay, positions, frequency)
    return totals.join(percentiles, keys).select(
        *keys, "readings", "early", "late", *positions, "max_seconds"
    )


def audit_duplicate_readings(weather: DataFrame, pm: DataFrame) -> DataFrame:
    """Report sensors with duplicate event times, either exact resends or conflicting values.

    Nearly all event times are distinct, so map-side aggregation would only waste memory. It is
    used only for timestamps at which a hot sensor key may have a very large number of rows.
    """
    sensor_keys = ["feed", "sensor_id"]
    event_keys = [*sensor_keys, SLICE, "event_time"]

    def count_by_event_time(df: DataFrame) -> DataFrame:
        versions = df.groupBy(*event_keys, "value_a", "value_b").agg(
            F.count("*").alias("copies")
        )
        return versions.groupBy(*event_keys).agg(
            F.sum("copies").alias("copies"), F.count("*").alias("versions")
        )

    readings = stack_feeds(
        filter_identified(weather, WEATHER), filter_identified(pm, PM)
    )
    slices = Slices(readings, sensor_keys, [F.unix_micros("event_time")])
    sliced = slices.label(readings)
    may_be_skewed = slices.may_flood()
    return (
        count_by_event_time(
            repartition_by_key(sliced.where(~may_be_skewed), *sensor_keys, SLICE)
        )
        .unionByName(count_by_event_time(sliced.where(may_be_skewed)))
        .groupBy(*sensor_keys)
        .agg(
            F.sum("copies").alias("readings"),
            F.count("*").alias("distinct_times"),
            F.sum(F.col("copies") - F.col("versions")).alias("resends"),
            F.count_if(F.col("versions") > 1).alias("conflicting_times"),
            F.max("copies").alias("max_copies"),
        )
        .where(F.col("max_copies") > 1)
    )


def summarize_daily_quality(weather: DataFrame, pm: DataFrame) -> DataFrame:
    """Count readings per sensor and arrival date, classified by the first check they fail."""
    checks = {
        "no_time": F.col("event_time").isNull(),
        "wrong_clock": ~has_plausible_timestamp(),
        "no_measure": ~(
            is_finite(F.col("value_a")) & is_finite(F.col("value_b"))
        ).eqNullSafe(True),
        "implausible": ~has_plausible_values(),
        "clean": F.lit(True),
    }
    check_index = F.coalesce(
        *[F.when(condition, i) for i, condition in enumerate(checks.values())]
    )
    return (
        stack_feeds(weather, pm)
        .fillna({"sensor_id": ""})
        .withColumn("verdict", check_index)
        .groupBy(
            "feed", "sensor_id", utc_date(F.col("received_at")).alias("received_date")
        )
        .agg(
            F.count("*").alias("total_rows"),
            *[
                F.count_if(F.col("verdict") == i).alias(name)
                for i, name in enumerate(checks)
            ],
        )
    )


def audit_sensor_registry(
    weather: DataFrame, pm: DataFrame, sensors: DataFrame, sites: DataFrame
) -> DataFrame:
    """Classify each registered or reporting sensor as unregistered, silent, unplaced or active."""
    counts = {
        f"{feed.name}_rows": F.count_if(F.col("feed") == feed.name) for feed in FEEDS
    }
    reporting_sensors = (
        stack_feeds(weather, pm)
        .where(F.col("sensor_id").isNotNull())
        .groupBy("sensor_id")
        .agg(
            *[count.alias(name) for name, count in counts.items()],
            F.max("received_at").alias("last_received_at"),
        )
    )
    known_sites = sites.select("site_id", F.lit(True).alias("placed"))
    registry = sensors.join(known_sites, "site_id", "left").fillna({"placed": False})
    status = (
        F.when(F.col("placed").isNull(), "unregistered")
        .when(F.col("weather_rows").isNull(), "silent")
        .when(~F.col("placed"), "unplaced")
        .otherwise("active")
    )
    return (
        registry.join(reporting_sensors, "sensor_id", "full")
        .select(
            "sensor_id",
            "sensor_kind",
            *counts,
            "last_received_at",
            status.alias("status"),
        )
        .fillna(0, list(counts))
    )


def find_outages(
    weather: DataFrame, pm: DataFrame, outage_seconds: int = OUTAGE_SECONDS
) -> DataFrame:
    """Find gaps longer than ``outage_seconds`` in each sensor's readings.

    ``back_at`` is null if the outage is still ongoing at the feed's latest reading. An outage
    cannot fit inside a time bucket of ``outage_seconds``, so only the first and last reading of
    each bucket need to be sorted.
    """
    sensor_keys = ["feed", "sensor_id"]
    valid_readings = {
        WEATHER: filter_identified(weather, WEATHER).where(has_plausible_timestamp()),
        PM: filter_identified(pm, PM).where(has_plausible_timestamp()),
    }
    feed_end = F.coalesce(
        *[
            F.when(
                F.col("feed") == feed.name,
                readings.select(F.max("event_time")).scalar(),
            )
            for feed, readings in valid_readings.items()
        ]
    )
    time_buckets = (
        stack_feeds(valid_readings[WEATHER], valid_readings[PM])
        .groupBy(*sensor_keys, period_number(F.col("event_time"), outage_seconds))
        .agg(
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )
    next_seen = F.lead("first_seen").over(
        Window.partitionBy(*sensor_keys).orderBy("first_seen")
    )
    gap_seconds = seconds_between(F.col("last_seen"), F.coalesce("back_at", feed_end))
    return (
        time_buckets.select(*sensor_keys, "last_seen", next_seen.alias("back_at"))
        .withColumn("gap_seconds", gap_seconds)
        .where(F.col("gap_seconds") > outage_seconds)
    )
