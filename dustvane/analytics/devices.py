"""Sensor health checks: stuck values, spikes, disagreement between colocated sensors and drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dustvane.feeds import PM, WEATHER
from dustvane.functions.statistics import MAD_TO_STDDEV, NOISE_TOLERANCE, pearson
from dustvane.functions.utc import utc_date
from dustvane.operators.history import (
    has_plausible_timestamp,
    hourly_sensor_values,
    filter_identified,
    sensor_districts,
    sensor_sites,
    stack_feeds,
)
from dustvane.operators.joins import blocked_join
from dustvane.operators.quantiles import GROUP_SIZE, with_group_medians
from dustvane.operators.sequences import equal_value_runs
from dustvane.sources.scratch import materialize

MIN_STUCK_POINTS = 6


def find_stuck_runs(
    weather: DataFrame, pm: DataFrame, min_points: int = MIN_STUCK_POINTS
) -> DataFrame:
    """Find runs in which a sensor repeatedly reported the same two values, ignoring resends."""
    readings = stack_feeds(
        filter_identified(weather, WEATHER), filter_identified(pm, PM)
    )
    return equal_value_runs(
        readings,
        ["feed", "sensor_id"],
        "event_time",
        ["value_a", "value_b"],
        min_points,
    )


def detect_pm_spikes(
    pm: DataFrame, min_readings: int = 12, threshold: float = 5.0
) -> DataFrame:
    """Find PM2.5 outliers by robust z-score, using each sensor's daily median and MAD."""
    readings = filter_identified(pm, PM).select(
        "sensor_id", "event_time", "pm2_5", utc_date(F.col("event_time")).alias("day")
    )
    deviation = F.col("pm2_5") - F.col("day_median")
    medians = {"day_median": F.col("pm2_5"), "day_mad": F.abs(deviation)}
    z_score = F.try_divide(deviation, MAD_TO_STDDEV * F.col("day_mad"))
    return (
        with_group_medians(readings, ["sensor_id", "day"], medians, inputs=["pm2_5"])
        .where(
            (F.col(GROUP_SIZE) >= min_readings) & (F.col("day_mad") >= NOISE_TOLERANCE)
        )
        .select("sensor_id", "event_time", "pm2_5", *medians, z_score.alias("score"))
        .where(F.abs("score") > threshold)
    )


def compare_colocated_sensors(pm: DataFrame, sensors: DataFrame) -> DataFrame:
    """Measure agreement between each pair of PM sensors at a site over their overlapping hours.

    Only hourly means are joined, so the join cost scales with the number of reported pairs rather
    than the sampling rate. Sites with very many sensors are split across tasks.
    """
    readings = filter_identified(pm, PM)
    reporting_sensors = (
        readings.select("sensor_id").distinct().join(sensor_sites(sensors), "sensor_id")
    )
    multi_sensor_sites = (
        reporting_sensors.groupBy("site_id").count().where(F.col("count") > 1)
    )
    colocated_sensors = reporting_sensors.join(
        multi_sensor_sites, "site_id", "left_semi"
    )
    hourly_means = materialize(
        hourly_sensor_values(readings, "pm2_5").join(colocated_sensors, "sensor_id")
    )

    def rename_for_side(side: str) -> DataFrame:
        return hourly_means.withColumnsRenamed(
            {"sensor_id": f"sensor_{side}", "value": side}
        )

    a, b = F.col("a"), F.col("b")
    return (
        blocked_join(rename_for_side("a"), rename_for_side("b"), ["site_id", "hour"])
        .where(F.col("sensor_a") < F.col("sensor_b"))
        .groupBy("sensor_a", "sensor_b", "site_id")
        .agg(
            F.count("*").alias("shared_hours"),
            F.avg(a).alias("avg_a"),
            F.avg(b).alias("avg_b"),
            F.avg(F.abs(a - b)).alias("mean_abs_difference"),
            pearson(a, b).alias("correlation"),
        )
    )


def estimate_sensor_drift(
    pm: DataFrame,
    sensors: DataFrame,
    sites: DataFrame,
    min_peers: int = 3,
    min_hours: int = 24,
) -> DataFrame:
    """Estimate each sensor's drift as the per-day slope of its log ratio to the district median."""
    readings = filter_identified(pm, PM).where(
        has_plausible_timestamp() & (F.col("pm2_5") > 0)
    )
    hourly_means = materialize(
        hourly_sensor_values(readings, "pm2_5").join(
            sensor_districts(sensors, sites), "sensor_id"
        )
    )
    log_ratio = F.log(F.col("value") / F.col("district_median"))
    medians = {"district_median": F.col("value")}
    return (
        with_group_medians(
            hourly_means, ["district", "hour"], medians, inputs=["value"]
        )
        .where(F.col(GROUP_SIZE) >= min_peers)
        .groupBy("sensor_id", "district")
        .agg(
            F.count("*").alias("hours_used"),
            (24 * F.regr_slope(log_ratio, "hour")).alias("drift_per_day"),
        )
        .where(F.col("hours_used") >= min_hours)
    )
