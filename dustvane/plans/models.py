"""Models fitted on historical sensor readings."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dustvane.models import (
    anomalies,
    calibration,
    faults,
    forecast,
    least_squares,
    patterns,
    pm_calibration,
    stand_in,
)
from dustvane.models.holdout import starts_before
from dustvane.models.robust_fit import robust_fit
from dustvane.operators.history import hourly_site_pm, site_hours
from dustvane.sources.scratch import materialize, new_scratch_path
from dustvane.sources.tables import Tables

# Default train/test split: models train on the hours before this and are tested on the rest.
CUTOFF = datetime(2025, 6, 14, tzinfo=UTC)


def _load_site_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return site_hours(tables.weather, tables.pm, tables.sensors)


def pm_weather_regression(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Regress PM2.5 on temperature and humidity, and evaluate on the holdout period."""
    return least_squares.network_regression(_load_site_hours(spark, data_dir), cutoff)


def site_pm_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one regression per site to compare sites while controlling for weather."""
    return least_squares.site_regressions(_load_site_hours(spark, data_dir))


def robust_pm_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a network-wide regression of PM2.5 on weather, robust to glitches and smog peaks."""
    return robust_fit(_load_site_hours(spark, data_dir))


def sensor_temperature_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-calibrate temperature sensors, allowing for gaps in their time series."""
    tables = Tables(spark, data_dir)
    return calibration.sensor_levels(tables.weather, tables.sensors, tables.sites)


def pm_sensor_calibration(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Fit and save a calibration against reference instruments; apply it from the cutoff on."""
    tables = Tables(spark, data_dir)
    model_path = new_scratch_path(spark, "calibration")
    inputs = tables.pm, tables.reference, tables.sensors, tables.sites
    pm_calibration.fit_calibration(*inputs, cutoff, model_path)
    holdout_df = pm_calibration.clean_pm(tables.pm).where(F.col("event_time") >= cutoff)
    calibrated_df = pm_calibration.calibrate(
        holdout_df.select("sensor_id", "event_time", "pm2_5"), model_path
    )
    comparison_df = pm_calibration.with_reference(calibrated_df, tables.reference)
    return comparison_df.select(
        "sensor_id", "event_time", "pm2_5", "reference_pm2_5", "calibrated_pm2_5"
    )


def air_quality_from_weather(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Train and save a weather-based air-quality model; compare predicted and measured levels."""
    hourly_df = materialize(_load_site_hours(spark, data_dir))
    model_path = new_scratch_path(spark, "stand-in")
    trained = stand_in.train_stand_in(hourly_df, cutoff, model_path)
    holdout_df = hourly_df.where(~starts_before(cutoff))
    return stand_in.compare_with_measured(holdout_df, model_path if trained else None)


def pm_next_hour_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Train and save a model of each site's next-hour PM2.5; score the holdout period."""
    tables = Tables(spark, data_dir)
    model_path = new_scratch_path(spark, "forecaster")
    hourly_pm = hourly_site_pm(tables.pm, tables.sensors)
    examples = materialize(forecast.forecast_examples(hourly_pm, tables.sites))
    trained = forecast.train_forecaster(examples, cutoff, model_path)
    holdout_df = examples.where(~starts_before(cutoff))
    return forecast.forecast_next_hour(holdout_df, model_path if trained else None)


def daily_pattern_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sites into four clusters by the shape of their daily PM2.5 profile."""
    tables = Tables(spark, data_dir)
    return patterns.cluster_profiles(patterns.daily_profiles(tables.pm, tables.sensors))


def unusual_site_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly anomaly scores against each site's weather and particulate baseline."""
    return anomalies.score_hourly_anomalies(_load_site_hours(spark, data_dir))


def sensor_fault_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify anomalies as device faults or real events using sensor history and neighbours."""
    tables = Tables(spark, data_dir)
    return faults.diagnose_readings(
        tables.weather, tables.pm, tables.sensors, tables.sites
    )
