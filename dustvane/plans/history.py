"""Plans that build derived tables from the stored readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dustvane.analytics import series
from dustvane.feeds import PM, WEATHER
from dustvane.functions.environment import level_counts
from dustvane.jobs.backfill import backfill_days
from dustvane.jobs.loads import CurrentPmReadings, HourlyWeather, iter_daily_loads
from dustvane.operators.history import filter_measured
from dustvane.operators.windows import feed_window_means
from dustvane.sources.scratch import new_scratch_path
from dustvane.sources.tables import Tables


def weather_window_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute network-wide weather means per 10-second window, with or without PM readings."""
    return feed_window_means(
        filter_measured(Tables(spark, data_dir).weather, WEATHER), WEATHER
    )


def pm_window_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute network-wide PM means and reading counts by level per 10-second window."""
    readings = filter_measured(Tables(spark, data_dir).pm, PM)
    return feed_window_means(readings, PM, level_counts(F.col("pm2_5")))


def archive_backfill_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill aligned windows and their correlation from history, with one batch per day."""
    tables = Tables(spark, data_dir)
    return backfill_days(tables.weather, tables.pm, new_scratch_path(spark, "backfill"))


def pm_readings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily particulate loads, deduplicating resent readings and applying corrections."""
    table = CurrentPmReadings(spark, new_scratch_path(spark, "current-pm"))
    table.merge_backlog(iter_daily_loads(Tables(spark, data_dir).pm))
    return table.read()


def weather_hourly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh hourly weather per sensor from daily loads, including late readings."""
    table = HourlyWeather(spark, new_scratch_path(spark, "hourly-weather"))
    for load_date, load_df in iter_daily_loads(Tables(spark, data_dir).weather):
        table.apply(load_date, load_df)
    return table.read()


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each weather sensor to an hourly series, filling gaps of up to six hours."""
    return series.fill_hourly_gaps(Tables(spark, data_dir).weather)


def thin_temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each sensor's temperature series within a tolerance of one degree."""
    return series.downsample_temperatures(Tables(spark, data_dir).weather)
