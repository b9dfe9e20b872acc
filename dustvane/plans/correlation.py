"""Plans that correlate weather and particulates by location rather than pooled over the network."""

from pyspark.sql import DataFrame, SparkSession

from dustvane.analytics import correlation
from dustvane.operators.history import hourly_site_means, site_hours
from dustvane.sources.tables import Tables


def _hourly_means(tables: Tables) -> DataFrame:
    return hourly_site_means(tables.weather, tables.pm, tables.sensors)


def _site_hours(tables: Tables) -> DataFrame:
    return site_hours(tables.weather, tables.pm, tables.sensors)


def site_hourly_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align weather and particulates by site and hour, including hours missing from one feed."""
    return correlation.align_hourly_feeds(_hourly_means(Tables(spark, data_dir)))


def site_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate temperature and PM2.5 per site, with and without the shared diurnal cycle."""
    return correlation.correlate_by_site(_site_hours(Tables(spark, data_dir)))


def correlation_by_window_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the overlap and correlation of the two feeds across window sizes."""
    tables = Tables(spark, data_dir)
    return correlation.correlate_by_window_size(tables.weather, tables.pm)


def measure_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise correlations of all measures per district."""
    tables = Tables(spark, data_dir)
    return correlation.compute_correlation_matrix(_site_hours(tables), tables.sites)


def lagged_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure by how many hours PM2.5 lags or leads temperature at each site."""
    return correlation.compute_lagged_correlation(
        _hourly_means(Tables(spark, data_dir))
    )


def rolling_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate temperature and PM2.5 over a trailing 24-hour window for each site and hour."""
    return correlation.compute_rolling_correlation(_site_hours(Tables(spark, data_dir)))


def rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute network-wide rank correlations, which are robust to glitches and smog peaks."""
    return correlation.compute_rank_correlation(_site_hours(Tables(spark, data_dir)))


def pm_with_latest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each particulate reading to its site's latest weather, up to one hour old."""
    tables = Tables(spark, data_dir)
    return correlation.join_latest_weather(tables.weather, tables.pm, tables.sensors)


def pm_by_weather_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate particulates by temperature and humidity band to find the worst conditions."""
    return correlation.aggregate_pm_by_weather_band(
        _site_hours(Tables(spark, data_dir))
    )


def daily_cycle_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the diurnal profile of weather and particulates for each site environment type."""
    tables = Tables(spark, data_dir)
    return correlation.compute_diurnal_profile(_site_hours(tables), tables.sites)
