"""Plans for temporal and spatial air-quality analysis."""

from pyspark.sql import DataFrame, SparkSession

from dustvane.analytics import air_quality, sketches, spatial
from dustvane.operators.history import daily_site_pm, hourly_site_pm
from dustvane.sources.tables import Tables


def air_quality_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings by air-quality level, district and day, with subtotals and a grand total."""
    tables = Tables(spark, data_dir)
    return air_quality.rollup_air_quality_levels(
        tables.pm, tables.sensors, tables.sites
    )


def rolling_day_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's hourly air-quality level from its trailing 24-hour PM2.5 mean."""
    tables = Tables(spark, data_dir)
    return air_quality.compute_rolling_24h_levels(
        hourly_site_pm(tables.pm, tables.sensors)
    )


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a site's air quality stayed worse than moderate for three hours or more."""
    tables = Tables(spark, data_dir)
    return air_quality.find_pollution_episodes(
        hourly_site_pm(tables.pm, tables.sensors)
    )


def worst_sites_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten sites with the highest PM2.5 for each day."""
    tables = Tables(spark, data_dir)
    return air_quality.rank_most_polluted_sites(
        hourly_site_pm(tables.pm, tables.sensors), tables.sites
    )


def time_in_air_quality_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time spent at each level per sensor and day, regardless of reporting rate."""
    return air_quality.compute_time_in_level(Tables(spark, data_dir).pm)


def air_quality_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hour-to-hour transitions between air-quality levels per district."""
    tables = Tables(spark, data_dir)
    return air_quality.count_level_transitions(
        hourly_site_pm(tables.pm, tables.sensors), tables.sites
    )


def approx_pm_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily PM2.5 percentiles for each site environment type."""
    tables = Tables(spark, data_dir)
    return sketches.estimate_pm_quantiles(tables.pm, tables.sensors, tables.sites)


def pm_grid_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate daily PM2.5 from the sites onto a regular grid."""
    tables = Tables(spark, data_dir)
    return spatial.interpolate_pm_grid(
        daily_site_pm(tables.pm, tables.sensors), tables.sites
    )


def local_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily PM2.5 with neighbouring sites to separate local sources from regional smog."""
    tables = Tables(spark, data_dir)
    return spatial.find_local_hotspots(
        daily_site_pm(tables.pm, tables.sensors), tables.sites
    )


def pollution_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each day's polluted sites into connected zones."""
    tables = Tables(spark, data_dir)
    return spatial.cluster_pollution_zones(
        daily_site_pm(tables.pm, tables.sensors), tables.sites
    )
