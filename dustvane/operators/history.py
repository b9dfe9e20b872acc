"""Filter historical readings and aggregate them by location and time.

The ``hour`` column holds hours since the epoch. After hourly aggregation, a site or sensor has at
most one row per hour of history, regardless of how often it reports. Plain per-site window
functions over these rows are therefore not skewed by hot sensors.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dustvane.feeds import FEEDS, MEASURES, PM, WEATHER, Feed
from dustvane.functions.environment import is_plausible
from dustvane.functions.numeric import is_finite
from dustvane.functions.utc import (
    HOUR,
    period_number,
    period_start,
    seconds_between,
    utc_date,
)
from dustvane.operators.execution import fits_broadcast
from dustvane.operators.joins import lookup_join
from dustvane.sources.scratch import materialize

UNKNOWN = "unknown"

# A sensor's clock is considered wrong if event time and ingestion time differ by more than this.
CLOCK_TOLERANCE_SECONDS = 48 * HOUR


def filter_measured(readings: DataFrame, feed: Feed) -> DataFrame:
    """Keep readings with a non-null event time and two finite measures."""
    first_finite, second_finite = (is_finite(F.col(name)) for name in feed.measures)
    return readings.where(
        F.col("event_time").isNotNull() & first_finite & second_finite
    )


def filter_identified(readings: DataFrame, feed: Feed) -> DataFrame:
    """Keep measured readings with a non-null ``sensor_id``. An empty string is a valid ID."""
    return filter_measured(readings, feed).where(F.col("sensor_id").isNotNull())


def arrival_delay() -> Column:
    """Return the delay in seconds from event time to ingestion time."""
    return seconds_between(F.col("event_time"), F.col("received_at"))


def has_plausible_timestamp() -> Column:
    """Check whether the event time is within the clock tolerance of the ingestion time."""
    return F.abs(arrival_delay()) <= CLOCK_TOLERANCE_SECONDS


def event_hour() -> Column:
    """Return the UTC hour of ``event_time`` as hours since the epoch."""
    return period_number(F.col("event_time"), HOUR)


def hour_start() -> Column:
    """Return the start timestamp of ``hour``, aliased as ``hour_start``."""
    return period_start(F.col("hour"), HOUR).alias("hour_start")


def or_unknown(col_name: str) -> Column:
    """Replace nulls in a label column with ``unknown``."""
    return F.coalesce(col_name, F.lit(UNKNOWN)).alias(col_name)


def union_feeds_wide(weather: DataFrame, pm: DataFrame) -> DataFrame:
    """Union both feeds' measured readings, leaving the other feed's measures null in each row."""
    return filter_measured(weather, WEATHER).unionByName(
        filter_measured(pm, PM), allowMissingColumns=True
    )


def feed_counts(feeds: Sequence[Feed] = FEEDS) -> dict[str, Column]:
    """Build ``<feed>_count`` for :func:`union_feeds_wide` rows: 1 for the row's feed, else 0."""
    return {
        f"{feed.name}_count": F.isnotnull(feed.measures[0]).cast("int")
        for feed in feeds
    }


def stack_feeds(weather: DataFrame, pm: DataFrame) -> DataFrame:
    """Union all rows, adding ``feed`` and renaming the measures to ``value_a`` and ``value_b``."""

    def to_common_schema(readings: DataFrame, feed: Feed) -> DataFrame:
        renames = dict(zip(feed.measures, ("value_a", "value_b")))
        return readings.withColumnsRenamed(renames).withColumn("feed", F.lit(feed.name))

    return to_common_schema(weather, WEATHER).unionByName(to_common_schema(pm, PM))


def has_plausible_values() -> Column:
    """Check whether a :func:`stack_feeds` row's values are plausible for its feed's sensors."""
    values = F.col("value_a"), F.col("value_b")
    feed_checks = [
        F.when(
            F.col("feed") == feed.name, is_plausible(**dict(zip(feed.measures, values)))
        )
        for feed in FEEDS
    ]
    return F.coalesce(*feed_checks)


def sensor_sites(sensors: DataFrame) -> DataFrame:
    """Return ``sensor_id`` and ``site_id`` for sensors assigned to a site."""
    return sensors.where(F.col("site_id").isNotNull()).select("sensor_id", "site_id")


def site_districts(sites: DataFrame) -> DataFrame:
    """Return ``site_id`` and ``district`` for sites with a non-null district."""
    return sites.where(F.col("district").isNotNull()).select("site_id", "district")


def sensor_locations(sensors: DataFrame, sites: DataFrame) -> DataFrame:
    """Return ``sensor_id``, ``district`` and ``land_use`` for sensors at a known site.

    The result is materialized so that downstream joins are planned using its actual size.
    """
    joined = lookup_join(sensor_sites(sensors), sites, ["site_id"])
    return materialize(joined.select("sensor_id", "district", "land_use"))


def sensor_districts(sensors: DataFrame, sites: DataFrame) -> DataFrame:
    """Return ``sensor_id`` and ``district`` for sensors whose site has a district."""
    return (
        sensor_locations(sensors, sites)
        .where(F.col("district").isNotNull())
        .drop("land_use")
    )


def site_means(
    readings: DataFrame,
    sensors: DataFrame,
    periods: Mapping[str, Column],
    feeds: Sequence[Feed],
) -> DataFrame:
    """Compute ``<feed>_count`` and the unrounded mean of each measure per site and period.

    If the sensor lookup is too large to broadcast, readings are pre-aggregated per sensor so that
    a hot sensor contributes only one row per period to the join.
    """
    counts = feed_counts(feeds)
    measures = [name for feed in feeds for name in feed.measures]
    sums = [F.sum(name).alias(name) for name in (*counts, *measures)]

    site_lookup = sensor_sites(sensors)
    df = readings.withColumns({**periods, **counts})
    if not fits_broadcast(site_lookup):
        df = df.groupBy("sensor_id", *periods).agg(*sums)
    site_totals = (
        df.join(site_lookup, "sensor_id").groupBy("site_id", *periods).agg(*sums)
    )
    return site_totals.withColumns(
        {
            name: F.try_divide(name, f"{feed.name}_count")
            for feed in feeds
            for name in feed.measures
        }
    )


def hourly_site_means(
    weather: DataFrame, pm: DataFrame, sensors: DataFrame
) -> DataFrame:
    """Compute counts and means for each site and hour with a reading from either feed."""
    return site_means(
        union_feeds_wide(weather, pm), sensors, {"hour": event_hour()}, FEEDS
    )


def site_hours(weather: DataFrame, pm: DataFrame, sensors: DataFrame) -> DataFrame:
    """Average all four measures for each site and hour with readings from both feeds."""
    has_both_feeds = (F.col("weather_count") > 0) & (F.col("pm_count") > 0)
    means = hourly_site_means(weather, pm, sensors)
    return means.where(has_both_feeds).select("site_id", "hour", *MEASURES)


def hourly_site_pm(pm: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compute the mean ``pm2_5`` for each site and hour with particulate readings."""
    means = site_means(filter_measured(pm, PM), sensors, {"hour": event_hour()}, [PM])
    return means.select("site_id", "hour", "pm2_5")


def daily_site_pm(pm: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compute ``day_pm2_5``, the mean over all readings per site and ``reading_date``."""
    periods = {"reading_date": utc_date(F.col("event_time"))}
    means = site_means(filter_measured(pm, PM), sensors, periods, [PM])
    return means.select("site_id", "reading_date", F.col("pm2_5").alias("day_pm2_5"))


def hourly_sensor_values(readings: DataFrame, measure: str) -> DataFrame:
    """Compute the mean of one measure per sensor and hour, as ``value``."""
    grouped = readings.groupBy("sensor_id", event_hour().alias("hour"))
    return grouped.agg(F.avg(measure).alias("value"))
