"""Correlations between weather and particulate matter, by site, lag, window size and rank.

Most functions take *site-hours*, the output of :func:`dustvane.operators.history.site_hours`.
"""

from collections.abc import Sequence
from itertools import combinations, product
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dustvane.feeds import MEASURES, PM, WEATHER
from dustvane.functions.environment import MODERATE_LIMIT
from dustvane.functions.numeric import round_for_comparison
from dustvane.functions.statistics import pearson
from dustvane.functions.utc import DAY, HOUR, MINUTE, period_number
from dustvane.operators.execution import fits_broadcast
from dustvane.operators.history import (
    hour_start,
    filter_measured,
    or_unknown,
    sensor_sites,
    union_feeds_wide,
    site_districts,
)
from dustvane.operators.joins import lookup_join
from dustvane.operators.quantiles import group_medians, mean_ranks
from dustvane.operators.sequences import as_of_join
from dustvane.sources.scratch import materialize

WINDOW_SIZES = (10, MINUTE, 10 * MINUTE, HOUR, DAY)


def _temperature_pm25_columns() -> tuple[Column, Column]:
    return F.col("temperature"), F.col("pm2_5")


def align_hourly_feeds(hourly_means: DataFrame) -> DataFrame:
    """Return both feeds' counts and means per site and hour, labelled by feed coverage."""
    coverage = (
        F.when(F.col("pm_count") == 0, "weather_only")
        .when(F.col("weather_count") == 0, "pm_only")
        .otherwise("both")
    )
    means = [F.col(name).alias(f"avg_{name}") for name in MEASURES]
    return hourly_means.select(
        "site_id",
        hour_start(),
        "weather_count",
        "pm_count",
        *means,
        coverage.alias("coverage"),
    )


def correlate_by_site(site_hours: DataFrame) -> DataFrame:
    """Correlate temperature with PM2.5 per site, before and after removing the diurnal cycle."""
    hour_of_day_window = Window.partitionBy("site_id", F.pmod("hour", F.lit(24)))
    temperature, pm2_5 = _temperature_pm25_columns()
    residuals = site_hours.withColumns(
        {
            "temperature_residual": temperature
            - F.avg(temperature).over(hour_of_day_window),
            "pm2_5_residual": pm2_5 - F.avg(pm2_5).over(hour_of_day_window),
        }
    )
    adjusted_correlation = pearson(
        F.col("temperature_residual"), F.col("pm2_5_residual")
    )
    return residuals.groupBy("site_id").agg(
        F.count("*").alias("site_hours"),
        pearson(temperature, pm2_5).alias("correlation"),
        adjusted_correlation.alias("adjusted_correlation"),
    )


def correlate_by_window_size(
    weather: DataFrame, pm: DataFrame, window_sizes: Sequence[int] = WINDOW_SIZES
) -> DataFrame:
    """Compute feed overlap and the correlation of window means for each window size in seconds.

    Readings are pre-aggregated once, at the greatest common divisor of the sizes, and then rolled
    up to each size.
    """
    base_seconds = gcd(*window_sizes)
    size_col = F.explode(F.lit(list(window_sizes))).alias("window_seconds")
    partial_aggregates = {
        "temperature": F.sum("temperature"),
        "weather_count": F.count("temperature"),
        "pm2_5": F.sum("pm2_5"),
        "pm_count": F.count("pm2_5"),
    }
    windows = (
        union_feeds_wide(weather, pm)
        .groupBy(
            (period_number(F.col("event_time"), base_seconds) * base_seconds).alias(
                "second"
            )
        )
        .agg(*[aggregate.alias(name) for name, aggregate in partial_aggregates.items()])
        .select("*", size_col)
        .groupBy("window_seconds", F.floor(F.col("second") / F.col("window_seconds")))
        .agg(*[F.sum(name).alias(name) for name in partial_aggregates])
    )

    has_weather = F.col("weather_count") > 0
    has_pm = F.col("pm_count") > 0
    temperature = F.when(has_pm, F.try_divide("temperature", "weather_count"))
    pm2_5 = F.when(has_weather, F.try_divide("pm2_5", "pm_count"))
    all_sizes = weather.sparkSession.range(1).select(size_col)
    return (
        windows.unionByName(all_sizes, allowMissingColumns=True)
        .groupBy("window_seconds")
        .agg(
            F.count_if(has_weather).alias("weather_windows"),
            F.count_if(has_pm).alias("pm_windows"),
            F.count_if(has_weather & has_pm).alias("aligned_windows"),
            pearson(temperature, pm2_5).alias("correlation"),
        )
    )


def _pairwise_correlations(
    pairs: Sequence[tuple[str, str]], field_names: tuple[str, str, str]
) -> Column:
    """Aggregate to an array of structs with each pair's names, site-hour count and Pearson's r."""
    first_field, second_field, correlation_field = field_names
    structs = [
        F.struct(
            F.lit(a).alias(first_field),
            F.lit(b).alias(second_field),
            F.count("*").alias("site_hours"),
            pearson(F.col(a), F.col(b)).alias(correlation_field),
        )
        for a, b in pairs
    ]
    return F.array(*structs).alias("pairs")


def compute_correlation_matrix(site_hours: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute Pearson's r for every pair of the four measures in each district."""
    correlations = _pairwise_correlations(
        list(combinations(MEASURES, 2)), ("measure_a", "measure_b", "correlation")
    )
    by_district = (
        site_hours.join(site_districts(sites), "site_id")
        .groupBy("district")
        .agg(correlations)
    )
    return by_district.select("district", F.inline("pairs"))


def compute_rank_correlation(site_hours: DataFrame) -> DataFrame:
    """Compute Spearman's correlation of each weather measure with each PM measure, over all sites.

    Distinct values are ranked in slices, so no single task sorts an entire measure. The ranks are
    attached with one join, which doesn't shuffle the rows of heavily tied values.
    """
    rounded_cols = [round_for_comparison(F.col(name)).alias(name) for name in MEASURES]
    keys = ["site_id", "hour"]
    long_form = materialize(site_hours.select(*keys, *rounded_cols)).unpivot(
        keys, list(MEASURES), "measure", "value"
    )
    ranks = materialize(mean_ranks(long_form, ["measure"], F.col("value")))
    rank_cols = [
        F.max(F.when(F.col("measure") == name, F.col("rank"))).alias(name)
        for name in MEASURES
    ]
    pivoted_ranks = (
        lookup_join(long_form, ranks, ["measure", "value"])
        .groupBy(*keys)
        .agg(*rank_cols)
    )
    field_names = ("weather_measure", "pm_measure", "spearman")
    correlations = _pairwise_correlations(
        list(product(WEATHER.measures, PM.measures)), field_names
    )
    return pivoted_ranks.agg(correlations).select(F.inline("pairs"))


def compute_lagged_correlation(
    hourly_means: DataFrame, max_lag_hours: int = 12
) -> DataFrame:
    """Correlate temperature with PM2.5 measured ``lag_hours`` later, per site and lag.

    A window frame collects the neighbouring hours, which avoids shuffling rows once per lag.
    """
    site_window = Window.partitionBy("site_id").orderBy("hour")
    lag_window = site_window.rangeBetween(-max_lag_hours, max_lag_hours)
    pm_hour = F.when(
        F.col("pm_count") > 0, F.struct(F.col("hour").alias("pm_hour"), "pm2_5")
    )
    return (
        hourly_means.withColumn("nearby", F.collect_list(pm_hour).over(lag_window))
        .where(F.col("weather_count") > 0)
        .select("site_id", "hour", "temperature", F.inline("nearby"))
        .groupBy(
            "site_id", (F.col("pm_hour") - F.col("hour")).cast("int").alias("lag_hours")
        )
        .agg(
            F.count("*").alias("pairs"),
            pearson(*_temperature_pm25_columns()).alias("correlation"),
        )
    )


def compute_rolling_correlation(
    site_hours: DataFrame, frame_hours: int = 24, min_hours: int = 12
) -> DataFrame:
    """Correlate temperature with PM2.5 over the trailing ``frame_hours`` for each site-hour."""
    rolling_window = (
        Window.partitionBy("site_id").orderBy("hour").rangeBetween(1 - frame_hours, 0)
    )
    hour_count = F.count("*").over(rolling_window)
    return site_hours.select(
        "site_id",
        hour_start(),
        hour_count.alias("frame_hours"),
        F.when(
            hour_count >= min_hours,
            pearson(*_temperature_pm25_columns(), rolling_window),
        ).alias("correlation"),
    )


def join_latest_weather(
    weather: DataFrame,
    pm: DataFrame,
    sensors: DataFrame,
    tolerance_seconds: float = HOUR,
) -> DataFrame:
    """As-of join each PM reading to its site's latest weather within ``tolerance_seconds``."""
    site_lookup = sensor_sites(sensors)

    def with_site_id(readings: DataFrame) -> DataFrame:
        joined = lookup_join(readings, site_lookup, ["sensor_id"])
        # The as-of join reads its input several times, so materialize to avoid repeating a shuffle.
        return joined if fits_broadcast(site_lookup) else materialize(joined)

    pm_cols = ["sensor_id", "site_id", "event_time", *PM.measures]
    matched = as_of_join(
        with_site_id(filter_measured(pm, PM)).select(*pm_cols),
        with_site_id(filter_measured(weather, WEATHER)),
        keys=["site_id"],
        time="event_time",
        values=["received_at", *WEATHER.measures],
        tolerance_seconds=tolerance_seconds,
    )
    weather_time = F.col("match.event_time").alias("weather_time")
    return matched.select(*pm_cols, weather_time, "match.temperature", "match.humidity")


def aggregate_pm_by_weather_band(
    site_hours: DataFrame, temperature_step: int = 5, humidity_step: int = 10
) -> DataFrame:
    """Compute PM2.5 statistics for each combination of temperature band and humidity band.

    Values outside the bigint range are clamped to the outermost band that fits in a bigint.
    """

    def band_start(name: str, step: int) -> Column:
        floored = F.greatest(
            F.floor(round_for_comparison(F.col(name))), F.lit(-(2**63 // step * step))
        )
        return (floored - F.pmod(floored, F.lit(step))).alias(f"{name}_from")

    band_keys = ["temperature_from", "humidity_from"]
    band_starts = band_start("temperature", temperature_step), band_start(
        "humidity", humidity_step
    )
    banded = materialize(site_hours.select(*band_starts, "site_id", "pm2_5"))
    pm2_5 = F.col("pm2_5")
    band_stats = banded.groupBy(*band_keys).agg(
        F.count("*").alias("site_hours"),
        F.count_distinct("site_id").alias("site_count"),
        F.avg(pm2_5).alias("avg_pm2_5"),
        F.avg((round_for_comparison(pm2_5) > MODERATE_LIMIT).cast("int")).alias(
            "share_above"
        ),
    )
    return band_stats.join(
        group_medians(banded, band_keys, pm2_5, "median_pm2_5"), band_keys
    ).select(
        *band_keys,
        "site_hours",
        "site_count",
        "avg_pm2_5",
        "median_pm2_5",
        "share_above",
    )


def compute_diurnal_profile(site_hours: DataFrame, sites: DataFrame) -> DataFrame:
    """Average each measure by land use and hour of day, weighting all site-hours equally."""
    hour_of_day = F.pmod("hour", F.lit(24)).cast("int").alias("hour_of_day")
    return (
        site_hours.join(sites, "site_id", "left")
        .groupBy(or_unknown("land_use"), hour_of_day)
        .agg(
            F.count("*").alias("site_hours"),
            *[F.avg(name).alias(f"avg_{name}") for name in MEASURES],
            F.stddev_samp("pm2_5").alias("stddev_pm2_5"),
        )
    )
