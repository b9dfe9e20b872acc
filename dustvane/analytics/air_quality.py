"""Air-quality reports over time: levels, episodes, rankings and transitions.

``hourly_pm`` is the output of :func:`dustvane.operators.history.hourly_site_pm`.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dustvane.feeds import PM
from dustvane.functions.environment import (
    LEVELS,
    MODERATE_LIMIT,
    air_quality_level,
    level_counts,
)
from dustvane.functions.numeric import round_for_comparison
from dustvane.functions.utc import DAY, HOUR, MICROS, period_start, utc_date
from dustvane.operators.history import (
    hour_start,
    filter_identified,
    filter_measured,
    or_unknown,
    sensor_districts,
    site_districts,
)
from dustvane.operators.slicing import sliced_points, with_next


def _site_timeline() -> WindowSpec:
    return Window.partitionBy("site_id").orderBy("hour")


def rollup_air_quality_levels(
    pm: DataFrame, sensors: DataFrame, sites: DataFrame
) -> DataFrame:
    """Count readings per level by district and day, with subtotals for each and a grand total.

    Readings are pre-aggregated by sensor and day so the cube doesn't replicate the raw rows for
    each of its four grouping sets.
    """
    sensor_days = (
        filter_measured(pm, PM)
        .groupBy("sensor_id", utc_date(F.col("event_time")).alias("period"))
        .agg(
            F.count("*").alias("readings"),
            F.sum("pm2_5").alias("total"),
            *level_counts(F.col("pm2_5")),
        )
        .join(sensor_districts(sensors, sites), "sensor_id", "left")
        .withColumn("district", or_unknown("district"))
    )
    count_cols = [f"{level}_count" for level in LEVELS]
    grains = F.lit(["district_day", "district", "day", "total"])
    cube = sensor_days.cube("district", "period").agg(
        F.get(grains, F.grouping_id().cast("int")).alias("grain"),
        F.sum("readings").alias("readings"),
        F.count_distinct("sensor_id").alias("sensor_count"),
        (F.sum("total") / F.sum("readings")).alias("avg_pm2_5"),
        *[F.sum(name).alias(name) for name in count_cols],
    )
    labels = [
        F.coalesce(F.col(name).cast("string"), F.lit("all")).alias(name)
        for name in ("district", "period")
    ]
    return cube.select(
        "grain", *labels, "readings", "sensor_count", "avg_pm2_5", *count_cols
    )


def compute_rolling_24h_levels(hourly_pm: DataFrame, min_hours: int = 18) -> DataFrame:
    """Compute each site's trailing 24-hour mean PM2.5 and its air-quality level.

    Both are null when fewer than ``min_hours`` hours in the window have data.
    """
    rolling_window = _site_timeline().rangeBetween(-23, 0)
    hour_count = F.count("*").over(rolling_window)
    rolling_means = hourly_pm.select(
        "site_id",
        hour_start(),
        F.col("pm2_5").alias("hourly_pm2_5"),
        hour_count.alias("frame_hours"),
        F.when(hour_count >= min_hours, F.avg("pm2_5").over(rolling_window)).alias(
            "day_pm2_5"
        ),
    )
    return rolling_means.withColumn(
        "air_quality_level", air_quality_level(round_for_comparison(F.col("day_pm2_5")))
    )


def find_pollution_episodes(hourly_pm: DataFrame, min_hours: int = 3) -> DataFrame:
    """Find runs of consecutive hours in which a site's air quality was worse than moderate."""
    polluted_hours = hourly_pm.where(
        round_for_comparison(F.col("pm2_5")) > MODERATE_LIMIT
    )
    # Gaps and islands: hour minus row number is constant within a run of consecutive hours.
    run_id = F.col("hour") - F.row_number().over(_site_timeline())
    return (
        polluted_hours.withColumn("run", run_id)
        .groupBy("site_id", "run")
        .agg(
            period_start(F.min("hour"), HOUR).alias("episode_start"),
            period_start(F.max("hour") + 1, HOUR).alias("episode_end"),
            F.count("*").alias("episode_hours"),
            F.avg("pm2_5").alias("avg_pm2_5"),
            F.max("pm2_5").alias("peak_pm2_5"),
        )
        .where(F.col("episode_hours") >= min_hours)
        .drop("run")
    )


def rank_most_polluted_sites(
    hourly_pm: DataFrame, sites: DataFrame, top_n: int = 10, min_hours: int = 12
) -> DataFrame:
    """Return each day's ``top_n`` sites by mean PM2.5, among those covering at least ``min_hours``.

    Spark applies the limit within each task first, so the final ranking sorts few rows per day.
    """
    rank_window = Window.partitionBy("reading_date").orderBy(F.desc("score"), "site_id")
    return (
        hourly_pm.groupBy("site_id", utc_date(hour_start()).alias("reading_date"))
        .agg(F.count("*").alias("hours_covered"), F.avg("pm2_5").alias("day_pm2_5"))
        .where(F.col("hours_covered") >= min_hours)
        .withColumn("score", round_for_comparison(F.col("day_pm2_5")))
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .join(sites, "site_id", "left")
        .select(
            "reading_date", "place", "site_id", "district", "hours_covered", "day_pm2_5"
        )
    )


def compute_time_in_level(pm: DataFrame, hold_seconds: int = HOUR) -> DataFrame:
    """Compute the duration and time-weighted mean PM2.5 per sensor, day and air-quality level.

    Each value is carried forward until the sensor's next reading, for up to ``hold_seconds``,
    which must not exceed one day.
    """
    if not 0 < hold_seconds <= DAY:
        raise ValueError(f"hold_seconds must be from 1 to {DAY}, not {hold_seconds}")
    readings = filter_identified(pm, PM).select("sensor_id", "event_time", "pm2_5")
    points = sliced_points(readings, ["sensor_id"], "event_time", greatest=["pm2_5"])
    start = F.unix_micros("event_time")
    end = F.least(F.unix_micros("next_time"), start + hold_seconds * MICROS)
    next_midnight = start - F.pmod(start, F.lit(DAY * MICROS)) + DAY * MICROS

    def make_interval(start_micros: Column, end_micros: Column) -> Column:
        date = utc_date(F.timestamp_micros(start_micros))
        return F.struct(
            date.alias("reading_date"), (end_micros - start_micros).alias("held")
        )

    intervals = F.array(
        make_interval(start, F.least(end, next_midnight)),
        make_interval(next_midnight, end),
    )
    duration_micros = F.col("held")
    pm2_5 = F.col("pm2_5")
    return (
        with_next(points, ["sensor_id"], "event_time", "next_time")
        .select("sensor_id", "pm2_5", F.inline(intervals))
        .where(duration_micros > 0)
        .groupBy(
            "sensor_id",
            "reading_date",
            air_quality_level(pm2_5).alias("air_quality_level"),
        )
        .agg(
            (F.sum(duration_micros) / MICROS).alias("held_seconds"),
            (F.sum(pm2_5 * duration_micros) / F.sum(duration_micros)).alias(
                "avg_pm2_5"
            ),
        )
    )


def count_level_transitions(hourly_pm: DataFrame, sites: DataFrame) -> DataFrame:
    """Count sites' air-quality level transitions between consecutive hours, by district."""
    site_window = _site_timeline()
    has_next_hour = F.lead("hour").over(site_window) == F.col("hour") + 1
    from_level_window = Window.partitionBy("district", "from_level")
    return (
        hourly_pm.withColumn(
            "from_level", air_quality_level(round_for_comparison(F.col("pm2_5")))
        )
        .withColumn(
            "to_level", F.when(has_next_hour, F.lead("from_level").over(site_window))
        )
        .where(F.col("to_level").isNotNull())
        .join(site_districts(sites), "site_id")
        .groupBy("district", "from_level", "to_level")
        .agg(F.count("*").alias("transitions"))
        .withColumn(
            "share", F.col("transitions") / F.sum("transitions").over(from_level_window)
        )
    )
