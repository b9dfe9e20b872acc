"""Windowed aggregations per district. A watermark finalizes each window and evicts its state."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dustvane.feeds import FEEDS, MEASURES, PM, WEATHER
from dustvane.functions.environment import air_quality_level
from dustvane.functions.numeric import round_for_comparison
from dustvane.operators.execution import fits_broadcast
from dustvane.operators.history import feed_counts
from dustvane.streaming.run import StreamRun

_SALT_BUCKETS = 16


def _with_district(readings: DataFrame, districts: DataFrame) -> DataFrame:
    """Add ``district`` to each reading, dropping sensors missing from the lookup table.

    Stateful streams run without AQE skew handling. If the lookup table is too large to broadcast,
    the join key is salted to spread a hot sensor's readings across tasks.
    """
    if fits_broadcast(districts):
        return readings.join(F.broadcast(districts), "sensor_id")
    salted = readings.withColumn(
        "lane", F.pmod(F.hash(*readings.columns), F.lit(_SALT_BUCKETS))
    )
    replicated = districts.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(_SALT_BUCKETS - 1)))
    )
    return salted.join(replicated.hint("merge"), ["sensor_id", "lane"]).drop("lane")


def _aggregate_district_windows(
    readings: DataFrame,
    districts: DataFrame,
    window_duration: str,
    step: str,
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column],
) -> DataFrame:
    """Compute the named sums and maxima per district and ``window_start``.

    Joining districts before aggregating limits state to one row per district and open window,
    regardless of sensor count, and keeps the state schema independent of the lookup table size.
    """
    agg_exprs = [F.sum(name).alias(name) for name in sums]
    agg_exprs += [F.max(name).alias(name) for name in maxima]
    return (
        _with_district(readings, districts)
        .withColumns({**sums, **maxima})
        .groupBy("district", F.window("event_time", window_duration, step))
        .agg(*agg_exprs)
        .withColumn("window_start", F.col("window.start"))
    )


def start_district_alignment(
    weather: DataFrame,
    pm: DataFrame,
    districts: DataFrame,
    table_path: str,
    run: StreamRun,
    window: str = "10 minutes",
) -> StreamingQuery:
    """Append means for each district and window with data from both streams, across batches.

    ``districts`` maps ``sensor_id`` to ``district``. Each stream has its own watermark, so a window
    stays open until the slower one passes it. Aggregating the union keeps one state row per open
    window, whereas a stream-stream join would buffer every reading.
    """
    readings = run.live(weather, WEATHER).unionByName(
        run.live(pm, PM), allowMissingColumns=True
    )
    counts = feed_counts()
    sums = counts | {name: F.col(name) for name in MEASURES}
    means = [
        (F.col(name) / F.col(f"{feed.name}_count")).alias(f"avg_{name}")
        for feed in FEEDS
        for name in feed.measures
    ]
    aligned = (
        _aggregate_district_windows(
            readings, districts, window, window, sums, maxima={}
        )
        .where((F.col("weather_count") > 0) & (F.col("pm_count") > 0))
        .select("district", "window_start", *counts, *means)
    )
    return run.append_to(aligned, table_path)


def start_sliding_air_quality(
    pm: DataFrame,
    districts: DataFrame,
    table_path: str,
    run: StreamRun,
    window: str = "1 hour",
    step: str = "15 minutes",
) -> StreamingQuery:
    """Append district PM2.5 and air quality per sliding ``window`` (a multiple of ``step``)."""
    pm2_5 = F.col("pm2_5")
    totals = _aggregate_district_windows(
        run.live(pm, PM),
        districts,
        window,
        step,
        sums={"readings": F.lit(1), "total": pm2_5},
        maxima={"max_pm2_5": pm2_5},
    )
    air_quality = totals.withColumn(
        "avg_pm2_5", F.col("total") / F.col("readings")
    ).select(
        "district",
        "window_start",
        "readings",
        "avg_pm2_5",
        "max_pm2_5",
        air_quality_level(round_for_comparison(F.col("avg_pm2_5"))).alias(
            "air_quality_level"
        ),
    )
    return run.append_to(air_quality, table_path)
