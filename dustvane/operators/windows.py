"""Network-wide means per event-time window, their alignment and their correlation.

Readings from both feeds share one DataFrame, with the other feed's measures set to null. Aligning
the feeds therefore takes one aggregation and no join. Partial aggregation runs map-side, so neither
a high-volume sensor nor a high-volume window causes task skew.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dustvane.feeds import FEEDS, PM, WEATHER, ExecutionMode, Feed
from dustvane.functions.environment import temperature_humidity_index
from dustvane.functions.numeric import (
    EXACT_SUM_TYPE,
    exact_sum,
    mean_from_sum,
    merge_sums,
    round_exact,
)
from dustvane.functions.statistics import pearson
from dustvane.functions.utc import floor_time, format_utc
from dustvane.operators.execution import evaluate_once

WINDOW_SECONDS = 10
MEAN_PLACES = 3
CORRELATION_PLACES = 4
CORRELATION = "temperature_pm25_correlation"

_INDEX = "temperature_humidity_index"
AVERAGED_MEASURES = {WEATHER: (*WEATHER.measures, _INDEX), PM: PM.measures}


def count_column(feed: Feed) -> str:
    """Return the name of a feed's per-window record count column."""
    return f"{feed.name}_record_count"


MEAN_COLUMNS = tuple(
    f"avg_{name}" for feed in FEEDS for name in AVERAGED_MEASURES[feed]
)
COUNT_COLUMNS = tuple(count_column(feed) for feed in FEEDS)
_SUM_COLUMNS = tuple(
    f"sum_{name}" for feed in FEEDS for name in AVERAGED_MEASURES[feed]
)
TOTALS_SCHEMA = ", ".join(
    ["window_start timestamp"]
    + [f"{name} {EXACT_SUM_TYPE}" for name in _SUM_COLUMNS]
    + [f"{name} bigint" for name in COUNT_COLUMNS]
)


# Cache expressions that a streaming query would otherwise rebuild for every micro-batch.
@cache
def _index() -> Column:
    return temperature_humidity_index(F.col("temperature"), F.col("humidity"))


@cache
def _total_aggregates(feeds: tuple[Feed, ...]) -> tuple[Column, ...]:
    measures = [name for feed in feeds for name in AVERAGED_MEASURES[feed]]
    sums = [exact_sum(F.col(name)).alias(f"sum_{name}") for name in measures]
    return (
        *sums,
        *[F.count(feed.measures[0]).alias(count_column(feed)) for feed in feeds],
    )


@cache
def _merge_aggregates() -> tuple[Column, ...]:
    sums = [merge_sums(F.col(name)).alias(name) for name in _SUM_COLUMNS]
    return (*sums, *[F.sum(name).alias(name) for name in COUNT_COLUMNS])


@cache
def _window_start(window_seconds: int) -> Column:
    return floor_time(F.col("event_time"), window_seconds).alias("window_start")


@cache
def _means(feed: Feed) -> dict[str, Column]:
    count = F.col(count_column(feed))
    return {
        f"avg_{name}": mean_from_sum(F.col(f"sum_{name}"), count)
        for name in AVERAGED_MEASURES[feed]
    }


@cache
def _output_columns(feeds: tuple[Feed, ...]) -> dict[str, Column]:
    mean_cols = [name for feed in feeds for name in _means(feed)]
    rounded = {name: round_exact(F.col(name), MEAN_PLACES) for name in mean_cols}
    return {"window_start": format_utc(F.col("window_start")), **rounded}


def totals_by(
    readings: DataFrame,
    group_cols: Sequence[Column | str],
    feeds: tuple[Feed, ...] = FEEDS,
    extras: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate ``extras``, an exact ``sum_`` of each averaged measure and counts per group."""
    if WEATHER in feeds:
        readings = readings.withColumn(_INDEX, _index())
    return readings.groupBy(*group_cols).agg(*extras, *_total_aggregates(feeds))


def window_totals(
    readings: DataFrame,
    keys: Sequence[str] = (),
    window_seconds: int = WINDOW_SECONDS,
    extras: Sequence[Column] = (),
) -> DataFrame:
    """Compute both feeds' counts and exact sums per ``keys`` and ``window_start`` timestamp."""
    return totals_by(readings, [*keys, _window_start(window_seconds)], extras=extras)


def merge_totals(
    partial: DataFrame, keys: Sequence[str] = (), extras: Sequence[Column] = ()
) -> DataFrame:
    """Merge partial aggregates from :func:`window_totals` by ``keys`` and window."""
    return partial.groupBy(*keys, "window_start").agg(*extras, *_merge_aggregates())


def to_means(
    totals: DataFrame,
    keys: Sequence[str] = (),
    feeds: tuple[Feed, ...] = FEEDS,
    extras: Sequence[str] = (),
) -> DataFrame:
    """Convert totals to ``keys``, formatted window start, rounded means, counts and ``extras``."""
    # One feed at a time, because both would generate a method too long for the JIT compiler.
    for feed in feeds:
        totals = evaluate_once(totals, **_means(feed))
    output_cols = _output_columns(feeds)
    return totals.withColumns(output_cols).select(
        *keys, *output_cols, *map(count_column, feeds), *extras
    )


def has_both_feeds() -> Column:
    """Return a predicate for windows that contain readings from both feeds."""
    return (F.col(count_column(WEATHER)) > 0) & (F.col(count_column(PM)) > 0)


def feed_window_means(
    readings: DataFrame,
    feed: Feed,
    extras: Sequence[Column] = (),
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Compute one feed's means and count per window, followed by any extra named aggregates."""
    totals = totals_by(readings, [_window_start(window_seconds)], (feed,), extras)
    return to_means(totals, feeds=(feed,), extras=totals.columns[1 : len(extras) + 1])


def aligned_windows(
    readings: DataFrame, keys: Sequence[str] = (), window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compute means and counts per ``keys`` and window, keeping only groups with both feeds."""
    return to_means(
        window_totals(readings, keys, window_seconds).where(has_both_feeds()), keys
    )


def recurring_windows(aligned: DataFrame) -> DataFrame:
    """Return aligned rows whose window already appeared in an earlier batch, ``first_batch_id``."""
    first_batch_id = F.min("batch_id").over(Window.partitionBy("window_start"))
    with_first_batch = aligned.withColumn("first_batch_id", first_batch_id)
    return with_first_batch.where(F.col("batch_id") > F.col("first_batch_id"))


@cache
def _rounded_correlation() -> Column:
    return round_exact(F.col(CORRELATION), CORRELATION_PLACES)


@cache
def _correlation(within: str | None = None) -> Column:
    window = Window.partitionBy(within) if within else None
    return pearson(F.col("avg_temperature"), F.col("avg_pm2_5"), window)


def correlate_windows(aligned: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the ``windows`` count and the temperature-PM2.5 correlation per ``keys``."""
    aggregates = F.count("*").alias("windows"), _correlation().alias(CORRELATION)
    return (
        aligned.groupBy(*keys)
        .agg(*aggregates)
        .withColumn(CORRELATION, _rounded_correlation())
    )


def with_correlation(aligned: DataFrame, key: str) -> DataFrame:
    """Add the correlation of each batch or day to all of its windows.

    A group has one row per window, so its size depends on its time span rather than on the number
    of sensors or readings.
    """
    correlated = aligned.withColumn(CORRELATION, _correlation(key))
    return correlated.withColumn(CORRELATION, _rounded_correlation())


def with_execution_mode(df: DataFrame, mode: ExecutionMode) -> DataFrame:
    """Add ``execution_mode``; for a partitioned mode, repartition and add ``spark_partitions``."""
    labelled = df.withColumn("execution_mode", F.lit(mode.label))
    if mode.partitions is None:
        return labelled
    repartitioned = labelled.repartition(mode.partitions)
    return repartitioned.withColumn("spark_partitions", F.lit(mode.partitions))


def correlated_batches(
    readings: DataFrame, mode: ExecutionMode, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compute the main job's output for all batches of a stored log at once, without streaming."""
    aligned = aligned_windows(readings, ["batch_id"], window_seconds)
    return with_execution_mode(with_correlation(aligned, "batch_id"), mode)
