"""Time-series operators that Spark lacks: as-of joins and detection of equal-value runs."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dustvane.functions.utc import seconds_between
from dustvane.operators.slicing import (
    SLICE,
    Slices,
    preaggregate_hot_keys,
    is_hot_key,
    slice_window,
    sliced_points,
    with_running_max,
)


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time: str,
    values: Sequence[str],
    tolerance_seconds: float,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its timestamp.

    Adds ``match``, a struct of ``time`` and ``values``, or null if no right row is within the
    tolerance. Timestamp ties are broken by the greatest ``values``, compared in the given order.
    Both sides are unioned into one timeline, so no candidate pairs are generated.
    """
    # Right rows sort first on equal timestamps. Left rows follow in input partition order, so even
    # a large number of duplicates can be split into slices.
    order_cols = [time, "turn"]
    left_rows = left.withColumn("turn", F.spark_partition_id() + 1)
    match_struct = F.struct(time, *values).alias("match")
    right_rows = right.select(*keys, time, F.lit(0).alias("turn"), match_struct)
    slices = Slices(
        left_rows.select(*keys, *order_cols).union(
            right_rows.select(*keys, *order_cols)
        ),
        keys,
        [F.unix_micros(time), F.col("turn")],
    )
    preaggregated_right = preaggregate_hot_keys(
        slices.label(right_rows),
        lambda hot_df: hot_df.groupBy(*keys, SLICE, *order_cols).agg(
            F.max("match").alias("match")
        ),
    )
    timeline = slices.label(left_rows).unionByName(
        preaggregated_right, allowMissingColumns=True
    )
    forward_filled = with_running_max(timeline, keys, order_cols, "match")
    within_tolerance = (
        seconds_between(F.col("match")[time], F.col(time)) <= tolerance_seconds
    )
    return forward_filled.where(F.col("turn") > 0).select(
        *left.columns, F.when(within_tolerance, F.col("match")).alias("match")
    )


def equal_value_runs(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    values: Sequence[str],
    min_points: int,
) -> DataFrame:
    """Find maximal runs of at least ``min_points`` consecutive points with equal ``values``.

    A point is a distinct combination of time and values, ordered by those columns within each key.
    Returns the keys, ``run_start``, ``run_end``, ``points`` and the values.
    """
    window = slice_window(keys, [time, *values])
    compared = sliced_points(df.select(*keys, time, *values), keys, time).withColumns(
        {
            "as_before": _equals_neighbour(values, F.lag, window),
            "as_after": _equals_neighbour(values, F.lead, window),
        }
    )
    equals_prev = F.col("as_before")
    equals_next = F.col("as_after")
    segments = (
        compared.withColumn(
            "at_cut", is_hot_key() & (equals_prev.isNull() | equals_next.isNull())
        )
        .where(F.col("at_cut") | equals_prev | equals_next | F.lit(min_points <= 1))
        .withColumn("piece", F.count_if(~equals_prev.eqNullSafe(True)).over(window))
        .groupBy(*keys, SLICE, "piece", *values)
        .agg(
            F.min(time).alias("run_start"),
            F.max(time).alias("run_end"),
            F.count("*").alias("points"),
            F.bool_or("at_cut").alias("at_cut"),
        )
        .where(F.col("at_cut") | (F.col("points") >= min_points))
    )

    # Only a slice's first and last segments can continue across a slice boundary. They share one
    # window partition per key, while all other segments stay partitioned by slice.
    segments = segments.withColumn("inside", F.when(~F.col("at_cut"), F.col(SLICE)))
    merge_window = Window.partitionBy(*keys, "inside").orderBy(SLICE, "piece")
    continues_run = (
        F.lag(SLICE).over(merge_window) != F.col(SLICE)
    ) & _equals_neighbour(values, F.lag, merge_window)
    return (
        segments.withColumn("opens", ~continues_run.eqNullSafe(True))
        .withColumn("run", F.count_if("opens").over(merge_window))
        .groupBy(*keys, "inside", "run", *values)
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("points").alias("points"),
        )
        .where(F.col("points") >= min_points)
        .select(*keys, "run_start", "run_end", "points", *values)
    )


def _equals_neighbour(
    values: Sequence[str], offset_fn: Callable[[str], Column], window: WindowSpec
) -> Column:
    """Check whether a row's values equal the previous or next row's; null if there is none."""
    return reduce(
        and_, [offset_fn(name).over(window) == F.col(name) for name in values]
    )
