"""Exact order statistics, medians and ranks for groups of any size.

Spark's ``percentile`` holds a group's distinct values in one task's memory. These operators use a
sort instead, which can spill to disk, and range-partition hot groups by value across tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dustvane.operators.execution import repartition_by_key
from dustvane.operators.slicing import (
    SLICE,
    Slices,
    preaggregate_hot_keys,
    with_running_sums,
    with_slices,
)
from dustvane.sources.scratch import materialize

GROUP_SIZE = "group_size"


def middle_positions(count: Column) -> tuple[Column, Column]:
    """Return the two 1-based positions averaged for a median. They are equal for odd counts."""
    return F.floor((count + 1) / 2), F.floor(count / 2) + 1


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    positions: Mapping[str, Column],
    weight: Column | int = 1,
    few_ties: bool = False,
) -> DataFrame:
    """Return each group's ``group_size`` and its values at the named positions in ascending order.

    Positions are 1-based and may reference ``group_size``. Keys and values must be non-null.
    ``weight`` is the number of times a row counts. With ``few_ties``, hot groups are repartitioned
    by slice before counting, since map-side aggregation of a whole file split would gain nothing.
    """

    def count_values(hot_df: DataFrame) -> DataFrame:
        return _histogram(
            repartition_by_key(hot_df, *keys, SLICE) if few_ties else hot_df, keys
        )

    value_counts = preaggregate_hot_keys(
        _slice_by_value(df, keys, value, weight), count_values
    )
    ranked = with_running_sums(value_counts, keys, ["value"], ["copies"])

    last_pos = F.col("running_copies")
    matches = {
        name: pos.between(last_pos - F.col("copies") + 1, last_pos)
        for name, pos in positions.items()
    }
    is_needed = F.array_contains(
        F.array(last_pos == F.col(GROUP_SIZE), *matches.values()), True
    )
    return (
        ranked.withColumnRenamed("total_copies", GROUP_SIZE)
        .where(is_needed)
        .groupBy(*keys, GROUP_SIZE)
        .agg(
            *[
                F.max(F.when(cond, F.col("value"))).alias(name)
                for name, cond in matches.items()
            ]
        )
    )


def _slice_by_value(
    df: DataFrame, keys: Sequence[str], value: Column, weight: Column | int = 1
) -> DataFrame:
    values = df.select(*keys, value.alias("value"), F.lit(weight).alias("copies"))
    return with_slices(values, keys, [F.col("value")])


def _histogram(sliced: DataFrame, keys: Sequence[str]) -> DataFrame:
    return sliced.groupBy(*keys, SLICE, "value").agg(F.sum("copies").alias("copies"))


def group_medians(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    output_col: str,
    weight: Column | int = 1,
    few_ties: bool = False,
) -> DataFrame:
    """Return one row per group with its ``group_size`` and its exact median as ``output_col``.

    For ``weight`` and ``few_ties``, see :func:`order_statistics`.
    """
    lower, upper = middle_positions(F.col(GROUP_SIZE))
    stats = order_statistics(
        df, keys, value, {"lower": lower, "upper": upper}, weight, few_ties
    )
    return stats.select(
        *keys, GROUP_SIZE, ((F.col("lower") + F.col("upper")) / 2).alias(output_col)
    )


def with_group_medians(
    df: DataFrame,
    keys: Sequence[str],
    medians: Mapping[str, Column],
    inputs: Sequence[str] = (),
) -> DataFrame:
    """Add ``group_size`` and the named group medians to every row.

    A median may reference an earlier one, as the median absolute deviation does. Non-hot groups
    need a single shuffle for all medians. Rows of the few hot groups are not shuffled; their
    medians are broadcast-joined instead. These are all computed from one count of the distinct
    ``inputs``: the columns of ``df`` that the medians use, defaulting to all non-key columns.
    """
    slices = Slices(df, keys)
    if not slices.any_hot:
        return _with_window_medians(df, keys, medians)
    non_hot_df = df.where(~slices.has_hot_key())
    hot_df = df.where(slices.has_hot_key())
    inputs = inputs or [name for name in df.columns if name not in keys]
    counts = materialize(
        hot_df.groupBy(*keys, *inputs).agg(F.count("*").alias("copies"))
    )
    for name, value in medians.items():
        hot_medians = group_medians(
            counts, keys, value, name, F.col("copies"), few_ties=True
        )
        broadcast_medians = F.broadcast(materialize(hot_medians))
        counts = counts.drop(GROUP_SIZE).join(broadcast_medians, list(keys))
        hot_df = hot_df.drop(GROUP_SIZE).join(broadcast_medians, list(keys))
    return _with_window_medians(non_hot_df, keys, medians).unionByName(hot_df)


def _with_window_medians(
    df: DataFrame, keys: Sequence[str], medians: Mapping[str, Column]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("sorted_by")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank_cols = {
        GROUP_SIZE: F.count("*").over(full_window),
        "place": F.row_number().over(window),
    }
    is_middle = F.col("place").between(*middle_positions(F.col(GROUP_SIZE)))
    median = F.avg(F.when(is_middle, F.col("sorted_by"))).over(full_window)
    df = repartition_by_key(df, *keys)
    for name, value in medians.items():
        ranked = df.withColumn("sorted_by", value).withColumns(rank_cols)
        df = ranked.withColumn(name, median).drop("sorted_by", "place")
    return df


def mean_ranks(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return the ascending ``rank`` of each distinct ``value`` per group, averaging tied ranks."""
    histogram = _histogram(_slice_by_value(df, keys, value), keys)
    ranked = with_running_sums(histogram, keys, ["value"], ["copies"])
    rank = F.col("running_copies") - (F.col("copies") - 1) / 2
    return ranked.select(*keys, "value", rank.alias("rank"))
