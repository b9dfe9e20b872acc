"""Skew-resistant ordered window operations per key.

A window partitioned by a hot key runs in a single task. This module detects hot keys from a small
sample and range-partitions them, by the window's ordering, into *slices* of roughly equal size.
Windows then run per slice, and cross-slice values come from one summary row per slice. Slice
boundaries only affect how the work is distributed, never the results.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from dustvane.operators.execution import (
    evaluate_once,
    shuffle_partition_count,
    source_bytes,
    repartition_by_key,
)

SLICE = "slice"

# Session config key for the approximate minimum number of rows per slice.
MIN_ROWS_SETTING = "spark.dustvane.slice.minRows"
_DEFAULT_MIN_ROWS = 20_000

# These bound the sample, the boundary list and the broadcast summaries regardless of table size.
_MAX_SLICES = 16_384
_SAMPLES_PER_SLICE = 16
_SLICES_PER_TASK = 4
# Upper bound on the stored row size of any table in this project.
_WIDE_ROW_BYTES = 128

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_FOLLOWING_FRAME = (1, Window.unboundedFollowing)
_RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)

_CrossSliceAggregate = tuple[Callable[[Column], Column], Column, tuple[int, int]]


class Slices:
    """Slice boundaries that range-partition the hot keys of ``rows`` by ``order_by``.

    The ``order_by`` columns must be numeric, and neither they nor the keys may be null. Computing
    the boundaries scans these columns once, so materialize ``rows`` first if it is expensive.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column] = ()
    ) -> None:
        typed_keys = [F.col(name).try_cast(rows.schema[name].dataType) for name in keys]
        self._key_hash = F.xxhash64(*typed_keys)
        fields = [
            column.alias(f"by{i}")
            for i, column in enumerate([self._key_hash, *order_by])
        ]
        self._position = F.struct(*fields)
        positions = rows.select(*fields)
        self._cuts_type = f"array<{positions.schema.simpleString()}>"
        self._cuts = _find_slice_boundaries(positions)

    @property
    def any_hot(self) -> bool:
        return bool(self._cuts)

    def has_hot_key(self) -> Column:
        """Return a predicate for rows with a hot key. The number of hot keys is bounded."""
        return self._key_hash.isin(sorted({boundary[0] for boundary in self._cuts}))

    def may_flood(self) -> Column:
        """Return a predicate for rows on a slice boundary, where ties may exceed the slice size."""
        on_boundary = self.has_hot_key()
        for i in range(1, len(self._cuts[0]) if self._cuts else 0):
            on_boundary &= self._position[f"by{i}"].isin(
                sorted({boundary[i] for boundary in self._cuts})
            )
        return on_boundary.eqNullSafe(True)

    def label(self, rows: DataFrame) -> DataFrame:
        """Add ``slice``: null for non-hot keys, and increasing in sort order within a hot key."""
        if not self._cuts:
            return rows.withColumn(SLICE, F.lit(None).cast("int"))
        boundaries = F.from_json(
            F.lit(json.dumps([boundary.asDict() for boundary in self._cuts])),
            self._cuts_type,
        )
        offset = F.col("cuts_passed")
        search_df = rows.withColumns(
            {"position": self._position, "cuts_passed": F.when(self.has_hot_key(), 0)}
        )
        # Binary search over the boundaries, unrolled so that it runs in generated code.
        for power in reversed(range(len(self._cuts).bit_length())):
            reaches_boundary = F.get(boundaries, offset + (2**power - 1)) <= F.col(
                "position"
            )
            stride = F.when(reaches_boundary, 2**power).otherwise(0)
            search_df = search_df.withColumn("cuts_passed", offset + stride)
        # In this form, a filter on hot rows simplifies to the key check and runs before the search.
        slice_id = F.when(self.has_hot_key(), F.coalesce("found", F.lit(0)))
        return evaluate_once(search_df, found=offset).select(
            *rows.columns, slice_id.alias(SLICE)
        )


def _find_slice_boundaries(positions: DataFrame) -> list[Row]:
    """Return the sorted positions at which a new slice starts, each prefixed by a hot key's hash.

    The sample consists of the rows with the lowest random values, the largest of which estimates
    the sampling fraction. Values too high to qualify at this table size are filtered out map-side.
    """
    spark = positions.sparkSession
    target_size = _SAMPLES_PER_SLICE * min(
        _MAX_SLICES, _SLICES_PER_TASK * shuffle_partition_count(positions)
    )
    rate = min(1.0, target_size * _WIDE_ROW_BYTES / (source_bytes(positions) or 1))
    candidates = positions.select(F.rand(0).alias("draw"), F.struct("*")).where(
        F.col("draw") < rate
    )
    sample = candidates.orderBy("draw").limit(target_size).collect()
    fraction = sample[-1].draw if len(sample) == target_size else rate

    min_rows = int(spark.conf.get(MIN_ROWS_SETTING, str(_DEFAULT_MIN_ROWS)))
    even_step = (
        len(sample) * _SAMPLES_PER_SLICE // target_size
        if fraction == 1
        else _SAMPLES_PER_SLICE
    )
    step = max(even_step, round(min_rows * fraction), 1)
    sorted_sample = sorted(position for _, position in sample)
    by_key = (
        list(group)
        for _, group in groupby(sorted_sample, key=lambda position: position[0])
    )
    return [
        boundary
        for group in by_key
        if len(group) >= 2 * step
        for boundary in group[step::step]
    ]


def with_slices(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Compute :class:`Slices` for ``rows`` and add ``slice``. Tied rows share a slice."""
    return Slices(rows, keys, order_by).label(rows)


def preaggregate_hot_keys(
    sliced: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a column-preserving aggregation to the rows of hot keys only.

    Slicing cannot split a large group of tied rows, so they are pre-aggregated before being
    shuffled to a single task. Non-hot keys skip that extra shuffle.
    """
    return sliced.where(~is_hot_key()).unionByName(
        aggregate(sliced.where(is_hot_key()))
    )


def apply_per_key(
    rows: DataFrame, keys: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply per-key aggregations or joins while keeping task size bounded.

    Non-hot keys are repartitioned once up front, so no task builds a hash table of a whole file
    split. Rows of hot keys are not repartitioned, so they can be combined map-side.
    """
    slices = Slices(rows, keys)
    if not slices.any_hot:
        return transform(repartition_by_key(rows, *keys))
    is_hot = slices.has_hot_key()
    return transform(repartition_by_key(rows.where(~is_hot), *keys)).unionByName(
        transform(rows.where(is_hot))
    )


def sliced_points(
    rows: DataFrame, keys: Sequence[str], time_col: str, greatest: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate rows, slice them by ``time_col`` and partition them for :func:`slice_window`.

    Rows that differ only in the ``greatest`` columns are merged, keeping the maximum of each.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        if not greatest:
            return df.distinct()
        grouped = df.groupBy(*[name for name in df.columns if name not in greatest])
        return grouped.agg(*[F.max(name).alias(name) for name in greatest])

    slices = Slices(rows, keys, [F.unix_micros(time_col)])
    sliced = slices.label(rows)
    on_boundary = slices.may_flood()
    preaggregated = sliced.where(~on_boundary).unionByName(
        deduplicate(sliced.where(on_boundary))
    )
    return deduplicate(repartition_by_key(preaggregated, *keys, SLICE))


def is_hot_key() -> Column:
    """Return a predicate for rows whose key was split into slices."""
    return F.col(SLICE).isNotNull()


def slice_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    """Return an ordered window over one slice, or over the whole key if the key is not hot."""
    return Window.partitionBy(*keys, SLICE).orderBy(*order_by)


def _with_cross_slice_aggregates(
    sliced: DataFrame,
    keys: Sequence[str],
    local_cols: Mapping[str, Column],
    cross_slice_aggs: Mapping[str, _CrossSliceAggregate],
) -> DataFrame:
    """Add per-slice window columns and aggregates over each key's preceding or following slices.

    Each ``cross_slice_aggs`` entry holds an aggregate function that can merge its own partial
    results, its input column and a window frame over the slices. There is one summary row per slice
    of a hot key, so the broadcast size is bounded.
    """
    shuffled = repartition_by_key(sliced, *keys, SLICE)
    # The generator blocks filter pushdown and column pruning, so the summaries reuse the shuffle.
    summaries = (
        shuffled.select(F.inline(F.array(F.struct("*"))))
        .where(is_hot_key())
        .groupBy(*keys, SLICE)
        .agg(
            *[
                agg_fn(value).alias(name)
                for name, (agg_fn, value, _) in cross_slice_aggs.items()
            ]
        )
    )
    window = Window.partitionBy(*keys).orderBy(SLICE)
    cross_slice_df = summaries.withColumns(
        {
            name: agg_fn(F.col(name)).over(window.rowsBetween(*frame))
            for name, (agg_fn, _, frame) in cross_slice_aggs.items()
        }
    )
    return shuffled.withColumns(local_cols).join(
        F.broadcast(cross_slice_df), [*keys, SLICE], "left"
    )


def with_running_sums(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add each value column's running sum (``running_<col>``) and total (``total_<col>``) per key.

    ``sliced`` must come from :func:`with_slices` with the same ordering.
    """
    window = slice_window(keys, order_by)
    local_cols = {}
    cross_slice_aggs = {}
    output_cols = {}
    for name in value_cols:
        running_col = f"running_{name}"
        total_col = f"total_{name}"
        local_cols[running_col] = F.sum(name).over(window.rowsBetween(*_RUNNING_FRAME))
        local_cols[total_col] = F.sum(name).over(window.rowsBetween(*_UNBOUNDED_FRAME))
        cross_slice_aggs[f"earlier_{name}"] = (F.sum, F.col(name), _PRECEDING_FRAME)
        cross_slice_aggs[f"sliced_{name}"] = (F.sum, F.col(name), _UNBOUNDED_FRAME)
        output_cols[running_col] = F.col(running_col) + F.coalesce(
            f"earlier_{name}", F.lit(0)
        )
        output_cols[total_col] = F.coalesce(f"sliced_{name}", total_col)
    joined = _with_cross_slice_aggregates(sliced, keys, local_cols, cross_slice_aggs)
    return joined.withColumns(output_cols).drop(*cross_slice_aggs)


def with_next(
    sliced: DataFrame, keys: Sequence[str], column: str, output_col: str
) -> DataFrame:
    """Add the next value (lead) of the slicing column within each key; null on the last row."""
    local_cols = {output_col: F.lead(column).over(slice_window(keys, [column]))}
    joined = _with_cross_slice_aggregates(
        sliced, keys, local_cols, {"beyond": (F.min, F.col(column), _FOLLOWING_FRAME)}
    )
    return joined.withColumn(output_col, F.coalesce(output_col, "beyond")).drop(
        "beyond"
    )


def with_running_max(
    sliced: DataFrame, keys: Sequence[str], order_by: Sequence[str], column: str
) -> DataFrame:
    """Replace a column with its running maximum within each key, ignoring nulls."""
    window = slice_window(keys, order_by).rowsBetween(*_RUNNING_FRAME)
    cross_slice_aggs = {"inherited": (F.max, F.col(column), _PRECEDING_FRAME)}
    joined = _with_cross_slice_aggregates(
        sliced, keys, {column: F.max(column).over(window)}, cross_slice_aggs
    )
    return joined.withColumn(column, F.greatest(column, "inherited")).drop("inherited")
