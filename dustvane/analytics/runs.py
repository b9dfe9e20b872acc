"""Summarize, compare and repair the output of past runs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dustvane.feeds import DISTRIBUTED, FEEDS, SINGLE_NODE
from dustvane.functions.numeric import exact_sum, is_finite, mean_from_sum, round_exact
from dustvane.operators.execution import shuffle_partition_count
from dustvane.operators.records import parse_records
from dustvane.operators.slicing import Slices
from dustvane.operators.windows import (
    AVERAGED_MEASURES,
    CORRELATION,
    CORRELATION_PLACES,
    COUNT_COLUMNS,
    MEAN_COLUMNS,
    count_column,
)
from dustvane.sources.scratch import materialize

# Means rounded to three decimal places in different batches can differ by this much.
MEAN_TOLERANCE = 0.0015

_RATE_PLACES = 3
_THROUGHPUT = "throughput_records_per_second"
_MODE_LABELS = {"single": SINGLE_NODE.label, "distributed": DISTRIBUTED.label}
_WEIGHT_COLUMNS = {
    f"avg_{name}": count_column(feed)
    for feed in FEEDS
    for name in AVERAGED_MEASURES[feed]
}


def unpivot_comparisons(comparisons: DataFrame) -> DataFrame:
    """Unpivot each comparison into two rows of ``execution_name``, ``output_root`` and ``seconds``."""
    runs = [
        F.struct(
            F.lit(label).alias("execution_name"),
            F.col(f"{side}_root").alias("output_root"),
            F.col(f"{side}_seconds").alias("seconds"),
        )
        for side, label in _MODE_LABELS.items()
    ]
    return comparisons.select("comparison_id", F.inline(F.array(*runs)))


def _value_for_side(side: str, col_name: str) -> Column:
    """Build an aggregate that selects one side's value from :func:`unpivot_comparisons` rows."""
    return F.max(F.when(F.col("execution_name") == _MODE_LABELS[side], F.col(col_name)))


def describe_runs(result_lines: DataFrame) -> DataFrame:
    """Summarize each run's output: execution modes, records, batches, windows and mean correlation.

    The mean is taken over records, so each batch is weighted by its number of windows.
    """
    fields = ["batch_id", "window_start", "execution_mode", CORRELATION]
    modes = F.array_join(F.sort_array(F.collect_set("execution_mode")), ", ")
    correlation = F.when(is_finite(F.col(CORRELATION)), F.col(CORRELATION))
    return (
        parse_records(result_lines, fields)
        .groupBy("output_root")
        .agg(
            modes.alias("execution_modes_found"),
            F.count("*").alias("output_records"),
            F.count_distinct("batch_id").alias("batches"),
            F.count_distinct("window_start").alias("unique_windows"),
            F.min("window_start").alias("first_window"),
            F.max("window_start").alias("last_window"),
            mean_from_sum(exact_sum(correlation), F.count(correlation)).alias(
                "avg_correlation"
            ),
        )
        .withColumn(
            "avg_correlation", round_exact(F.col("avg_correlation"), CORRELATION_PLACES)
        )
    )


def summarize_runs(comparisons: DataFrame, result_lines: DataFrame) -> DataFrame:
    """Return the ten report columns for both runs of each comparison, including empty runs."""
    run_stats = describe_runs(result_lines)
    seconds, rate = F.col("seconds"), F.col("rate")
    has_valid_duration = is_finite(seconds) & (seconds > 0)
    return (
        unpivot_comparisons(comparisons)
        .join(run_stats, "output_root", "left")
        .fillna("", ["execution_modes_found"])
        .fillna(0, ["output_records", "batches", "unique_windows"])
        .withColumn(
            "rate", F.when(has_valid_duration, F.try_divide("output_records", seconds))
        )
        .withColumn("rate", round_exact(rate, _RATE_PLACES))
        .withColumn("elapsed_seconds", F.when(seconds != 0, seconds))
        .withColumn(_THROUGHPUT, F.when(rate > 0, rate))
        .drop("output_root", "seconds", "rate")
    )


def with_speedup(summaries: DataFrame) -> DataFrame:
    """Add ``speedup``, the ratio of the distributed to the single-node run's rounded throughput."""
    comparison_window = Window.partitionBy("comparison_id")
    single, distributed = (
        _value_for_side(side, _THROUGHPUT).over(comparison_window)
        for side in _MODE_LABELS
    )
    speedups = summaries.withColumn("speedup", F.try_divide(distributed, single))
    return speedups.withColumn("speedup", round_exact(F.col("speedup"), _RATE_PLACES))


def compute_speedups(summaries: DataFrame) -> DataFrame:
    """Return one row per comparison with each run's record count and throughput, plus the speedup."""
    return (
        with_speedup(summaries)
        .groupBy("comparison_id")
        .agg(
            *[
                _value_for_side(side, "output_records").alias(f"{side}_records")
                for side in _MODE_LABELS
            ],
            *[
                _value_for_side(side, _THROUGHPUT).alias(f"{side}_throughput")
                for side in _MODE_LABELS
            ],
            F.max("speedup").alias("speedup"),
        )
    )


def merge_partial_windows(result_lines: DataFrame) -> DataFrame:
    """Merge partial results split across batches by late data into one row per run and window.

    Incomplete records and duplicates are dropped. Each mean is weighted by its own feed's count,
    and a window with a single record keeps its exact values.

    Records are partitioned by window only, so runs can then be compared without another shuffle.
    Skewed windows, such as those caused by stuck clocks, are pre-aggregated across many tasks.
    """
    required_cols = ["window_start", *MEAN_COLUMNS, *COUNT_COLUMNS]
    records = materialize(
        parse_records(result_lines, ["batch_id", *required_cols])
        .dropna(subset=required_cols)
        .where(F.least(*COUNT_COLUMNS) > 0)
        .withColumn("partial_rows", F.lit(1))
    )
    num_partitions = max(
        shuffle_partition_count(result_lines), shuffle_partition_count(records)
    )
    slices = Slices(records, ["window_start"])
    if slices.any_hot:
        is_hot_key = slices.has_hot_key()
        merged = _merge_by_aggregation(records.where(is_hot_key))
        records = records.where(~is_hot_key).unionByName(
            merged, allowMissingColumns=True
        )
    return _merge_by_sorting(records.repartition(num_partitions, "window_start"))


def _merge_by_aggregation(records: DataFrame) -> DataFrame:
    """Deduplicate and merge records using aggregations, which combine rows map-side."""
    aggregates = [
        aggregate.alias(name) for name, aggregate in _window_aggregates().items()
    ]
    return _weighted_means(
        records.distinct().groupBy("output_root", "window_start").agg(*aggregates)
    )


def _merge_by_sorting(records: DataFrame) -> DataFrame:
    """Deduplicate and merge records in one sort, which uses less memory than two aggregations."""
    run_window = Window.partitionBy("window_start", "output_root")
    ordered_window = run_window.orderBy("batch_id", *MEAN_COLUMNS, *COUNT_COLUMNS)
    rank_cols = {
        "place": F.row_number().over(ordered_window),
        "first_copy": F.rank().over(ordered_window),
    }
    aggregates = [
        aggregate.over(run_window).alias(name)
        for name, aggregate in _window_aggregates().items()
    ]
    return _weighted_means(
        records.withColumns(rank_cols)
        .where(F.col("place") == F.col("first_copy"))
        .select("output_root", "window_start", "place", *aggregates)
        .where(F.col("place") == 1)
    )


def _window_aggregates() -> dict[str, Column]:
    """Return aggregate expressions for the deduplicated records of one run and window."""
    return {
        "records": F.count("*"),
        **{f"max_{mean}": F.max(mean) for mean in _WEIGHT_COLUMNS},
        **{
            f"sum_{mean}": F.sum(F.col(mean) * F.col(weight))
            for mean, weight in _WEIGHT_COLUMNS.items()
        },
        **{name: F.sum(name) for name in (*COUNT_COLUMNS, "partial_rows")},
    }


def _weighted_means(totals: DataFrame) -> DataFrame:
    """Convert :func:`_window_aggregates` results into merged records with weighted means."""

    def weighted_mean(mean: str) -> Column:
        # Duplicates may differ in the sign of zero. Adding 0.0 normalizes -0.0 to 0.0.
        single = F.col(f"max_{mean}") + 0.0
        pooled = F.col(f"sum_{mean}") / F.col(_WEIGHT_COLUMNS[mean])
        return F.when(F.col("records") == 1, single).otherwise(pooled).alias(mean)

    means = map(weighted_mean, _WEIGHT_COLUMNS)
    return totals.select(
        "output_root", "window_start", *means, *COUNT_COLUMNS, "partial_rows"
    )


def diff_runs(comparisons: DataFrame, result_lines: DataFrame) -> DataFrame:
    """Report whether and how the two runs' merged results differ, per comparison and window."""
    merged = merge_partial_windows(result_lines).join(
        unpivot_comparisons(comparisons), "output_root"
    )
    results = merged.withColumn("readings", sum(map(F.col, COUNT_COLUMNS)))

    # This runs in the same stage as the merge, so it also sorts to avoid building hash tables.
    # Sort while the rows are narrow, before each value is pivoted into one column per side.
    results = results.sortWithinPartitions(
        "window_start", "comparison_id", "execution_name"
    )
    comparison_window = Window.partitionBy("window_start", "comparison_id").orderBy(
        "execution_name"
    )
    unbounded_window = comparison_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    side_cols = {
        f"{side}_{name}": _value_for_side(side, name).over(unbounded_window)
        for side in _MODE_LABELS
        for name in ("readings", *COUNT_COLUMNS, *MEAN_COLUMNS)
    }
    pivoted = results.withColumns(
        {**side_cols, "place": F.row_number().over(comparison_window)}
    )

    def max_abs_diff(col_names: tuple[str, ...]) -> Column:
        diffs = [
            F.abs(F.col(f"single_{name}") - F.col(f"distributed_{name}"))
            for name in col_names
        ]
        return F.greatest(*diffs)

    reading_counts = {side: F.col(f"{side}_readings") for side in _MODE_LABELS}
    status = (
        F.when(reading_counts["distributed"].isNull(), "only_single")
        .when(reading_counts["single"].isNull(), "only_distributed")
        .when(max_abs_diff(COUNT_COLUMNS) > 0, "counts_differ")
        .when(max_abs_diff(MEAN_COLUMNS) > MEAN_TOLERANCE, "means_differ")
        .otherwise("equal")
    )
    return pivoted.where(F.col("place") == 1).select(
        "comparison_id",
        "window_start",
        *[
            F.coalesce(reading_counts[side], F.lit(0)).alias(f"{side}_readings")
            for side in _MODE_LABELS
        ],
        status.alias("status"),
    )
