"""Incremental correlation over all windows, with a per-batch cost independent of history size.

Window means have three decimal places, so their sums and products are stored exactly as scaled
integers. Each batch subtracts the old contribution of the affected dates and adds the new one.
"""

import math
from collections import Counter
from functools import cache
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dustvane.feeds import MEASURES
from dustvane.functions.utc import utc_date
from dustvane.operators import windows
from dustvane.operators.execution import cached, literal_frame
from dustvane.operators.messages import inspect_messages, is_accepted
from dustvane.sources.versioned import VersionedTable
from dustvane.streaming.run import StreamRun, get_logged_batch_id

_SCHEMA = "batch_id bigint, readings bigint, aligned_windows bigint, correlation double"
_SERIES = {"x": "avg_temperature", "y": "avg_pm2_5"}
_PRODUCTS = ("x", "y", "xx", "xy", "yy")
# Means (in thousandths) are split into two limbs in this base so products don't overflow a decimal.
_RADIX = 10**11


def start_running_correlation(
    messages: DataFrame, output_path: str, run: StreamRun
) -> StreamingQuery:
    """Append the cumulative correlation over all windows after each batch.

    Under ``output_path``, ``correlations`` has one row per batch and ``totals`` one per window.
    Rejected messages are grouped under a null window, so a batch with no valid readings is still
    reported.
    """
    spark = messages.sparkSession
    date_col = utc_date(F.col("window_start")).cast("string")
    totals = VersionedTable(spark, f"{output_path}/totals", windows.TOTALS_SCHEMA)
    correlations = VersionedTable(spark, f"{output_path}/correlations", _SCHEMA)

    def update_correlation(readings: DataFrame, micro_batch_id: int) -> None:
        if totals.holds(micro_batch_id):
            return
        with cached(windows.window_totals(readings, ["batch_id"])) as batch_totals:
            batch_dates = batch_totals.select("batch_id", date_col).distinct().collect()
            affected_dates = {date for _, date in batch_dates if date}
            batch_ids = sorted({batch_id for batch_id, _ in batch_dates})
            existing = totals.read(affected_dates)
            sums, rows = Counter(totals.summary), []
            for position, batch_id in enumerate(batch_ids, 1):
                cumulative_batches = batch_totals.where(
                    ~F.col("batch_id").isin(batch_ids[position:]).eqNullSafe(True)
                )
                sums = _compute_sum_deltas(
                    _merge_window_totals(existing, cumulative_batches), existing
                )
                sums.update(totals.summary)
                output_batch_id = micro_batch_id if batch_id is None else batch_id
                rows.append(
                    (
                        output_batch_id,
                        sums["readings"],
                        sums["windows"],
                        _compute_correlation(sums),
                    )
                )
            # Commit the totals last so a retried batch is never double-counted.
            correlations.append(micro_batch_id, literal_frame(spark, _SCHEMA, rows))
            totals.write(
                micro_batch_id,
                _merge_window_totals(existing, batch_totals),
                date_col,
                affected_dates,
                summary=dict(sums),
            )

    accepted_cols = [
        F.when(is_accepted(), F.col(name)).alias(name)
        for name in ("event_time", *MEASURES)
    ]
    readings = inspect_messages(messages).select(
        get_logged_batch_id(messages), *accepted_cols
    )
    return run.writer(readings, output_path).foreachBatch(update_correlation).start()


def read_running_correlation(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the running correlation, with one row per processed batch."""
    return VersionedTable(spark, f"{output_path}/correlations", _SCHEMA).read()


def _merge_window_totals(existing: DataFrame, batch_totals: DataFrame) -> DataFrame:
    updates = batch_totals.dropna(subset="window_start").drop("batch_id")
    return windows.merge_totals(existing.unionByName(updates))


def _compute_sum_deltas(updated: DataFrame, existing: DataFrame) -> Counter:
    """Compute the change in each running sum when ``updated`` totals replace ``existing`` ones."""
    signed = updated.withColumn("sign", F.lit(1)).unionByName(
        existing.withColumn("sign", F.lit(-1))
    )
    limb_cols, agg_exprs = _build_aggregates()
    means = windows.to_means(signed, ["sign"]).withColumns(limb_cols)
    deltas = Counter()
    for (name, power), value in zip(agg_exprs, means.agg(*agg_exprs.values()).first()):
        deltas[name] += int(value or 0) * _RADIX**power
    return deltas


@cache
def _build_aggregates() -> tuple[dict[str, Column], dict[tuple[str, int], Column]]:
    """Build the low and high limbs of both means, and an aggregate per sum and radix power."""
    sign = F.col("sign")
    is_aligned = windows.has_both_feeds()
    limb_cols = {}
    for var, mean_col in _SERIES.items():
        scaled_mean = f"CAST({mean_col} AS DECIMAL(23, 3)) * 1000"
        for power, operator in enumerate(("%", "div")):
            limb = F.expr(f"({scaled_mean}) {operator} {_RADIX}").cast("decimal(12, 0)")
            limb_cols[f"{var}{power}"] = F.when(is_aligned, limb)

    terms = {
        ("readings", 0): sum(map(F.col, windows.COUNT_COLUMNS)),
        ("windows", 0): is_aligned.cast("int"),
    }
    for name in _PRODUCTS:
        for powers in product((0, 1), repeat=len(name)):
            term = F.expr(
                " * ".join(f"{var}{power}" for var, power in zip(name, powers))
            )
            terms[name, sum(powers)] = terms.get((name, sum(powers)), 0) + term
    return limb_cols, {key: F.sum(sign * term) for key, term in terms.items()}


def _compute_correlation(sums: Counter) -> float | None:
    xx, xy, yy = (
        sums["windows"] * sums[a + b] - sums[a] * sums[b] for a, b in ("xx", "xy", "yy")
    )
    return (
        round(xy / math.sqrt(xx * yy), windows.CORRELATION_PLACES)
        if xx and yy
        else None
    )
