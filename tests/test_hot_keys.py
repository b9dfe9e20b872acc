"""Tests for operators that split hot keys into slices, checked against brute-force results."""

import random
import statistics
from collections import defaultdict
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from dustvane.analytics.devices import detect_pm_spikes
from dustvane.operators.joins import blocked_join, lookup_join
from dustvane.operators.quantiles import group_medians, mean_ranks, with_group_medians
from dustvane.operators.sequences import as_of_join, equal_value_runs
from dustvane.operators.slicing import SLICE, with_next, with_running_sums, with_slices
from tests.building import timestamp_at, make_df, make_reading
from tests.comparing import assert_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_skewed_keys(rng: random.Random, count: int) -> list[str]:
    return [
        rng.choice(["hot", "hot", "", f"cold {rng.randrange(60)}"])
        for _ in range(count)
    ]


def group_by_key(rows) -> dict[str, list]:
    groups = defaultdict(list)
    for key, value in sorted(rows):
        groups[key].append(value)
    return groups


@pytest.fixture
def values() -> list[tuple[str, float]]:
    rng = random.Random(3)
    return [
        (key, rng.choice([7.0, -0.0, 0.0, rng.gauss(5, 9)]))
        for key in make_skewed_keys(rng, 1500)
    ]


def test_slice_size_is_bounded_when_hot_key_is_clustered_in_time(spark):
    key_col = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 999)
    order_col = F.when(F.col("id") < 30, F.col("id") * 10**15).otherwise(F.col("id"))
    df = spark.range(90_000).select(key_col.alias("key"), order_col.alias("at"))
    slice_sizes = (
        with_slices(df, ["key"], [F.col("at")]).groupBy("key", SLICE).count().collect()
    )
    assert max(size for *_, size in slice_sizes) < 90_000 / 16
    assert {key for key, slice_id, _ in slice_sizes if slice_id is not None} == {-1}


def test_running_sums_and_next_values_cross_slice_boundaries():
    rows = [
        (key, i * i) for i, key in enumerate(make_skewed_keys(random.Random(1), 800))
    ]
    sliced_df = with_slices(
        make_df("key string, x bigint", rows), ["key"], [F.col("x")]
    )
    expected_sums, expected_next = [], []
    for key, xs in group_by_key(rows).items():
        expected_sums += [
            (key, x, running_sum, sum(xs)) for x, running_sum in zip(xs, accumulate(xs))
        ]
        expected_next += [(key, x, next_x) for x, next_x in zip(xs, [*xs[1:], None])]
    assert_rows(
        with_running_sums(sliced_df, ["key"], ["x"], ["x"]).drop(SLICE), expected_sums
    )
    assert_rows(with_next(sliced_df, ["key"], "x", "next").drop(SLICE), expected_next)


def test_medians_are_exact(values):
    medians_df = group_medians(
        make_df("key string, x double", values), ["key"], F.col("x"), "median"
    )
    expected = [
        (key, len(xs), statistics.median(xs))
        for key, xs in group_by_key(values).items()
    ]
    assert_rows(medians_df, expected)


def test_median_expression_can_reference_earlier_median(values):
    median_exprs = {"median": F.col("x"), "mad": F.abs(F.col("x") - F.col("median"))}
    result_df = with_group_medians(
        make_df("key string, x double", values), ["key"], median_exprs
    )
    expected = []
    for key, xs in group_by_key(values).items():
        median = statistics.median(xs)
        mad = statistics.median(abs(x - median) for x in xs)
        expected += [(key, x, len(xs), median, mad) for x in xs]
    assert_rows(result_df.select("key", "x", "group_size", *median_exprs), expected)


def test_spike_detection_counts_duplicates_and_ignores_invalid_readings(values):
    values += [("hot", 4.0)] * 200 + [("hot", 900.0)] * 2
    values += [("stuck", 3.0)] * 200 + [("stuck", 900.0)]
    rows = [make_reading(key, 0, x) for key, x in values]
    rows += [make_reading(None, 0, x) for _, x in values] + [
        ("hot", None, 900.0, 1.0, timestamp_at())
    ]
    rows += [make_reading("hot", 0, x) for x in (None, float("nan"), float("inf"))]
    expected = []
    for key, xs in group_by_key(values).items():
        median = statistics.median(xs)
        mad = statistics.median(abs(x - median) for x in xs)
        if len(xs) >= 12 and mad >= 1e-9:
            scored_rows = [
                (key, timestamp_at(), x, median, mad, (x - median) / (1.4826 * mad))
                for x in xs
            ]
            expected += [row for row in scored_rows if abs(row[-1]) > 5]
    assert [row[:3] for row in expected].count(("hot", timestamp_at(), 900.0)) == 2
    assert_rows(detect_pm_spikes(make_df("pm_readings", rows)), expected)
    assert_rows(detect_pm_spikes(make_df("pm_readings", [])), [])


def test_tied_values_share_mean_rank(values):
    expected = [
        (key, x, xs.index(x) + (xs.count(x) + 1) / 2)
        for key, xs in group_by_key(values).items()
        for x in set(xs)
    ]
    assert_rows(
        mean_ranks(make_df("key string, x double", values), ["key"], F.col("x")),
        expected,
    )


def test_as_of_join_matches_latest_row_within_tolerance():
    rng = random.Random(5)
    left_rows = [
        (key, timestamp_at(seconds=rng.randrange(900)))
        for key in make_skewed_keys(rng, 600)
    ]
    left_rows += [("hot", timestamp_at(seconds=450))] * 300
    right_rows = [
        (key, timestamp_at(seconds=rng.randrange(0, 900, 50)), rng.random())
        for key in make_skewed_keys(rng, 40)
    ]

    def find_latest_match(key, time):
        key_rows = [row[1:] for row in right_rows if row[0] == key]
        candidates = [
            row for row in key_rows if 0 <= (time - row[0]).total_seconds() <= 60
        ]
        return max(candidates, default=(None, None))

    joined_df = as_of_join(
        make_df("key string, time timestamp", left_rows).repartition(8),
        make_df("key string, time timestamp, x double", right_rows),
        keys=["key"],
        time="time",
        values=["x"],
        tolerance_seconds=60,
    )
    assert_rows(
        joined_df.select("key", "time", "match.*"),
        [(*row, *find_latest_match(*row)) for row in left_rows],
    )


def test_equal_value_runs_are_merged_across_slices():
    rng = random.Random(9)
    rows = []
    for key, run_lengths in {
        "hot": [1, 5, 6, 7, 150, 2] * 4,
        "cold": [6, 5],
        "": [1],
    }.items():
        series = [
            float(i % 2) for i, length in enumerate(run_lengths) for _ in range(length)
        ]
        rows += [
            (key, (timestamp_at(seconds=second), value))
            for second, value in enumerate(series)
        ]
    rows += rng.sample(rows, 100) + [("hot", (timestamp_at(seconds=60), 5.0))]

    expected = []
    for key, points in group_by_key(set(rows)).items():
        for value, run in groupby(points, key=lambda point: point[1]):
            times = [time for time, _ in run]
            if len(times) >= 6:
                expected.append((key, times[0], times[-1], len(times), value))
    points = make_df(
        "key string, time timestamp, x double", [(key, *point) for key, point in rows]
    )
    assert_rows(
        equal_value_runs(points, ["key"], "time", ["x"], min_points=6), expected
    )


def test_blocked_join_returns_each_match_once():
    rows = [(key, i) for i, key in enumerate(make_skewed_keys(random.Random(2), 60))]
    join_inputs = make_df("key string, a int", rows), make_df(
        "key string, b int", rows[::2]
    )
    expected = [
        (left_key, a, b)
        for left_key, a in rows
        for right_key, b in rows[::2]
        if left_key == right_key
    ]
    assert_rows(blocked_join(*join_inputs, ["key"], block_rows=4), expected)


def test_lookup_join_does_not_shuffle_hot_or_null_keys():
    keys = make_skewed_keys(random.Random(4), 600) + [None] * 200
    site_by_key = {"hot": 1, "cold 1": 2, "unused": 3}
    lookup_df = make_df("key string, site int", site_by_key.items())
    joined_df = lookup_join(
        make_df("key string", zip(keys)), lookup_df, ["key"], "left"
    )
    assert_rows(joined_df, [(key, site_by_key.get(key)) for key in keys])
    partition_counts_df = (
        joined_df.select("key", F.spark_partition_id())
        .distinct()
        .groupBy("key")
        .count()
    )
    assert {key for key, count in partition_counts_df.collect() if count > 1} == {
        "hot",
        "",
        None,
    }
