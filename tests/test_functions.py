import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dustvane.functions.environment import air_quality_level
from dustvane.functions.numeric import exact_sum, mean_from_sum, merge_sums, round_exact
from dustvane.functions.statistics import pearson
from dustvane.functions.utc import floor_time, parse_iso_time, utc_date, format_utc
from tests.building import make_df
from tests.comparing import assert_rows, plain, collect_rows


def apply(column_fn, data_type: str, values) -> list:
    df = make_df(f"x {data_type}", [(value,) for value in values])
    return [result for (result,) in collect_rows(df.select(column_fn(F.col("x"))))]


@pytest.mark.parametrize("places", [0, 3, 4, 6, 9])
def test_apparent_ties_round_by_exact_binary_value(places):
    values = [(i + 0.5) / 10**places for i in range(-2000, 2000)]
    values += [0.0625, 1.0005, 2.0005, 4503599627370.4995, 9.9e18, -1e300]
    assert apply(lambda x: round_exact(x, places), "double", values) == [
        round(value, places) for value in values
    ]


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.floats(allow_nan=False), min_size=40))
def test_round_exact_matches_python_round(values):
    assert apply(lambda x: round_exact(x, 3), "double", values) == [
        round(x, 3) for x in values
    ]


def test_exact_means_are_independent_of_partial_aggregation():
    rng = random.Random(1)
    groups = {
        key: [round(rng.uniform(-50, 900), 3) for _ in range(40)] for key in range(50)
    }
    groups[50] = [9e18, 21.5, -9e18]
    for key, scale in enumerate([1e-8, 1e-3, 1, 1e3, 1e7, 1e12], 51):
        groups[key] = [rng.uniform(-scale, scale) for _ in range(40)]
    rows = [
        (key, rng.randrange(5), x) for key, values in groups.items() for x in values
    ]
    partial_sums_df = (
        make_df("key int, part int, x double", rows)
        .groupBy("key", "part")
        .agg(exact_sum(F.col("x")).alias("sum"), F.count("x").alias("count"))
    )
    means_df = partial_sums_df.groupBy("key").agg(
        mean_from_sum(merge_sums(F.col("sum")), F.sum("count"))
    )
    expected = [
        (key, float(sum(Decimal(repr(x)) for x in values)) / len(values))
        for key, values in groups.items()
    ]
    assert_rows(means_df, expected, tolerance=0)


def test_rounded_mean_uses_digits_beyond_nine_decimal_places():
    df = make_df(
        "x double", [(12.0014999996,), (0.0004999999999999999,), (-12.0015000004,)]
    )
    means_df = df.groupBy("x").agg(
        mean_from_sum(exact_sum(F.col("x")), F.count("x")).alias("mean")
    )
    assert_rows(
        means_df.select(round_exact(F.col("mean"), 3)),
        [(12.001,), (0.0,), (-12.002,)],
        tolerance=0,
    )


def test_mean_handles_decimal_overflow():
    df = make_df("x double", [(1e300,), (3e300,)])
    assert_rows(df.agg(mean_from_sum(exact_sum(F.col("x")), F.count("x"))), [(2e300,)])


def test_correlation_is_null_when_undefined():
    series = {
        "one pair": [(1, 2)],
        "constant": [(21.55, 1), (21.55, 2), (21.55, 4)],
        "noise": [(0.1 + 0.2, 1), (0.3, 2)],
        "falling": [(1, 2), (2, 1)],
        "loose": [(1, 1), (2, 3), (3, 2)],
    }
    rows = [(name, x, y) for name, pairs in series.items() for x, y in pairs]
    grouped = make_df("name string, x double, y double", rows).groupBy("name")
    expected = zip(series, [None, None, None, -1.0, 0.5])
    assert_rows(grouped.agg(pearson(F.col("x"), F.col("y"))), expected)


def test_air_quality_level_upper_bounds_are_inclusive():
    levels = {
        -1: "good",
        12: "good",
        12.01: "moderate",
        35.4: "moderate",
        35.41: "unhealthy_sensitive",
        55.4: "unhealthy_sensitive",
        55.41: "unhealthy",
        None: None,
    }
    assert apply(air_quality_level, "double", levels) == list(levels.values())


def test_parse_iso_time_matches_python_fromisoformat(far_from_utc):
    texts = [
        f"{day}{separator}{time_of_day}{utc_offset}"
        for day in ("2025-03-09", "2024-02-29", "1969-12-31", "1500-06-01")
        for separator in "T "
        for time_of_day in ("02:30", "23:59:59", "00:00:00.5", "12:00:07.123456789")
        for utc_offset in ("", "Z", "+05:30", "-00:45", "+23:00")
    ] + ["2025-06-20"]
    expected = [plain(datetime.fromisoformat(text)) for text in texts]
    assert apply(parse_iso_time, "string", texts) == expected


def test_parse_iso_time_returns_null_for_invalid_input():
    texts = [
        *(
            "",
            "junk",
            "2026",
            "00:00:05",
            "2026-1-1",
            "20260101T000005Z",
            "0000-01-01",
            None,
        ),
        *(
            "2026-02-30T00:00:00Z",
            "2026-13-01",
            "2026-01-01T24:00:00Z",
            "2026-01-01T00:00:60Z",
        ),
        *(
            "2026-01-01T00Z",
            "2026-01-01Z",
            " 2026-01-01",
            "2026-01-01\n",
            "2026-01-01T00:00+0100",
        ),
    ]
    assert apply(parse_iso_time, "string", texts) == [None] * len(texts)


def test_windows_are_half_open_and_labelled_in_utc(far_from_utc):
    window_starts = {
        datetime(2025, 3, 9, 2, 30, 9, 999999): "2025-03-09T02:30:00Z",
        datetime(2025, 3, 9, 2, 30, 10): "2025-03-09T02:30:10Z",
        datetime(1969, 12, 31, 23, 59, 59, 500000): "1969-12-31T23:59:50Z",
    }
    assert apply(
        lambda x: format_utc(floor_time(x, 10)), "timestamp", window_starts
    ) == [*window_starts.values()]
    assert apply(utc_date, "timestamp", window_starts) == [date(2025, 3, 9)] * 2 + [
        date(1969, 12, 31)
    ]
