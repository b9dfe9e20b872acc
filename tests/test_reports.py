"""Test report boundary conditions against hand-calculated results."""

import json
import math
from datetime import date

import pytest

from dustvane.analytics import (
    air_quality,
    correlation,
    deliveries,
    devices,
    runs,
    series,
    spatial,
)
from dustvane.analytics.traffic import profile_json_fields
from dustvane.analytics.triggers import compare_trigger_intervals
from dustvane.feeds import PM, WEATHER
from dustvane.operators.history import hourly_site_means
from dustvane.operators.slicing import MIN_ROWS_SETTING
from dustvane.operators.windows import COUNT_COLUMNS, MEAN_COLUMNS
from dustvane.session import scoped_settings
from tests.building import (
    timestamp_at,
    make_df,
    make_message,
    make_message_log,
    make_reading,
    make_result_line,
)
from tests.comparing import assert_rows

DAY, NEXT_DAY = date(2026, 1, 1), date(2026, 1, 2)


def test_outage_requires_gap_longer_than_three_hours():
    weather = [make_reading("a", minutes, 1.0) for minutes in (0, 180, 360.5, 540.5)]
    weather += [
        make_reading("b", 360.5, 1.0),
        make_reading("c", 360, 1.0),
        make_reading("c", 400, math.nan),
    ]
    weather += [make_reading("c", 9000, 1.0, delay=-2881)]
    outages = deliveries.find_outages(
        make_df("weather_readings", weather),
        make_df("pm_readings", [make_reading("a", 0, 1.0)]),
    )
    resolved_outage = (
        "weather",
        "a",
        timestamp_at(minutes=180),
        timestamp_at(minutes=360.5),
        10_830.0,
    )
    assert_rows(
        outages,
        [resolved_outage, ("weather", "c", timestamp_at(minutes=360), None, 10_830.0)],
    )


def test_interpolates_gaps_of_at_most_six_hours():
    rows = [
        make_reading("a", 0, 8.0),
        make_reading("a", 59.9, 12.0),
        make_reading("a", 420, 24.0),
        make_reading("a", 900, 5.0),
    ]
    filled = series.fill_hourly_gaps(make_df("weather_readings", rows))
    measured = [
        (timestamp_at(hours=0), 10.0, 2, False),
        (timestamp_at(hours=7), 24.0, 1, False),
        (timestamp_at(hours=15), 5.0, 1, False),
    ]
    interpolated = [
        (timestamp_at(hours=hour), 10.0 + 2 * hour, 0, True) for hour in range(1, 7)
    ]
    assert_rows(filled.drop("sensor_id", "humidity"), measured + interpolated)


def test_level_duration_is_capped_at_one_hour_and_split_at_midnight():
    readings = [(1200, 12.0), (1410, 6.0), (1410, 1.0), (1430, 35.5)]
    durations = air_quality.compute_time_in_level(
        make_df("pm_readings", [make_reading("a", *reading) for reading in readings])
    )
    assert_rows(
        durations.drop("sensor_id"),
        [
            (DAY, "good", 4800.0, 10.5),
            (DAY, "unhealthy_sensitive", 600.0, 35.5),
            (NEXT_DAY, "unhealthy_sensitive", 3000.0, 35.5),
        ],
    )


def test_episode_ends_at_threshold_or_gap_but_not_at_midnight():
    pm_by_hour = {
        21: 35.4000004,
        22: 35.400001,
        23: 60.0,
        24: 54.599999,
        26: 90.0,
        27: 90.0,
        29: 90.0,
    }
    hourly = make_df(
        "site_id bigint, hour bigint, pm2_5 double",
        [(1, *item) for item in pm_by_hour.items()],
    )
    episodes = air_quality.find_pollution_episodes(hourly)
    hour_exprs = [
        f"unix_seconds(episode_{bound}) div 3600" for bound in ("start", "end")
    ]
    assert_rows(
        episodes.selectExpr(*hour_exprs, *episodes.columns[3:]),
        [(22, 25, 3, 50.0, 60.0)],
    )


def test_pm_grid_uses_inverse_squared_distance_weights_across_antimeridian():
    sites = make_df(
        "sites", [(1, None, None, 0.0, 180.0), (2, None, None, 0.0, -179.96)]
    )
    daily = make_df(
        "site_id bigint, reading_date date, day_pm2_5 double",
        [(1, DAY, 10.0), (2, DAY, 30.0)],
    )
    grid = {
        (row[1], row[2]): row[3:]
        for row in spatial.interpolate_pm_grid(daily, sites).collect()
    }
    far_weight = (6371 * math.radians(0.04)) ** -2
    assert grid[0, -9000] == (
        2,
        pytest.approx((100 * 10 + far_weight * 30) / (100 + far_weight)),
    )
    assert grid[0, -8999] == (2, pytest.approx(20))
    assert grid[1, 8998] == (1, pytest.approx(10))
    assert len(grid) == 31


def test_lag_uses_time_offset_not_row_offset():
    weather = [
        make_reading("a", 60 * hour, value)
        for hour, value in [(0, 1.0), (1, 3.0), (3, 2.0)]
    ]
    pm = [
        make_reading("a", 60 * hour, value)
        for hour, value in [(12, 30.0), (13, 10.0), (15, 20.0)]
    ]
    tables = make_df("weather_readings", weather), make_df("pm_readings", pm)
    hourly = hourly_site_means(*tables, make_df("sensors", [("a", 1, None, None)]))
    expected = [(1, 9, 1, None), (1, 10, 1, None), (1, 11, 1, None), (1, 12, 3, -1.0)]
    assert_rows(correlation.compute_lagged_correlation(hourly), expected)


def test_drift_estimate_requires_24_hours_with_three_sensors():
    rows = [
        make_reading("drifting", 60 * hour, 20 * 2 ** (hour / 24)) for hour in range(30)
    ]
    rows += [make_reading("steady", 60 * hour, 10.0) for hour in range(30)]
    rows += [make_reading("brief", 60 * hour, 5.0) for hour in range(23)]
    rows += [make_reading("once", 60 * 23, 5.0)]
    sensors = make_df(
        "sensors",
        [(name, 1, None, None) for name in ("drifting", "steady", "brief", "once")],
    )
    trends = devices.estimate_sensor_drift(
        make_df("pm_readings", rows),
        sensors,
        make_df("sites", [(1, "town", None, None, None)]),
    )
    assert_rows(
        trends, [("drifting", "town", 24, math.log(2)), ("steady", "town", 24, 0.0)]
    )


def test_diff_runs_merges_partial_windows_before_comparing():
    records = [
        *[
            ("one", "merged", 0, 10.0, 1),
            ("one", "merged", 1, 14.0, 3),
            ("two", "merged", 0, 13.001, 4),
        ],
        *[("one", "means", 0, 1.0, 1), ("two", "means", 0, 1.002, 1)],
        *[
            ("one", "counts", 0, 1.0, 1),
            ("one", "counts", 0, 1.0, 1),
            ("two", "counts", 0, 1.0, 2),
        ],
        *[
            ("one", "left", 0, 1.0, 1),
            ("two", "left", 0, 1.0, 0),
            ("two", "right", 0, 1.0, 1),
        ],
    ]

    def make_line(
        root: str, window: str, batch_id: int, mean: float, count: int
    ) -> tuple:
        values = dict.fromkeys(MEAN_COLUMNS, mean) | dict.fromkeys(COUNT_COLUMNS, count)
        return (
            root,
            "part-0",
            1,
            json.dumps({"window_start": window, "batch_id": batch_id, **values}),
        )

    comparisons = make_df("run_comparisons", [(1, "one", "two", None, None)])
    assert_rows(
        runs.diff_runs(
            comparisons,
            make_df("result_lines", [make_line(*record) for record in records]),
        ),
        [
            (1, "merged", 8, 8, "equal"),
            (1, "means", 2, 2, "means_differ"),
            (1, "counts", 2, 4, "counts_differ"),
            (1, "left", 2, 0, "only_single"),
            (1, "right", 0, 2, "only_distributed"),
        ],
    )


@pytest.mark.parametrize("slice_rows", ["1", "20000"])
def test_merge_and_diff_edge_cases_with_and_without_skew_handling(spark, slice_rows):
    rows = [make_result_line("one", "", None, 10.0)] * 9 + [
        make_result_line("one", "", 0, 14.0, 3)
    ]
    rows += [
        make_result_line("two", "", 0, 13.0, 4),
        make_result_line("three", "", 0, 20.0, 1),
    ]
    rows += [make_result_line("one", "zero", mean=zero) for zero in (-0.0, 0.0)]
    rows += [
        make_result_line("two", "zero", mean=mean) for mean in (-0.0, None, math.nan)
    ]
    rows += [
        make_result_line(root, "endless", mean=math.inf) for root in ("one", "two")
    ]
    rows += [
        make_result_line(None, ""),
        make_result_line("one", None),
        ("one", "part-0", 2, None),
    ]
    pairs = [
        (1, "one", "two"),
        (1, "one", "two"),
        (None, "three", "three"),
        (3, None, "three"),
    ]
    pairs += [(4, "one", "two"), (4, "one", "three")]
    comparisons = make_df("run_comparisons", [(*pair, None, None) for pair in pairs])

    with scoped_settings(spark, {MIN_ROWS_SETTING: slice_rows}):
        merged = runs.merge_partial_windows(make_df("result_lines", rows))
        diffs = runs.diff_runs(comparisons, make_df("result_lines", rows))
        assert_rows(runs.diff_runs(comparisons, make_df("result_lines", [])), [])
    assert_rows(
        merged.selectExpr(
            "output_root", "window_start", "string(avg_pm10)", "partial_rows"
        ),
        [
            *[("one", "", "13.0", 2), ("two", "", "13.0", 1)],
            *[("three", "", "20.0", 1), (None, "", "1.0", 1)],
            *[(root, "zero", "0.0", 1) for root in ("one", "two")],
            *[(root, "endless", "Infinity", 1) for root in ("one", "two")],
        ],
    )
    assert_rows(
        diffs,
        [
            *[(1, "", 8, 8, "equal"), (4, "", 8, 8, "means_differ")],
            *[(None, "", 2, 2, "equal"), (3, "", 0, 2, "only_distributed")],
            *[(comparison_id, "zero", 2, 2, "equal") for comparison_id in (1, 4)],
            *[
                (comparison_id, "endless", 2, 2, "means_differ")
                for comparison_id in (1, 4)
            ],
        ],
    )


def test_json_profile_counts_duplicate_key_once_using_last_value():
    # The last payload is intentionally truncated.
    payloads = [
        b'{"a": "1", "\\u0061": NaN}',
        b'{"a": 2, "A": "2"}',
        b"{}",
        b'{"a": {"b": 1}}',
        b'{"a": ',
    ]
    log = make_message_log(
        [
            ("t", None, payload, timestamp_at(seconds=second), 0)
            for second, payload in enumerate(payloads)
        ]
    )
    assert_rows(
        profile_json_fields(log).drop("topic"),
        [
            ("a", "number", 2, timestamp_at(seconds=0), timestamp_at(seconds=1), 0.5),
            ("A", "string", 1, timestamp_at(seconds=1), timestamp_at(seconds=1), 0.25),
            ("a", "object", 1, timestamp_at(seconds=3), timestamp_at(seconds=3), 0.25),
        ],
    )


def test_longer_trigger_interval_drops_fewer_readings_but_increases_latency():
    messages = [
        make_message(WEATHER, 0, 10.0),
        make_message(PM, 5, 9.0),
        make_message(WEATHER, 10, 20.0),
        make_message(PM, 14.5, 1.0),
    ]
    assert_rows(
        compare_trigger_intervals(make_message_log(messages), [5, 10, 30]),
        [
            (5, 3, 1, 1, 1, 2, 0, None, 3.875),
            (10, 2, 2, 2, 2, 0, 0, None, 7.625),
            (30, 1, 1, 2, 2, 0, 1, -1.0, 22.625),
        ],
    )
    assert_rows(
        compare_trigger_intervals(make_message_log([]), [5]),
        [(5, 0, 0, 0, 0, 0, 0, None, None)],
    )
