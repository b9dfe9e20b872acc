"""Tests for approximate queries, checked against error bounds rather than exact results."""

import math
import random
from itertools import groupby

import numpy as np

from dustvane.analytics.series import downsample_temperatures
from dustvane.analytics.sketches import (
    estimate_distinct_senders,
    build_hourly_sender_sketches,
    estimate_pm_quantiles,
)
from dustvane.plans import air_quality, history, ingest
from dustvane.session import scoped_settings
from tests.building import START, timestamp_at, make_df, make_message_log, make_reading
from tests.comparing import assert_rows, collect_rows, run_sql


def test_quantile_rank_error_is_within_one_percent():
    rng = random.Random(1)
    values = {
        "rural": [rng.lognormvariate(2, 1) for _ in range(20_000)],
        "unknown": [4.0],
    }
    rows = [make_reading("a", 0, x) for x in values["rural"]] + [
        make_reading(None, 0, 4.0)
    ]
    estimates = estimate_pm_quantiles(
        make_df("pm_readings", [*rows, make_reading("a", 0, math.inf)]),
        make_df("sensors", [("a", 1, "pm", None)]),
        make_df("sites", [(1, None, "rural", None, None)]),
    ).collect()
    assert {row.land_use: row.readings for row in estimates} == {
        "rural": 20_000,
        "unknown": 1,
    }
    for row in estimates:
        for quantile, estimate in zip((0.5, 0.9, 0.98), row[3:]):
            low, high = np.quantile(
                values[row.land_use], [quantile - 0.01, quantile + 0.01]
            )
            assert low <= estimate <= high


def test_overall_distinct_count_deduplicates_senders_across_hours():
    keys_by_hour = {0: range(30_000), 1: range(20_000, 40_000)}
    messages = [
        ("busy", b"%d" % key, None, timestamp_at(hours=hour), 0)
        for hour in keys_by_hour
        for key in keys_by_hour[hour]
    ]
    messages += [("empty key", b"", None, START, 0), ("no key", None, None, START, 0)]
    result = estimate_distinct_senders(
        build_hourly_sender_sketches(make_message_log(messages))
    ).collect()
    counts = {(topic, period): metrics for topic, period, *metrics in result}
    assert counts["empty key", "all"] == [1, 1]
    assert counts["no key", "2026-01-01T00"] == [1, 0]
    for period, num_messages, num_senders in [
        ("2026-01-01T01", 20_000, 20_000),
        ("all", 50_000, 40_000),
    ]:
        assert counts["busy", period][0] == num_messages
        assert math.isclose(counts["busy", period][1], num_senders, rel_tol=0.05)


def test_approximate_query_counts_match_full_table_counts(spark, small_tables):
    topic_counts_sql = "SELECT topic, count(*), count(DISTINCT msg_key) FROM sensor_messages GROUP BY 1"
    overall_df = ingest.approx_active_sensors(spark, small_tables).where(
        "period = 'all'"
    )
    assert_rows(
        overall_df.drop("period"), collect_rows(run_sql(small_tables, topic_counts_sql))
    )

    reading_count_sql = (
        "SELECT count(event_time) FROM pm_readings WHERE isfinite(pm2_5 + pm10)"
    )
    reading_count_df = (
        air_quality.approx_pm_quantiles(spark, small_tables).groupBy().sum("readings")
    )
    assert_rows(
        reading_count_df, collect_rows(run_sql(small_tables, reading_count_sql))
    )


def to_series_by_sensor(points) -> dict[str, np.ndarray]:
    return {
        sensor: np.array(
            [
                ((time - START).total_seconds(), value)
                for _, time, value in sensor_points
            ]
        )
        for sensor, sensor_points in groupby(sorted(points), key=lambda point: point[0])
    }


def assert_within_interpolation_tolerance(
    points: list[tuple], downsampled: list[tuple]
) -> None:
    assert set(downsampled) <= set(points)
    assert len(set(downsampled)) == len(downsampled)
    downsampled_by_sensor = to_series_by_sensor(downsampled)
    for sensor, series in to_series_by_sensor(points).items():
        assert (downsampled_by_sensor[sensor][[0, -1]] == series[[0, -1]]).all()
        assert (
            np.abs(
                np.interp(series[:, 0], *downsampled_by_sensor[sensor].T) - series[:, 1]
            ).max()
            <= 1 + 1e-9
        )


def fewest_points(series: np.ndarray) -> int:
    def is_within_tolerance(first: int, last: int) -> bool:
        times, values = series[first : last + 1].T
        return (
            np.abs(np.interp(times, times[[0, -1]], values[[0, -1]]) - values).max()
            <= 1
        )

    min_points = [1]
    for last in range(1, len(series)):
        min_points.append(
            1
            + min(
                min_points[first]
                for first in range(last)
                if is_within_tolerance(first, last)
            )
        )
    return min_points[-1]


def test_downsampling_short_series_is_near_optimal():
    rng = random.Random(2)
    lengths = {"": 1, "pair": 2, "calm": 60, "rough": 60}
    rows = [
        make_reading(
            sensor, minute, rng.gauss(minute / 99, 1.5 if sensor == "rough" else 0.6)
        )
        for sensor, length in lengths.items()
        for minute in rng.sample(range(500), length)
    ]
    ignored_rows = [(*row[:2], row[2] - 9, *row[3:]) for row in rows[::3]]
    ignored_rows.append(make_reading("calm", 1, math.nan))
    downsampled = collect_rows(
        downsample_temperatures(make_df("weather_readings", rows + ignored_rows))
    )
    points = [row[:3] for row in rows]
    assert_within_interpolation_tolerance(points, downsampled)
    assert len(downsampled) <= 1.25 * sum(
        map(fewest_points, to_series_by_sensor(points).values())
    )


def test_long_segments_span_arrow_batch_boundaries(spark):
    rng = random.Random(3)
    rows = [make_reading("constant", minute, 7.0) for minute in range(10_000)]
    rows += [
        make_reading("wavy", minute, 5 * math.sin(minute / 300) + rng.gauss(0, 0.2))
        for minute in range(5000)
    ]
    downsampled = collect_rows(
        downsample_temperatures(make_df("weather_readings", rows))
    )
    assert_within_interpolation_tolerance([row[:3] for row in rows], downsampled)
    assert len(to_series_by_sensor(downsampled)["constant"]) == 2
    assert len(downsampled) < 40
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        assert_rows(
            downsample_temperatures(make_df("weather_readings", rows)), downsampled
        )


def test_downsampled_history_is_smaller_and_within_one_degree(
    spark, medium_tables, as_if_large
):
    points_sql = """
        SELECT sensor_id, event_time, max(temperature) FROM weather_readings
        WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL AND isfinite(temperature + humidity)
        GROUP BY ALL"""
    points = collect_rows(run_sql(medium_tables, points_sql))
    downsampled = collect_rows(history.thin_temperature_series(spark, medium_tables))
    assert_within_interpolation_tolerance(points, downsampled)
    assert len(downsampled) < 0.4 * len(points)
