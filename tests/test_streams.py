"""Tests for stateful streaming queries: boundary conditions, restarts and batch replay."""

import statistics
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dustvane.feeds import PM, WEATHER
from dustvane.session import scoped_settings
from dustvane.streaming import alerts, correlation, districts, network, running, sensors
from dustvane.streaming.replay import Replay
from dustvane.streaming.run import StreamRun, as_queries
from tests.building import (
    START,
    timestamp_at,
    make_df,
    label,
    make_message,
    make_message_log,
    make_reading,
)
from tests.comparing import assert_rows


def split_deliveries_at(minutes: float):
    """Return a delivery index column: 0 if received before the given minute, otherwise 1."""
    return F.expr(f"received_at >= TIMESTAMP '{label(60 * minutes)}'").cast("int")


def replay_with_crash(replay: Replay, start, *inputs) -> list:
    """Process one delivery, delete each query's latest commit, then restart and process the rest.

    Broadcast joins are enabled before the simulated crash; the restart uses the session's setting.
    """
    queries, checkpoints = [], []

    def start_job(run):
        checkpoints.append(Path(run.checkpoint_path.removeprefix("file:")))
        queries[:] = as_queries(start(*inputs, replay.output_path, run))
        return queries

    with scoped_settings(
        inputs[0].sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "10m"}
    ):
        replay.play(start_job, deliveries=1)
    commit_dirs = list(checkpoints[0].glob("**/commits"))
    assert len(commit_dirs) == len(queries)
    for commit_dir in commit_dirs:
        latest_commit = max(commit_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        latest_commit.unlink()
        latest_commit.with_name(f".{latest_commit.name}.crc").unlink(missing_ok=True)
    replay.play(start_job)
    return queries


def count_state_rows(query) -> int:
    return sum(
        operator["numRowsTotal"] for operator in query.lastProgress["stateOperators"]
    )


def count_rows_per_version(table_path: str) -> list[int]:
    versions = sorted(Path(table_path.removeprefix("file:")).glob("0*"))
    return [pq.read_table(version).num_rows for version in versions]


@pytest.fixture
def late_messages():
    return make_message_log(
        [
            make_message(WEATHER, 0, 10.0, 0.0),
            make_message(WEATHER, 10, 30.0, 0.0),
            make_message(PM, 10, 3.0, 4.0),
            make_message(PM, 1, 9.0, 9.0, batch=4, delay=90_000),
            make_message(WEATHER, 2, 11.0, 0.0, batch=4, delay=90_000),
            ("other", None, None, timestamp_at(days=2), 5),
        ]
    )


def test_late_reading_updates_merged_window(spark, late_messages):
    replay = Replay(spark)
    messages = replay.stream(late_messages, F.col("batch_id"))
    replay_with_crash(replay, network.start_merged_windows, messages)
    assert_rows(
        network.read_merged_windows(spark, replay.output_path),
        [
            (label(0), 10.5, 0.0, 10.5, 9.0, 9.0, 2, 1),
            (label(10), 30.0, 0.0, 30.0, 3.0, 4.0, 1, 1),
        ],
    )


@pytest.mark.parametrize("delivery", ["batch_id", "batch_id div 5"])
def test_running_correlation_reports_every_batch_once(spark, late_messages, delivery):
    replay = Replay(spark)
    messages = replay.stream(late_messages, F.expr(delivery))
    replay_with_crash(replay, running.start_running_correlation, messages)
    assert_rows(
        running.read_running_correlation(spark, replay.output_path),
        [(0, 3, 1, None), (4, 5, 2, -1.0), (5, 5, 2, -1.0)],
    )


def test_running_correlation_is_exact_and_rewrites_only_affected_days(spark):
    pairs = [(9e18, 3.0), (-9.5e18, 1.0), (0.001, 2.5), (1e17, 7.0)]
    message_log = make_message_log(
        make_message(feed, day * 86_400, value, batch=day)
        for day, pair in enumerate(pairs)
        for feed, value in zip((WEATHER, PM), pair)
    )
    replay = Replay(spark)
    messages = replay.stream_batches(message_log)
    replay.play(
        lambda run: running.start_running_correlation(messages, replay.output_path, run)
    )
    expected = [
        round(statistics.correlation(*zip(*pairs[:days])), 4) for days in (2, 3, 4)
    ]
    output_df = running.read_running_correlation(spark, replay.output_path)
    assert_rows(
        output_df.select("batch_id", "correlation"), enumerate([None, *expected])
    )
    assert count_rows_per_version(f"{replay.output_path}/totals") == [1, 1, 1, 1]


def test_status_update_writes_only_sensors_in_current_batch(spark):
    replay = Replay(spark)
    readings_df = make_df(
        "pm_readings", [make_reading(str(sensor), sensor, 5.0) for sensor in range(6)]
    )
    pm = replay.stream(readings_df, F.expr("int(sensor_id) div 2"))
    replay.play(lambda run: sensors.start_latest_status(pm, replay.output_path, run))
    assert count_rows_per_version(replay.output_path) == [2, 2, 2]
    assert sensors.read_latest_status(spark, replay.output_path).count() == 6


@pytest.mark.parametrize(
    ("start", "table"),
    [
        (correlation.start_window_correlation, "sensor_messages"),
        (network.start_merged_windows, "sensor_messages"),
        (network.start_feed_health, "sensor_messages"),
        (network.start_windows_with_grace, "sensor_messages"),
        (running.start_running_correlation, "sensor_messages"),
        (sensors.start_drop_resends, "weather_readings"),
        (sensors.start_sensor_sessions, "weather_readings"),
        (sensors.start_latest_status, "pm_readings"),
        (alerts.start_unhealthy_alerts, "pm_readings"),
    ],
)
def test_new_checkpoint_is_rejected_when_output_belongs_to_another_run(
    spark, tmp_path, start, table
):
    replay = Replay(spark)
    source = replay.stream(make_df(table, []), F.lit(0))
    replay.play(lambda run: start(source, replay.output_path, run))
    with pytest.raises(FileExistsError, match="output of another run"):
        start(source, replay.output_path, StreamRun(str(tmp_path)))


def test_feed_health_counts_replayed_batch_once(spark, late_messages):
    replay = Replay(spark)
    messages = replay.stream(late_messages, F.col("batch_id"))
    replay_with_crash(replay, network.start_feed_health, messages)
    health_df = network.read_feed_health(spark, replay.output_path)
    assert_rows(
        health_df.agg(F.sum("messages"), F.sum("keyless"), F.sum("accepted")),
        [(6, 1, 5)],
    )


def test_grace_period_bounds_are_inclusive(spark):
    message_log = make_message_log(
        [
            make_message(WEATHER, 0, 10.0),
            make_message(PM, 139, 7.0, delay=-69),
            make_message(PM, 140, 8.0, delay=-70),
            make_message(WEATHER, 0, 20.0, batch=1, delay=70),
            make_message(WEATHER, 9, 99.0, batch=1, delay=61.001),
        ]
    )
    replay = Replay(spark, signal_end=True)
    messages = replay.stream(message_log, F.col("batch_id"))
    windows_query, _ = replay_with_crash(
        replay, network.start_windows_with_grace, messages
    )
    assert_rows(
        spark.read.parquet(f"{replay.output_path}/windows"),
        [
            (label(0), 15.0, 50.0, None, None, 2, 0),
            (label(130), None, None, 7.0, 50.0, 0, 1),
        ],
    )
    rejected_df = spark.read.parquet(f"{replay.output_path}/set-aside")
    assert_rows(rejected_df.select("message_id"), [(2,), (4,)])
    assert count_state_rows(windows_query) == 0


def test_resends_are_deduplicated_and_state_is_evicted(spark):
    rows = [
        make_reading("a", 0, 0.0),
        make_reading("a", 119.9, 5.0, delay=-60),
        make_reading("a", 0, -0.0, delay=60),
        make_reading("a", 0, 1.0, delay=60),
        make_reading("a", 1, 2.0, delay=60.1),
        make_reading("", 900, 3.0),
    ]
    replay = Replay(spark, signal_end=True)
    weather = replay.stream(make_df("weather_readings", rows), split_deliveries_at(60))
    (query,) = replay_with_crash(replay, sensors.start_drop_resends, weather)
    deduplicated_df = sensors.read_unique_readings(spark, replay.output_path)
    assert_rows(deduplicated_df, [rows[index][:4] for index in (0, 1, 3, 5)])
    assert count_state_rows(query) == 0


def test_late_reading_merges_two_sessions_after_restart(spark):
    rows = [
        *[
            make_reading("a", 0, 1.0),
            make_reading("a", 100, 2.0),
            make_reading("a", 90, 6.0, delay=50),
        ],
        *[
            make_reading("b", 50, 1.0),
            make_reading("b", 140, 3.0),
            make_reading("b", 230.001, 5.0),
        ],
    ]
    replay = Replay(spark, signal_end=True)
    weather = replay.stream(make_df("weather_readings", rows), split_deliveries_at(120))
    replay_with_crash(replay, sensors.start_sensor_sessions, weather)
    assert_rows(
        spark.read.parquet(replay.output_path),
        [
            ("a", START, timestamp_at(minutes=100), 3, 3.0),
            ("b", timestamp_at(minutes=50), timestamp_at(minutes=140), 2, 2.0),
            ("b", rows[5][1], rows[5][1], 1, 5.0),
        ],
    )


def test_older_reading_does_not_overwrite_latest_status(spark):
    rows = [
        *[make_reading("a", 200, 60.0), make_reading("a", 190, 1.0, delay=30)],
        *[
            make_reading("b", 20, 5.0),
            make_reading("c", 19, 5.0),
            make_reading("c", 9000, 1.0, delay=-8000),
        ],
    ]
    replay = Replay(spark)
    pm = replay.stream(make_df("pm_readings", rows), split_deliveries_at(210))
    replay_with_crash(replay, sensors.start_latest_status, pm)
    status_df = sensors.read_latest_status(spark, replay.output_path)
    assert_rows(
        status_df.select("sensor_id", "air_quality_level", "stale"),
        [("a", "unhealthy", False), ("b", "good", False), ("c", "good", True)],
    )


def test_open_alert_is_restored_after_restart(spark):
    levels = [55.4, 60.0, 40.0, 90.0, 35.5, 35.4, 50.0, 56.0]
    rows = [make_reading("a", 300 * step, level) for step, level in enumerate(levels)]
    rows += [make_reading("a", 600, 1.0, delay=60)]
    replay = Replay(spark, signal_end=True)
    pm = replay.stream(
        make_df("pm_readings", rows),
        split_deliveries_at(1000) + split_deliveries_at(1300),
    )

    def start_job(run):
        return alerts.start_unhealthy_alerts(pm, replay.output_path, run)

    replay.play(start_job, deliveries=2)
    assert_rows(
        alerts.read_alerts(spark, replay.output_path),
        [("a", timestamp_at(hours=5), None, 2, 60.0)],
    )
    replay_with_crash(replay, alerts.start_unhealthy_alerts, pm)
    assert_rows(
        alerts.read_alerts(spark, replay.output_path),
        [
            ("a", timestamp_at(hours=5), timestamp_at(hours=25), 4, 90.0),
            ("a", timestamp_at(hours=35), None, 1, 56.0),
        ],
    )


def test_district_window_waits_for_slower_stream(spark, as_if_large):
    locations_df = make_df(
        "sensor_id string, district string", [("w", "Süd"), ("p", "Süd")]
    )
    weather_rows = [
        make_reading("w", 1, 10.0),
        make_reading("w", 9, 20.0),
        make_reading("w", 5000, 1.0),
    ]
    pm_rows = [
        make_reading("p", 2, 4.0),
        make_reading("p", 3, 6.0, delay=59),
        make_reading("x", 3, 7.0),
    ]
    replay = Replay(spark, signal_end=True)
    weather = replay.stream(make_df("weather_readings", weather_rows), F.lit(0))
    pm = replay.stream(make_df("pm_readings", pm_rows), 1 + split_deliveries_at(30))
    (query,) = replay_with_crash(
        replay, districts.start_district_alignment, weather, pm, locations_df
    )
    output_df = spark.read.parquet(replay.output_path)
    assert_rows(output_df, [("Süd", START, 2, 2, 15.0, 99.0, 5.0, 99.0)])
    assert count_state_rows(query) == 0


def test_each_reading_is_in_four_sliding_windows(spark, as_if_large):
    locations_df = make_df("sensor_id string, district string", [("a", "Süd")])
    rows = [make_reading("a", 15, 30.0), make_reading("a", 14, 10.0, delay=60)]
    replay = Replay(spark, signal_end=True)
    pm = replay.stream(make_df("pm_readings", rows), split_deliveries_at(30))
    (query,) = replay_with_crash(
        replay, districts.start_sliding_air_quality, pm, locations_df
    )
    expected_means = {-45: 10.0, -30: 20.0, -15: 20.0, 0: 20.0, 15: 30.0}
    output_df = spark.read.parquet(replay.output_path).select(
        "window_start", "avg_pm2_5"
    )
    assert_rows(
        output_df,
        [(timestamp_at(minutes=start), mean) for start, mean in expected_means.items()],
    )
    assert count_state_rows(query) == 0


@pytest.mark.parametrize("threshold", ["-1", "10m"])
@pytest.mark.parametrize(
    ("start", "feeds", "windows"),
    [
        (districts.start_district_alignment, [WEATHER, PM], 1),
        (districts.start_sliding_air_quality, [PM], 4),
    ],
)
def test_district_state_does_not_grow_with_sensor_count(
    spark, start, feeds, windows, threshold
):
    sensor_ids = [str(sensor) for sensor in range(50)]
    locations_df = make_df(
        "sensor_id string, district string",
        [(sensor_id, "Süd") for sensor_id in sensor_ids],
    )
    rows = [make_reading(sensor_id, 1, 10.0) for sensor_id in sensor_ids]
    replay = Replay(spark, signal_end=True)
    streams = [
        replay.stream(make_df(f"{feed.name}_readings", rows), F.lit(0))
        for feed in feeds
    ]
    queries = []

    def start_job(run):
        queries.append(start(*streams, locations_df, replay.output_path, run))
        return queries

    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        replay.play(start_job)
    operators_by_batch = [
        progress.stateOperators for progress in queries[0].recentProgress
    ]
    assert (
        max(
            sum(operator.numRowsTotal for operator in operators)
            for operators in operators_by_batch
        )
        == windows
    )
    assert [row[2] for row in spark.read.parquet(replay.output_path).collect()] == [
        50
    ] * windows
