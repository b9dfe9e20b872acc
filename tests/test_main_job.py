import json
import logging
import re
from pathlib import Path

import pytest

from dustvane.feeds import PM, SINGLE_NODE, WEATHER, ExecutionMode
from dustvane.jobs.benchmark import benchmark_modes
from dustvane.jobs.publish import correlate_files
from dustvane.operators.messages import accepted_readings
from dustvane.operators.windows import correlated_batches
from dustvane.plans import main_job
from dustvane.sources.results import read_results
from dustvane.sources.topics import EARLIEST, LATEST, MessageFolder
from dustvane.streaming import correlation
from dustvane.streaming.correlation import start_window_correlation, write_batches
from dustvane.streaming.recovery import simulate_crash_recovery
from dustvane.streaming.replay import Replay
from dustvane.streaming.run import StreamRun
from tests.building import label, make_message, make_message_log, make_payload
from tests.comparing import assert_rows

# Temperature, humidity, PM2.5 and PM10 every five seconds. Each window's
# temperature-humidity index falls on a rounding tie.
SAMPLE = [
    (21.4, 62.1, 14.2, 31.6),
    (21.7, 61.8, 15.1, 32.8),
    (22.1, 60.9, 16.4, 34.1),
    (22.5, 60.2, 17.0, 35.7),
    (22.9, 59.8, 18.3, 37.2),
    (23.2, 59.1, 19.1, 38.4),
    (23.6, 58.7, 20.5, 40.1),
    (24.0, 58.2, 21.0, 41.3),
    (24.3, 57.9, 22.2, 42.9),
    (24.7, 57.4, 23.0, 44.0),
]

# (batch ID, weather event times, PM event times), with times in seconds.
SPLIT_BATCHES = [
    (0, [0, 11], [1]),
    (1, [5, 60], [6, 12, 60]),
    (2, [70], []),
    (7, [100], [100, 100]),
    (10, [2, 200], [3, 200]),
]
SPLIT_OUTPUT = [
    (0, label(0), 1, 1, None),
    (1, label(0), 1, 1, 1.0),
    (1, label(60), 1, 1, 1.0),
    (7, label(100), 1, 2, None),
    (10, label(0), 1, 1, 1.0),
    (10, label(200), 1, 1, 1.0),
]


def make_sample_readings():
    weather_messages = [
        make_message(WEATHER, 5 * i, *row[:2]) for i, row in enumerate(SAMPLE)
    ]
    pm_messages = [make_message(PM, 5 * i, *row[2:]) for i, row in enumerate(SAMPLE)]
    return accepted_readings(make_message_log(weather_messages + pm_messages))


def make_split_log():
    return make_message_log(
        make_message(feed, second, float(second), batch=batch_id)
        for batch_id, *seconds_by_feed in SPLIT_BATCHES
        for feed, event_seconds in zip((WEATHER, PM), seconds_by_feed)
        for second in event_seconds
    )


def assert_split_output(spark, output_path: str) -> None:
    columns = [
        "weather_record_count",
        "pm_record_count",
        "temperature_pm25_correlation",
    ]
    result_df = read_results(spark, output_path).select(
        "batch_id", "window_start", *columns
    )
    assert_rows(result_df, SPLIT_OUTPUT)
    batch_dirs = {
        path.name for path in Path(output_path.removeprefix("file:")).glob("[!._]*")
    }
    assert batch_dirs == {"batch_0", "batch_1", "batch_7", "batch_10"}


def test_sample_readings_produce_expected_window_aggregates():
    means = [
        (21.55, 61.95, 24.648, 14.65, 32.2),
        (22.3, 60.55, 25.328, 16.7, 34.9),
        (23.05, 59.45, 26.023, 18.7, 37.8),
        (23.8, 58.45, 26.723, 20.75, 40.7),
        (24.5, 57.65, 27.383, 22.6, 43.45),
    ]
    expected = [
        (0, label(10 * i), *row, 2, 2, 1.0, "single_node")
        for i, row in enumerate(means)
    ]
    assert_rows(
        correlated_batches(make_sample_readings(), SINGLE_NODE), expected, tolerance=0
    )


def test_replay_commits_once_per_batch_and_keeps_late_readings(spark, caplog):
    replay = Replay(spark)
    messages_df = replay.stream_batches(make_split_log())
    with caplog.at_level(logging.INFO, logger="dustvane"):
        replay.play(
            lambda run: start_window_correlation(messages_df, replay.output_path, run)
        )
    assert_split_output(spark, replay.output_path)
    assert "Batch 10: 2 windows written" in caplog.messages
    commits = Path(replay.output_path.removeprefix("file:")).parent.glob(
        "checkpoint/commits/[0-9]*"
    )
    assert len(list(commits)) == len(SPLIT_BATCHES)


def test_restart_reprocesses_only_interrupted_batch(spark):
    replay = Replay(spark)
    messages_df = replay.stream_batches(make_split_log())
    assert simulate_crash_recovery(replay, messages_df, stop_at=2) == [0, 1, 7, 7, 10]
    assert_split_output(spark, replay.output_path)


def test_json_output_has_sorted_keys_and_explicit_nulls(tmp_path):
    messages_df = make_message_log([make_message(WEATHER, 0), make_message(PM, 1)])
    write_batches(accepted_readings(messages_df), str(tmp_path))
    (part_file,) = tmp_path.glob("batch_0/part-*")
    record = json.loads(part_file.read_text())
    assert list(record) == sorted(record)
    assert len(record) == 11
    assert record["temperature_pm25_correlation"] is None


def test_cluster_mode_distributes_batch_across_partitions(tmp_path):
    assert write_batches(
        make_sample_readings(), str(tmp_path), ExecutionMode("trio", 3)
    ) == ([0], 5)
    partitions = [
        part_file.read_text().splitlines()
        for part_file in tmp_path.glob("batch_0/part-*")
    ]
    assert sorted(map(len, partitions)) == [1, 2, 2]
    assert {
        json.loads(line)["spark_partitions"]
        for partition in partitions
        for line in partition
    } == {3}


def test_cluster_mode_partition_count_applies_to_every_shuffle(monkeypatch):
    def get_executed_plan(df, _):
        return df._jdf.queryExecution().executedPlan().toString()

    monkeypatch.setattr(correlation, "write_batch_folders", get_executed_plan)
    plan = write_batches(make_sample_readings(), "unused", ExecutionMode("trio", 3))
    assert re.findall(r"Exchange \w+\(.*?(\d+)\),", plan) == ["3"] * 3


def test_benchmark_times_both_modes_with_separate_outputs(tmp_path):
    paths = [str(tmp_path / name) for name in ("single", "distributed", "summary.csv")]
    distributed, single = sorted(
        benchmark_modes(make_split_log(), *paths, partitions=2).collect()
    )
    for row, name in ((single, "single_node"), (distributed, "distributed_4_workers")):
        assert row[:8] == (name, name, 6, 4, 4, label(0), label(200), 1.0)
        assert row.throughput_records_per_second == round(6 / row.elapsed_seconds, 3)
        assert row.speedup == round(distributed[-2] / single[-2], 3)
    csv_rows = [line.split(",") for line in Path(paths[2]).read_text().splitlines()]
    assert csv_rows == [
        list(single.asDict())[:10],
        *[[*map(str, row[:10])] for row in (single, distributed)],
    ]
    with pytest.raises(FileExistsError, match="another run"):
        benchmark_modes(make_split_log(), *paths)


def test_pipeline_rerun_overwrites_output(spark, tmp_path):
    weather_path, pm_path, output_path = (
        tmp_path / name for name in ("weather.json", "pm.json", "output")
    )
    weather_path.write_text(
        "\n".join(make_payload(WEATHER, second) for second in (0, 10))
    )
    for pm_seconds, expected_windows in [((0, 10), 2), ((10, 20), 1), ((30,), 0)]:
        pm_path.write_text("\n".join(make_payload(PM, second) for second in pm_seconds))
        assert (
            correlate_files(spark, str(weather_path), str(pm_path), str(output_path))
            == expected_windows
        )
        assert read_results(spark, str(output_path)).count() == expected_windows


def test_live_run_assigns_batch_ids_in_arrival_order(spark, tmp_path):
    early_messages = [make_message(WEATHER, 0, batch=7), make_message(PM, 1, batch=8)]
    late_messages = [
        make_message(feed, 2, batch=7, delay=60) for feed in (WEATHER, PM, PM)
    ]
    make_message_log(early_messages + late_messages).write.parquet(
        str(tmp_path / "sensor_messages.parquet")
    )
    result_df = main_job.live_topic_run(spark, str(tmp_path))
    assert_rows(
        result_df.select("batch_id", "window_start", "pm_record_count"),
        [(0, label(0), 1), (1, label(0), 2)],
    )


@pytest.mark.parametrize(
    ("start", "seconds"), [(LATEST, [10, 20]), (EARLIEST, [0, 10, 20])]
)
def test_starting_offsets_apply_only_to_new_checkpoint(spark, tmp_path, start, seconds):
    topics = MessageFolder(str(tmp_path / "topics"))
    output_path = str(tmp_path / "output")
    run = StreamRun(str(tmp_path / "state"), trigger_interval=None)
    for second, starting_offsets in ((0, start), (10, LATEST), (20, EARLIEST)):
        topics.publish(
            make_message_log([make_message(WEATHER, second), make_message(PM, second)])
        )
        messages_df = topics.subscribe(spark, run.checkpoint_path, starting_offsets)
        start_window_correlation(messages_df, output_path, run).awaitTermination()
    assert_rows(
        read_results(spark, output_path).select("window_start"),
        zip(map(label, seconds)),
    )


def test_stream_started_before_any_publisher_processes_new_messages(spark, tmp_path):
    topics = MessageFolder(str(tmp_path / "topics"))
    output_path = str(tmp_path / "output")
    run = StreamRun(str(tmp_path / "state"), trigger_interval="100 milliseconds")
    query = start_window_correlation(topics.stream(spark), output_path, run)
    try:
        topics.publish(
            make_message_log(
                [make_message(WEATHER, 0), make_message(PM, 1, batch=9)]
            ).coalesce(1)
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        read_results(spark, output_path).select("batch_id", "window_start"),
        [(0, label(0))],
    )
