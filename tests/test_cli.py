import json
from datetime import date

import pytest

from dustvane.cli import main
from dustvane.feeds import FEEDS, PM, WEATHER
from dustvane.jobs.loads import HourlyWeather
from dustvane.streaming.network import read_feed_health
from dustvane.streaming.sensors import read_latest_status
from tests.building import (
    make_df,
    label,
    make_message,
    make_message_log,
    make_payload,
    make_reading,
)
from tests.comparing import assert_rows


def dustvane(*args: str, **options) -> None:
    main(
        [
            *args,
            *[f"--{name.replace('_', '-')}={value}" for name, value in options.items()],
        ]
    )


def publish(base_dir, offsets_seconds) -> None:
    for feed in FEEDS:
        input_path = base_dir / f"{feed.name}.json"
        input_path.write_text(
            "\n".join(
                make_payload(feed, offset, float(offset)) for offset in offsets_seconds
            )
        )
        dustvane("publish", feed.name, input_path=input_path, sink=base_dir / "topics")


def stream(base_dir, name: str, *args: str) -> None:
    paths = {
        "output_path": base_dir / name,
        "checkpoint_path": base_dir / f"{name}-checkpoint",
    }
    dustvane(*args, "--available-now", source=base_dir / "topics", **paths)


def test_publish_stream_and_report_end_to_end(tmp_path, capsys):
    publish(tmp_path, [0, 10, 20])
    stream(tmp_path, "solo", "stream")
    publish(tmp_path, [30, 40])
    stream(tmp_path, "solo", "stream")
    stream(tmp_path, "cluster", "stream", "--partitions=3")
    assert len(list(tmp_path.glob("cluster/batch_0/part-*"))) == 3
    report_path = tmp_path / "reports" / "summary.csv"
    dustvane(
        "report",
        single_path=tmp_path / "solo",
        distributed_path=tmp_path / "cluster",
        single_elapsed_seconds=10,
        distributed_elapsed_seconds=4,
        output_csv=report_path,
    )

    window_range = f"{label(0)},{label(40)}"
    assert report_path.read_bytes().decode().split("\r\n") == [
        "execution_name,execution_modes_found,output_records,batches,unique_windows,first_window,"
        "last_window,avg_correlation,elapsed_seconds,throughput_records_per_second",
        f"single_node,single_node,5,2,5,{window_range},1.0,10.0,0.5",
        f"distributed_4_workers,distributed_4_workers,5,1,5,{window_range},1.0,4.0,1.25",
        "",
    ]
    assert "speedup | 2.5" in " ".join(capsys.readouterr().out.split())


def test_report_handles_malformed_records_and_missing_runs(tmp_path):
    batch_dir = tmp_path / "run [1]" / "restored" / "batch_0"
    batch_dir.mkdir(parents=True)
    records = [
        {"temperature_pm25_correlation": r, "execution_mode": mode, "batch_id": "0"}
        for r, mode in [
            (0.5, "b"),
            (0.5, "a"),
            (0.5, None),
            (-1, 4),
            (-1.0, "a"),
            (None, "a"),
        ]
    ]
    # Inject malformed records: a blank line, truncated JSON and a non-object value.
    (batch_dir / "part-0").write_text(
        "\n".join([*map(json.dumps, records), "", '{"cut', "[]", "{}"])
    )
    (batch_dir / "copy-of-part-0").write_text("{}")
    report_path = tmp_path / "summary.csv"
    report_path.write_text("an earlier report")

    run_paths = {
        "single_path": tmp_path / "run [1]",
        "distributed_path": tmp_path / "absent",
    }
    dustvane(
        "report", **run_paths, distributed_elapsed_seconds=10, output_csv=report_path
    )

    assert report_path.read_text().splitlines()[1:] == [
        'single_node,"a, b",7,0,0,,,-0.1,,',
        "distributed_4_workers,,0,0,0,,,,10.0,",
    ]


def test_watch_messages_writes_feed_health(spark, tmp_path):
    publish(tmp_path, [0, 10])
    stream(tmp_path, "health", "watch-messages", "feed-health")
    counts_df = read_feed_health(spark, str(tmp_path / "health")).select(
        "topic", "accepted"
    )
    assert_rows(counts_df, [(WEATHER.topic, 2), (PM.topic, 2)])


@pytest.mark.parametrize(
    "job", ["merged-windows", "running-correlation", "feed-health"]
)
def test_empty_trigger_writes_manifest_but_no_data_files(tmp_path, job):
    publish(tmp_path, [])
    stream(tmp_path, "table", "watch-messages", job)
    assert list(tmp_path.glob("table/**/_manifest-1.json"))
    assert not list(tmp_path.glob("table/**/*.parquet"))


def test_table_commands_write_expected_output(spark, tmp_path):
    for name in ("weather_readings", "pm_readings"):
        rows = [make_reading("a", 0, 1.0), make_reading("a", 24 * 60, 2.0)]
        make_df(name, rows).write.parquet(str(tmp_path / f"{name}.parquet"))

    def run_command(*args: str, **options) -> str:
        dustvane(*args, tables=tmp_path, output_path=tmp_path / args[0], **options)
        return str(tmp_path / args[0])

    checkpoint_dir = tmp_path / "state"
    status_path = run_command(
        "watch-readings",
        "latest-status",
        "--available-now",
        checkpoint_path=checkpoint_dir,
    )
    assert read_latest_status(spark, status_path).first()["pm2_5"] == 2.0
    hourly_weather = HourlyWeather(spark, run_command("load", "weather", "2026-01-02"))
    assert hourly_weather.applied_loads == [date(2026, 1, 2)]
    assert (
        spark.read.parquet(run_command("backfill", last_date="2026-01-01")).count() == 1
    )
    assert spark.read.parquet(run_command("query", "pm_window_means")).count() == 2


def test_missing_input_exits_with_error_message(tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        dustvane("publish", "pm", input_path=tmp_path / "absent", sink=tmp_path)
    assert "no input at" in capsys.readouterr().err


def test_stream_rejects_output_directory_from_another_run(tmp_path, capsys):
    (tmp_path / "taken" / "batch_0").mkdir(parents=True)
    with pytest.raises(SystemExit, match="1"):
        stream(tmp_path, "taken", "stream", "--distributed")
    assert "output of another run" in capsys.readouterr().err


def test_stream_processes_repaired_messages(tmp_path):
    uppercase_topic_messages = [
        (feed.topic.upper(), *make_message(feed, 0)[1:]) for feed in FEEDS
    ]
    make_message_log(uppercase_topic_messages).write.parquet(
        str(tmp_path / "sensor_messages.parquet")
    )
    dustvane("quarantine", tables=tmp_path, output_path=tmp_path / "held")
    dustvane(
        "repair",
        quarantine_path=tmp_path / "held",
        state_path=tmp_path / "state",
        sink=tmp_path / "topics",
    )
    stream(tmp_path, "output", "stream", "--distributed")
    (part_file,) = tmp_path.glob("output/batch_0/part-*")
    assert json.loads(part_file.read_text())["spark_partitions"] == 4
