"""Tests for message validation and publishing. All malformed payloads and lines are synthetic."""

import pytest

from dustvane.feeds import PM, WEATHER
from dustvane.jobs.archive import quarantine
from dustvane.jobs.publish import publish_files
from dustvane.operators.messages import inspect_messages, weather_readings
from dustvane.session import scoped_settings
from dustvane.sources import topics
from tests.building import START, timestamp_at, make_df, make_message_log
from tests.comparing import assert_rows


def weather(
    sensor='"w"', time='"2026-01-01T05:30:15+05:30"', temperature="21.4", more=""
) -> bytes:
    fields = f'"sensor_id": {sensor}, "timestamp": {time}, "temperature": {temperature}'
    return f'{{{fields}, "humidity": 62.1{more}}}'.encode()


def make_weather_log(payloads):
    return make_message_log(
        [(WEATHER.topic, b"\xff", payload, START, 0) for payload in payloads]
    )


INVALID_MEASURES = (
    "null",
    '"abc"',
    '"true"',
    '"1d"',
    '"0x1p3"',
    '"NaN"',
    "NaN",
    "1e19",
    "[1]",
    '""',
)
PAYLOADS_BY_REJECT_REASON = {
    None: [
        weather(),
        weather(sensor="null"),
        weather(more=', "extra": NaN, "pm10": "other feed"'),
        weather(temperature='"junk"', more=', "temperature": -500'),
        weather(temperature="9.9e18"),
        b" \n" + weather() + b"\t",
    ],
    "no_value": [None],
    "not_json_object": [
        b"",
        b"5",
        weather()[:-1],
        weather() + b" x",
        weather().replace(b"w", b"\xff"),
    ],
    "missing_field": [
        b"{}",
        weather().replace(b"humidity", b"Humidity"),
        b'{"in": ' + weather() + b"}",
    ],
    "bad_measure": [
        weather(temperature=value, time="null") for value in INVALID_MEASURES
    ],
    "bad_timestamp": [
        weather(time=value) for value in ("null", "20260101", '"2026-02-30"')
    ],
}


def test_each_message_gets_first_matching_reject_reason():
    expected = [
        (payload, reason)
        for reason, payloads in PAYLOADS_BY_REJECT_REASON.items()
        for payload in payloads
    ]
    inspected_df = inspect_messages(
        make_weather_log(payload for payload, _ in expected)
    )
    assert_rows(inspected_df.select("msg_value", "reason"), expected)


def test_readings_are_typed_and_enriched():
    payloads = [
        weather(),
        weather("7", temperature='" 2e1 "'),
        weather('""', temperature="true"),
    ]
    columns = ["sensor_id", "event_time", "window_start", "temperature"]
    timestamps = timestamp_at(seconds=15), "2026-01-01T00:00:10Z"
    assert_rows(
        weather_readings(make_weather_log(payloads)).select(
            *columns, "temperature_humidity_index"
        ),
        [
            ("w", *timestamps, 21.4, 24.505),
            ("7", *timestamps, 20.0, 23.105),
            ("", *timestamps, 1.0, 4.105),
        ],
    )


def test_quarantine_preserves_raw_bytes(spark, tmp_path):
    messages = [
        (WEATHER.topic, b"w", weather(), START, 3),
        (WEATHER.topic, b"\x00\xfe", b"\xff\x8b", START, 3),
        (WEATHER.topic.title(), None, weather(), START, 3),
    ]
    quarantine(make_message_log(messages), str(tmp_path / "rejected"))
    assert_rows(
        spark.read.parquet(str(tmp_path / "rejected")),
        [(1, *messages[1], "not_json_object"), (2, *messages[2], "unknown_topic")],
    )


def test_publish_assigns_message_keys_and_reports_skipped_lines(spark, tmp_path):
    key_by_line = {
        '{"sensor_id": " S\\u00fcd", "x": NaN}': " Süd".encode(),
        '{"sensor_id": "a", "sensor_id": 12}': b"12",
        '{"sensor_id": null}': None,
        '{"sensor_id": ""}': None,
        '{"Sensor_id": "a", "in": {"sensor_id": "b"}}': b"pm_sensor",
        "{}": b"pm_sensor",
    }
    source = tmp_path / "gateway.json"
    lines = [f"\N{NO-BREAK SPACE} {line}\t" for line in key_by_line] + [
        "",
        "  ",
        "[]",
        '{"cut": ',
    ]
    source.write_bytes("\r\n".join(lines).encode())
    sink = topics.MessageFolder(str(tmp_path / "topics"))

    report = publish_files(spark, str(source), PM, sink, topic="trial")

    assert (report.sent, report.blank, report.malformed) == (6, 2, 2)
    assert report.first_malformed_file.endswith("gateway.json")
    expected = [("trial", key, line.encode()) for line, key in key_by_line.items()]
    assert_rows(sink.read(spark).select("topic", "msg_key", "msg_value"), expected)


def test_skipped_lines_keep_file_line_numbers_across_partitions(spark, tmp_path):
    malformed_lines = {
        2: (" [1] ", "not_object", "expected an object, found a JSON array"),
        3: ("-Infinity", "not_object", "expected an object, found a JSON number"),
        150: ('{"a": "cut', "invalid_json", "a string is not closed"),
        151: ('{"a": "cut', "invalid_json", "a string is not closed"),
        152: (
            '{"a": [1',
            "invalid_json",
            "the line ends before its brackets are closed",
        ),
        300: ("{'a': 1}", "invalid_json", "strings need double quotes"),
        301: ("{}{}", "invalid_json", "text follows a closing bracket"),
        302: (
            '1, "value": 2',
            "invalid_json",
            "the line does not start with an object",
        ),
        400: (
            '{"a": +INF}',
            "invalid_json",
            "a name, value or separator is missing or misspelled",
        ),
    }
    lines = [
        (
            malformed_lines[line_no][0]
            if line_no in malformed_lines
            else "{}" * (line_no % 2)
        )
        for line_no in range(1, 401)
    ]
    files = [tmp_path / f"{name}.json" for name in "ab"]
    for file in files:
        file.write_text("\n".join(lines))
    sink = topics.MessageFolder(str(tmp_path / "topics"))
    skipped_path = str(tmp_path / "skipped")
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        publish_files(spark, f"{tmp_path}/*.json", PM, sink, skipped_path=skipped_path)
    expected = [
        ("pm", f"file:{file}", line_no, *error)
        for file in files
        for line_no, error in malformed_lines.items()
    ]
    assert_rows(spark.read.parquet(skipped_path), expected)


def test_publish_raises_on_missing_file(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        publish_files(
            spark, str(tmp_path / "absent"), PM, topics.MessageFolder(str(tmp_path))
        )


def test_kafka_url_subscribes_to_both_topics_at_latest_offsets():
    assert topics.open_channel("kafka://a:1,b:2").read_options(min_partitions=64) == {
        "kafka.bootstrap.servers": "a:1,b:2",
        "subscribe": "weather-sensors,particulate-matter",
        "startingOffsets": "latest",
        "minPartitions": "64",
    }


def test_kafka_records_round_trip_through_message_schema():
    schema = "key binary, value binary, topic string, timestamp timestamp"
    messages_df = topics.from_kafka_records(make_df(schema, [(b"k", b"v", "t", START)]))
    assert messages_df.dtypes == make_df(topics.MESSAGE_SCHEMA, []).dtypes
    kafka_record = topics.to_kafka_records(messages_df).first()
    assert kafka_record.asDict() == {"topic": "t", "key": b"k", "value": b"v"}
