"""Test repair and republishing of quarantined messages. All malformed payloads are synthetic."""

import json
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from dustvane.feeds import PM, WEATHER
from dustvane.jobs.republish import republish_repaired
from dustvane.operators.messages import accepted_readings, rejected_messages
from dustvane.operators.repair import with_repairs
from dustvane.plans import ingest
from dustvane.sources.topics import MessageFolder
from tests.building import START, timestamp_at, label, make_message_log
from tests.comparing import assert_rows, collect_rows

VALID_WEATHER_PAYLOAD = {
    "sensor_id": "a",
    "timestamp": label(5),
    "temperature": 1.5,
    "humidity": 2,
}
AS_WEATHER, AS_PM = (
    (feed.topic, "a", timestamp_at(seconds=5), 1.5, 2.0) for feed in (WEATHER, PM)
)
PM_MEASURES = {"sensor_id": "a", "timestamp": label(5), "PM2_5": "1,5", "pm10": 2}
CASES = [
    ("Weather-Sensors", VALID_WEATHER_PAYLOAD, AS_WEATHER),
    (
        WEATHER.topic,
        VALID_WEATHER_PAYLOAD | {"humidity": None, "Humidity": 2},
        AS_WEATHER,
    ),
    (WEATHER.topic, VALID_WEATHER_PAYLOAD | {"temperature": " 1,50"}, AS_WEATHER),
    (WEATHER.topic, VALID_WEATHER_PAYLOAD | {"timestamp": 1767225605}, AS_WEATHER),
    (PM.topic, VALID_WEATHER_PAYLOAD, AS_WEATHER),
    (WEATHER.topic, PM_MEASURES, AS_PM),
    (WEATHER.topic, PM_MEASURES | {"humidity": 2}, None),
    ("air", VALID_WEATHER_PAYLOAD, None),
    (WEATHER.topic, {"Humidity": 2} | VALID_WEATHER_PAYLOAD | {"humidity": None}, None),
    (WEATHER.topic, VALID_WEATHER_PAYLOAD | {"temperature": "1,000,5"}, None),
    *[
        (WEATHER.topic, VALID_WEATHER_PAYLOAD | {"timestamp": time}, None)
        for time in ("1767225605", 1767225605.0, 176722560)
    ],
]


def make_rejected_messages(cases):
    messages = [
        (topic, b"\xffkey", json.dumps(payload).encode(), START, 0)
        for topic, payload, _ in cases
    ]
    unrecoverable = [(PM.topic, None, value, START, 0) for value in (b"{'a'", None)]
    return rejected_messages(make_message_log(unrecoverable + messages))


def test_repairs_only_supported_errors():
    repaired = (
        with_repairs(make_rejected_messages(CASES))
        .select("message_id", "repaired.*")
        .drop("msg_value")
    )
    outcomes = [None, None, *[outcome for _, _, outcome in CASES]]
    assert_rows(
        repaired,
        [
            (message_id, *(outcome or [None] * 5))
            for message_id, outcome in enumerate(outcomes)
        ],
    )


def test_repair_preserves_other_payload_fields():
    extra_fields = {
        'q"\\': '1,5 "é"\n',
        "nested": {"Upper": [1.50, None, "]"]},
        "É": 1767225605,
    }
    repair_results = with_repairs(
        make_rejected_messages(
            [("WEATHER-SENSORS", VALID_WEATHER_PAYLOAD | extra_fields, None)]
        )
    )
    (row,) = repair_results.dropna(subset="repaired").collect()
    assert json.loads(row.repaired.msg_value) == VALID_WEATHER_PAYLOAD | extra_fields


def test_republish_is_idempotent_after_failure(spark, tmp_path):
    class FailAfterPublishSink(MessageFolder):
        def publish(self, messages, delivery_id=None) -> None:
            super().publish(messages, delivery_id)
            raise InterruptedError("planned failure")

    quarantine_dir, state_dir, topics_dir = (
        str(tmp_path / name) for name in ("quarantine", "state", "topics")
    )
    make_rejected_messages(CASES[:2]).write.parquet(quarantine_dir)
    with pytest.raises(StreamingQueryException, match="planned failure"):
        republish_repaired(
            spark, quarantine_dir, FailAfterPublishSink(topics_dir), state_dir
        )
    make_rejected_messages(CASES).write.mode("append").parquet(quarantine_dir)
    for _ in range(2):
        audit_log = republish_repaired(
            spark, quarantine_dir, MessageFolder(topics_dir), state_dir
        )
        assert audit_log.count() == len(CASES) + 2

    published = MessageFolder(topics_dir).read(spark)
    expected = [(outcome[0], b"\xffkey") for _, _, outcome in CASES if outcome]
    assert_rows(accepted_readings(published).select("topic", "msg_key"), expected)
    assert published.count() == len(expected)


def test_replay_covers_all_quarantined_sample_messages(spark, medium_tables):
    repair_results = ingest.replay_repaired_messages(spark, medium_tables)
    quarantined = ingest.quarantine_messages(spark, medium_tables)
    assert_rows(
        repair_results.select("message_id", "reason"),
        collect_rows(quarantined.select("message_id", "reason")),
    )
    recovered_by_reason = Counter(
        row.reason for row in repair_results.collect() if row.recovered
    )
    assert {
        "unknown_topic",
        "missing_field",
        "bad_timestamp",
    } <= recovered_by_reason.keys()
    assert not {"no_value", "not_json_object"} & recovered_by_reason.keys()
