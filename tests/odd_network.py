"""Synthetic sensor network tables with nulls, duplicates, ties and boundary values."""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from dustvane.feeds import FEEDS
from dustvane.operators.records import RECORD_TYPES
from tests.building import make_arrow_table, timestamp_at, label

SITES = [
    (1, "Süd", "rural", 10.0, 179.99),
    (2, "Süd", None, 10.0, -179.99),
    (3, "Süd", "unknown", 10.0, 180.0),
    (4, "all", "traffic", 10.0, 180.0),
    (-5, "", "", 80.0, 0.0),
    (6, None, "rural", 80.1, 0.0),
    (7, "unknown", "rural", math.nan, None),
]
SENSORS = [
    *[("hub", 1, "combined", "x"), ("", 1, None, None), ("é", 1, "pm", "unknown")],
    *[
        ("a", 2, "pm", "x"),
        ("A", 3, "pm", "y"),
        ("a ", 4, "pm", "y"),
        ("b", -5, "pm", ""),
    ],
    *[
        ("c", 6, "pm", "x"),
        ("d", 7, "pm", "x"),
        ("e", 99, "pm", "x"),
        ("f", None, "pm", "x"),
    ],
    ("silent", 1, "weather", "x"),
]
COMPARISONS = [
    (1, "one", "two", 10.0, 4.0),
    (2, "one", "one", math.nan, math.inf),
    (3, "absent", "one/deeper", 0.0, -1.0),
    (4, "", "two", 1e9, None),
]
SENDER_IDS = ["hub"] * 6 + [sensor[0] for sensor in SENSORS[:-1]] + ["stranger", None]
BOUNDARY_VALUES = [-0.0, 0.0, -35.0, 12.0, 35.4, 55.4, 60.0, 100.0, 1000.0]


def readings(rng: random.Random) -> list[tuple]:
    def make_measurement() -> float | None:
        invalid_value = rng.choice([None, math.nan, math.inf, -math.inf])
        candidates = [
            round(rng.gauss(40, 20), 1),
            rng.choice(BOUNDARY_VALUES),
            invalid_value,
        ]
        return rng.choices(candidates, [30, 4, 1])[0]

    rows = []
    for _ in range(3000):
        base_time = timestamp_at(
            minutes=rng.randrange(0, 3000, 15),
            microseconds=rng.choice([0, 0, 0, -1, 1]),
        )
        delay = rng.choices([0, 10, -3600, 3600, 3601, 48 * 3600], [20, 5, 1, 1, 1, 1])[
            0
        ]
        event_time = rng.choices(
            [base_time, None, datetime(1969, 12, 31, 23, 59, 59, 5)], [60, 1, 1]
        )[0]
        received_at = base_time + timedelta(seconds=delay)
        rows.append(
            (
                rng.choice(SENDER_IDS),
                event_time,
                make_measurement(),
                make_measurement(),
                received_at,
            )
        )
    flatline_rows = [
        ("hub", timestamp_at(hours=60 + 3 * step), 36.0, 40.0, timestamp_at(hours=61))
        for step in range(7)
    ]
    return rows + flatline_rows + rows[:200] + flatline_rows[:1] * 300


def make_fuzzed_json(fields: dict, rng: random.Random) -> str:
    for name in list(fields):
        if rng.random() < 0.08:
            fields[name] = rng.choice([None, "", "text", " 7.5", True, 3, [1], -2.5])
        elif rng.random() < 0.02:
            del fields[name]
    text = json.dumps(fields, ensure_ascii=rng.random() < 0.5)
    mutated_text = rng.choice([f" {text}\t", text[:-1], text + text, "", "{}", "[]"])
    return mutated_text if rng.random() < 0.13 else text


def make_random_payload(feed, rng: random.Random) -> str:
    timestamp = timestamp_at(seconds=rng.randrange(-100, 100)).isoformat() + rng.choice(
        ["", "Z", ".5-00:01"]
    )
    measures = {name: round(rng.gauss(30, 20), 2) for name in feed.measures}
    return make_fuzzed_json(
        {"sensor_id": rng.choice(SENDER_IDS), "timestamp": timestamp, **measures}, rng
    )


def messages(rng: random.Random) -> list[tuple]:
    rows = []
    for i in range(900):
        feed = rng.choice(FEEDS)
        arrival_seconds = rng.randrange(100)
        topic = rng.choices([feed.topic, feed.topic.upper(), ""], [30, 1, 1])[0]
        value = make_random_payload(feed, rng).encode() if rng.random() < 0.97 else None
        key = rng.choice([b"hub", b"", None, "é".encode()])
        rows.append(
            (
                -i,
                topic,
                key,
                value,
                timestamp_at(seconds=arrival_seconds),
                10**10 * (arrival_seconds // 30) - 1,
            )
        )
    return rows


def result_lines(rng: random.Random) -> list[tuple]:
    def make_record() -> str:
        values_by_type = {
            "bigint": rng.randrange(3),
            "int": 4,
            "double": rng.choice([1.5, 1.501, 1.503]),
        }
        fields = {
            name: values_by_type.get(data_type, "mode")
            for name, data_type in RECORD_TYPES.items()
        }
        return make_fuzzed_json(
            fields | {"window_start": label(10 * rng.randrange(25))}, rng
        )

    roots = ["one", "one", "two", "two", "one/deeper", "", "unreported"]
    paths = ["batch_0/part-0", "part-1", "a/b/part-", "part-2/other", "Part-3"]
    return [
        (rng.choice(roots), rng.choice(paths), line_number, make_record())
        for line_number in range(1200)
    ]


def write_tables(output_dir: Path, seed: int = 0) -> None:
    rng = random.Random(seed)
    tables = {
        "sensors": SENSORS,
        "sites": SITES,
        "run_comparisons": COMPARISONS,
        "sensor_messages": messages(rng),
        "result_lines": result_lines(rng),
        "reference_readings": [
            (
                sensor_id,
                timestamp_at(minutes=minutes),
                None,
                None,
                [30.0, 0.0, math.nan, None][minutes % 4],
                60.0,
            )
            for sensor_id in ("a", "", "stranger")
            for minutes in range(0, 3000, 15)
        ],
    }
    for feed in FEEDS:
        payloads = [make_random_payload(feed, rng) for _ in range(150)] * 2
        tables[f"{feed.name}_lines"] = [
            (rng.choice("aA"), *line) for line in enumerate(payloads, 1)
        ]
        tables[f"{feed.name}_readings"] = readings(rng)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), output_dir / f"{name}.parquet")
