"""Builders for small test inputs. Timestamps are naive datetimes in UTC."""

import json
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dustvane.feeds import Feed
from dustvane.operators.windows import COUNT_COLUMNS, MEAN_COLUMNS
from dustvane.sources.tables import SCHEMAS

START = datetime(2026, 1, 1)
SITE_HOURS_SCHEMA = "site_id bigint, hour bigint, temperature double, humidity double, pm2_5 double, pm10 double"


def timestamp_at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def label(seconds: float) -> str:
    return f"{timestamp_at(seconds=seconds).isoformat()}Z"


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table. ``schema`` is a table name from ``SCHEMAS`` or a DDL string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(schema: str, rows) -> DataFrame:
    return SparkSession.active().createDataFrame(make_arrow_table(schema, rows))


def make_payload(
    feed: Feed,
    seconds: float,
    first_measure: float = 20.0,
    second_measure: float = 50.0,
) -> str:
    measures = dict(zip(feed.measures, (first_measure, second_measure)))
    return json.dumps(
        {"sensor_id": f"{feed.name}-1", "timestamp": label(seconds), **measures}
    )


def make_message(
    feed: Feed, seconds: float, *measures: float, batch=0, delay=0.0
) -> tuple:
    value = make_payload(feed, seconds, *measures).encode()
    return feed.topic, b"key", value, timestamp_at(seconds=seconds + delay), batch


def make_message_log(messages) -> DataFrame:
    return make_df(
        "sensor_messages", [(i, *message) for i, message in enumerate(messages)]
    )


def make_reading(
    sensor_id, minutes: float, first_measure: float, second_measure=99.0, delay=0.0
) -> tuple:
    return (
        sensor_id,
        timestamp_at(minutes=minutes),
        first_measure,
        second_measure,
        timestamp_at(minutes=minutes + delay),
    )


def make_result_line(root, window_start, batch_id=0, mean=1.0, count=1) -> tuple:
    values = dict.fromkeys(MEAN_COLUMNS, mean) | dict.fromkeys(COUNT_COLUMNS, count)
    return (
        root,
        "part-0",
        1,
        json.dumps({"window_start": window_start, "batch_id": batch_id, **values}),
    )
