"""Stateful streaming jobs, each run by replaying a stored table in arrival order."""

from pyspark.sql import DataFrame, SparkSession

from dustvane.operators.history import sensor_districts
from dustvane.sources.tables import Tables
from dustvane.streaming import alerts, districts, network, running, sensors
from dustvane.streaming.replay import Replay, assign_delivery_by_arrival


def _stream_readings(replay: Replay, readings: DataFrame) -> DataFrame:
    return replay.stream(readings, assign_delivery_by_arrival(readings, "received_at"))


def _stream_messages(replay: Replay, tables: Tables) -> DataFrame:
    return replay.stream(
        tables.payloads, assign_delivery_by_arrival(tables.messages, "arrived_at")
    )


def stream_merged_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate both topics into one row per window, updated as late data arrives."""
    replay = Replay(spark)
    messages = _stream_messages(replay, Tables(spark, data_dir))
    replay.play(
        lambda run: network.start_merged_windows(messages, replay.output_path, run)
    )
    return network.read_merged_windows(spark, replay.output_path)


def stream_windows_with_grace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each window once after a one-minute grace period, and quarantine later readings."""
    replay = Replay(spark, signal_end=True)
    messages = _stream_messages(replay, Tables(spark, data_dir))
    replay.play(
        lambda run: network.start_windows_with_grace(messages, replay.output_path, run)
    )
    return spark.read.parquet(f"{replay.output_path}/windows")


def stream_running_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative correlation across all windows after each batch."""
    replay = Replay(spark)
    messages = replay.stream_batches(Tables(spark, data_dir).payloads)
    replay.play(
        lambda run: running.start_running_correlation(messages, replay.output_path, run)
    )
    return running.read_running_correlation(spark, replay.output_path)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track input volume and rejection rate per topic and minute while the stream runs."""
    replay = Replay(spark)
    messages = _stream_messages(replay, Tables(spark, data_dir))
    replay.play(
        lambda run: network.start_feed_health(messages, replay.output_path, run)
    )
    return network.read_feed_health(spark, replay.output_path)


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream of live weather readings."""
    replay = Replay(spark)
    weather = _stream_readings(replay, Tables(spark, data_dir).weather)
    replay.play(
        lambda run: sensors.start_drop_resends(weather, replay.output_path, run)
    )
    return sensors.read_unique_readings(spark, replay.output_path)


def stream_district_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the weather and particulate streams on district and 10-minute window, across batches."""
    tables = Tables(spark, data_dir)
    replay = Replay(spark, signal_end=True)
    weather = _stream_readings(replay, tables.weather)
    pm = _stream_readings(replay, tables.pm)
    lookup_df = sensor_districts(tables.sensors, tables.sites)
    output = replay.output_path
    replay.play(
        lambda run: districts.start_district_alignment(
            weather, pm, lookup_df, output, run
        )
    )
    return spark.read.parquet(output)


def stream_sliding_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute air quality per district over a one-hour window that slides every 15 minutes."""
    tables = Tables(spark, data_dir)
    replay = Replay(spark, signal_end=True)
    pm = _stream_readings(replay, tables.pm)
    lookup_df = sensor_districts(tables.sensors, tables.sites)
    output = replay.output_path
    replay.play(
        lambda run: districts.start_sliding_air_quality(pm, lookup_df, output, run)
    )
    return spark.read.parquet(output)


def stream_sensor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each weather sensor's live readings for uptime metrics."""
    replay = Replay(spark, signal_end=True)
    weather = _stream_readings(replay, Tables(spark, data_dir).weather)
    replay.play(
        lambda run: sensors.start_sensor_sessions(weather, replay.output_path, run)
    )
    return spark.read.parquet(replay.output_path)


def stream_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each particulate sensor's latest reading and level, and whether it is inactive."""
    replay = Replay(spark)
    pm = _stream_readings(replay, Tables(spark, data_dir).pm)
    replay.play(lambda run: sensors.start_latest_status(pm, replay.output_path, run))
    return sensors.read_latest_status(spark, replay.output_path)


def stream_unhealthy_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open an alert when a sensor reports unhealthy air; clear it once it is back to moderate."""
    replay = Replay(spark, signal_end=True)
    pm = _stream_readings(replay, Tables(spark, data_dir).pm)
    replay.play(lambda run: alerts.start_unhealthy_alerts(pm, replay.output_path, run))
    return alerts.read_alerts(spark, replay.output_path)
