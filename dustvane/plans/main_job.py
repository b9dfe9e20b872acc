"""Plans for the streaming and batch variants of the main job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dustvane.feeds import DISTRIBUTED, PM, SINGLE_NODE, WEATHER, ExecutionMode
from dustvane.jobs.benchmark import benchmark_modes
from dustvane.jobs.publish import correlate_files
from dustvane.operators.messages import accepted_readings
from dustvane.operators.windows import CORRELATION, correlated_batches
from dustvane.sources.json_lines import export_lines
from dustvane.sources.results import read_results
from dustvane.sources.scratch import new_scratch_path
from dustvane.sources.tables import Tables
from dustvane.streaming.correlation import replay_log, start_window_correlation
from dustvane.streaming.recovery import simulate_crash_recovery
from dustvane.streaming.replay import Replay, assign_delivery_by_arrival
from dustvane.streaming.run import TRIGGER_INTERVAL


def _replay_batches(
    spark: SparkSession, data_dir: str, mode: ExecutionMode
) -> DataFrame:
    output_path = new_scratch_path(spark, "output")
    replay_log(Tables(spark, data_dir).payloads, output_path, mode)
    return read_results(spark, output_path, mode)


def stream_window_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the message log batch by batch; return the aligned, correlated output windows."""
    return _replay_batches(spark, data_dir, SINGLE_NODE)


def stream_window_correlation_partitioned(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Stream the message log in distributed mode, with four partitions per batch."""
    return _replay_batches(spark, data_dir, DISTRIBUTED)


def execution_mode_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark the stream in both modes and report each mode's throughput and the speedup."""
    scratch_dir = new_scratch_path(spark, "benchmark")
    paths = [
        f"{scratch_dir}/{name}" for name in ("single", "distributed", "summary.csv")
    ]
    return benchmark_modes(Tables(spark, data_dir).payloads, *paths)


def stream_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt the stream mid-batch, restart it and summarize each batch's output directory."""
    tables = Tables(spark, data_dir)
    replay = Replay(spark)
    median_batch_id = (
        tables.messages.agg(F.percentile_approx("batch_id", 0.5, 100)).first()[0] or 0
    )
    simulate_crash_recovery(
        replay, replay.stream_batches(tables.payloads), stop_at=median_batch_id
    )
    return (
        read_results(spark, replay.output_path)
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("output_rows"),
            F.count_distinct("window_start").alias("unique_windows"),
            F.min("window_start").alias("first_window"),
            F.max("window_start").alias("last_window"),
            F.sum("weather_record_count").alias("weather_records"),
            F.sum("pm_record_count").alias("pm_records"),
            F.max(CORRELATION).alias(CORRELATION),
        )
    )


def live_topic_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a live run: subscribe first, trigger every 5 seconds and assign new batch ids.

    A watched directory replaces the broker. Once the job is running, the log is written to it in
    two deliveries, without its original batch ids. ``dustvane stream`` runs the same job on Kafka.
    """
    message_log = Tables(spark, data_dir).messages.drop("batch_id")
    replay = Replay(spark, trigger_interval=TRIGGER_INTERVAL)
    messages = replay.stream(
        message_log, assign_delivery_by_arrival(message_log, "arrived_at", deliveries=2)
    )
    replay.play(lambda run: start_window_correlation(messages, replay.output_path, run))
    return read_results(spark, replay.output_path)


def files_to_window_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run end to end: publish both feeds' files, consume them as one batch, write its windows."""
    tables = Tables(spark, data_dir)
    output_path = new_scratch_path(spark, "output")
    weather_path, pm_path = (export_lines(tables.lines(feed)) for feed in (WEATHER, PM))
    correlate_files(spark, weather_path, pm_path, output_path)
    return read_results(spark, output_path)


def batch_window_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the main job's output for the whole message log in one pass, without streaming."""
    return correlated_batches(
        accepted_readings(Tables(spark, data_dir).payloads), SINGLE_NODE
    )


def partitioned_window_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch variant in distributed mode with four partitions, recording that count."""
    return correlated_batches(
        accepted_readings(Tables(spark, data_dir).payloads), DISTRIBUTED
    )
