"""Benchmark the main job in both execution modes on the same messages."""

import time
from dataclasses import replace

from pyspark.sql import DataFrame

from dustvane.analytics.runs import with_speedup
from dustvane.feeds import DISTRIBUTED, SINGLE_NODE, ExecutionMode
from dustvane.jobs.report import report_on_runs
from dustvane.streaming.correlation import replay_log


def benchmark_modes(
    message_log: DataFrame,
    single_path: str,
    distributed_path: str,
    report_path: str,
    partitions: int = DISTRIBUTED.partitions,
) -> DataFrame:
    """Replay a message log in each execution mode in turn and report on each run's output.

    Each run uses a new checkpoint and fails if its path already contains output. The two summary
    rows are written to the CSV file ``report_path`` and returned with the speedup. The first run
    includes session warm-up time, so a fair comparison needs a log that takes minutes to replay.
    """

    def time_replay(output_path: str, mode: ExecutionMode) -> float:
        start_time = time.perf_counter()
        replay_log(message_log, output_path, mode)
        return time.perf_counter() - start_time

    single_seconds = time_replay(single_path, SINGLE_NODE)
    distributed_seconds = time_replay(
        distributed_path, replace(DISTRIBUTED, partitions=partitions)
    )
    paths = single_path, distributed_path, report_path
    summaries = report_on_runs(
        message_log.sparkSession, *paths, single_seconds, distributed_seconds
    )
    return with_speedup(summaries).drop("comparison_id")
