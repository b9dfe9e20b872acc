"""The main job: per micro-batch, average both feeds by window and correlate them."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dustvane.feeds import MEASURES, SINGLE_NODE, ExecutionMode
from dustvane.operators.messages import accepted_readings
from dustvane.operators.windows import WINDOW_SECONDS, correlated_batches
from dustvane.session import scoped_settings, get_shuffle_partitions
from dustvane.sources.results import BatchWriteResult, write_batch_folders
from dustvane.streaming.replay import Replay
from dustvane.streaming.run import StreamRun, get_logged_batch_id

log = logging.getLogger(__name__)


def write_batches(
    readings: DataFrame,
    output_path: str,
    mode: ExecutionMode = SINGLE_NODE,
    window_seconds: int = WINDOW_SECONDS,
    default_batch_id: int = 0,
) -> BatchWriteResult:
    """Write one output directory per ``batch_id`` in a single Spark job.

    Batches with no window containing both feeds are skipped. Rewriting a batch overwrites its
    directory, so retries are idempotent. ``mode.partitions`` sets both the number of window
    aggregation tasks and the number of files. Readings with a null ``batch_id`` are assigned
    ``default_batch_id``.
    """
    spark = readings.sparkSession
    # The plan has no joins or skew, so AQE would only add the overhead of one job per stage.
    settings = {
        "spark.sql.shuffle.partitions": str(
            mode.partitions or get_shuffle_partitions(spark)
        ),
        "spark.sql.adaptive.enabled": "false",
    }
    # Fill in the batch ID last so every micro-batch reuses the aggregation's generated code.
    results = correlated_batches(readings, mode, window_seconds).fillna(
        {"batch_id": default_batch_id}
    )
    with scoped_settings(spark, settings):
        return write_batch_folders(results, output_path)


def start_window_correlation(
    messages: DataFrame,
    output_path: str,
    run: StreamRun,
    mode: ExecutionMode = SINGLE_NODE,
    window_seconds: int = WINDOW_SECONDS,
    after_write: Callable[[list[int]], None] | None = None,
) -> StreamingQuery:
    """Start the main job on a stream of messages. It refuses the output of another run.

    It keeps no state: a late reading counts in the batch that brings it, so a window can recur.
    Messages of a replayed log keep their ``batch_id``; live ones take that of their micro-batch.
    ``after_write`` gets the ids of the written batches before Spark records them as done.
    """

    def process_batch(readings: DataFrame, micro_batch_id: int) -> None:
        result = write_batches(
            readings, output_path, mode, window_seconds, micro_batch_id
        )
        if result.batch_ids:
            formatted_ids = ", ".join(map(str, result.batch_ids))
            log.info("Batch %s: %d windows written", formatted_ids, result.rows)
        else:
            log.info(
                "Micro-batch %d: no window holds both feeds, nothing written",
                micro_batch_id,
            )
        if after_write:
            after_write(result.batch_ids)

    readings = accepted_readings(messages).select(
        get_logged_batch_id(messages), "event_time", *MEASURES
    )
    return run.writer(readings, output_path).foreachBatch(process_batch).start()


def replay_log(
    message_log: DataFrame, output_path: str, mode: ExecutionMode = SINGLE_NODE
) -> None:
    """Run the main job over a stored log, with one trigger for each logged batch."""
    replay = Replay(message_log.sparkSession)
    messages = replay.stream_batches(message_log)
    replay.play(lambda run: start_window_correlation(messages, output_path, run, mode))
