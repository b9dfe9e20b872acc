"""Fault injection to verify that the main job recovers without losing or duplicating a batch."""

import logging

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dustvane.streaming.correlation import start_window_correlation
from dustvane.streaming.replay import Replay
from dustvane.streaming.run import StreamRun

log = logging.getLogger(__name__)


def simulate_crash_recovery(
    replay: Replay, messages: DataFrame, stop_at: int
) -> list[int]:
    """Inject a failure into a replay of the main job, then restart it and run to completion.

    The failure occurs after the first batch with an ID of at least ``stop_at`` is written, but
    before it is committed. A final restart runs with no new input. Return the batch IDs in write
    order, or raise ``RuntimeError`` if any batch other than the interrupted one was written twice.
    """
    written_ids: list[int] = []
    interrupted_ids: list[int] = []

    def record_and_fail_once(batch_ids: list[int]) -> None:
        written_ids.extend(batch_ids)
        if not interrupted_ids and any(batch_id >= stop_at for batch_id in batch_ids):
            interrupted_ids.extend(batch_ids)
            raise InterruptedError("planned interruption of a recovery rehearsal")

    def start_job(run: StreamRun) -> StreamingQuery:
        return start_window_correlation(
            messages, replay.output_path, run, after_write=record_and_fail_once
        )

    try:
        replay.play(start_job)
    except StreamingQueryException:
        if not interrupted_ids:
            raise
        log.info("Interrupted after writing batch %d; restarting", interrupted_ids[0])
        replay.play(start_job)
    replay.play(start_job)

    if len(written_ids) != len(set(written_ids)) + len(interrupted_ids):
        raise RuntimeError(
            f"recovery did not resume at batch {interrupted_ids}: wrote {written_ids}"
        )
    return written_ids
