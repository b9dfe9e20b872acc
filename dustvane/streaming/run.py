"""Checkpoint, trigger, watermark and end-of-input handling shared by all streaming jobs."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from dustvane.feeds import Feed
from dustvane.functions.utc import HOUR
from dustvane.operators.history import arrival_delay, filter_identified
from dustvane.sources.files import FileStore

TRIGGER_INTERVAL = "5 seconds"

# A reading is live if it is ingested within this many seconds of its event time.
MAX_LIVE_DELAY_SECONDS = HOUR

_JOB_FILE = "_job_id"
_END_OF_INPUT_TIMESTAMP = "TIMESTAMP '9999-12-30 00:00:00Z'"


@dataclass(frozen=True)
class StreamRun:
    """Run configuration for a streaming job. Restarting with the same values resumes the job.

    If ``trigger_interval`` is ``None``, the job processes all available data and stops.
    ``end_signal_path`` is a directory; writing a line of text to it signals the end of input,
    which finalizes all windows still waiting for late readings.
    """

    checkpoint_path: str
    trigger_interval: str | None = TRIGGER_INTERVAL
    end_signal_path: str | None = None

    def part(self, query_name: str) -> "StreamRun":
        """Return a copy with a separate checkpoint for one query of a multi-query job."""
        return replace(self, checkpoint_path=f"{self.checkpoint_path}/{query_name}")

    def job_id(self, spark: SparkSession) -> str:
        """Return an ID that is stable for the lifetime of the checkpoint."""
        store = FileStore(spark, self.checkpoint_path)
        return store.remembered(
            f"{self.checkpoint_path}/{_JOB_FILE}", lambda: uuid.uuid4().hex
        )

    def writer(self, stream: DataFrame, output_path: str) -> DataStreamWriter:
        """Claim ``output_path`` and return a writer with this run's checkpoint and trigger.

        Raise ``FileExistsError`` if the output belongs to another run. Batch IDs reset with a new
        checkpoint, so new batches would overwrite that run's or be skipped as already committed.
        """
        claim_output(stream.sparkSession, output_path, self.job_id(stream.sparkSession))
        writer = stream.writeStream.option("checkpointLocation", self.checkpoint_path)
        if self.trigger_interval is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.trigger_interval)

    def append_to(self, stream: DataFrame, table_path: str) -> StreamingQuery:
        """Start appending the stream to a Parquet table with exactly-once semantics."""
        writer = self.writer(stream, table_path).outputMode("append")
        return writer.format("parquet").start(table_path)

    def with_watermark(
        self, stream: DataFrame, metric_name: str, tolerance_seconds: int
    ) -> DataFrame:
        """Add a watermark on ``event_time`` with enough delay that no row is dropped as late.

        Rows must be in arrival order, with event times within ``tolerance_seconds`` of arrival.
        A row then lags the max event time by at most twice the tolerance, and clock skew can't
        advance the watermark too far. Query progress reports the max event time as ``metric_name``.
        """
        sentinel_time = F.expr(_END_OF_INPUT_TIMESTAMP)
        if self.end_signal_path is not None:
            # Each line is parsed as a row of nulls. Avoid literals: in a signal-only batch, the
            # optimizer would also propagate those constants to rows read from the state store.
            reader = stream.sparkSession.readStream.schema(stream.schema)
            signals = reader.json(self.end_signal_path)
            stream = stream.union(
                signals.withColumn(
                    "event_time", F.greatest("event_time", sentinel_time)
                )
            )
        watermarked = stream.withWatermark(
            "event_time", f"{2 * tolerance_seconds + 1} seconds"
        )
        # observe() blocks predicate pushdown, so downstream filters can't drop a signal before it
        # advances the watermark.
        return watermarked.observe(metric_name, F.max("event_time")).where(
            F.col("event_time") < sentinel_time
        )

    def live(self, readings: DataFrame, feed: Feed) -> DataFrame:
        """Apply :func:`filter_live_readings` to a stream and add a watermark."""
        return self.with_watermark(
            filter_live_readings(readings, feed), feed.name, MAX_LIVE_DELAY_SECONDS
        )


def claim_output(spark: SparkSession, output_path: str, job_id: str) -> None:
    """Mark a directory as owned by ``job_id``. Raise unless it is new, empty or already its own."""
    store = FileStore(spark, output_path)
    marker_path = f"{output_path}/{_JOB_FILE}"
    has_unowned_data = not store.exists(marker_path) and store.names_in(output_path)
    if has_unowned_data or store.remembered(marker_path, lambda: job_id) != job_id:
        raise FileExistsError(
            f"{output_path} holds the output of another run; "
            "resume that run with its own checkpoint, or choose a new output path"
        )


def filter_live_readings(readings: DataFrame, feed: Feed) -> DataFrame:
    """Return identified readings ingested within an hour of their event time."""
    return filter_identified(readings, feed).where(
        F.abs(arrival_delay()) <= MAX_LIVE_DELAY_SECONDS
    )


def drain(batch: DataFrame) -> None:
    """Evaluate an already written micro-batch with the noop sink so Spark commits its state."""
    batch.write.format("noop").mode("append").save()


def as_queries(
    queries: StreamingQuery | Sequence[StreamingQuery],
) -> list[StreamingQuery]:
    """Normalize a single query or a sequence of queries to a list."""
    return list(queries) if isinstance(queries, Sequence) else [queries]


def get_logged_batch_id(messages: DataFrame) -> Column:
    """Return the logged ``batch_id``, or null for live messages. Replays must not split a batch."""
    batch_id = F.col("batch_id") if "batch_id" in messages.columns else F.lit(None)
    return batch_id.cast("bigint").alias("batch_id")
