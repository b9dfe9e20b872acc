"""Replay stored tables through a streaming job to backfill its output or test a change.

A table is partitioned into *deliveries*, which executors stage in parallel. Each delivery is then
moved into the job's input directory and becomes one micro-batch, regardless of its file count.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dustvane.session import scoped_settings, get_shuffle_partitions
from dustvane.sources.files import FileStore
from dustvane.sources.scratch import new_scratch_path
from dustvane.streaming.run import StreamRun, as_queries

DELIVERIES = 3

# Small row groups let Spark split one staged file across several tasks.
_ROW_GROUP_BYTES = 2 * 2**20
# Hadoop's default local rename spawns a process per file; this checkpoint manager avoids that.
_LOCAL_CHECKPOINT_FILES = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"

StartJob = Callable[[StreamRun], StreamingQuery | Sequence[StreamingQuery]]


def assign_delivery_by_arrival(
    df: DataFrame, arrival_col: str, deliveries: int = DELIVERIES
) -> Column:
    """Return a delivery ID that buckets rows by approximate quantiles of ``arrival_col``."""
    arrival_micros = F.unix_micros(arrival_col)
    quantiles = [i / deliveries for i in range(1, deliveries)]
    if not quantiles:
        return F.lit(0)
    boundaries = (
        df.agg(F.percentile_approx(arrival_micros, quantiles, 100)).first()[0] or []
    )
    return sum(
        ((arrival_micros >= boundary).cast("int") for boundary in boundaries), F.lit(0)
    )


class Replay:
    """A replay with its own input paths, checkpoint and ``output_path`` in shared scratch space.

    With ``signal_end``, the job receives an end-of-input signal so that it finalizes its windows.
    """

    def __init__(
        self,
        spark: SparkSession,
        signal_end: bool = False,
        trigger_interval: str = "0 seconds",
    ) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark, "replay")
        self._store = FileStore(spark, self._folder)
        self._sources = 0
        self._moves: dict[int, list[tuple[str, str]]] = {}
        self._signals = f"{self._folder}/signals" if signal_end else None
        if self._signals:
            self._store.make_folder(self._signals)
        self._run = StreamRun(
            f"{self._folder}/checkpoint", trigger_interval, self._signals
        )
        self.output_path = f"{self._folder}/output"

    def stream(self, df: DataFrame, delivery_col: Column) -> DataFrame:
        """Stage ``df`` and stream it in ascending order of the integer ``delivery_col``."""
        self._sources += 1
        staging_path, input_path = (
            f"{self._folder}/{name}-{self._sources}" for name in ("staged", "inbox")
        )
        writer = df.withColumn("delivery", delivery_col).write.partitionBy("delivery")
        writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(staging_path)

        self._store.make_folder(input_path)
        for name in self._store.names_in(staging_path):
            delivery_id = int(name.removeprefix("delivery="))
            self._moves.setdefault(delivery_id, []).append(
                (f"{staging_path}/{name}", f"{input_path}/{delivery_id}")
            )
        return self._spark.readStream.schema(df.schema).parquet(
            input_path, recursiveFileLookup=True
        )

    def stream_batches(self, message_log: DataFrame) -> DataFrame:
        """Stream a log's topics and values, with one micro-batch per logged batch."""
        return self.stream(
            message_log.select("topic", "msg_value", "batch_id"), F.col("batch_id")
        )

    def play(self, start_job: StartJob, deliveries: int | None = None) -> None:
        """Start the job, process up to ``deliveries`` pending deliveries (default: all), and stop.

        Calling this again restarts the job from its checkpoint.
        """
        with scoped_settings(self._spark, self._settings()):
            queries = as_queries(start_job(self._run))

        def process_available() -> None:
            for query in queries:
                query.processAllAvailable()

        try:
            process_available()
            for delivery_id in sorted(self._moves)[:deliveries]:
                for staging_path, target_path in self._moves.pop(delivery_id):
                    self._store.rename(staging_path, target_path)
                process_available()
            if self._signals and not self._moves:
                # One micro-batch advances the watermark; the next emits the finalized windows.
                for _ in range(2):
                    self._signal_end()
                    process_available()
        finally:
            for query in queries:
                query.stop()

    def _signal_end(self) -> None:
        """Write the end-of-input signal via a temp file so the job never reads a partial write."""
        temp_path = f"{self._folder}/signal"
        self._store.write_text(temp_path, "end of input\n")
        self._store.rename(temp_path, f"{self._signals}/{uuid.uuid4().hex}")

    def _settings(self) -> dict[str, str]:
        settings = {
            "spark.sql.shuffle.partitions": str(get_shuffle_partitions(self._spark)),
            "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        }
        if self._store.is_local:
            settings["spark.sql.streaming.checkpointFileManagerClass"] = (
                _LOCAL_CHECKPOINT_FILES
            )
        return settings
