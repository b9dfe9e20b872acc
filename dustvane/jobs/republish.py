"""Repair and republish quarantined messages."""

from pyspark.sql import DataFrame, SparkSession

from dustvane.operators.execution import cached
from dustvane.operators.repair import REPAIRED_TYPE, with_repairs
from dustvane.sources.files import escape_glob_path
from dustvane.sources.tables import SCHEMAS
from dustvane.sources.topics import MessageChannel
from dustvane.sources.versioned import VersionedTable
from dustvane.streaming.run import StreamRun

_QUARANTINE_SCHEMA = f"{SCHEMAS['sensor_messages']}, reason string"


def republish_repaired(
    spark: SparkSession, quarantine_path: str, sink: MessageChannel, state_path: str
) -> DataFrame:
    """Republish the quarantined messages that can be repaired, with their original keys.

    The quarantine table is not modified. Returns a ledger, stored under ``state_path``, of every
    attempted message and its repair, if any. A rerun processes only new messages. If a run fails
    just after publishing, a folder sink still receives them once, but a broker receives them twice.
    """
    run = StreamRun(f"{state_path}/checkpoint", None)
    ledger_path = f"{state_path}/ledger"
    ledger = VersionedTable(
        spark, ledger_path, f"{_QUARANTINE_SCHEMA}, repaired {REPAIRED_TYPE}"
    )

    def republish_batch(batch_df: DataFrame, batch_id: int) -> None:
        if ledger.holds(batch_id):
            return
        with cached(
            with_repairs(batch_df.join(ledger.read(), "message_id", "left_anti"))
        ) as attempted_df:
            repaired_df = attempted_df.dropna(subset="repaired").select(
                "repaired.*", "msg_key"
            )
            sink.publish(repaired_df, delivery_id=f"{run.job_id(spark)}-{batch_id}")
            ledger.append(batch_id, attempted_df)

    quarantine_df = spark.readStream.schema(_QUARANTINE_SCHEMA).parquet(
        escape_glob_path(quarantine_path)
    )
    run.writer(quarantine_df, ledger_path).foreachBatch(
        republish_batch
    ).start().awaitTermination()
    return ledger.read()
