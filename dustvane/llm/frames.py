"""Shared DataFrame helpers for corpus operators: document keys, checkpoints and skew handling."""

import pickle
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dustvane.operators.execution import fits_broadcast
from dustvane.session import scoped_settings, get_shuffle_partitions
from dustvane.sources.files import FileStore
from dustvane.sources.parquet import create_table
from dustvane.sources.scratch import materialize, new_scratch_path

DOC_TYPE = "struct<doc_id: bigint, content: bigint>"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ARROW_BATCH_ROWS = 256
_CHECKPOINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 * 2**20),
}


def document_key(*extra_cols: str) -> Column:
    """Build the ``doc`` key from the document id and a hash of the text and ``extra_cols``.

    The key distinguishes documents that share an id and is safe to join on even if the id is null.
    """
    return (
        F.struct("doc_id", F.xxhash64("text", *extra_cols)).cast(DOC_TYPE).alias("doc")
    )


def pack_row(frame: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct(frame["*"]).alias("row")


def unpack_row(frame: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpack the ``row`` struct and append ``extra_cols``, replacing fields of the same name."""
    field_names = [
        name
        for name in frame.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return frame.select(
        *[F.col("row")[name].alias(name) for name in field_names], *extra_cols
    )


def checkpoint_step(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared checkpoint directory and clean up its upstream shuffle files.

    Arrow batches are capped by size, so Python workers get small batches even for long texts.
    """
    with scoped_settings(frame.sparkSession, _CHECKPOINT_CONF):
        return materialize(frame)


@contextmanager
def stored_for_now(frame: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint like :func:`checkpoint_step`, but delete the files on exit.

    Use this for a large intermediate result that is only read by actions inside the ``with`` block.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, "step")
    try:
        with scoped_settings(spark, _CHECKPOINT_CONF):
            yield create_table(frame, path)
    finally:
        FileStore(spark, path).discard_own(path)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size with its class definition, which executors may lack."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def count_chunks(total: float | None, chunk_size: int) -> int:
    """Return the number of chunks of at most ``chunk_size`` needed for ``total``, at least one."""
    return max(1, int(-(-(total or 0) // chunk_size)))


def salted_join(
    frame: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join ``frame`` to a ``lookup`` with few rows per key, salting hot keys to reduce skew.

    A lookup within the broadcast threshold is broadcast. Otherwise each row of a hot key gets a
    hash-based salt, and the key's lookup rows are replicated for each salt value. Only the most
    frequent keys are salted, four per shuffle partition, so no other key can exceed a quarter of an
    average partition. ``sizes`` optionally provides the precomputed row ``count`` for each key.
    """
    spark, keys = frame.sparkSession, list(keys)
    if fits_broadcast(lookup):
        return frame.join(F.broadcast(lookup), keys, how)
    num_partitions = get_shuffle_partitions(spark)
    sizes = frame.groupBy(*keys).count() if sizes is None else sizes
    top_keys = (
        sizes.where(F.col("count") > _ARROW_BATCH_ROWS)
        .orderBy(F.desc("count"))
        .limit(4 * num_partitions)
    )
    salts_per_hot_key = F.least(
        F.ceil(F.col("count") / _ARROW_BATCH_ROWS), F.lit(num_partitions)
    )
    hot_keys = top_keys.select(*keys, salts_per_hot_key.alias("lanes")).toArrow()
    if not hot_keys.num_rows:
        return frame.join(lookup, keys, how)

    def add_salt(join_side: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = join_side.join(
            F.broadcast(spark.createDataFrame(hot_keys)), keys, "left"
        )
        return with_salt_counts.withColumn("lane", salt).drop("lanes")

    num_salts = F.coalesce("lanes", F.lit(1))
    salted_frame = add_salt(frame, F.pmod(F.xxhash64(*frame.columns), num_salts))
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_frame.join(replicated_lookup, [*keys, "lane"], how).drop("lane")


def with_exclusive_prefix_sum(
    frame: DataFrame,
    group_col: str,
    sort_hash: Column,
    tiebreak_col: str,
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add a column summing ``amount`` over preceding rows with the same non-null ``group_col``.

    Rows are ordered by the 64-bit ``sort_hash``, then by ``tiebreak_col``. The leading bits of the
    hash split each group into buckets that exchange only their totals, so no task processes a whole
    group. ``frame`` is read twice and should be checkpointed.
    """
    bucket_bits = get_shuffle_partitions(frame.sparkSession).bit_length()
    bucketed = frame.withColumns(
        {"draw": sort_hash, "lane": F.shiftright(sort_hash, 64 - bucket_bits)}
    )

    def sum_preceding(value: Column, window) -> Column:
        return (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    bucket_totals = bucketed.groupBy(group_col, "lane").agg(
        F.sum(amount).alias("total")
    )
    preceding_buckets_sum = sum_preceding(
        F.col("total"), Window.partitionBy(group_col).orderBy("lane")
    )
    bucket_offsets = bucket_totals.select(
        group_col, "lane", preceding_buckets_sum.alias("lane_start")
    )
    preceding_rows_sum = sum_preceding(
        amount, Window.partitionBy(group_col, "lane").orderBy("draw", tiebreak_col)
    )
    prefix_sum = (F.col("lane_start") + preceding_rows_sum).alias(output_col)
    return bucketed.join(bucket_offsets, [group_col, "lane"]).select(
        *frame.columns, prefix_sum
    )
