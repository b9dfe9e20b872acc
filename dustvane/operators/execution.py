"""Helpers that control how a query plan executes without changing its rows."""

import math
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dustvane.session import get_shuffle_partitions

# Session config: input file bytes per shuffle partition when repartitioning by key.
TASK_BYTES_SETTING = "spark.dustvane.shuffle.fileBytes"
_DEFAULT_TASK_BYTES = 4 * 2**20

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 * 2**20
_CONCURRENT_JOBS = 8


def evaluate_once(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Predicate pushdown inlines a derived column's whole expression into each filter, which would
    parse a payload once per condition. Filters on a generator's output are not pushed below it.
    """
    fields = F.struct(*[column.alias(name) for name, column in columns.items()])
    return frame.select("*", F.inline_outer(F.array(fields)))


def estimated_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate for a batch DataFrame without running a job."""
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def source_bytes(frame: DataFrame) -> int | None:
    """Return a batch DataFrame's total input size, or None if unknown, without running a job."""
    leaves = frame._jdf.queryExecution().optimizedPlan().collectLeaves()
    total = sum(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    sql_conf = frame.sparkSession._jsparkSession.sessionState().conf()
    return total if total < sql_conf.defaultSizeInBytes() else None


def _tasks_for_files(frame: DataFrame) -> int:
    """Derive a task count from input file sizes. Other sources' size estimates are unreliable."""
    spark = frame.sparkSession
    jvm_leaves = frame._jdf.queryExecution().optimizedPlan().collectLeaves()
    leaves = [jvm_leaves.apply(i) for i in range(jvm_leaves.size())]
    relations = [leaf for leaf in leaves if leaf.nodeName() == "LogicalRelation"]
    sizes = [int(relation.stats().sizeInBytes()) for relation in relations]
    unknown_size = spark._jsparkSession.sessionState().conf().defaultSizeInBytes()
    task_bytes = int(spark.conf.get(TASK_BYTES_SETTING, str(_DEFAULT_TASK_BYTES)))
    return math.ceil(sum(size for size in sizes if size < unknown_size) / task_bytes)


def shuffle_partition_count(frame: DataFrame) -> int:
    """Return the session's shuffle partition count, scaled up for large file inputs."""
    return max(get_shuffle_partitions(frame.sparkSession), _tasks_for_files(frame))


def repartition_by_key(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key, scaling the partition count with the input size.

    Adaptive query execution (AQE) only coalesces partitions, based on their compressed size, which
    is far below their size in a sort or hash table. Only small inputs are therefore left to AQE.
    """
    if _tasks_for_files(frame) <= 1:
        return frame.repartition(*keys)
    return frame.repartition(shuffle_partition_count(frame), *keys)


def fits_broadcast(frame: DataFrame) -> bool:
    """Check whether a batch DataFrame is within the session's broadcast join threshold."""
    sql_conf = frame.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(frame) <= sql_conf.autoBroadcastJoinThreshold()


def repartition_if_small(frame: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a small table across all cores ahead of expensive per-row work.

    A table with enough file splits to occupy the cores is not shuffled. Passing high-cardinality
    columns avoids the sort that round-robin partitioning requires.
    """
    cores = frame.sparkSession.sparkContext.defaultParallelism
    if estimated_bytes(frame) >= cores * _MIN_SPLIT_BYTES:
        return frame
    return frame.repartition(cores, *partition_cols)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lost partitions are recomputed from lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(spark: SparkSession, action: Callable, items: Sequence) -> list:
    """Run independent Spark actions concurrently so that small jobs share the cluster."""
    if len(items) == 1:
        return [action(items[0])]
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(0).select(*null_cols).where(F.lit(False))


def literal_frame(
    spark: SparkSession, schema: str, rows: Sequence[Sequence]
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table)
