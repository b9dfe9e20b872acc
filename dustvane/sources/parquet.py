"""Writers for plain Parquet tables. Each one reads back and returns the stored table."""

from pyspark.sql import DataFrame, DataFrameWriter

from dustvane.sources.files import FileStore, escape_glob_path


def create_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new table, failing if the path already exists."""
    df.write.parquet(path)
    return read_with_matching_schema(df, path)


def overwrite_table(df: DataFrame, path: str, partition_by: str) -> DataFrame:
    """Overwrite a partitioned table, failing if the path contains unrelated entries."""
    for name in FileStore(df.sparkSession, path).names_in(path):
        if not name.startswith(f"{partition_by}="):
            raise FileExistsError(
                f"{path} holds {name}, which is no part of this table"
            )
    _build_overwrite_writer(df, partition_by, "static").parquet(path)
    return read_with_matching_schema(df, path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: str) -> DataFrame:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    _build_overwrite_writer(df, partition_by, "dynamic").parquet(path)
    return read_with_matching_schema(df, path)


def read_with_matching_schema(df: DataFrame, path: str) -> DataFrame:
    """Read the table at ``path`` using the schema and column order of ``df``."""
    stored_df = df.sparkSession.read.schema(df.schema).parquet(escape_glob_path(path))
    return stored_df.select(*df.columns)


def _build_overwrite_writer(
    df: DataFrame, partition_by: str, mode: str
) -> DataFrameWriter:
    """Build a writer that rebalances to avoid small files and split large partitions over tasks."""
    writer = df.hint("rebalance", partition_by).write.partitionBy(partition_by)
    return writer.mode("overwrite").option("partitionOverwriteMode", mode)
