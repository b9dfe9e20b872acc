"""Read and write JSON Lines files in the sensor gateway format."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dustvane.sources.files import FileStore
from dustvane.sources.scratch import materialize, new_scratch_path


def read_lines(spark: SparkSession, *paths: str, names: str = "*") -> DataFrame:
    """Read ``file_path`` and ``line_text`` for each line in UTF-8 files, directory trees or globs.

    ``split`` is the starting byte offset of the line's input split. Only files matching the
    ``names`` glob are read. A missing path raises ``FileNotFoundError``.
    """
    for path in paths:
        if not FileStore(spark, path).matches(path):
            raise FileNotFoundError(f"no input at {path}")
    lines = spark.read.text(
        list(paths), lineSep="\n", recursiveFileLookup=True, pathGlobFilter=names
    )
    return lines.selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS split",
        "value AS line_text",
    )


def add_line_numbers(lines: DataFrame, text_col: Column) -> DataFrame:
    """Return ``file_name``, ``line_no`` and ``line_text`` for lines with a non-null ``text_col``.

    ``lines`` must come from :func:`read_lines` without a filter or shuffle. Lines are counted per
    input split, so a large file is numbered in parallel and only the selected lines are shuffled.
    """
    split_keys = ["file_path", "split"]
    line_counts = materialize(
        lines.withColumn("place", F.monotonically_increasing_id())
        .groupBy(
            *split_keys,
            text_col.alias("text"),
            F.when(text_col.isNotNull(), F.col("place")),
        )
        .agg(F.min("place").alias("first_place"), F.count("*").alias("lines"))
        .select(*split_keys, "text", "first_place", "lines")
    )
    splits = line_counts.groupBy(*split_keys).agg(
        F.min("first_place").alias("origin"), F.sum("lines").alias("size")
    )
    offset = F.sum("size").over(
        Window.partitionBy("file_path").orderBy("split")
    ) - F.col("size")
    joined_df = line_counts.dropna(subset="text").join(
        splits.withColumn("before", offset), split_keys
    )
    line_no_expr = "before + first_place - origin + 1 AS line_no"
    return joined_df.selectExpr(
        "file_path AS file_name", line_no_expr, "text AS line_text"
    )


def export_lines(lines: DataFrame, *partition_cols: str) -> str:
    """Export archived ``line_text`` to text files in a scratch directory and return its path."""
    output_dir = new_scratch_path(lines.sparkSession, "lines")
    lines.select(*partition_cols, "line_text").write.partitionBy(*partition_cols).text(
        output_dir
    )
    return output_dir
