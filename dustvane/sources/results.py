"""Read and write the main job's per-batch JSON Lines output, ``<root>/batch_<id>/part-*``."""

import logging
import uuid
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dustvane.feeds import SINGLE_NODE, ExecutionMode
from dustvane.operators.execution import empty_frame, literal_frame
from dustvane.operators.records import (
    DATA_FILE_PREFIX,
    RECORD_TYPES,
    in_data_file,
    parse_records,
    to_json_lines,
)
from dustvane.sources.files import FileStore, escape_glob_path
from dustvane.sources.json_lines import export_lines, read_lines

log = logging.getLogger(__name__)

_FOLDER_PREFIX = "batch_"


class BatchWriteResult(NamedTuple):
    """IDs of the batches written, in ascending order, and their total row count."""

    batch_ids: list[int]
    rows: int


def write_batch_folders(df: DataFrame, output_root: str) -> BatchWriteResult:
    """Write each ``batch_id`` to its own directory, overwriting output from earlier attempts.

    A single job writes all batches to a hidden staging directory, then each is moved into place.
    """
    spark, metrics = df.sparkSession, Observation()
    fs = FileStore(spark, output_root)
    staging_dir = f"{output_root}/_pending-{uuid.uuid4().hex}"
    try:
        lines = to_json_lines(df, keep=["batch_id"]).observe(
            metrics, F.count("*").alias("rows")
        )
        lines.write.partitionBy("batch_id").text(staging_dir)
        batch_ids = sorted(
            int(name.removeprefix("batch_id=")) for name in fs.names_in(staging_dir)
        )
        for batch_id in batch_ids:
            source = f"{staging_dir}/batch_id={batch_id}"
            target = f"{output_root}/{_FOLDER_PREFIX}{batch_id}"
            if fs.exists(target):
                staged_df = spark.read.text(escape_glob_path(source))
                staged_df.repartition(len(fs.names_in(source))).write.mode(
                    "overwrite"
                ).text(target)
            else:
                fs.rename(source, target)
    finally:
        fs.discard_own(staging_dir)
    return BatchWriteResult(batch_ids, metrics.get["rows"] if batch_ids else 0)


def clear_batch_folder(spark: SparkSession, output_root: str, batch_id: int) -> None:
    """Truncate a batch's output from an earlier run. No-op if its directory doesn't exist."""
    batch_dir = f"{output_root}/{_FOLDER_PREFIX}{batch_id}"
    if FileStore(spark, batch_dir).exists(batch_dir):
        empty_frame(spark, "line_text string").write.mode("overwrite").text(batch_dir)


def list_batch_folders(spark: SparkSession, output_root: str) -> DataFrame:
    """Return the ``batch_id`` of each batch directory in a run, including empty ones."""
    names = FileStore(spark, output_root).names_in(output_root)
    batch_ids = [[int(name.removeprefix(_FOLDER_PREFIX))] for name in names]
    return literal_frame(spark, "batch_id bigint", batch_ids)


def read_result_lines(spark: SparkSession, run_dirs: Mapping[str, str]) -> DataFrame:
    """Recursively read the lines of every run's data files in a single scan.

    ``run_dirs`` maps each run's ``output_root`` value to its directory. A missing directory is
    treated as a run with no output.
    """
    prefixes = {}
    for name, run_dir in run_dirs.items():
        fs = FileStore(spark, run_dir)
        if fs.exists(run_dir):
            prefixes[name] = (
                fs.uri(run_dir, ascii_only=False).replace(":///", ":/") + "/"
            )
        else:
            log.warning("Run %s has no output folder", name)
    if not prefixes:
        return empty_frame(
            spark, "output_root string, file_path string, line_text string"
        )

    top_level_dirs = {
        prefix: escape_glob_path(run_dirs[name])
        for name, prefix in prefixes.items()
        if not prefix[:-1].startswith(tuple(prefixes.values()))
    }
    lines = read_lines(spark, *top_level_dirs.values(), names=f"{DATA_FILE_PREFIX}*")
    lines = lines.withColumn("uri", F.replace("file_path", F.lit(":///"), F.lit(":/")))
    matches = [
        F.when(F.col("uri").startswith(prefix), name)
        for name, prefix in prefixes.items()
    ]
    run_name = F.explode(F.array_compact(F.array(*matches)))
    return lines.select(run_name.alias("output_root"), "file_path", "line_text")


def read_results(
    spark: SparkSession, output_root: str, mode: ExecutionMode = SINGLE_NODE
) -> DataFrame:
    """Read one run's output as typed records, with the columns its execution mode writes."""
    fields = [
        name for name in RECORD_TYPES if name != "spark_partitions" or mode.partitions
    ]
    return parse_records(
        read_result_lines(spark, {output_root: output_root}), fields, keep=()
    )


def export_runs(result_lines: DataFrame, runs: DataFrame) -> dict[str, str]:
    """Export the archived data files of a small set of runs and return each run's directory.

    ``runs`` identifies them by ``output_root``. Directories are named by hash, so data values are
    never used as paths. A run with no archived files maps to a directory that doesn't exist.
    """
    digest_col = F.sha2("output_root", 256).alias("run")
    selected_lines = result_lines.where(in_data_file()).join(
        runs, "output_root", "left_semi"
    )
    export_dir = export_lines(selected_lines.select(digest_col, "line_text"), "run")
    run_digests = runs.select("output_root", digest_col).distinct().collect()
    return {root: f"{export_dir}/run={digest}" for root, digest in run_digests}
