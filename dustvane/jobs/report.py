"""CSV report comparing a single-node run with a distributed run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dustvane.analytics.runs import summarize_runs
from dustvane.feeds import SINGLE_NODE
from dustvane.sources.files import FileStore
from dustvane.sources.results import read_result_lines
from dustvane.sources.scratch import materialize, new_scratch_path

# RFC 4180, with missing values left blank.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_REPORT_SCHEMA = (
    "execution_name string, execution_modes_found string, output_records bigint, batches bigint, "
    "unique_windows bigint, first_window string, last_window string, avg_correlation double, "
    "elapsed_seconds double, throughput_records_per_second double, comparison_id bigint"
)


def write_reports(summaries: DataFrame, reports_dir: str) -> None:
    """Write one CSV file under ``<reports_dir>/comparison_id=<id>`` for each comparison.

    The single-node run comes first. An existing report for the same comparison is overwritten.
    """
    sorted_df = summaries.repartition("comparison_id").sortWithinPartitions(
        "comparison_id", F.col("execution_name") != SINGLE_NODE.label
    )
    writer = sorted_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy("comparison_id").csv(reports_dir, lineSep="\r\n", **_CSV_OPTIONS)


def read_reports(spark: SparkSession, reports_dir: str) -> DataFrame:
    """Read all reports in a directory, treating blank values as null."""
    reports = spark.read.schema(_REPORT_SCHEMA).csv(
        reports_dir, multiLine=True, **_CSV_OPTIONS
    )
    return reports.select("comparison_id", *reports.columns[:-1])


def report_on_runs(
    spark: SparkSession,
    single_root: str,
    distributed_root: str,
    report_path: str,
    single_seconds: float | None = None,
    distributed_seconds: float | None = None,
) -> DataFrame:
    """Summarise two output folders into the CSV file ``report_path`` and return the two rows."""
    comparison = spark.range(1).select(
        F.col("id").alias("comparison_id"),
        F.lit(single_root).alias("single_root"),
        F.lit(distributed_root).alias("distributed_root"),
        F.lit(single_seconds).cast("double").alias("single_seconds"),
        F.lit(distributed_seconds).cast("double").alias("distributed_seconds"),
    )
    lines = read_result_lines(
        spark, {root: root for root in (single_root, distributed_root)}
    )
    summaries = materialize(summarize_runs(comparison, lines))

    # Spark generates part file names, so stage the two-row report and copy it to the requested path.
    staging_path = new_scratch_path(spark, "report")
    write_reports(summaries, staging_path)
    store = FileStore(spark, staging_path)
    (part_file,) = store.names_in(f"{staging_path}/comparison_id=0")
    csv_text = store.read_text(f"{staging_path}/comparison_id=0/{part_file}")
    FileStore(spark, report_path).write_text(report_path, csv_text)
    return summaries
