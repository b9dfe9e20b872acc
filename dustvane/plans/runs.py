"""Reports on the output of past runs."""

from pyspark.sql import DataFrame, SparkSession

from dustvane.analytics import runs
from dustvane.jobs import archive, report
from dustvane.sources.results import export_runs, read_result_lines
from dustvane.sources.scratch import materialize, new_scratch_path
from dustvane.sources.tables import Tables


def run_summary_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the output of each pair of runs, write its CSV report and return the summary rows."""
    tables = Tables(spark, data_dir)
    output_roots = runs.unpivot_comparisons(tables.comparisons).select("output_root")
    lines = read_result_lines(
        spark, export_runs(tables.read("result_lines"), output_roots)
    )
    summaries = materialize(runs.summarize_runs(tables.comparisons, lines))
    report.write_reports(summaries, new_scratch_path(spark, "reports"))
    return summaries


def run_speedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the throughput of each single-node run with its distributed counterpart."""
    tables = Tables(spark, data_dir)
    return runs.compute_speedups(
        runs.summarize_runs(tables.comparisons, tables.result_lines)
    )


def run_output_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the two runs in each comparison produced the same results per window."""
    tables = Tables(spark, data_dir)
    return runs.diff_runs(tables.comparisons, tables.result_lines)


def result_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON output of past runs into one typed table, partitioned by run."""
    lines = Tables(spark, data_dir).result_lines
    return archive.load_result_table(lines, new_scratch_path(spark, "results"))


def merge_partial_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge past windows that late data split across batches, and write one row per window."""
    lines = Tables(spark, data_dir).result_lines
    return archive.store_merged_windows(lines, new_scratch_path(spark, "merged"))
