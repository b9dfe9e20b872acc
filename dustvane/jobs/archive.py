"""Jobs that archive messages and past output as tables. Each returns the stored data."""

from pyspark.sql import DataFrame

from dustvane.analytics.runs import merge_partial_windows
from dustvane.analytics.sketches import build_hourly_sender_sketches
from dustvane.operators.lines import malformed_lines
from dustvane.operators.messages import rejected_messages
from dustvane.operators.records import parse_records
from dustvane.sources.parquet import create_table, overwrite_table


def quarantine(messages: DataFrame, table_path: str) -> DataFrame:
    """Store messages rejected by the main job, with their raw bytes and rejection reason."""
    return create_table(rejected_messages(messages), table_path)


def store_skipped_lines(lines: DataFrame, table_path: str) -> DataFrame:
    """Store the archived lines that publishing skips as malformed, with their parse errors."""
    return create_table(malformed_lines(lines), table_path)


def load_result_table(result_lines: DataFrame, table_path: str) -> DataFrame:
    """Compact past runs' small files into a typed table partitioned by run, overwriting it."""
    table_df = overwrite_table(parse_records(result_lines), table_path, "output_root")
    # Empty partition values are read back as null. Run names are never null, so restore them.
    return table_df.fillna({"output_root": ""})


def store_merged_windows(result_lines: DataFrame, table_path: str) -> DataFrame:
    """Store past output merged to one row per run and window. The input is not modified."""
    return create_table(merge_partial_windows(result_lines), table_path)


def store_sender_sketches(messages: DataFrame, table_path: str) -> DataFrame:
    """Store one sender sketch per topic and hour."""
    return create_table(build_hourly_sender_sketches(messages), table_path)
