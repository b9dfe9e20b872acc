"""Serialize the main job's result records to JSON Lines and parse them back into typed rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dustvane.functions.json_text import as_number, as_string
from dustvane.operators.lines import OBJECT, classify_lines
from dustvane.operators.windows import CORRELATION, COUNT_COLUMNS, MEAN_COLUMNS

DATA_FILE_PREFIX = "part-"

RECORD_TYPES = {
    "batch_id": "bigint",
    "window_start": "string",
    **dict.fromkeys(MEAN_COLUMNS, "double"),
    **dict.fromkeys(COUNT_COLUMNS, "bigint"),
    CORRELATION: "double",
    "execution_mode": "string",
    "spark_partitions": "int",
}


def to_json_lines(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Serialize each row to ``line_text`` as a JSON object with sorted keys and explicit nulls."""
    record = F.struct(*sorted(df.columns))
    return df.select(
        *keep, F.to_json(record, {"ignoreNullFields": "false"}).alias("line_text")
    )


def in_data_file() -> Column:
    """Check whether the basename of ``file_path`` has the data file prefix."""
    return F.substring_index("file_path", "/", -1).startswith(DATA_FILE_PREFIX)


def parse_records(
    lines: DataFrame,
    members: Sequence[str] = tuple(RECORD_TYPES),
    keep: Sequence[str] = ("output_root",),
) -> DataFrame:
    """Parse each data file line that is exactly one JSON object into a typed row.

    Other lines and files are skipped. A member is null if it is missing or its JSON type does not
    match :data:`RECORD_TYPES`.
    """
    classified = classify_lines(lines.where(in_data_file()), members)
    objects = classified.where(F.col("line_kind") == OBJECT)
    return objects.select(*keep, *[_typed_member(name).alias(name) for name in members])


def _typed_member(name: str) -> Column:
    member = F.col(f"parsed.{name}")
    data_type = RECORD_TYPES[name]
    return as_string(member) if data_type == "string" else as_number(member, data_type)
