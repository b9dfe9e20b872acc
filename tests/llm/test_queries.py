"""Test every corpus query on Parquet tables that are empty or have edge cases and name conflicts."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from dustvane.llm import queries
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns

PER_ROW_QUERIES = [
    queries.quality_verdicts,
    queries.repeated_substring_removal,
    queries.benchmark_contamination,
    queries.token_file_contents,
    queries.toxicity_scores,
    queries.near_duplicate_components,
    queries.language_model_scores,
    queries.shard_assignment,
]
PER_DISTINCT_ROW_QUERIES = [queries.source_mix, queries.license_scan]
RESULT_COLUMNS = [
    "n_words",
    "kept",
    "score",
    "held_out",
    "shard",
    "slot",
    "start",
    "target",
    "digest",
]


@pytest.fixture(scope="module", params=[[], EDGE_CASE_ROWS], ids=["empty", "odd"])
def rows_and_folder(request, tmp_path_factory) -> tuple[list[tuple], str]:
    data_dir = tmp_path_factory.mktemp("corpus")
    docs = with_conflicting_columns(documents(request.param))
    docs = docs.withColumns(dict.fromkeys(RESULT_COLUMNS, F.lit("clash")))
    tables = {
        "documents": docs,
        "benchmark": docs.where("length(text) < 900").withColumnRenamed(
            "doc_id", "item_id"
        ),
        "labels": docs.withColumn("toxic", (F.col("source") == "web").cast("int")),
    }
    for name, table in tables.items():
        table.write.parquet(str(data_dir / f"{name}.parquet"))
    return request.param, str(data_dir)


@pytest.mark.parametrize("query", PER_ROW_QUERIES + PER_DISTINCT_ROW_QUERIES)
def test_query_returns_one_row_per_document(spark, rows_and_folder, query):
    rows, data_dir = rows_and_folder
    expected = Counter(
        row[0] for row in (rows if query in PER_ROW_QUERIES else set(rows))
    )
    result = query(spark, data_dir).collect()
    assert Counter(row.doc_id for row in result) == expected
    assert not any("clash" in tuple(row) for row in result)
