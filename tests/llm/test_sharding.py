from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dustvane.llm import queries
from dustvane.llm.sharding import (
    sample_hypergeometric,
    sample_contingency_table,
    shuffle_into_shards,
    write_shards,
)
from tests.comparing import assert_rows, collect_rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_ROWS, documents


def assert_balanced_and_contiguous(sharded_df, num_shards: int) -> None:
    assignments = collect_rows(sharded_df.select("shard", "slot"))
    assert sorted(assignments) == sorted(
        (i % num_shards, i // num_shards) for i in range(len(assignments))
    )


def test_contingency_tables_preserve_margins_and_match_exact_distribution():
    rng = np.random.default_rng(0)
    row_totals = np.array([2, 0, 3])
    col_totals = np.array([2, 2, 1])
    tables = [
        sample_contingency_table(rng, row_totals, col_totals) for _ in range(5000)
    ]
    assert all(
        (table.sum(1) == row_totals).all() and (table.sum(0) == col_totals).all()
        for table in tables
    )
    frequencies = {
        row: count / 5000
        for row, count in Counter(tuple(table[0]) for table in tables).items()
    }
    expected = {
        (2, 0, 0): 0.1,
        (0, 2, 0): 0.1,
        (1, 1, 0): 0.4,
        (1, 0, 1): 0.2,
        (0, 1, 1): 0.2,
    }
    assert frequencies == pytest.approx(expected, abs=0.025)


def test_hypergeometric_sampling_supports_billions_of_rows():
    rng = np.random.default_rng(0)
    samples = [
        sample_hypergeometric(rng, 10**10, 3 * 10**10, 10**6) for _ in range(1000)
    ]
    assert np.mean(samples) == pytest.approx(250_000, abs=60)
    assert np.var(samples) == pytest.approx(10**6 * 3 / 16, rel=0.15)
    assert sample_hypergeometric(rng, 10**10, 0, 77) == 77


@pytest.mark.parametrize(
    ("rows", "shards"), [(10_007, 24), (5, 24), (100, 1), (0, 3), (64, 64)]
)
def test_shards_have_exact_sizes(spark, rows, shards):
    sharded_df = shuffle_into_shards(
        spark.range(rows, numPartitions=7), shards, band_partitions=3
    )
    assert_balanced_and_contiguous(sharded_df, shards)
    assert_rows(sharded_df.select("id"), [(i,) for i in range(rows)])


def test_shuffle_is_seeded_and_uncorrelated_with_input_order(spark, as_if_large):
    skewed_df = spark.range(0, 9000, numPartitions=1).union(
        spark.range(9000, 12_000, numPartitions=9)
    )
    sharded_df = shuffle_into_shards(skewed_df, 6)
    _, shard, slot = np.array(sorted(collect_rows(sharded_df))).T
    assert np.mean(shard[1:] == shard[:-1]) == pytest.approx(1 / 6, abs=0.015)
    assert (
        np.abs(np.corrcoef([np.arange(12_000), shard, slot]) - np.eye(3)).max() < 0.04
    )
    assert_rows(shuffle_into_shards(skewed_df, 6), collect_rows(sharded_df))
    assert (
        len(
            set(collect_rows(shuffle_into_shards(skewed_df, 6, seed=1)))
            & set(collect_rows(sharded_df))
        )
        < 20
    )


def test_edge_case_and_duplicate_rows_get_distinct_slots():
    rows = EDGE_CASE_ROWS + [EDGE_CASE_ROWS[3]] * 50
    docs_df = corpus.with_conflicting_columns(documents(rows)).withColumn(
        "Shard", F.lit("old")
    )
    sharded_df = shuffle_into_shards(docs_df, 4)
    assert_balanced_and_contiguous(sharded_df, 4)
    assert_rows(
        sharded_df.drop("shard", "slot"),
        [(*row, *corpus.CONFLICTING_COLUMNS) for row in rows],
    )


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(shuffle_into_shards(spark.range(90), 3), str(tmp_path / "shards"))
    for shard in range(3):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(30))


def test_shard_assignment_reports_metadata_per_document(spark, tmp_path):
    report_df = queries.shard_assignment(
        spark, corpus.write_table(tmp_path, [(1, None), (2, "é")])
    )
    assert_balanced_and_contiguous(report_df, 24)
    expected = [(1, 8, 0, "rows", None), (2, 10, 235179326, "rows", None)]
    assert_rows(report_df.drop("shard", "slot"), expected)
