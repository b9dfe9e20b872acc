from collections import Counter
from dataclasses import replace
from math import comb

import pytest
from pyspark.sql import functions as F

from dustvane.llm import queries
from dustvane.llm.mixing import (
    MixConfig,
    weights_by_name,
    cyclic_weights,
    mix_sources,
    plan_mix,
)
from dustvane.llm.splitting_tree import hypergeometric, split_quotas
from tests.comparing import assert_rows, collect_rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_random_text, split_words

SOURCE_ROWS = {"B": 10, "a": 900, "b": 200, "é": 60, "🙂": 150, None: 100}
ROWS = [
    (
        1000 * source_index + row_index,
        make_random_text(row_index, 5 + row_index % 11),
        source,
    )
    for source_index, (source, num_rows) in enumerate(SOURCE_ROWS.items())
    for row_index in range(num_rows)
]
RECIPE = MixConfig(cyclic_weights(5, 2, 1), block_words=40, min_shards=7)


def reference_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, budget, capped_targets = (
        dict(zip(names, [5, 2, 1] * len(names))),
        sum(sizes.values()),
        {},
    )
    while True:
        rate = (budget - sum(capped_targets.values())) / sum(weights.values())
        over_cap = [name for name in weights if rate * weights[name] > 3 * sizes[name]]
        if not over_cap:
            return capped_targets | {
                name: rate * weight for name, weight in weights.items()
            }
        capped_targets |= {name: 3.0 * sizes[name] for name in over_cap}
        weights = {
            name: weight for name, weight in weights.items() if name not in over_cap
        }


def assert_near_targets(report) -> None:
    rows = report.collect()
    source_sizes = Counter()
    sampled_sizes = Counter()
    for row in rows:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = reference_targets(source_sizes)
    for row in rows:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)
    for source, target in targets.items():
        max_doc_size = max(row.size for row in rows if row.source == source)
        assert abs(sampled_sizes[source] - target) <= max_doc_size / 2 + 1e-6


def test_samples_follow_hypergeometric_distribution(spark):
    num_successes, num_failures, num_draws = (
        F.lit(count).cast("long") for count in (7, 12, 9)
    )
    counts_df = (
        spark.range(40_000)
        .groupBy(hypergeometric(num_successes, num_failures, num_draws, F.col("id")))
        .count()
    )
    observed = dict(counts_df.collect())
    expected = {
        k: 40_000 * comb(7, k) * comb(12, 9 - k) / comb(19, 9) for k in range(8)
    }
    assert observed.keys() == expected.keys()
    assert sum((observed[k] - expected[k]) ** 2 / expected[k] for k in observed) < 25


@pytest.mark.parametrize("shards", [1, 5, 100])
def test_split_quotas_preserves_marginals_and_assigns_disjoint_ranges(spark, shards):
    quotas = [3_000_000, 0, 1, 40_000, *[17] * 252]
    quotas_df = spark.createDataFrame(enumerate(quotas), "source_no int, blocks long")
    shard_totals = Counter()
    source_totals = [0] * len(quotas)
    for allocation in split_quotas(quotas_df, shards).orderBy("shard").collect():
        assert allocation["first"] == source_totals[allocation.source_no]
        assert (
            abs(allocation.blocks - quotas[allocation.source_no] / shards)
            < 5 * (40_000 / shards) ** 0.5
        )
        source_totals[allocation.source_no] += allocation.blocks
        shard_totals[allocation.shard] += allocation.blocks
    assert source_totals == quotas
    assert list(shard_totals) == list(range(shards))
    assert max(shard_totals.values()) - min(shard_totals.values()) <= 1


def test_redistributes_excess_budget_from_capped_sources(spark, tmp_path, as_if_large):
    report = queries.source_mix(spark, corpus.write_table(tmp_path, ROWS))
    assert_near_targets(report)
    assert_rows(report.where("source = 'B'").select("copies").distinct(), [(3,)])


def test_shards_are_balanced_mixed_and_deterministic():
    mixed_df = mix_sources(documents(ROWS), RECIPE)
    rows = mixed_df.collect()
    assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows)
    total_words = sum(len(split_words(text)) for _, text, _ in ROWS)
    for shard in range(7):
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.position for row in shard_rows) == list(
            range(len(shard_rows))
        )
        assert sum(len(split_words(row.text)) for row in shard_rows) == pytest.approx(
            total_words / 7, rel=0.07
        )
        assert len({row.source for row in shard_rows}) >= 5
    assert_rows(mix_sources(documents(ROWS[::-1], 5), RECIPE), collect_rows(mixed_df))
    assert set(
        collect_rows(mix_sources(documents(ROWS), replace(RECIPE, seed=1)))
    ) != set(rows)


def test_named_weights_with_downsampling():
    mix = plan_mix(
        documents(ROWS),
        MixConfig(weights_by_name({"a": 3, "b": 1}), share=0.2, shard_words=20),
    )
    word_budget = 0.2 * sum(len(split_words(text)) for _, text, _ in ROWS)
    targets_df = mix.usage().where("copies > 0").select("source", "target").distinct()
    assert_rows(targets_df, [("a", word_budget * 3 / 4), ("b", word_budget / 4)])


def test_handles_edge_case_rows_and_empty_tables(spark, tmp_path):
    report = queries.source_mix(spark, corpus.write_table(tmp_path, EDGE_CASE_ROWS))
    assert_near_targets(report)
    assert report.count() == len(set(EDGE_CASE_ROWS))
    mixed_df = mix_sources(
        corpus.with_conflicting_columns(documents(EDGE_CASE_ROWS)), queries.MIX_CONFIG
    )
    assert mixed_df.columns == [
        *corpus.SCHEMA.names,
        *corpus.CONFLICTING_COLUMNS,
        "epoch",
        "shard",
        "position",
    ]
    assert mixed_df.count() == report.agg(F.sum("copies")).first()[0]
    assert mix_sources(documents([]), RECIPE).isEmpty()
    assert mix_sources(documents([(1, None), (2, " ")]), RECIPE).isEmpty()


def test_mixes_sample_data_without_python_udfs(spark, medium_tables):
    report = queries.source_mix(spark, medium_tables)
    assert_near_targets(report)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan
        for operator in ("Python", "Arrow", "Pandas", "RDD", "Cartesian")
    )
