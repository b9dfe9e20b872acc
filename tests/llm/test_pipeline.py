from collections import Counter

import corpus_pipeline
from dustvane.llm.frames import checkpoint_step
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    make_random_text,
)

BENCHMARK_ITEM = make_random_text(999, 30)


def collect_stage_outputs(spark, docs, data_dir) -> dict:
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        outputs[name] = docs = checkpoint_step(stage(spark, docs, str(data_dir)))
    return outputs


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    clean = [
        (doc_id, make_random_text(doc_id, 100), ["web", "wiki", None][doc_id % 3])
        for doc_id in range(60)
    ]
    low_quality = [
        (100, make_random_text(100, 50).upper(), "web"),
        (101, "buy now " * 40, "web"),
    ]
    duplicates = [
        (200, make_random_text(3, 100), "wiki"),
        (201, replace_random_words(make_random_text(4, 100), 0, 1), "web"),
    ]
    contaminated = [(300, f"{make_random_text(300, 40)} {BENCHMARK_ITEM}", "web")]
    docs = corpus.with_conflicting_columns(
        documents(clean + low_quality + duplicates + contaminated + EDGE_CASE_ROWS)
    )
    docs = docs.withColumns(
        {name: docs.source for name in ("kept", "epoch", "position")}
    )
    outputs = collect_stage_outputs(spark, docs, tmp_path)
    ids_by_stage = {
        name: Counter(row.doc_id for row in df.collect())
        for name, df in outputs.items()
    }

    expected_ids = Counter([*range(60), 1006, 1008, 1008, None, -(2**63)])
    assert ids_by_stage["quality_rules"] == expected_ids + Counter(
        [200, 201, 1008, 300]
    )
    assert ids_by_stage["near_duplicates"] == expected_ids + Counter([300])
    assert ids_by_stage["decontamination"] == expected_ids
    assert {ids_by_stage["mixing"][doc_id] for doc_id in range(60)} == {3}
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"]
    assert [df.columns for df in outputs.values()] == [docs.columns] * 4 + [
        [*docs.columns, "shard", "slot"]
    ]


def test_every_stage_handles_empty_input(spark, tmp_path):
    assert all(
        df.isEmpty()
        for df in collect_stage_outputs(spark, documents([]), tmp_path).values()
    )


def test_pipeline_writes_balanced_shards_with_unchanged_text(
    spark, small_tables, tmp_path
):
    corpus_pipeline.main([small_tables, f"{tmp_path}/shards"])
    rows = spark.read.parquet(f"{tmp_path}/shards").collect()
    texts = corpus.read_texts(small_tables)
    shard_sizes = Counter(row.shard for row in rows)
    text_counts = Counter(row.text for row in rows)
    assert (
        len(shard_sizes) == 24
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    assert all(row.text == texts[row.doc_id] for row in rows)
    assert 1 < max(text_counts.values()) <= 3
