"""Score texts with a suffix tree whose count table is too large to broadcast.

Texts are hash-partitioned into chunks. Each chunk sends one batched lookup request to each model
bucket and receives the counts in request order, so frequent words or documents cannot cause task
skew.
"""

from collections.abc import Iterator
from dataclasses import replace
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dustvane.llm.arrays import (
    to_binary_array,
    hash_to_bucket,
    find_sorted,
    from_binary_array,
)
from dustvane.llm.contexts import (
    KEY_COLUMNS,
    ROOT,
    Counts,
    ContextTree,
    runs_by_address,
    unpack_keys,
)
from dustvane.llm.frames import broadcast_object, count_chunks, checkpoint_step
from dustvane.llm.suffix_tree import CHUNK_BYTES, SuffixTreeModel
from dustvane.llm.texts import Texts
from dustvane.session import get_shuffle_partitions

# Each bucket gets one replica for every this many chunks' worth of lookup requests.
_CHUNKS_PER_REPLICA = 8
_SCORE_COLUMNS = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


def score_texts(
    docs: DataFrame, model: SuffixTreeModel, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, in-vocabulary count and two log10 probabilities.

    ``score`` conditions each token on the longest preceding context kept by the model.
    ``base_score`` uses only the root, which is a unigram model with add-one smoothing. Null or
    empty text consists of just the end-of-text token. Duplicate rows are scored individually, and
    a model trained on no text scores everything 0.
    """
    spark = docs.sparkSession
    n_buckets = model.buckets
    tree = broadcast_object(spark, model.tree)
    text_bytes = docs.agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 8)
    ).first()[0]
    n_chunks = max(count_chunks(text_bytes, chunk_bytes), get_shuffle_partitions(spark))
    n_replicas = count_chunks(n_chunks, n_buckets * _CHUNKS_PER_REPLICA)

    def build_requests(rows: pa.Table) -> pa.Table:
        required = _required_count_keys(Texts(rows["text"]), tree.value)[0]
        chunk = rows["chunk"][0].as_py()
        packed = required.packed(
            hash_to_bucket(required.symbols, n_buckets) * n_replicas
            + chunk % n_replicas
        )
        requests = pa.table(packed).drop_columns("counts")
        return requests.append_column("chunk", [np.full(len(requests), chunk)])

    def score_chunk(rows: pa.Table, responses: pa.Table) -> pa.Table:
        required, text_indices, keys = _required_count_keys(
            Texts(rows["text"]), tree.value
        )
        values, _ = from_binary_array(responses.sort_by("address")["counts"], np.int64)
        sums = _sums_by_text(
            tree.value, replace(required, values=values), text_indices, keys
        )
        return pa.table({"doc_id": rows["doc_id"], **sums})

    chunk = F.pmod(
        F.xxhash64("doc_id", "text", F.spark_partition_id()), F.lit(n_chunks)
    )
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    chunked = texts.withColumn("chunk", chunk).groupBy("chunk")
    responses = _lookup_counts(
        chunked.applyInArrow(build_requests, f"{KEY_COLUMNS}, chunk long"),
        model.counts,
        n_replicas,
    )
    return checkpoint_step(
        chunked.cogroup(responses.groupBy("chunk")).applyInArrow(
            score_chunk, _SCORE_COLUMNS
        )
    )


def _required_count_keys(
    texts: Texts, tree: ContextTree
) -> tuple[Counts, np.ndarray, np.ndarray]:
    """Return the count keys needed to score the texts, plus each token's text index and key."""
    text_indices, states, symbols = tree.contexts.events(texts)
    events, keys = Counts.of_events(tree.kept_suffix[states], symbols)
    required = events.with_suffixes(tree.contexts)
    return required.where(tree.kept[required.states]), text_indices, keys


def _lookup_counts(
    requests: DataFrame, counts: DataFrame, n_replicas: int
) -> DataFrame:
    """Look up counts for each request. A replica loads its bucket, then streams its requests."""

    def lookup_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, runs in groupby(runs_by_address(batches), itemgetter(0)):
            pages, bucket = [], None
            for _, rows in runs:
                if rows["counts"][0].is_valid:
                    pages.append(rows)
                    continue
                bucket = bucket or Counts.from_pages(pages, rows.schema)
                pages = []
                symbols, repeats, states, offsets = unpack_keys(rows)
                codes = np.repeat(find_sorted(bucket.symbols, symbols), repeats)
                packed_counts = to_binary_array(bucket.lookup(codes, states), offsets)
                yield rows.select(["chunk", "address"]).append_column(
                    "counts", packed_counts
                )

    replica_address = F.explode(
        F.expr(f"sequence(address * {n_replicas}, (address + 1) * {n_replicas} - 1)")
    )
    replicated = counts.withColumn("address", replica_address)
    return (
        replicated.unionByName(requests, allowMissingColumns=True)
        .repartition("address")
        .sortWithinPartitions("address", F.asc_nulls_first("chunk"))
        .mapInArrow(lookup_partition, "chunk long, address long, counts binary")
    )


def _sums_by_text(
    tree: ContextTree, counts: Counts, text_indices: np.ndarray, keys: np.ndarray
) -> dict[str, np.ndarray]:
    """Sum token counts and log probabilities per text. Every symbol has a root count, even if 0."""
    log_probs = np.log10(tree.probability(counts, counts.codes, counts.states))
    root_indices = np.flatnonzero(counts.states == ROOT)[keys >> 32]
    return {
        "n_tokens": np.bincount(text_indices),
        "n_known": np.bincount(text_indices, counts.values[root_indices] > 0).astype(
            np.int64
        ),
        "base_score": np.bincount(text_indices, log_probs[root_indices]),
        "score": np.bincount(
            text_indices, log_probs[pd.Index(counts.keys).get_indexer(keys)]
        ),
    }
