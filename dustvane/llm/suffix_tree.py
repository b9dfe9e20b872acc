"""A word-level probabilistic suffix tree language model (Ron et al., 1996).

The tree retains a context only if it is frequent and its next-word distribution diverges from that
of its suffix. Each word is scored using the longest retained context that precedes it.

A minimum frequency bounds the number of contexts, so they are broadcast to every task. The
vocabulary and next-word counts grow with the corpus, so they are stored in a table bucketed by the
predicted word. A single bucket then has everything needed to smooth that word's probability. Hot
buckets are salted to mitigate skew.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dustvane.llm.arrays import hash_to_bucket, counts_to_offsets, offsets_to_run_ids
from dustvane.llm.contexts import (
    COUNT_COLUMNS,
    ROOT,
    Contexts,
    Counts,
    ContextTree,
    tokenize_with_boundaries,
    runs_by_address,
)
from dustvane.llm.frames import (
    broadcast_object,
    count_chunks,
    checkpoint_step,
    stored_for_now,
)
from dustvane.llm.texts import iter_text_slices

CHUNK_BYTES = 3 * 2**20


@dataclass(frozen=True)
class TreeGrowthConfig:
    """Thresholds for retaining contexts of up to ``max_depth`` words.

    A context must precede at least a ``min_share`` fraction of tokens and at least ``min_count``
    tokens, which limits each depth to ``1 / min_share`` contexts. It must also gain
    ``min_divergence`` nats per token over its suffix. Each bucket holds the counts for about
    ``bucket_tokens`` tokens.
    """

    max_depth: int = 3
    min_share: float = 1e-5
    min_count: int = 5
    min_divergence: float = 0.02
    bucket_tokens: int = 2**20


@dataclass(frozen=True)
class SuffixTreeModel:
    """A fitted ``tree``, its checkpointed next-word ``counts`` and the number of ``buckets``."""

    tree: ContextTree
    counts: DataFrame
    buckets: int

    @property
    def train_tokens(self) -> int:
        return int(self.tree.totals[ROOT])


def fit_suffix_tree(
    docs: DataFrame, config: TreeGrowthConfig = TreeGrowthConfig()
) -> SuffixTreeModel:
    """Fit the model on all tokens in ``docs``, including duplicate rows.

    Each text is tokenized into ASCII-lowercased words followed by an end token. A null or empty
    text yields only the end token. The model is independent of row order and partitioning.
    """
    contexts, bucket_weights = _find_candidate_contexts(docs, config)
    with stored_for_now(_count_events(docs, contexts, bucket_weights)) as counts_df:
        totals, follower_counts = _sum_by_context(
            counts_df, contexts, lambda counts: [counts.values, 1]
        )
        is_frequent = totals >= max(config.min_share * totals[ROOT], config.min_count)
        tree = ContextTree(contexts, totals, follower_counts, contexts.depths == 0)
        for depth in range(1, contexts.depths.max() + 1):
            is_candidate = is_frequent & (contexts.depths == depth)
            is_accepted = is_candidate & (
                _compute_divergence_gains(counts_df, tree, is_candidate)
                >= config.min_divergence * totals
            )
            tree = replace(tree, kept=tree.kept | is_accepted)

        def prune_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for bucket_id, rows in runs_by_address(batches):
                counts = Counts.from_pages([rows], rows.schema)
                yield counts.where(tree.kept[counts.states]).pages(bucket_id)

        return SuffixTreeModel(
            tree,
            checkpoint_step(counts_df.mapInArrow(prune_counts, COUNT_COLUMNS)),
            len(bucket_weights),
        )


def _find_candidate_contexts(
    docs: DataFrame, config: TreeGrowthConfig
) -> tuple[Contexts, np.ndarray]:
    """Return a bounded superset of the frequent contexts and the fraction of tokens per bucket.

    Each slice emits only contexts with a local frequency of at least ``min_share / 2``, so global
    frequencies are underestimated by less than that. Every frequent context therefore still reaches
    ``min_share / 2``, which at most ``2 / min_share`` contexts per depth can do. Exact counts are
    computed in a later pass.
    """
    half_min_share = config.min_share / 2

    def emit_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column_names = ["depth", "context", "parent", "word", "count"]
        for batch in batches:
            for _, texts in iter_text_slices(batch["text"], CHUNK_BYTES):
                tokens = tokenize_with_boundaries(texts)
                n_predicted = len(tokens.hashes) - len(texts)
                yield pa.record_batch([[0], [0], [0], [0], [n_predicted]], column_names)
                suffix_hashes = np.zeros(len(tokens.hashes), np.int64)
                for depth in range(1, config.max_depth + 1):
                    starts, hashes = tokens.windows(depth)
                    codes, unique_hashes = pd.factorize(hashes.view(np.int64))
                    counts = np.bincount(codes)
                    end_positions = np.empty(len(unique_hashes), np.int64)
                    end_positions[codes] = starts + depth - 1
                    words = tokens.hashes[end_positions].view(np.int64)
                    depths = np.full(len(counts), depth)
                    columns = [
                        depths,
                        unique_hashes,
                        suffix_hashes[end_positions],
                        words,
                        counts,
                    ]
                    yield pa.record_batch(columns, column_names).filter(
                        counts >= half_min_share * n_predicted
                    )
                    suffix_hashes[starts + depth - 1] = hashes.view(np.int64)

    schema = "depth long, context long, parent long, word long, count long"
    partial_df = docs.select("text").mapInArrow(emit_candidates, schema)
    totals_df = partial_df.groupBy(*partial_df.columns[:-1]).agg(
        F.sum("count").alias("count")
    )
    with stored_for_now(totals_df) as cached_df:
        n_tokens = cached_df.where("depth = 0").agg(F.sum("count")).first()[0] or 0
        candidates = (
            cached_df.where("depth > 0")
            .where(F.col("count") >= half_min_share * n_tokens)
            .toArrow()
        )
    depths, hashes, parents, words, counts = (
        np.append(0, column.to_numpy())
        for column in candidates.sort_by("context").columns
    )
    contexts = Contexts(
        hashes.view(np.uint64), pd.Index(hashes).get_indexer(parents), depths
    )

    n_buckets = count_chunks(n_tokens, config.bucket_tokens)
    is_unigram = depths == 1
    bucket_sizes = np.bincount(
        hash_to_bucket(words[is_unigram].view(np.uint64), n_buckets),
        counts[is_unigram],
        n_buckets,
    )
    bucket_sizes = bucket_sizes + max(n_tokens - bucket_sizes.sum(), 1) / n_buckets
    return contexts, bucket_sizes / bucket_sizes.sum()


def _count_events(
    docs: DataFrame, contexts: Contexts, bucket_weights: np.ndarray
) -> DataFrame:
    """Return pages of (context, next word) counts, aggregated by salted key and then by bucket."""
    spark = docs.sparkSession
    broadcast_contexts = broadcast_object(spark, contexts)
    parallelism = max(len(bucket_weights), spark.sparkContext.defaultParallelism)
    salt_counts = np.maximum(np.rint(bucket_weights * parallelism), 1).astype(np.int64)
    bucket_by_salted_key = offsets_to_run_ids(counts_to_offsets(salt_counts))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salted_keys = (
            counts_to_offsets(salt_counts)[:-1]
            + TaskContext.get().partitionId() % salt_counts
        )
        for batch in batches:
            for _, texts in iter_text_slices(batch["text"], CHUNK_BYTES):
                counts, _ = Counts.of_events(
                    *broadcast_contexts.value.events(texts)[1:]
                )
                yield counts.packed(
                    salted_keys[hash_to_bucket(counts.symbols, len(salt_counts))]
                )

    def aggregate_salted_key(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield Counts.summed(batches).pages(bucket_by_salted_key[key[0].as_py()])

    def aggregate_bucket(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield Counts.summed(batches).with_suffixes(broadcast_contexts.value).pages(
            key[0].as_py()
        )

    partial_df = docs.select("text").mapInArrow(count_partition, COUNT_COLUMNS)
    preaggregated_df = partial_df.groupBy("address").applyInArrow(
        aggregate_salted_key, COUNT_COLUMNS
    )
    return preaggregated_df.groupBy("address").applyInArrow(
        aggregate_bucket, COUNT_COLUMNS
    )


def _sum_by_context(
    counts_df: DataFrame, contexts: Contexts, metrics_fn: Callable[[Counts], list]
) -> np.ndarray:
    """Sum, by context, the two metrics that ``metrics_fn`` returns for each count."""
    n_contexts = len(contexts.hashes)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, n_contexts))
        for _, rows in runs_by_address(batches):
            counts = Counts.from_pages([rows], rows.schema)
            for total, metric in zip(sums, metrics_fn(counts)):
                total += np.bincount(
                    counts.states,
                    np.broadcast_to(metric, counts.keys.shape),
                    n_contexts,
                )
        states = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch([states, *sums[:, states]], ["state", "first", "second"])

    partial_df = counts_df.mapInArrow(
        sum_partition, "state long, first double, second double"
    )
    states, *sum_columns = (
        partial_df.groupBy("state").sum("first", "second").toArrow().columns
    )
    sums = np.zeros((2, len(contexts.hashes)))
    sums[:, states.to_numpy()] = [column.to_numpy() for column in sum_columns]
    return sums


def _compute_divergence_gains(
    counts_df: DataFrame, tree: ContextTree, is_candidate: np.ndarray
) -> np.ndarray:
    """Return each candidate's divergence from its longest retained suffix, in total nats.

    Tokens are scored with leave-one-out estimates. Otherwise, with a large vocabulary, every
    context would appear to diverge simply because its counts are sparse.
    """
    if not is_candidate.any():
        return np.zeros(len(is_candidate))

    def compute_gains(counts: Counts) -> list:
        mask = is_candidate[counts.states]
        codes = counts.codes[mask]
        states = counts.states[mask]
        suffixes = tree.kept_suffix[tree.contexts.parents[states]]
        context_probs = tree.probability(counts, codes, states, left_out=1)
        suffix_probs = tree.probability(counts, codes, suffixes, left_out=1)
        gains = np.zeros(len(mask))
        gains[mask] = counts.values[mask] * np.log(context_probs / suffix_probs)
        return [gains, mask]

    return _sum_by_context(counts_df, tree.contexts, compute_gains)[0]
