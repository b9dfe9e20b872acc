"""Compute corpus-wide shingle frequencies and derive each distinct text's prefix signatures.

Texts are hash-partitioned into chunks and shingles into buckets, both of bounded size. Each chunk
sends one packed row of counts to each bucket and receives the totals in the same order. This
shuffles only a few bytes per shingle, and a frequent shingle appears only once per chunk.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dustvane.llm.arrays import (
    to_binary_array,
    to_list_array,
    hash_to_bucket,
    from_binary_array,
    counts_to_offsets,
    run_offsets,
)
from dustvane.llm.frames import count_chunks
from dustvane.llm.signatures import ShingleSets, Similarity, prefix_signatures
from dustvane.llm.texts import Texts, Tokens
from dustvane.session import get_shuffle_partitions

CHUNK_BYTES = 4 * 2**20

# Node ID layout, from high to low bits: fraction of shingles unique to the text, chunk, row.
_ROW_BITS = 24
_CHUNK_BITS = 29
_SHARE_STEPS = 1023
_INDEX_COLUMNS = (
    "node long, digest binary, size long, shared array<long>, "
    "signatures array<long>, rooms array<long>"
)


def text_digest() -> Column:
    """Return a 128-bit hash of ``text`` as ``digest``. Null text is treated as empty."""
    return F.unhex(
        F.substring(F.sha2(F.coalesce("text", F.lit("")), 256), 1, 32)
    ).alias("digest")


def index_texts(
    docs_df: DataFrame,
    text_bytes: int,
    similarity: Similarity,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return one row per distinct text with its ``node`` ID, ``digest`` and shingle set ``size``.

    Near-duplicate candidates also get their ``shared`` shingles, their ``signatures`` and each
    signature's overlap upper bound (``rooms``). Texts with the smallest fraction of unique shingles
    get the lowest IDs, so the lowest ID among near duplicates tends to be the original.
    """
    num_chunks = num_buckets = max(
        count_chunks(text_bytes, chunk_bytes),
        get_shuffle_partitions(docs_df.sparkSession),
    )

    def count_shingles(texts: pa.Table) -> pa.Table:
        shingle_sets = ShingleSets.of(
            Texts(_distinct_texts(texts)["text"]), similarity.shingle_words
        )
        counts = np.bincount(shingle_sets.members, minlength=len(shingle_sets.shingles))
        bucket_ids = hash_to_bucket(shingle_sets.shingles, num_buckets)
        offsets = run_offsets(bucket_ids)
        # Shingles use 32-bit keys within a bucket. A collision only inflates their frequencies,
        # and does so consistently for all chunks.
        columns = {
            "chunk": np.full(len(offsets) - 1, texts["chunk"][0].as_py()),
            "bucket": bucket_ids[offsets[:-1]],
            "keys": to_binary_array(shingle_sets.shingles.astype(np.uint32), offsets),
            "counts": to_binary_array(counts.astype(np.int32), offsets),
        }
        return pa.table(columns)

    def build_signatures(texts: pa.Table, bucket_totals: pa.Table) -> pa.Table:
        totals, _ = from_binary_array(
            bucket_totals.sort_by("bucket")["totals"], np.float32
        )
        return _build_signature_table(_distinct_texts(texts), totals, similarity)

    texts_df = docs_df.select(F.coalesce("text", F.lit("")).alias("text"))
    texts_df = texts_df.mapInArrow(_deduplicate_within_batches, "text string")
    chunk_id = F.pmod(F.xxhash64("text"), F.lit(num_chunks)).alias("chunk")
    texts_by_chunk = texts_df.select(chunk_id, text_digest(), "text").groupBy("chunk")
    partial_counts_df = texts_by_chunk.applyInArrow(
        count_shingles, "chunk long, bucket long, keys binary, counts binary"
    )
    totals_df = partial_counts_df.groupBy("bucket").applyInArrow(
        _lookup_totals, "chunk long, bucket long, totals binary"
    )
    return texts_by_chunk.cogroup(totals_df.groupBy("chunk")).applyInArrow(
        build_signatures, _INDEX_COLUMNS
    )


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch so that it shuffles at most one copy of any text."""
    for batch in batches:
        yield pa.record_batch({"text": batch["text"].unique()})


def _distinct_texts(texts: pa.Table) -> pa.Table:
    """Deduplicate a chunk's texts and sort them by digest for a deterministic order."""
    _, first_indices = np.unique(texts["digest"].to_numpy(), return_index=True)
    return texts.take(first_indices)


def _lookup_totals(questions: pa.Table) -> pa.Table:
    keys, offsets = from_binary_array(questions["keys"], np.uint32)
    counts, _ = from_binary_array(questions["counts"], np.int32)
    _, shingle_ids = np.unique(keys, return_inverse=True)
    totals = np.bincount(shingle_ids, counts).astype(np.float32)[shingle_ids]
    return questions.select(["chunk", "bucket"]).append_column(
        "totals", to_binary_array(totals, offsets)
    )


def _build_signature_table(
    texts: pa.Table, totals: np.ndarray, similarity: Similarity
) -> pa.Table:
    shingle_sets = ShingleSets.of(Texts(texts["text"]), similarity.shingle_words)
    frequencies = totals[shingle_sets.members]
    sizes = np.bincount(shingle_sets.owners, minlength=len(texts))
    shared_counts = np.bincount(
        shingle_sets.owners[frequencies > 1], minlength=len(texts)
    )
    is_candidate = shared_counts >= similarity.least_overlap(sizes)

    shared_indices = np.flatnonzero(
        (frequencies > 1) & is_candidate[shingle_sets.owners]
    )
    shared_indices = shared_indices[
        np.lexsort((frequencies[shared_indices], shingle_sets.owners[shared_indices]))
    ]
    shared_shingles = Tokens(
        shingle_sets.shingles[shingle_sets.members[shared_indices]],
        counts_to_offsets(shared_counts * is_candidate),
    )
    signatures, overlap_bounds = prefix_signatures(
        shared_shingles, frequencies[shared_indices], sizes, similarity
    )

    uniqueness_scores = (sizes - shared_counts) * _SHARE_STEPS // np.maximum(sizes, 1)
    row_ids = texts["chunk"].to_numpy() << _ROW_BITS | np.arange(len(texts))
    columns = {
        "node": uniqueness_scores << (_CHUNK_BITS + _ROW_BITS) | row_ids,
        "digest": texts["digest"],
        "size": sizes,
        "shared": to_list_array(
            shared_shingles.hashes.view(np.int64), shared_shingles.offsets
        ),
        "signatures": to_list_array(
            signatures.hashes.view(np.int64), signatures.offsets
        ),
        "rooms": to_list_array(overlap_bounds, signatures.offsets),
    }
    return pa.table(columns)
