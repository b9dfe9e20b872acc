"""Find long passages that a text shares with other texts.

A window's anchor is its minimizer, the short word n-gram with the smallest hash, so identical
windows have the same anchor. Only windows with a recurring anchor are shuffled, partitioned by
anchor. A skewed anchor is salted by document key into ``n_lanes`` groups, whose windows are then
matched across salts by hash.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dustvane.llm.arrays import (
    to_binary_array,
    to_list_array,
    find_sorted,
    from_binary_array,
    offsets_to_run_ids,
    run_offsets,
)
from dustvane.llm.frames import DOC_TYPE, count_chunks, salted_join, checkpoint_step
from dustvane.llm.segments import fold_windows
from dustvane.llm.texts import Tokens, iter_text_slices
from dustvane.session import get_shuffle_partitions

PASSAGE_WORDS = 51

_HASH_BYTES = 8
_BUCKETS_PER_SHARD = 32


def find_shared_passages(
    texts: DataFrame, min_words: int, shard_bytes: int
) -> DataFrame:
    """Return ``key`` and ``passages`` for texts sharing a ``min_words`` window with another row.

    ``texts`` has a document ``key`` and its ``content``. Passages are the maximal runs of words
    covered by shared windows, sorted and given as word positions with exclusive ends. Words are
    compared by hash, and whitespace between them is ignored.
    """
    segments = checkpoint_step(_build_anchor_segments(texts, min_words)).select(
        "key", F.inline("segments")
    )
    anchor_bytes = (F.sum("windows") * _HASH_BYTES).alias("bytes")
    anchor_stats = segments.groupBy("anchor").agg(
        F.count("*").alias("count"), anchor_bytes
    )
    recurring = checkpoint_step(anchor_stats.where("count > 1"))
    total_bytes = recurring.agg(F.sum("bytes")).first()[0]
    n_shards = max(
        count_chunks(total_bytes, shard_bytes),
        get_shuffle_partitions(texts.sparkSession),
    )

    n_salts = F.ceil(F.col("bytes") * _BUCKETS_PER_SHARD / shard_bytes).alias("n_lanes")
    candidates = salted_join(
        segments, recurring.select("anchor", n_salts), ["anchor"], sizes=recurring
    )
    anchors_by_doc = candidates.groupBy("key").agg(
        F.collect_list(F.struct("anchor", "n_lanes")).alias("wanted")
    )
    doc_hash = F.xxhash64("key")
    shard = F.pmod(F.xxhash64("anchor", F.pmod(doc_hash, "n_lanes")), F.lit(n_shards))
    sharded = _hash_segment_windows(
        texts.join(anchors_by_doc, "key"), min_words
    ).withColumn("shard", shard)

    def match_windows(table: pa.Table) -> pa.Table:
        return _match_shard_windows(table, min_words)

    schema = f"key {DOC_TYPE}, start long, end long, hash long"
    spans = sharded.groupBy("shard").applyInArrow(match_windows, schema)
    is_local_match = F.col("hash").isNull()
    by_hash = Window.partitionBy("hash", F.when(is_local_match, doc_hash))
    is_shared = is_local_match | (
        F.min(doc_hash).over(by_hash) < F.max(doc_hash).over(by_hash)
    )
    return _merge_spans(spans.withColumn("shared", is_shared).where("shared"))


def _split_by_anchor(
    words: Tokens, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text indices, anchors and offsets of the runs of windows sharing an anchor."""
    anchor_words = max(min_words // 4, 1)
    starts, hashes = words.windows(anchor_words)
    min_hashes = fold_windows(
        hashes.view(np.int64), min_words - anchor_words + 1, np.minimum
    )
    text_indices = words.owners[starts]
    valid_windows = np.flatnonzero(
        text_indices[: len(min_hashes)] == text_indices[min_words - anchor_words :]
    )
    offsets = run_offsets(text_indices[valid_windows], min_hashes[valid_windows])
    first_windows = valid_windows[offsets[:-1]]
    return text_indices[first_windows], min_hashes[first_windows], offsets


def _build_anchor_segments(texts: DataFrame, min_words: int) -> DataFrame:
    """Return each row's ``segments``, each with its ``anchor`` and number of ``windows``."""

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, contents in iter_text_slices(batch["content"]):
                text_indices, anchors, offsets = _split_by_anchor(
                    contents.words, min_words
                )
                segment_structs = pa.StructArray.from_arrays(
                    [anchors, np.diff(offsets)], ["anchor", "windows"]
                )
                segments = to_list_array(
                    segment_structs,
                    np.searchsorted(text_indices, np.arange(len(contents) + 1)),
                )
                yield pa.record_batch({"key": batch["key"][rows], "segments": segments})

    schema = f"key {DOC_TYPE}, segments array<struct<anchor: long, windows: long>>"
    return texts.mapInArrow(build_segments, schema)


def _hash_segment_windows(texts: DataFrame, min_words: int) -> DataFrame:
    """Return the segments whose anchor is in ``wanted``, with the ``hashes`` of their windows."""

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, contents in iter_text_slices(batch["content"]):
                words = contents.words
                text_indices, anchors, offsets = _split_by_anchor(words, min_words)
                starts, hashes = words.windows(min_words)
                candidate_anchors, n_salts = (
                    batch["wanted"][rows].flatten().sort(by="anchor").flatten()
                )
                anchor_indices = find_sorted(candidate_anchors.to_numpy(), anchors)
                columns = {
                    "key": batch["key"][rows].take(text_indices),
                    "row": batch["row"][rows].take(text_indices),
                    "start": starts[offsets[:-1]] - words.offsets[text_indices],
                    "anchor": anchors,
                    "n_lanes": n_salts.to_numpy()[anchor_indices],
                    "hashes": to_binary_array(hashes, offsets),
                }
                yield pa.record_batch(columns).filter(anchor_indices >= 0)

    # The ids only distinguish rows within a shard, so a retried task can safely assign new ones.
    with_row_ids = texts.withColumn("row", F.monotonically_increasing_id())
    schema = f"key {DOC_TYPE}, row long, start long, anchor long, n_lanes long, hashes binary"
    return with_row_ids.mapInArrow(hash_windows, schema)


def _match_shard_windows(segments: pa.Table, min_words: int) -> pa.Table:
    """Return spans shared between rows of a shard, plus windows that may match under other salts.

    Spans matched locally have a null ``hash``. For a window already matched in this shard, only
    one representative occurrence is emitted for matching across salts.
    """
    hashes, offsets = from_binary_array(segments["hashes"], np.int64)
    segment_indices = offsets_to_run_ids(offsets)
    order = np.argsort(hashes)
    group_offsets = run_offsets(hashes[order])
    row_ids = segments["row"].to_numpy()[segment_indices[order]]
    in_multiple_rows = np.minimum.reduceat(
        row_ids, group_offsets[:-1]
    ) < np.maximum.reduceat(row_ids, group_offsets[:-1])
    is_shared = np.empty(len(hashes), bool)
    is_shared[order] = np.repeat(in_multiple_rows, np.diff(group_offsets))

    def build_spans(
        first_windows: np.ndarray, counts: np.ndarray | int, span_hashes: pa.Array
    ) -> pa.Table:
        span_segments = segment_indices[first_windows]
        starts = (
            segments["start"].to_numpy()[span_segments]
            + first_windows
            - offsets[span_segments]
        )
        columns = [
            segments["key"].take(span_segments),
            starts,
            starts + counts - 1 + min_words,
            span_hashes,
        ]
        return pa.table(columns, ["key", "start", "end", "hash"])

    runs = run_offsets(segment_indices, is_shared)
    shared_runs = np.flatnonzero(is_shared[runs[:-1]])
    local_matches = build_spans(
        runs[shared_runs],
        np.diff(runs)[shared_runs],
        pa.nulls(len(shared_runs), pa.int64()),
    )
    should_emit = ~is_shared
    should_emit[order[group_offsets[:-1]]] = True
    salted_windows = np.flatnonzero(
        should_emit & (segments["n_lanes"].to_numpy() > 1)[segment_indices]
    )
    return pa.concat_tables(
        [
            local_matches,
            build_spans(salted_windows, 1, pa.array(hashes[salted_windows])),
        ]
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each key's overlapping or adjacent spans into ``passages``."""
    by_key = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(by_key.rowsBetween(Window.unboundedPreceding, -1))
    with_gap_flags = spans.withColumn("after_gap", F.col("start") > prev_max_end)
    with_passage_ids = with_gap_flags.withColumn(
        "passage", F.count_if("after_gap").over(by_key)
    )
    extent = F.struct(F.min("start").alias("start"), F.max("end").alias("end"))
    passages = with_passage_ids.groupBy("key", "passage").agg(extent.alias("extent"))
    return passages.groupBy("key").agg(
        F.sort_array(F.collect_list("extent")).alias("passages")
    )
