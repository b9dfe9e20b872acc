"""Remove long repeated substrings from a corpus using suffix arrays over content-defined shards.

A byte window is repeated if its suffix has a common prefix of that length with a neighbour in the
suffix array. A corpus-wide suffix array would have to be built in one task, so texts are split into
segments and sharded by anchor, which colocates identical windows. Each shard is then suffix-sorted
independently, spilling to disk if it does not fit in memory.

Two exact optimisations keep shards small. Segments with a unique anchor are pruned, since they
cannot contain a repeat, and identical segments are deduplicated, since all their windows are known
to repeat. Pruning is applied again within each shard using longer anchors.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dustvane.llm.arrays import (
    to_binary_array,
    to_list_array,
    find_sorted,
    counts_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    run_offsets,
)
from dustvane.llm.frames import (
    document_key,
    count_chunks,
    salted_join,
    checkpoint_step,
    stored_for_now,
)
from dustvane.llm.induced_sort import MAX_PREFIX, sorted_suffixes
from dustvane.llm.passages import find_shared_passages
from dustvane.llm.segments import Segments, split_into_segments
from dustvane.llm.spilling import MEMORY_ROWS, Workspace
from dustvane.llm.texts import Texts, iter_text_slices
from dustvane.session import get_shuffle_partitions

MIN_BYTES = 400

# Bytes are encoded as value + 2, reserving 0 for the end-of-shard sentinel and 1 for segment ends.
_SEPARATOR, _ALPHABET = 1, 258
_SPANS_TYPE = "array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class ShardingConfig:
    """Tuning options for the distributed suffix sort. None of them affect the result.

    Shards hold about ``shard_bytes``, and arrays of more than ``memory_rows`` entries spill to disk.
    A skewed anchor, with over ``crowded_bytes`` of distinct segments, is re-split by longer anchors.
    """

    shard_bytes: int = 2 * 2**20
    crowded_bytes: int = 2**22
    memory_rows: int = MEMORY_ROWS


def remove_repeated_substrings(
    docs_df: DataFrame,
    min_bytes: int = MIN_BYTES,
    sharding: ShardingConfig = ShardingConfig(),
    passage_words: int | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, removed ``spans`` and remaining bytes (``kept``).

    A byte is removed if it lies in a substring of ``min_bytes`` UTF-8 bytes that also occurs at
    another position in any text. All occurrences are removed, including overlapping ones, and
    matches never cross text boundaries. Spans are maximal, end-exclusive byte ranges and may split
    a multi-byte character. Null text is treated as empty. Duplicate rows count as repeats.

    A passage of many short words can be shorter than ``min_bytes``. Setting ``passage_words`` adds
    a ``passages`` column with the spans, in word offsets, where that many consecutive words also
    occur in another row. Passages are computed on the input and do not affect what is removed.
    """
    if not 1 <= min_bytes <= MAX_PREFIX:
        raise ValueError(f"min_bytes must be between 1 and {MAX_PREFIX}")
    if passage_words is not None and passage_words < 1:
        raise ValueError("passage_words must be at least 1")
    texts_df = docs_df.select(
        document_key().alias("key"), F.col("text").cast("binary").alias("content")
    )
    anchor_lengths = sorted({max(min_bytes * eighths // 8, 1) for eighths in (2, 5, 8)})
    spans_df = _repeated_spans(texts_df, min_bytes, anchor_lengths, sharding)
    doc_spans_df = spans_df.groupBy("key").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    annotated_df = texts_df.join(doc_spans_df, "key", "left")
    schema = f"doc_id long, n_bytes long, spans {_SPANS_TYPE}, kept binary"
    if passage_words is not None:
        passages_df = find_shared_passages(
            texts_df, passage_words, sharding.shard_bytes
        )
        passages = F.coalesce("passages", F.array().cast(_SPANS_TYPE))
        annotated_df = annotated_df.join(passages_df, "key", "left").withColumn(
            "passages", passages
        )
        schema += f", passages {_SPANS_TYPE}"
    return annotated_df.mapInArrow(_remove_spans, schema)


def _repeated_spans(
    texts_df: DataFrame,
    window_bytes: int,
    anchor_lengths: list[int],
    sharding: ShardingConfig,
) -> DataFrame:
    """Return spans (``key``, ``start``, ``end``) covering all repeated windows. Spans may overlap."""
    anchor_bytes, *remaining_lengths = anchor_lengths
    segments_df = _recurring_segments(texts_df, window_bytes, anchor_bytes)
    first_occurrence = F.min(F.struct("key", "start", "end", "periodic")).alias("first")
    variants_df = segments_df.groupBy("anchor", "digest").agg(
        F.count("*").alias("count"), first_occurrence
    )
    variants_df = checkpoint_step(
        variants_df.select("anchor", "digest", "count", "first.*")
    )
    duplicate_keys_df = variants_df.where("count > 1").select("anchor", "digest")
    duplicates_df = salted_join(
        segments_df, duplicate_keys_df, duplicate_keys_df.columns, sizes=variants_df
    )
    spans_df = duplicates_df.select("key", "start", "end")

    unresolved_df = checkpoint_step(_unresolved_anchors(variants_df))
    is_skewed = (F.col("bytes") > sharding.crowded_bytes) & F.lit(
        bool(remaining_lengths)
    )
    regular_df = unresolved_df.where(~is_skewed)
    skewed_df = unresolved_df.where(is_skewed)
    if bytes_to_sort := regular_df.agg(F.sum("bytes")).first()[0]:
        num_shards = max(
            count_chunks(bytes_to_sort, sharding.shard_bytes),
            get_shuffle_partitions(texts_df.sparkSession),
        )
        contents_df = _fetch_segment_content(texts_df, variants_df, regular_df)
        spans_df = spans_df.union(
            _suffix_array_spans(contents_df, window_bytes, num_shards, sharding)
        )
    if not skewed_df.isEmpty():
        segment_key = F.struct("key", "start").alias("key")
        skewed_segments_df = checkpoint_step(
            _fetch_segment_content(texts_df, variants_df, skewed_df).select(
                segment_key, "content"
            )
        )
        relative_spans_df = _repeated_spans(
            skewed_segments_df, window_bytes, remaining_lengths, sharding
        )
        spans_df = spans_df.union(
            relative_spans_df.selectExpr(
                "key.key", "key.start + start", "key.start + end"
            )
        )
    return spans_df


def _span_schema(keyed_df: DataFrame, *extra_fields: str) -> StructType:
    span_fields = StructType.fromDDL(
        ", ".join(["start long", "end long", *extra_fields])
    )
    return StructType([keyed_df.schema["key"], *span_fields])


def _recurring_segments(
    texts_df: DataFrame, window_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Return the location, ``anchor`` and ``digest`` of segments whose anchor occurs at least twice."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, contents in iter_text_slices(batch["content"]):
                columns = split_into_segments(
                    contents, window_bytes, anchor_bytes
                )._asdict()
                keys = batch["key"][rows].take(columns.pop("owner"))
                yield pa.record_batch({"key": keys, **columns})

    schema = _span_schema(texts_df, "anchor long, digest long, periodic boolean")
    with stored_for_now(texts_df.mapInArrow(segment_batches, schema)) as segments_df:
        occurrences = F.sum(1 + F.col("periodic").cast("int")).alias("count")
        recurring_df = checkpoint_step(
            segments_df.groupBy("anchor").agg(occurrences).where("count > 1")
        )
        return checkpoint_step(
            salted_join(
                segments_df, recurring_df.drop("count"), ["anchor"], sizes=recurring_df
            )
        )


def _unresolved_anchors(variants_df: DataFrame) -> DataFrame:
    """Return anchors with a unique segment whose windows may repeat in it or in another segment."""
    is_unresolved = (F.min("count") == 1) & ((F.count("*") > 1) | F.max("periodic"))
    total_bytes = F.sum(F.col("end") - F.col("start")).alias("bytes")
    anchors_df = variants_df.groupBy("anchor").agg(
        is_unresolved.alias("open"), F.count("*").alias("count"), total_bytes
    )
    return anchors_df.where("open").drop("open")


def _fetch_segment_content(
    texts_df: DataFrame, variants_df: DataFrame, anchors_df: DataFrame
) -> DataFrame:
    """Return the given anchors' segments with their ``content``, shuffling each text only once."""

    def extract_content(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, contents in iter_text_slices(batch["content"]):
                text_ids, segments = _flatten_lists(batch["wanted"][rows])
                start, end, anchor = segments.flatten()
                base_offsets, view = contents.offsets[text_ids], memoryview(
                    contents.data
                )
                byte_ranges = zip(
                    base_offsets + start.to_numpy(), base_offsets + end.to_numpy()
                )
                content = pa.array(
                    [bytes(view[low:high]) for low, high in byte_ranges], pa.binary()
                )
                columns = [
                    batch["key"][rows].take(text_ids),
                    start,
                    end,
                    anchor,
                    content,
                ]
                yield pa.record_batch(
                    columns, ["key", "start", "end", "anchor", "content"]
                )

    segments_df = salted_join(
        variants_df, anchors_df.select("anchor"), ["anchor"], sizes=anchors_df
    )
    segment_list = F.collect_list(F.struct("start", "end", "anchor")).alias("wanted")
    joined_df = texts_df.join(segments_df.groupBy("key").agg(segment_list), "key")
    return joined_df.mapInArrow(
        extract_content, _span_schema(texts_df, "anchor long, content binary")
    )


def _suffix_array_spans(
    segments_df: DataFrame, window_bytes: int, num_shards: int, sharding: ShardingConfig
) -> DataFrame:
    """Find repeated spans by building a suffix array for each shard."""
    workspace = Workspace(sharding.memory_rows)
    anchor_bytes = max(window_bytes * 7 // 8, 1)

    def sort_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with workspace.spill_file() as spill_file:
            batch_sizes, batch_segments = [], []
            for batch in batches:
                batch_sizes.append(spill_file.write(batch.serialize()))
                batch_segments.append(
                    split_into_segments(
                        Texts(batch["content"]), window_bytes, anchor_bytes
                    )
                )
                schema = batch.schema
            anchors = np.sort(
                np.concatenate([segments.anchor for segments in batch_segments])
            )
            recurring_anchors = anchors[1:][anchors[1:] == anchors[:-1]]

            def iter_spilled_batches() -> Iterator[tuple[pa.RecordBatch, Texts, slice]]:
                start = spill_file.seek(0)
                for size, segments in zip(batch_sizes, batch_segments):
                    batch = pa.ipc.read_record_batch(
                        pa.py_buffer(spill_file.read(size)), schema
                    )
                    batch = _trim_to_candidate_segments(
                        batch, segments, recurring_anchors
                    )
                    contents = Texts(batch["content"])
                    end = start + len(contents.data) + len(contents)
                    yield batch, contents, slice(start, end)
                    start = end

            if not (
                length := max(
                    text_slice.stop for _, _, text_slice in iter_spilled_batches()
                )
            ):
                return
            text = workspace.zeros(length + 1, np.uint16)
            for _, contents, text_slice in iter_spilled_batches():
                symbols = contents.data + np.uint16(2)
                text[text_slice] = np.insert(symbols, contents.offsets[1:], _SEPARATOR)
            is_repeated = _repeated_windows(text, window_bytes, workspace)
            for batch, contents, text_slice in iter_spilled_batches():
                yield _extract_spans(
                    batch, contents, is_repeated[text_slice], window_bytes
                )

    sharded_df = segments_df.withColumn(
        "shard", F.pmod("anchor", F.lit(num_shards))
    ).drop("anchor")
    return sharded_df.groupBy("shard").applyInArrow(
        sort_shard, _span_schema(segments_df)
    )


def _trim_to_candidate_segments(
    batch: pa.RecordBatch, segments: Segments, recurring_anchors: np.ndarray
) -> pa.RecordBatch:
    """Trim each row to the range of segments that may contain a repeat. Drop rows with none."""
    candidates = np.flatnonzero(
        segments.periodic | (find_sorted(recurring_anchors, segments.anchor) >= 0)
    )
    offsets = run_offsets(segments.owner[candidates])
    first_indices = candidates[offsets[:-1]]
    last_indices = candidates[offsets[1:] - 1]
    text_ids = segments.owner[first_indices]
    starts = segments.start[first_indices]
    sizes = segments.end[last_indices] - segments.start[first_indices]
    contents = Texts(batch["content"])
    data = contents.data[concat_ranges(contents.offsets[text_ids] + starts, sizes)]
    columns = {
        "key": batch["key"].take(text_ids),
        "start": batch["start"].to_numpy()[text_ids] + starts,
        "content": to_binary_array(data, counts_to_offsets(sizes)),
    }
    return pa.record_batch(columns)


def _repeated_windows(
    text: np.ndarray, window_bytes: int, workspace: Workspace
) -> np.ndarray:
    """Flag suffixes whose longest common prefix (LCP) with a suffix array neighbour spans a window."""
    is_repeated = workspace.zeros(len(text), bool)
    prev_position = 0
    for positions, lcp in sorted_suffixes(text, _ALPHABET, window_bytes, workspace):
        match_indices = np.flatnonzero(lcp >= window_bytes)
        is_repeated[positions[match_indices]] = True
        is_repeated[np.append(prev_position, positions)[match_indices]] = True
        prev_position = positions[-1]
    return is_repeated


def _extract_spans(
    batch: pa.RecordBatch, contents: Texts, is_repeated: np.ndarray, window_bytes: int
) -> pa.RecordBatch:
    """Return the text spans covered by repeated windows that do not cross a separator."""
    separators = contents.offsets[1:] + np.arange(len(contents))
    run_starts, run_ends = contents.runs(np.delete(is_repeated, separators))
    text_ids = np.searchsorted(contents.offsets, run_starts, "right") - 1
    ends = np.minimum(run_ends - 1 + window_bytes, contents.offsets[text_ids + 1])
    shift = batch["start"].to_numpy()[text_ids] - contents.offsets[text_ids]
    columns = {
        "key": batch["key"].take(text_ids),
        "start": run_starts + shift,
        "end": ends + shift,
    }
    return pa.record_batch(columns).filter(ends - run_starts >= window_bytes)


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, contents in iter_text_slices(batch["content"]):
            text_ids, spans = _flatten_lists(batch["spans"][rows])
            is_removed = np.zeros(len(contents.data), bool)
            starts, ends = (
                contents.offsets[text_ids] + bound.to_numpy()
                for bound in spans.flatten()
            )
            for start, end in zip(starts, ends):
                is_removed[start:end] = True

            starts, ends = contents.runs(is_removed)
            offsets = np.searchsorted(starts, contents.offsets)
            base_offsets = contents.offsets[offsets_to_run_ids(offsets)]
            merged_spans = pa.StructArray.from_arrays(
                [starts - base_offsets, ends - base_offsets], ["start", "end"]
            )
            output_offsets = (
                contents.offsets - counts_to_offsets(ends - starts)[offsets]
            )
            columns = {
                "doc_id": batch["key"].field("doc_id")[rows],
                "n_bytes": np.diff(contents.offsets),
                "spans": to_list_array(merged_spans, offsets),
                "kept": to_binary_array(contents.data[~is_removed], output_offsets),
            }
            if "passages" in batch.schema.names:
                columns["passages"] = batch["passages"][rows]
            yield pa.record_batch(columns)


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list column, returning each element's parent row index and the elements."""
    return (
        offsets_to_run_ids(
            counts_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
        ),
        lists.flatten(),
    )
