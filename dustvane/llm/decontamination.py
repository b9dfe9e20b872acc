"""Detect benchmark contamination with greedy string tiling, which tolerates reordered passages.

A tile is a contiguous sequence of terms shared by a benchmark item and a document; tiles never
overlap. A document is contaminated if tiles cover enough of an item. Every tile starts with a seed,
an n-gram of the minimum match length, so only candidate pairs from a join on seeds need tiling.

The corpus is scanned once and its texts are not shuffled. Case and punctuation are ignored.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dustvane.llm.arrays import to_list_array, coverage_mask
from dustvane.llm.frames import (
    DOC_TYPE,
    document_key,
    salted_join,
    checkpoint_step,
    unpack_row,
    pack_row,
)
from dustvane.llm.texts import iter_text_slices
from dustvane.llm.tiling import greedy_tiles

MIN_MATCH = 5
MIN_COVERAGE = 0.5

_ITEM_TYPE = "struct<item_id: bigint, content: bigint>"
_TILE = pa.struct(
    [(name, pa.int64()) for name in ("item_start", "doc_start", "length")]
)
_BLOOM_PROBES = 4
_MIN_FILTER_BITS, _MAX_FILTER_BITS = 16, 22


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return (``doc``, ``item_id``) pairs whose ``tiles`` cover at least ``min_coverage`` of the item.

    ``benchmark`` has ``item_id`` and ``text`` columns and may be of any size. Tiles are at least
    ``min_match`` terms long, so a shorter, empty or null text on either side matches nothing. Rows
    are deduplicated by id and text.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "a match needs at least one term and a coverage above 0 and up to 1"
        )
    items = checkpoint_step(_tokenize_items(benchmark, min_match))
    excerpts = checkpoint_step(
        _extract_candidate_excerpts(
            docs, _build_bloom_filter(items), min_match
        ).dropDuplicates(["doc"])
    )
    hits = excerpts.select("doc", F.explode(F.array_distinct("seeds")).alias("seed"))
    seeds = checkpoint_step(
        _select_signature_seeds(
            items, hits.groupBy("seed").count(), min_match, min_coverage
        )
    )

    hit_counts = seeds.select("seed", "count").distinct()
    pairs = salted_join(hits, seeds.select("seed", "item"), ["seed"], sizes=hit_counts)
    patterns = items.select("item", F.col("terms").alias("pattern"))
    candidates = salted_join(
        checkpoint_step(pairs.select("doc", "item").distinct()), patterns, ["item"]
    )
    candidates = candidates.join(excerpts.drop("seeds"), "doc")

    @F.arrow_udf("array<struct<item_start: long, doc_start: long, length: long>>")
    def compute_tiles(
        patterns: pa.Array, terms: pa.Array, positions: pa.Array
    ) -> pa.Array:
        rows = (
            [scalar.as_py() for scalar in row]
            for row in zip(patterns, terms, positions)
        )
        return pa.array(
            [_tile_excerpt(*row, min_match) for row in rows], pa.list_(_TILE)
        )

    # Mark the UDF nondeterministic, or the optimizer inlines it into the filter and runs it twice.
    tiles_col = compute_tiles.asNondeterministic()("pattern", "terms", "positions")
    covered_term_count = F.aggregate(
        "tiles", F.lit(0).cast("long"), lambda acc, tile: acc + tile.length
    )
    coverage = (covered_term_count / F.size("pattern")).alias("coverage")
    scored_pairs = candidates.withColumn("tiles", tiles_col).select(
        "doc", "item.item_id", coverage, "tiles"
    )
    return scored_pairs.where(F.col("coverage") >= min_coverage)


def flag_contamination(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Return each row's ``contaminated`` flag, matching item count and highest-coverage item."""
    best_match = F.max(F.struct("coverage", "item_id")).alias("best")
    overlap_stats = overlaps.groupBy("doc").agg(
        F.count("*").alias("n_items"), best_match
    )
    flagged = docs.select(document_key()).join(overlap_stats, "doc", "left")
    is_contaminated = F.isnotnull("best").alias("contaminated")
    report = flagged.select(
        "doc.doc_id", is_contaminated, "n_items", "best.coverage", "best.item_id"
    )
    return report.fillna(0, ["n_items", "coverage"])


def drop_contaminated(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Return the rows with no benchmark overlap, preserving all columns."""
    keyed_docs = docs.select(document_key(), pack_row(docs))
    return unpack_row(
        keyed_docs.join(
            checkpoint_step(overlaps.select("doc").distinct()), "doc", "left_anti"
        )
    )


def _tokenize_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch["text"]):
                terms = texts.terms()
                starts, seeds = terms.windows(min_match)
                columns = {
                    "item": batch["item"][row_slice],
                    "terms": to_list_array(terms.hashes.view(np.int64), terms.offsets),
                    "seeds": to_list_array(
                        seeds.view(np.int64), np.searchsorted(starts, terms.offsets)
                    ),
                }
                yield pa.record_batch(columns)

    item_key = F.struct("item_id", F.xxhash64("text")).cast(_ITEM_TYPE).alias("item")
    items = benchmark.select(
        item_key, F.make_valid_utf8("text").alias("text")
    ).distinct()
    return items.mapInArrow(
        tokenize, f"item {_ITEM_TYPE}, terms array<long>, seeds array<long>"
    )


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter of all seeds, up to 32 MiB. Each seed maps to one 64-bit word.

    There are no false negatives. Saturation only adds false positives, which the exact join removes.
    """
    seeds = items.select(F.explode("seeds").alias("seed"))
    index_bits = min(
        max(seeds.count().bit_length(), _MIN_FILTER_BITS), _MAX_FILTER_BITS
    )
    mask_expr = " | ".join(
        f"shiftleft(1L, int(seed >> {6 * probe} & 63))"
        for probe in range(_BLOOM_PROBES)
    )
    word_index = F.shiftrightunsigned("seed", 64 - index_bits).alias("word")
    word_masks = (
        seeds.groupBy(word_index)
        .agg(F.bit_or(F.expr(mask_expr)).alias("mask"))
        .toArrow()
    )
    words = np.zeros(2**index_bits, np.int64)
    words[word_masks["word"].to_numpy()] = word_masks["mask"].to_numpy()
    return words.view(np.uint64)


def _probe_bloom_filter(bloom_filter: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the indexes of the seeds that the Bloom filter may contain."""
    words = bloom_filter[seeds >> np.uint64(65 - len(bloom_filter).bit_length())]
    hit_indexes = np.flatnonzero(words)
    for probe in range(_BLOOM_PROBES):
        bit = seeds[hit_indexes] >> np.uint64(6 * probe) & np.uint64(63)
        hit_indexes = hit_indexes[words[hit_indexes] >> bit & np.uint64(1) == 1]
    return hit_indexes


def _extract_candidate_excerpts(
    docs: DataFrame, bloom_filter: np.ndarray, min_match: int
) -> DataFrame:
    """Extract each document's ``terms`` covered by a candidate seed. Only these can be in a tile."""
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(bloom_filter)

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch["text"]):
                terms = texts.terms()
                starts, seeds = terms.windows(min_match)
                hit_indexes = _probe_bloom_filter(broadcast_filter.value, seeds)
                positions = np.flatnonzero(
                    coverage_mask(starts[hit_indexes], min_match, len(terms.hashes))
                )
                offsets = np.searchsorted(positions, terms.offsets)
                seed_offsets = np.searchsorted(starts[hit_indexes], terms.offsets)
                doc_positions = positions - terms.offsets[terms.owners[positions]]
                columns = {
                    "doc": batch["doc"][row_slice],
                    "seeds": to_list_array(
                        seeds[hit_indexes].view(np.int64), seed_offsets
                    ),
                    "terms": to_list_array(
                        terms.hashes[positions].view(np.int64), offsets
                    ),
                    "positions": to_list_array(doc_positions, offsets),
                }
                yield pa.record_batch(columns).filter(np.diff(offsets) > 0)

    texts = docs.select(document_key(), F.make_valid_utf8("text").alias("text"))
    schema = (
        f"doc {DOC_TYPE}, seeds array<long>, terms array<long>, positions array<long>"
    )
    return texts.mapInArrow(extract_excerpts, schema)


def _select_signature_seeds(
    items: DataFrame, hit_counts: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Select seeds for each item such that a contaminated document must contain at least one.

    An item's most frequent seeds are pruned as long as they cannot reach ``min_coverage`` together.
    This stops a boilerplate phrase from pairing a document with every item that uses it.
    """
    seeds = items.selectExpr(
        "item", "size(terms) AS size", "posexplode(seeds) AS (at, seed)"
    )
    matched_seeds = seeds.join(hit_counts, "seed")
    term_position = F.explode(F.sequence("at", F.col("at") + min_match - 1)).alias(
        "term"
    )
    max_hit_count = F.max("count").alias("count")
    term_hit_counts = (
        matched_seeds.select("*", term_position)
        .groupBy("item", "size", "term")
        .agg(max_hit_count)
    )
    min_terms = F.greatest(F.floor(F.col("size") * min_coverage), F.lit(1)).cast("int")
    count_limit = F.get(
        F.sort_array(F.collect_list("count"), asc=False), min_terms - 1
    ).alias("limit")
    item_limits = term_hit_counts.groupBy("item", "size").agg(count_limit)
    signature_seeds = matched_seeds.join(item_limits, "item").where(
        F.col("count") <= F.col("limit")
    )
    return signature_seeds.select("seed", "item", "count").distinct()


def _tile_excerpt(
    pattern: list[int], terms: list[int], positions: list[int], min_match: int
) -> list[tuple[int, int, int]]:
    """Tile an item against an excerpt, inserting a gap marker wherever the excerpt skips terms."""
    text, doc_positions = [], []
    for term, position in zip(terms, positions):
        if doc_positions and position != doc_positions[-1] + 1:
            text.append(None)
            doc_positions.append(None)
        text.append(term)
        doc_positions.append(position)
    tiles = greedy_tiles(pattern, text, min_match)
    return [
        (tile.pattern_start, doc_positions[tile.text_start], tile.length)
        for tile in tiles
    ]
