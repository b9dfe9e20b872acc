"""Group near-duplicate documents using an exact Jaccard similarity join on word shingles.

Similar texts always share a prefix signature, so only texts in the same signature bucket need to be
compared. Comparing all pairs would be quadratic in a large group of near duplicates, so each text
is first verified against just the pivot of each of its buckets, which connects most of a group.
After that, only texts still in different connected components are compared. No edge that would
change a component is missed.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dustvane.llm.arrays import counts_to_offsets, concat_ranges
from dustvane.llm.components import connected_components
from dustvane.llm.frames import (
    document_key,
    salted_join,
    checkpoint_step,
    unpack_row,
    pack_row,
)
from dustvane.llm.shingle_index import index_texts, text_digest
from dustvane.llm.signatures import Similarity
from dustvane.operators.execution import evaluate_once
from dustvane.operators.joins import blocked_join
from dustvane.session import get_shuffle_partitions

LARGE_BUCKET_THRESHOLD = 32
BLOCK_SHINGLES = 2**18


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    large_bucket_threshold: int = LARGE_BUCKET_THRESHOLD,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc``, ``n_shingles``, group representative (``leader``) and group size.

    A group is a connected component of similar texts. Its representative is the document with the
    smallest id, with null ids sorted last. ASCII letters are lowercased. A text with fewer words
    than the shingle size forms one shingle. A null text or one without words has no shingles and
    forms its own group. Repeated rows are treated like any other duplicates.

    Signature buckets with more than ``large_bucket_threshold`` texts are processed in blocks of
    ``block_shingles`` shingles. Neither setting affects the result.
    """
    doc_digests = checkpoint_step(
        docs.select(
            document_key(), text_digest(), F.octet_length("text").alias("bytes")
        )
    )
    index = checkpoint_step(
        index_texts(docs, doc_digests.agg(F.sum("bytes")).first()[0], similarity)
    )
    shingle_sets = _shared_shingle_sets(index)
    buckets = checkpoint_step(
        _build_candidate_buckets(index, similarity, large_bucket_threshold)
    )

    pivot_pairs = buckets.select(
        F.col("pivot").alias("node"), F.col("node").alias("other")
    )
    pivot_pairs = checkpoint_step(pivot_pairs.where("node != other").distinct())
    pivot_edges = checkpoint_step(
        _verify_pairs(pivot_pairs, shingle_sets, similarity).drop("jaccard")
    )
    unresolved_buckets = checkpoint_step(
        _filter_unresolved_buckets(buckets, connected_components(pivot_edges))
    )

    pairs = _generate_candidate_pairs(
        unresolved_buckets.where("NOT crowded"), similarity
    )
    unverified_pairs = checkpoint_step(
        pairs.join(pivot_pairs, pivot_pairs.columns, "left_anti")
    )
    small_bucket_edges = _verify_pairs(unverified_pairs, shingle_sets, similarity).drop(
        "jaccard"
    )
    large_bucket_edges = _find_edges_in_blocks(
        unresolved_buckets.where("crowded"), shingle_sets, similarity, block_shingles
    )
    components = connected_components(
        checkpoint_step(pivot_edges.union(small_bucket_edges).union(large_bucket_edges))
    )
    texts = _with_component_labels(index.select("node", "digest", "size"), components)
    return _with_representatives(doc_digests.drop("bytes"), texts)


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one representative row per near-duplicate group, preserving all columns."""
    representatives = (
        find_near_duplicate_groups(docs, similarity).where("doc = leader").select("doc")
    )
    keyed_docs = docs.select(document_key(), pack_row(docs)).dropDuplicates(["doc"])
    return unpack_row(
        keyed_docs.join(checkpoint_step(representatives.distinct()), "doc")
    )


def find_similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``digest``, ``other_digest`` and ``jaccard`` for each pair of distinct, similar texts.

    Use ``text_digest`` to map digests back to rows. Exact duplicates add no pairs, but the output
    is quadratic in the number of near duplicates. That work is distributed across tasks, but
    finding groups is much faster.
    """
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0]
    index = checkpoint_step(index_texts(docs, text_bytes, similarity))
    members = checkpoint_step(
        _build_candidate_buckets(index, similarity, LARGE_BUCKET_THRESHOLD)
    ).withColumn("label", F.col("node"))
    edges = _verify_pairs(
        checkpoint_step(_generate_candidate_pairs(members, similarity)),
        _shared_shingle_sets(index),
        similarity,
    )
    digests = index.select("node", "digest")
    digest_pairs = edges.join(digests, "node").join(
        digests.toDF("other", "other_digest"), "other"
    )
    return digest_pairs.select("digest", "other_digest", "jaccard")


def _shared_shingle_sets(index: DataFrame) -> DataFrame:
    return index.select("node", "size", "shared").where(F.size("shared") > 0)


def _build_candidate_buckets(
    index: DataFrame, similarity: Similarity, large_bucket_threshold: int
) -> DataFrame:
    """Return the candidate texts in each bucket (``circle``), with the bucket's ``pivot``.

    Buckets are keyed by signature. Near duplicates share many signatures, so all large
    (``crowded``) buckets with the same pivot are merged and their members deduplicated.
    """
    entries = F.inline(F.arrays_zip("signatures", "rooms")).alias("signature", "room")
    postings = index.select("node", "size", entries)
    signature_stats = postings.groupBy("signature").agg(
        F.count("*").alias("count"),
        F.min("node").alias("pivot"),
        F.min("size").alias("least_size"),
    )
    shared_signatures = checkpoint_step(signature_stats.where("count > 1"))
    joined = salted_join(
        postings, shared_signatures, ["signature"], sizes=shared_signatures
    )
    candidates = joined.where(
        similarity.reached(F.col("room"), F.col("size"), F.col("least_size"))
    )
    is_large = F.col("count") > large_bucket_threshold
    bucket_id = (
        F.when(is_large, F.col("pivot")).otherwise(F.col("signature")).alias("circle")
    )
    members = candidates.groupBy(
        is_large.alias("crowded"), bucket_id, "pivot", "node", "size"
    )
    return members.agg(F.max("room").alias("room"))


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Keep pairs that meet the similarity threshold. ``node`` may be a pivot and thus a hot key."""
    other_sets = shingle_sets.toDF("other", "other_size", "other_shared")
    pair_counts = pairs.groupBy("node").count()
    pairs_with_sets = salted_join(
        pairs.join(other_sets, "other"), shingle_sets, ["node"], sizes=pair_counts
    )
    intersection_size = F.size(F.array_intersect("shared", "other_shared")).cast("long")
    is_similar = similarity.reached(
        F.col("overlap"), F.col("size"), F.col("other_size")
    )
    similar_pairs = evaluate_once(pairs_with_sets, overlap=intersection_size).where(
        is_similar
    )
    return similar_pairs.selectExpr(
        "node", "other", "overlap / (size + other_size - overlap) AS jaccard"
    )


def _with_component_labels(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "label", F.coalesce("label", "node")
    )


def _filter_unresolved_buckets(buckets: DataFrame, components: DataFrame) -> DataFrame:
    """Keep members of buckets that span multiple components, adding the largest one as ``main``."""
    members = _with_component_labels(buckets.drop("pivot"), components)
    bucket_keys = ["crowded", "circle"]
    component_stats = members.groupBy(*bucket_keys, "label").agg(
        F.count("*").alias("n"), F.sum("size").alias("size")
    )
    bucket_stats = component_stats.groupBy(*bucket_keys).agg(
        F.count("*").alias("parts"),
        F.sum("n").alias("count"),
        F.sum("size").alias("shingles"),
        F.max(F.struct("n", "label")).label.alias("main"),
    )
    unresolved_buckets = checkpoint_step(bucket_stats.where("parts > 1").drop("parts"))
    return salted_join(
        members, unresolved_buckets, bucket_keys, sizes=unresolved_buckets
    )


def _generate_candidate_pairs(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Return cross-component pairs in each bucket whose overlap upper bound meets the threshold."""
    left = members.select("circle", "node", "label", "size", "room")
    right = left.toDF("circle", "other", "other_label", "other_size", "other_room")
    is_candidate = similarity.reached(
        F.least("room", "other_room"), F.col("size"), F.col("other_size")
    )
    pairs = blocked_join(left, right, ["circle"]).where(
        "node < other AND label != other_label"
    )
    return pairs.where(is_candidate).select("node", "other").distinct()


def _find_edges_in_blocks(
    members: DataFrame,
    shingle_sets: DataFrame,
    similarity: Similarity,
    block_shingles: int,
) -> DataFrame:
    """Find edges between the components of each large bucket without materializing all pairs.

    Members are hash-partitioned into blocks to form the build side. Those outside the largest
    component are replicated to every block as the probe side. Each block pair is one unit of work.
    """
    num_blocks = F.ceil(F.col("shingles") / block_shingles)
    block_id = F.pmod(F.xxhash64("node"), num_blocks)
    members = members.join(shingle_sets.drop("size"), "node").withColumn(
        "home", block_id
    )
    probe_members = members.where("label != main")
    member_cols = ["circle", "label", "size", "room", "shared"]
    probe_side = probe_members.select(
        *member_cols,
        F.lit(True).alias("visits"),
        F.col("home").alias("origin"),
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("block"),
    )
    probe_blocks = probe_members.select(
        "circle", F.col("home").alias("origin")
    ).distinct()
    bucket_sizes = members.select("circle", "count").distinct()
    build_side = salted_join(
        members.select(*member_cols, "home"),
        probe_blocks,
        ["circle"],
        sizes=bucket_sizes,
    )
    build_side = build_side.select(*member_cols, F.lit(False), "origin", "home")

    def find_block_edges(block_pair: pa.Table) -> pa.Table:
        return pa.table(
            dict(zip(["node", "other"], _find_merging_edges(block_pair, similarity).T))
        )

    partition_keys = ["circle", "origin", "block"]
    block_pairs = probe_side.union(build_side).repartition(
        get_shuffle_partitions(shingle_sets.sparkSession), *partition_keys
    )
    return block_pairs.groupBy(*partition_keys).applyInArrow(
        find_block_edges, "node long, other long"
    )


def _find_merging_edges(block_pair: pa.Table, similarity: Similarity) -> np.ndarray:
    """Return a pair of labels for each component merge that a probe row causes in a block pair."""
    is_probe, sizes, overlap_bounds = (
        block_pair[name].to_numpy() for name in ("visits", "size", "room")
    )
    labels = block_pair["label"].to_numpy().copy()
    shared_shingles = block_pair["shared"].combine_chunks()
    counts = shared_shingles.value_lengths().to_numpy()
    offsets = counts_to_offsets(counts)
    shingle_ids, unique_shingles = pd.factorize(shared_shingles.flatten().to_numpy())
    in_probe_set = np.zeros(len(unique_shingles), bool)
    edges = []
    for probe in np.flatnonzero(is_probe):
        is_candidate = similarity.reached(
            np.minimum(overlap_bounds, overlap_bounds[probe]), sizes, sizes[probe]
        )
        candidates = np.flatnonzero(
            is_candidate & ~is_probe & (labels != labels[probe])
        )
        if not len(candidates):
            continue
        probe_shingles = shingle_ids[offsets[probe] : offsets[probe + 1]]
        in_probe_set[probe_shingles] = True
        cumulative_matches = counts_to_offsets(
            in_probe_set[
                shingle_ids[concat_ranges(offsets[candidates], counts[candidates])]
            ]
        )
        in_probe_set[probe_shingles] = False
        overlaps = np.diff(cumulative_matches[counts_to_offsets(counts[candidates])])
        is_similar = similarity.reached(overlaps, sizes[candidates], sizes[probe])
        matched_labels = np.unique(labels[candidates[is_similar]])
        edges += [(labels[probe], label) for label in matched_labels]
        labels[np.isin(labels, matched_labels)] = labels[probe]
    return np.array(edges, np.int64).reshape(-1, 2)


def _with_representatives(doc_digests: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each component's representative and row count back to its document rows."""
    sort_key = F.struct(F.isnull("doc.doc_id"), "doc")
    digest_stats = doc_digests.groupBy("digest").agg(
        F.count("*").alias("count"), F.min(sort_key).alias("first")
    )
    texts = checkpoint_step(texts.join(digest_stats, "digest").drop("node"))
    groups = texts.groupBy("label").agg(
        F.min("first").doc.alias("leader"), F.sum("count").alias("rows")
    )
    texts_with_groups = salted_join(
        texts.select("digest", "size", "label"), groups, ["label"]
    )
    has_shingles = F.col("size") > 0
    return salted_join(doc_digests, texts_with_groups, ["digest"], sizes=texts).select(
        "doc",
        F.col("size").alias("n_shingles"),
        F.when(has_shingles, F.col("leader")).otherwise(F.col("doc")).alias("leader"),
        F.when(has_shingles, F.col("rows")).otherwise(1).alias("group_rows"),
    )
