import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dustvane.llm import queries, statements
from dustvane.llm.arrays import counts_to_offsets, mix64
from dustvane.llm.components import connected_components
from dustvane.llm.jaccard import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from dustvane.llm.shingle_index import text_digest
from dustvane.llm.signatures import Similarity, prefix_signatures
from dustvane.llm.texts import Tokens
from tests.comparing import assert_rows, collect_rows
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    make_document_rows,
    make_random_text,
)

REPORT_COLUMNS = ["doc.doc_id", "n_shingles", "leader.doc_id AS leader", "group_rows"]


def reference_similar_pairs(
    texts: list[str], similarity: Similarity
) -> tuple[list[set], dict]:
    """Return each text's shingle set and the Jaccard index of each similar pair."""
    shingle_sets = []
    shingle_size = similarity.shingle_words
    pairs = {}
    for words in map(corpus.lowered_words, texts):
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        union_size = len(shingle_sets[a] | shingle_sets[b])
        if overlap and 100 * overlap >= similarity.percent * union_size:
            pairs[a, b] = overlap / union_size
    return shingle_sets, pairs


def reference_groups(texts: list[str], similarity: Similarity) -> list[tuple]:
    (shingle_sets, pairs), labels = reference_similar_pairs(texts, similarity), list(
        range(len(texts))
    )
    for a, b in pairs:
        pair_labels = labels[a], labels[b]
        labels = [
            min(pair_labels) if label in pair_labels else label for label in labels
        ]
    sizes = Counter(labels)
    return [
        (doc_id, len(shingle_sets[doc_id]), label, sizes[label])
        for doc_id, label in enumerate(labels)
    ]


def make_overlapping_texts() -> list[str]:
    """Generate texts with overlapping shingles.

    Covers shared passages, near-duplicates above and below the threshold, and a tiny vocabulary.
    """
    rng = random.Random(0)
    passages = [make_random_text(seed, 14) for seed in range(9)]
    texts = [
        " ".join(sorted(rng.sample(passages, rng.randrange(2, 7)))) for _ in range(70)
    ]
    texts = [
        replace_random_words(text, seed, seed % 3) for seed, text in enumerate(texts)
    ]
    texts += [
        replace_random_words(make_random_text(50, 90), seed, 1 + seed % 9)
        for seed in range(90)
    ]
    return texts + [make_random_text(seed, 9, 3) for seed in range(100)]


@settings(deadline=None, max_examples=400)
@given(st.integers(1, 150), st.sampled_from([30, 80, 100]), st.integers(0, 2**32))
def test_sets_at_threshold_share_signature_with_sufficient_overlap_bound(
    overlap, percent, seed
):
    rng = np.random.default_rng(seed)
    similarity = Similarity(5, percent, class_limits=(3, 6))
    num_unshared = overlap * 100 // percent - overlap
    hashes = mix64(np.arange(seed, seed + num_unshared + overlap, dtype=np.uint64))
    # Worst case: every shingle in the symmetric difference sorts before the shared ones.
    frequencies = np.sort(rng.integers(rng.integers(2, 9), 10, len(hashes)))
    split_index = rng.integers(num_unshared + 1)
    member_indices = np.r_[
        0:split_index, num_unshared : len(hashes), split_index : len(hashes)
    ]
    sizes = np.array([split_index + overlap, len(hashes) - split_index])
    shingles = Tokens(hashes[member_indices], counts_to_offsets(sizes))
    signatures, overlap_bounds = prefix_signatures(
        shingles, frequencies[member_indices], sizes, similarity
    )
    left, right = (
        set(signatures.hashes[(signatures.owners == i) & (overlap_bounds >= overlap)])
        for i in (0, 1)
    )
    assert left & right


def test_frequent_shingles_are_indexed_only_in_combination():
    hashes = mix64(np.arange(1, 1001, dtype=np.uint64))

    def get_signatures(frequency: int) -> set:
        shingles = Tokens(hashes, np.array([0, 1000]))
        sizes = np.array([1000])
        return set(
            prefix_signatures(shingles, np.full(1000, frequency), sizes, Similarity())[
                0
            ].hashes
        )

    assert get_signatures(2) == set(hashes[:201])
    for frequency in (100, 10_000):
        assert 201 <= len(get_signatures(frequency)) < 3000
        assert not get_signatures(frequency) & set(hashes)


def test_threshold_is_exact_and_grouping_is_transitive():
    words = make_random_text(1, 200).split()
    texts = [
        " ".join(words[: num_shingles + 4]) for num_shingles in (50, 64, 80, 100, 126)
    ]
    texts += ["Two words", "two\n WORDS", "words two", "É", "é"]
    groups = find_near_duplicate_groups(
        documents(make_document_rows(texts))
    ).selectExpr(*REPORT_COLUMNS)
    assert_rows(
        groups.select("doc_id", "leader"), enumerate([0, 1, 1, 1, 4, 5, 5, 7, 8, 9])
    )


@pytest.mark.parametrize(
    ("similarity", "crowd"),
    [
        (Similarity(), 32),
        (Similarity(2, 70, class_limits=(3, 20)), 4),
        (Similarity(2, 70, ()), 1000),
    ],
)
def test_near_duplicate_groups_match_brute_force(similarity, crowd, as_if_large):
    texts = make_overlapping_texts()
    docs = documents(make_document_rows(texts))
    groups = find_near_duplicate_groups(docs, similarity, crowd, block_shingles=1500)
    assert_rows(groups.selectExpr(*REPORT_COLUMNS), reference_groups(texts, similarity))


def test_similarity_join_returns_each_pair_of_distinct_texts_once():
    texts = sorted(set(make_overlapping_texts()))
    similarity = Similarity(2, 70, class_limits=(3, 20))
    docs = documents(make_document_rows(texts * 2 + [None, ""]))
    id_by_digest = {
        bytes(row[0]): row[1]
        for row in docs.groupBy(text_digest()).min("doc_id").collect()
    }
    rows = collect_rows(find_similar_pairs(docs, similarity))
    pairs = [
        (tuple(sorted([id_by_digest[left], id_by_digest[right]])), jaccard)
        for left, right, jaccard in rows
    ]
    assert sorted(pairs) == list(reference_similar_pairs(texts, similarity)[1].items())


def test_large_duplicate_groups_each_form_one_component(as_if_large):
    texts = [make_random_text(1, 150), make_random_text(2, 150)] + [
        make_random_text(1, 150)
    ] * 2000
    texts += [
        replace_random_words(make_random_text(2, 150), seed, 2) for seed in range(2000)
    ]
    groups = find_near_duplicate_groups(documents(make_document_rows(texts))).groupBy(
        "leader.doc_id", "group_rows"
    )
    assert_rows(groups.count(), [(0, 2001, 2001), (1, 2001, 2001)])


def test_connected_components_above_per_task_edge_limit(spark):
    path_edges = [(node, node + 1) for node in range(300)]
    star_edges = [(1000, node) for node in range(1001, 1300)]
    edges = spark.createDataFrame(
        [*path_edges, *star_edges, (-5, -6), (-6, -5), (-7, -7)],
        "node long, other long",
    )
    sizes = connected_components(edges, task_links=150).groupBy("label").count()
    assert sorted(size for _, size in sizes.collect()) == [1, 2, 300, 301]


def test_handles_edge_case_rows_and_empty_tables():
    rows = [
        *EDGE_CASE_ROWS,
        (None, make_random_text(1008, 120), "web"),
        (2000, "one", "web"),
    ]
    deduplicated_df = drop_near_duplicates(
        corpus.with_conflicting_columns(documents(rows))
    )
    assert_rows(
        deduplicated_df,
        [(*row, *corpus.CONFLICTING_COLUMNS) for row in set(EDGE_CASE_ROWS)],
    )
    assert find_near_duplicate_groups(documents([])).isEmpty()


def test_components_match_reference_sql(spark, medium_tables):
    expected = corpus.run_sql(medium_tables, statements.NEAR_DUPLICATE_COMPONENTS)
    assert_rows(queries.near_duplicate_components(spark, medium_tables), expected)
