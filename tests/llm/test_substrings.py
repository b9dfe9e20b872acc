import hashlib
import tracemalloc
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dustvane.llm import queries
from dustvane.llm.induced_sort import sorted_suffixes
from dustvane.llm.segments import split_into_segments
from dustvane.llm.spilling import SpillingQueue, Workspace
from dustvane.llm.substrings import ShardingConfig, remove_repeated_substrings
from dustvane.llm.texts import Texts
from tests.comparing import assert_rows
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    make_document_rows,
    make_random_text,
)

RUNS = st.tuples(
    st.lists(st.integers(1, 4), min_size=1, max_size=6), st.integers(1, 12)
)


def reference_substring_removal(rows: list[tuple], window_size: int) -> list[tuple]:
    encoded_docs = [(row[0], (row[1] or "").encode()) for row in rows]

    def hash_windows(content: bytes) -> list[int]:
        return [
            hash(content[i : i + window_size])
            for i in range(len(content) - window_size + 1)
        ]

    window_counts = Counter(
        key for _, content in encoded_docs for key in hash_windows(content)
    )
    results = []
    for doc_id, content in encoded_docs:
        removal_mask = np.zeros(len(content), bool)
        for i, key in enumerate(hash_windows(content)):
            if window_counts[key] > 1:
                removal_mask[i : i + window_size] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(content)), removal_mask.item)
            if is_removed
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        results.append(
            (
                doc_id,
                len(content),
                spans,
                bytes(np.frombuffer(content, "u1")[~removal_mask]),
            )
        )
    return results


def reference_passages(rows: list[tuple], window_size: int) -> list[list[dict]]:
    tokenized_docs = [tuple(corpus.split_words(row[1])) for row in rows]

    def get_ngrams(words: tuple) -> list[tuple]:
        return [words[i : i + window_size] for i in range(len(words) - window_size + 1)]

    doc_frequency = Counter(
        ngram for words in tokenized_docs for ngram in set(get_ngrams(words))
    )
    results = []
    for words in tokenized_docs:
        shared_mask = np.zeros(len(words), bool)
        for i, ngram in enumerate(get_ngrams(words)):
            if doc_frequency[ngram] > 1:
                shared_mask[i : i + window_size] = True
        runs = [
            list(run)
            for is_shared, run in groupby(range(len(words)), shared_mask.item)
            if is_shared
        ]
        results.append([{"start": run[0], "end": run[-1] + 1} for run in runs])
    return results


@settings(deadline=None, max_examples=150)
@given(
    st.lists(RUNS, min_size=1, max_size=6),
    st.sampled_from([1, 5, 400]),
    st.sampled_from([2, 7, 999]),
)
def test_induced_sort_matches_naive_sort(runs, max_lcp, memory_rows):
    text = [symbol for pattern, repeats in runs for symbol in pattern * repeats] + [0]
    chunks = sorted_suffixes(
        np.array(text, np.uint16), 5, max_lcp, Workspace(memory_rows)
    )
    positions, lcp = (np.concatenate(column).tolist() for column in zip(*chunks))
    assert positions == sorted(range(len(text)), key=lambda i: text[i:])
    prefixes = [
        commonprefix([text[a:], text[b:]]) for a, b in zip(positions, positions[1:])
    ]
    assert lcp == [0, *[min(len(prefix), max_lcp) for prefix in prefixes]]


def test_suffix_sort_spills_to_disk_when_text_exceeds_memory():
    text = np.frombuffer(f"{make_random_text(1, 40_000) * 2}\0".encode(), np.uint8)

    def get_digest_and_peak_memory(workspace: Workspace) -> tuple[bytes, int]:
        digest = hashlib.sha256()
        tracemalloc.start()
        for positions, lcp in sorted_suffixes(text, 256, 400, workspace):
            digest.update(positions << 16 | lcp)
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return digest.digest(), peak_bytes

    in_memory = get_digest_and_peak_memory(Workspace())
    on_disk = get_digest_and_peak_memory(Workspace(len(text) // 50))
    assert on_disk[0] == in_memory[0]
    assert on_disk[1] < in_memory[1] / 5


def test_queue_returns_spilled_entries_in_priority_order():
    priorities = np.random.default_rng(0).permutation(1000)
    queue = SpillingQueue(1000, Workspace(16))
    for batch in np.split(priorities, 20):
        queue.push(batch, batch * 3)
    assert [value for chunk in queue.drain() for value in chunk] == list(
        range(0, 3000, 3)
    )


@given(st.lists(st.text("ab", max_size=60), max_size=4), st.integers(1, 8))
def test_identical_windows_share_a_segment_anchor(texts, anchor_bytes):
    segments = split_into_segments(Texts(pa.array(texts, pa.string())), 8, anchor_bytes)
    positions, anchor_by_window = [], {}
    for text_index, start, end, anchor, _, is_periodic in zip(*segments):
        windows = [texts[text_index][i : i + 8] for i in range(start, end - 7)]
        positions += [(text_index, i) for i in range(start, end - 7)]
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )
        assert is_periodic or len(set(windows)) == len(windows)
    assert positions == [
        (text_index, i)
        for text_index, text in enumerate(texts)
        for i in range(len(text) - 7)
    ]


def test_matches_respect_min_length_and_document_boundaries():
    at_threshold, below_threshold, split_text = (
        make_random_text(seed, 200)[:size] for seed, size in enumerate([400, 399, 400])
    )
    texts = [
        f"A{at_threshold}B",
        f"C{at_threshold}D",
        f"E{below_threshold}F",
        f"G{below_threshold}H",
        split_text[:200],
        split_text[200:],
        split_text,
    ]
    rows = make_document_rows(
        [*texts, "y" * 400, "w" * 401, "é" * 199 + "è", "é" * 199 + "ê"]
    )
    result_df = remove_repeated_substrings(documents(rows, 1))
    assert_rows(result_df, reference_substring_removal(rows, 400))
    assert_rows(
        result_df.where("size(spans) > 0").select("kept"), [(b"AB",), (b"CD",), (b"",)]
    )


@pytest.mark.parametrize(
    "sharding",
    [ShardingConfig(), ShardingConfig(4000, crowded_bytes=500, memory_rows=512)],
)
def test_removal_of_duplicates_and_shared_passages_matches_brute_force(
    sharding, as_if_large
):
    original = make_random_text(1, 300)
    passage = make_random_text(2, 12)
    texts = [replace_random_words(original, seed, 25) for seed in range(6)] + [
        original
    ] * 300
    texts += [
        f"{make_random_text(seed, 20, 3)} {passage} {make_random_text(-seed, 20, 3)}"
        for seed in range(3, 60)
    ]
    rows = make_document_rows(
        [
            *texts,
            "abc" * 30,
            f"{make_random_text(70, 30)} and again {make_random_text(70, 30)}",
        ]
    )
    assert_rows(
        remove_repeated_substrings(documents(rows), 64, sharding),
        reference_substring_removal(rows, 64),
    )


def test_handles_edge_case_rows_and_empty_input():
    docs_df = corpus.with_conflicting_columns(documents(EDGE_CASE_ROWS))
    assert_rows(
        remove_repeated_substrings(docs_df),
        reference_substring_removal(EDGE_CASE_ROWS, 400),
    )
    assert remove_repeated_substrings(documents([])).isEmpty()


def test_shared_passage_of_short_words_is_reported_but_not_removed(spark, tmp_path):
    at_threshold = make_random_text(1, 51)
    below_threshold = make_random_text(2, 50)
    unshared = make_random_text(3, 51)
    texts = [
        f"A {at_threshold} B",
        "C " + at_threshold.replace(" ", "\n\t"),
        f"E {below_threshold} F",
        f"G {below_threshold} H",
    ]
    tables_dir = corpus.write_table(
        tmp_path, make_document_rows([*texts, f"{unshared} and {unshared}", None])
    )
    result_df = queries.repeated_substring_removal(spark, tables_dir)
    assert_rows(
        result_df.select("doc_id", "n_removed", "n_shared_words", "shares_passage"),
        [
            (0, 0, 51, True),
            (1, 0, 51, True),
            *[(doc_id, 0, 0, False) for doc_id in range(2, 6)],
        ],
    )


@pytest.mark.parametrize(
    "words, sharding", [(51, ShardingConfig()), (12, ShardingConfig(2000))]
)
def test_shared_passages_match_brute_force(words, sharding, as_if_large):
    original = make_random_text(1, 150)
    shared_line = make_random_text(2, words - 2)
    texts = [replace_random_words(original, seed, 3) for seed in range(6)] + [
        original
    ] * 300
    texts += [
        f"{make_random_text(seed, 20, 9)} {shared_line} {make_random_text(seed + 99, 20, 9)}"
        for seed in range(3, 60)
    ]
    rows = (
        make_document_rows([*texts, "ha " * 500, "ho " * 500, "ho " * words])
        + EDGE_CASE_ROWS
    )
    expected = zip(
        reference_substring_removal(rows, 400), reference_passages(rows, words)
    )
    assert_rows(
        remove_repeated_substrings(documents(rows), 400, sharding, words),
        [(*removal, passages) for removal, passages in expected],
    )


def test_removal_report_matches_reference_on_sample_table(spark, small_tables):
    rows = list(corpus.read_texts(small_tables).items())
    shared_word_counts = [
        sum(span["end"] - span["start"] for span in passages)
        for passages in reference_passages(rows, 51)
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
            n,
            n > 0,
        )
        for (doc_id, size, spans, deduplicated), n in zip(
            reference_substring_removal(rows, 400), shared_word_counts
        )
    ]
    assert_rows(queries.repeated_substring_removal(spark, small_tables), expected)
