import random

from hypothesis import given, settings
from hypothesis import strategies as st

from dustvane.llm import queries
from dustvane.llm.decontamination import (
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contamination,
)
from dustvane.llm.tiling import greedy_tiles
from tests.comparing import assert_rows
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    make_random_text,
)


def reference_tiles(pattern: list, text: list, min_match: int) -> list[tuple]:
    pattern, text, tiles = [*pattern, None], [*text, None], []

    def get_match_length(i: int, j: int) -> int:
        length = 0
        while (
            pattern[i + length] is not None and pattern[i + length] == text[j + length]
        ):
            length += 1
        return length

    while True:
        start_pairs = [(i, j) for i in range(len(pattern)) for j in range(len(text))]
        i, j = max(start_pairs, key=lambda pair: get_match_length(*pair))
        length = get_match_length(i, j)
        if length < min_match:
            return tiles
        tiles.append((i, j, length))
        pattern[i : i + length] = text[j : j + length] = [None] * length


def make_benchmark(rows: list[tuple]):
    return documents(rows).withColumnRenamed("doc_id", "item_id")


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 1), max_size=30),
    st.lists(st.sampled_from([0, 0, 0, 1, 1, 1, None]), max_size=30),
    st.integers(1, 6),
)
def test_running_karp_rabin_matches_reference_tiling(pattern, noise, min_match):
    for text in (noise, pattern[7:] + noise + pattern[:25]):
        assert greedy_tiles(pattern, text, min_match) == reference_tiles(
            pattern, text, min_match
        )


def test_flags_reordered_and_reformatted_passages():
    passages = [make_random_text(seed, 6) for seed in range(4)]
    texts = [
        f"{make_random_text(10, 50)} {' '.join(passages)} {make_random_text(11, 50)}",
        " and then ".join(reversed(passages)),
        "“" + "!”\n— ".join(passages).upper(),
        f"{passages[3]} {make_random_text(12, 500)} {passages[0]}",
        f"{passages[1]} " * 10,
        make_random_text(13, 500),
    ]
    docs = documents(make_document_rows(texts))
    flags = flag_contamination(
        docs, find_benchmark_overlaps(docs, make_benchmark([(7, " ".join(passages))]))
    )
    contaminated_rows = [
        (doc_id, True, 1, coverage, 7)
        for doc_id, coverage in enumerate([1.0, 1.0, 1.0, 0.5])
    ]
    assert_rows(
        flags, [*contaminated_rows, (4, False, 0, 0.0, None), (5, False, 0, 0.0, None)]
    )


def test_overlaps_match_brute_force_pairwise_tiling(as_if_large):
    rng = random.Random(0)
    boilerplate = "which of the following is true"
    items = [
        f"{boilerplate} {make_random_text(seed, rng.randrange(2, 14), 3)}"
        for seed in range(12)
    ]
    texts = [
        f"{boilerplate * (seed % 9 > 0)} {make_random_text(seed, 14, 3)}"
        for seed in range(100, 400)
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            tiles = greedy_tiles(
                list(map(hash, item.split())), list(map(hash, text.split())), 4
            )
            coverage = sum(tile.length for tile in tiles) / len(item.split())
            tile_dicts = [
                dict(zip(["item_start", "doc_start", "length"], tile)) for tile in tiles
            ]
            expected += [(doc_id, item_id, coverage, tile_dicts)] * (coverage >= 0.7)
    overlaps = find_benchmark_overlaps(
        documents(make_document_rows(texts)),
        make_benchmark(make_document_rows(items)),
        4,
        0.7,
    )
    assert 300 < len(expected) < 3000
    assert_rows(overlaps.select("doc.doc_id", "item_id", "coverage", "tiles"), expected)


def test_handles_edge_cases_in_documents_and_benchmark():
    last_words = " ".join(make_random_text(1006, 60_000, 10**6).split()[-10:])
    items = [
        (1, None),
        (2, ""),
        (3, "One"),
        (None, last_words),
        (5, make_random_text(1009, 30)),
        (5, make_random_text(1009, 30)),
    ]
    docs = corpus.with_conflicting_columns(documents(EDGE_CASE_ROWS))
    overlaps = find_benchmark_overlaps(docs, make_benchmark(items))
    assert_rows(overlaps.select("doc.doc_id", "item_id"), [(1006, None), (1008, 5)])
    clean_rows = [
        row
        for row in EDGE_CASE_ROWS
        if row[0] != 1006 and row[1] != make_random_text(1009, 120)
    ]
    assert_rows(
        drop_contaminated(docs, overlaps),
        [(*row, *corpus.CONFLICTING_COLUMNS) for row in clean_rows],
    )


def test_empty_tables_have_no_overlaps():
    rows = make_document_rows([make_random_text(1, 30)])
    assert find_benchmark_overlaps(documents([]), make_benchmark(rows)).isEmpty()
    assert find_benchmark_overlaps(documents(rows), make_benchmark([])).isEmpty()


def test_flags_sample_documents_containing_benchmark_items(spark, medium_tables):
    def normalize(text: str) -> str:
        return "".join(filter(str.isalpha, text.lower()))

    items = [
        normalize(item)
        for item in corpus.read_texts(medium_tables, "benchmark").values()
    ]
    texts = {
        doc_id: normalize(text)
        for doc_id, text in corpus.read_texts(medium_tables).items()
    }
    for row in queries.benchmark_contamination(spark, medium_tables).collect():
        text = texts.pop(row.doc_id)
        has_full_match = any(item in text for item in items)
        has_partial_match = any(
            item[:40] in text or item[-40:] in text for item in items
        )
        assert has_full_match <= row.contaminated <= has_partial_match
    assert not texts
