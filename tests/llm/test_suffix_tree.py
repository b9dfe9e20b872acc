import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from dustvane.llm import queries
from dustvane.llm.scoring import score_texts
from dustvane.llm.suffix_tree import TreeGrowthConfig, fit_suffix_tree
from tests.comparing import assert_rows
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    make_random_text,
)


class ReferenceSuffixTree:
    """Dictionary-based reference model. ``None`` marks the start and end of a text."""

    def __init__(self, texts: list[str | None], config: TreeGrowthConfig) -> None:
        self.depth = config.max_depth
        self.counts = defaultdict(Counter)
        self.kept = {()}
        for text in texts:
            for history, word in self.events(text):
                for start in range(len(history) + 1):
                    self.counts[history[start:]][word] += 1
        self.totals = Counter(
            {
                context: word_counts.total()
                for context, word_counts in self.counts.items()
            }
        )
        min_count = max(config.min_count, config.min_share * self.totals[()])
        for context in sorted(self.counts, key=len)[1:]:
            total = self.totals[context]
            if (
                total >= min_count
                and self.gain(context) >= config.min_divergence * total
            ):
                self.kept.add(context)

    def events(self, text: str | None) -> list[tuple]:
        words = (None, *corpus.lowered_words(text), None)
        return [
            (words[max(i - self.depth, 0) : i], words[i]) for i in range(1, len(words))
        ]

    def state(self, history: tuple) -> tuple:
        return history if history in self.kept else self.state(history[1:])

    def chance(
        self, word: bytes | None, context: tuple, held_out_count: int = 0
    ) -> float:
        weight = len(self.counts[context]) + (not context)
        backoff_prob = (
            self.chance(word, self.state(context[1:]), held_out_count)
            if context
            else 1 / weight
        )
        count = self.counts[context][word] - held_out_count
        total = self.totals[context] - held_out_count
        return (count + weight * backoff_prob) / (total + weight)

    def gain(self, context: tuple) -> float:
        suffix = self.state(context[1:])
        return sum(
            count
            * math.log(self.chance(word, context, 1) / self.chance(word, suffix, 1))
            for word, count in self.counts[context].items()
        )

    def scores(self, text: str | None) -> tuple:
        events = self.events(text)
        n_known = sum(word in self.counts[()] for _, word in events)
        base_score = sum(math.log10(self.chance(word, ())) for _, word in events)
        score = sum(
            math.log10(self.chance(word, self.state(history)))
            for history, word in events
        )
        return len(events), n_known, base_score, score


def make_patterned_text(seed: int) -> str:
    """Generate text with phrases whose first word predicts the last, two or three words later."""
    phrases = [
        "red Fox runs",
        "old fox sleeps",
        "up in the sky",
        "down in the sea",
        "the",
        "the",
    ]
    rng = random.Random(seed)
    return " ".join(
        f"{rng.choice(phrases)} {make_random_text(rng.random(), 1, 40)}"
        for _ in range(12)
    )


@pytest.mark.parametrize(
    "growth",
    [TreeGrowthConfig(), TreeGrowthConfig(2, min_share=0.01, bucket_tokens=1500)],
)
def test_scores_match_reference_tree(growth, as_if_large):
    rows = make_document_rows(
        [make_patterned_text(seed) for seed in range(260)] + ["never seen", "", None]
    )
    reference = ReferenceSuffixTree([text for _, text, _ in rows[:250]], growth)
    model = fit_suffix_tree(documents(rows[:250], 5), growth)
    assert model.tree.kept.sum() == len(reference.kept)
    assert_rows(
        score_texts(documents(rows), model, chunk_bytes=2000),
        [(doc_id, *reference.scores(text)) for doc_id, text, _ in rows],
    )


def test_retains_only_predictive_contexts():
    model = fit_suffix_tree(
        documents(
            make_document_rows([make_patterned_text(seed) for seed in range(300)])
        )
    )
    test_df = documents(make_document_rows(["up in the sky", "up in the sea"]))
    likely, unlikely = score_texts(test_df, model).orderBy("doc_id").collect()
    assert likely.score > unlikely.score + 2
    assert likely.base_score == pytest.approx(unlikely.base_score, abs=0.1)

    noise_model = fit_suffix_tree(
        documents(
            make_document_rows([make_random_text(seed, 2000, 30) for seed in range(4)])
        ),
        TreeGrowthConfig(1),
    )
    assert noise_model.tree.kept.sum() == 1


def test_handles_edge_case_rows_and_empty_input():
    docs_df = corpus.with_conflicting_columns(documents(EDGE_CASE_ROWS))
    reference = ReferenceSuffixTree(
        [text for _, text, _ in EDGE_CASE_ROWS], TreeGrowthConfig()
    )
    model = fit_suffix_tree(docs_df)
    assert_rows(
        score_texts(docs_df, model),
        [(doc_id, *reference.scores(text)) for doc_id, text, _ in EDGE_CASE_ROWS],
    )
    assert score_texts(documents([]), model).isEmpty()
    untrained_model = fit_suffix_tree(documents([]))
    assert_rows(
        score_texts(documents([(1, "two words")]), untrained_model),
        [(1, 3, 0, 0.0, 0.0)],
    )


def test_language_model_scores_match_reference_on_sample_table(spark, small_tables):
    texts = corpus.read_texts(small_tables)
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceSuffixTree(
        [texts[doc_id] for doc_id in texts.keys() - held_out_ids], TreeGrowthConfig()
    )
    expected = []
    for doc_id, text in texts.items():
        n_tokens, n_known, base_score, score = reference.scores(text)
        expected.append(
            (
                doc_id,
                doc_id in held_out_ids,
                n_tokens,
                n_known,
                reference.totals[()],
                base_score,
                score,
            )
        )
    assert_rows(queries.language_model_scores(spark, small_tables), expected)
    assert sum(row[-1] - row[-2] for row in expected if row[1]) > 0
