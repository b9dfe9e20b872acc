import time
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from dustvane.llm import measures, queries, statements
from dustvane.llm.quality import (
    RULES,
    QualityRule,
    drop_low_quality,
    evaluate_quality,
    plan_cascade,
)
from dustvane.llm.texts import Texts
from tests.comparing import assert_rows, collect_rows
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    make_random_text,
    split_words,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = sum(map((text or "").count, "#*$%&|<>"))
    num_chars = sum(len(word.decode()) for word in words)
    return (
        len(words),
        num_chars,
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


TEXT_FRAGMENTS = st.sampled_from(
    ["a ", "a ", "a a a a ", "b\n", "\n", "\r", "é|", " ", "w" * 40, "\0"]
)


@given(
    st.lists(st.none() | st.lists(TEXT_FRAGMENTS, max_size=30).map("".join), max_size=5)
)
def test_measures_match_reference_counts(texts):
    batch = Texts(pa.array(texts, pa.string()))
    actual = zip(*[getattr(measures, name)(batch) for name in COUNT_COLUMNS])
    assert list(actual) == [reference_counts(text) for text in texts]


def test_each_rule_rejects_matching_low_quality_text():
    clean_text = make_random_text(1, 60)
    text_by_rule = {
        None: clean_text,
        "too_short": make_random_text(2, 19),
        "repetitive": f"{clean_text} {make_random_text(3, 13)} then {make_random_text(3, 13)} and {make_random_text(3, 13)}",
        "duplicate_lines": clean_text + "\nMenu" * 4,
        "stuttering": " ".join(f"{word} {word}" for word in clean_text.split()),
        "symbol_heavy": clean_text.replace(" ", "# "),
        "shouting": clean_text.upper(),
        "mostly_digits": " ".join(map(str, range(1000, 1060))),
        "run_on_words": " ".join(word * 12 for word in clean_text.split()),
    }
    evaluated_df = evaluate_quality(
        documents(make_document_rows(list(text_by_rule.values())))
    )
    expected = [(text, name is None, name) for name, text in text_by_rule.items()]
    assert_rows(evaluated_df.select("text", "kept", "rejected_by"), expected)
    assert {rule.name for rule in RULES} == text_by_rule.keys() - {None}


def test_rules_are_ordered_by_conditional_rejection_rate_per_cost():
    def make_rule(
        name: str, rejected_lengths: range, cpu_seconds: float
    ) -> QualityRule:
        def rejects(texts: Texts) -> np.ndarray:
            deadline = time.process_time() + cpu_seconds
            while time.process_time() < deadline:
                pass
            return np.isin(np.diff(texts.offsets), rejected_lengths)

        return QualityRule(name, rejects)

    rules = [
        make_rule("slow", range(50, 90), 0.2),
        make_rule("redundant", range(20), 0.02),
        make_rule("useful", range(40), 0.02),
    ]
    plan = plan_cascade(
        documents(make_document_rows(["x" * size for size in range(100)])), rules
    )
    assert [step.rule.name for step in plan] == ["useful", "slow", "redundant"]
    assert [step.rejection for step in plan] == [0.4, 40 / 60, 0]


def test_later_rules_skip_already_rejected_rows():
    def reject_large_batch_with_blanks(texts: Texts) -> np.ndarray:
        return np.full(
            len(texts), (measures.n_words(texts) == 0).any() and len(texts) > 50
        )

    rules = [
        QualityRule("fussy", reject_large_batch_with_blanks),
        QualityRule("blank", lambda texts: measures.n_words(texts) == 0),
    ]
    evaluated_df = evaluate_quality(
        documents(make_document_rows(["", "word"] * 100), 1), rules, sample_rows=20
    )
    assert Counter(collect_rows(evaluated_df.select("rejected_by"))) == {
        ("blank",): 100,
        (None,): 100,
    }


def test_edge_case_rows_are_evaluated_on_text_only(spark, tmp_path):
    result_df = queries.quality_verdicts(
        spark, corpus.write_table(tmp_path, EDGE_CASE_ROWS)
    )
    expected_counts = [
        (doc_id, *reference_counts(text)) for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert_rows(
        result_df, [(*row, row[1] < 20, row[1] >= 20) for row in expected_counts]
    )

    filtered_df = drop_low_quality(
        corpus.with_conflicting_columns(documents(EDGE_CASE_ROWS))
    )
    assert_rows(
        filtered_df,
        [
            (*row, *corpus.CONFLICTING_COLUMNS)
            for row in EDGE_CASE_ROWS
            if len(split_words(row[1])) >= 20
        ],
    )
    assert drop_low_quality(documents([])).isEmpty()


def test_reevaluation_overwrites_previous_result():
    evaluated_df = evaluate_quality(
        evaluate_quality(documents([(1, "short")])), rules=[]
    )
    assert_rows(evaluated_df, [(1, "short", None, True, None)])


def test_quality_verdicts_match_reference_sql(spark, medium_tables):
    expected = corpus.run_sql(medium_tables, statements.QUALITY_VERDICTS)
    assert_rows(queries.quality_verdicts(spark, medium_tables), expected)
