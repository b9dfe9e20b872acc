import numpy as np
import pytest
from pyspark.sql import functions as F

from dustvane.llm import queries
from dustvane.llm.toxicity import TrainingConfig, fit_toxicity, minimize_risk
from tests.comparing import assert_rows, collect_rows
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    make_document_rows,
    make_random_text,
)

# Made-up words that stand in for insults.
INSULTS = ["grumpix", "grumpel", "zogwit", "zogwat"]


def make_toxic_text(seed: int) -> str:
    return f"{make_random_text(seed, 30)} {INSULTS[seed % 4]}, {make_random_text(-seed, 30)} {INSULTS[seed % 3].upper()}!"


ROWS = make_document_rows(
    [
        make_toxic_text(seed) if seed % 5 == 0 else make_random_text(seed, 60)
        for seed in range(1000)
    ]
)


@pytest.fixture(scope="module")
def model():
    docs_df = corpus.with_conflicting_columns(documents(ROWS + EDGE_CASE_ROWS))
    positives_df = documents(
        [row for row in ROWS[:400:5] * 2] + [(None, None), (5555, None)]
    )
    return fit_toxicity(
        docs_df, positives_df, 0.2, TrainingConfig(max_positives=60, max_unlabelled=800)
    )


def test_detects_unlabelled_toxic_documents(model):
    predictions_df = documents(ROWS).select(
        "doc_id", model.score("text") >= queries.TOXICITY_THRESHOLD
    )
    assert_rows(predictions_df, [(doc_id, doc_id % 5 == 0) for doc_id in range(1000)])


def test_detects_toxicity_in_unseen_word_forms_and_at_end_of_long_text(model):
    texts = [
        "you grumpiest zogwort",
        f"{make_random_text(1, 20_000)} {'zogwit grumpel ' * 30}",
    ]
    assert all(
        row[0] > 0.7
        for row in documents(make_document_rows(texts))
        .select(model.score("text"))
        .collect()
    )


def test_near_duplicate_positives_do_not_dominate_training():
    toxic_text = f"{make_random_text(7, 400, 10**9)} blorfing blorfer"
    rows = ROWS + [
        (1000 + 5 * i, replace_random_words(toxic_text, i, i % 3)) for i in range(500)
    ]
    positives_df = documents(rows).where("doc_id % 35 IN (0, 5, 10)")
    trained_model = fit_toxicity(documents(rows), positives_df, 700 / 1500)
    predictions_df = documents(rows).select(
        "doc_id", trained_model.score("text") >= queries.TOXICITY_THRESHOLD
    )
    assert_rows(predictions_df, [(row[0], row[0] % 5 == 0) for row in rows])


def test_edge_case_rows_score_low(model):
    assert all(
        0 < row[0] < 0.3
        for row in documents(EDGE_CASE_ROWS).select(model.score("text")).collect()
    )


@pytest.mark.parametrize("rows", [[], ROWS[:5]])
def test_scores_default_to_prior_without_positive_examples(rows):
    untrained_model = fit_toxicity(documents(rows), documents([]), prior=0.1)
    assert_rows(
        documents(EDGE_CASE_ROWS[:4]).select(untrained_model.score("text")),
        [(0.1,)] * 4,
        1e-6,
    )


def test_non_toxic_risk_stays_non_negative_for_overparameterized_model():
    rng = np.random.default_rng(0)
    toxic, unlabelled = (rng.random((num_rows, 400)) < 0.02 for num_rows in (20, 200))
    weights = minimize_risk(toxic.astype("f"), unlabelled.astype("f"), prior=0.3)
    toxic_score, unlabelled_score = (
        np.mean(1 / (1 + np.exp(features @ -weights[:-1] - weights[-1])))
        for features in (toxic, unlabelled)
    )
    assert unlabelled_score - 0.3 * toxic_score > -0.05


def test_held_out_accuracy_on_sample_table(spark, large_tables):
    labels_df = queries.read_table(spark, large_tables, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, large_tables)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rates = dict(held_out_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] > 0.85
    assert positive_rates[0] < 0.01


def test_held_out_labels_do_not_leak_into_scores(spark, small_tables, tmp_path):
    scores_df = queries.toxicity_scores(spark, small_tables)
    labels_df = queries.read_table(spark, small_tables, "labels").join(
        scores_df, "doc_id"
    )
    flipped_label = (
        F.when(F.col("held_out"), 1 - F.col("toxic"))
        .otherwise(F.col("toxic"))
        .alias("toxic")
    )
    labels_df.select("doc_id", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    queries.read_table(spark, small_tables).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_rows(queries.toxicity_scores(spark, str(tmp_path)), collect_rows(scores_df))
