"""Toxicity scoring with positive-unlabelled (PU) learning, which needs no negative examples.

Unlabelled text contains toxic documents at a known rate, the class prior. The risk on non-toxic
text is estimated by treating unlabelled text as negative and subtracting the toxic contribution.
Clamping that estimate at zero prevents overfitting (Kiryo et al., 2017).

Features are terms and their stems, which let the model generalize to unseen inflections.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dustvane.llm.arrays import to_binary_array, distinct_pairs, from_binary_array
from dustvane.llm.frames import checkpoint_step
from dustvane.llm.texts import Texts, iter_text_slices

_STEM_BYTES = (None, 4, 6)
_SHORT_TEXT_TERMS = 50
_COUNTING_BYTES = 4 * 2**20
_MIN_EXAMPLES = 2
_MIN_Z_SCORE = 2.5
_MAX_CANDIDATES = 2**16
_VOTES_PER_TEXT = 8


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Features are counted in all documents and weights are fitted on a sample.

    The sample has up to ``max_positives`` toxic rows and ``max_unlabelled`` rows from the whole
    corpus, with up to ``max_features`` features. ``sparsity`` is the L1 penalty on the weights.
    """

    max_positives: int = 20_000
    max_unlabelled: int = 40_000
    max_features: int = 256
    steps: int = 300
    learning_rate: float = 0.2
    sparsity: float = 2e-5
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A document-level logistic model over hashed ``features``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return a score from 0 to 1. Null or empty text is scored as having no model features."""

        @F.arrow_udf("double")
        def toxicity(column: pa.Array) -> pa.Array:
            return pa.array(
                _sigmoid(
                    _build_feature_matrix(column, self.features) @ self.weights
                    + self.bias
                )
            )

        return toxicity(F.make_valid_utf8(text))


def fit_toxicity(
    docs: DataFrame,
    confirmed_df: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model on ``docs``, using the ``doc_id`` values in ``confirmed_df`` as toxic examples.

    ``prior`` is the fraction of all documents that are toxic, confirmed or not. Rows are not
    deduplicated, and rows with a null id are unlabelled. If there are no confirmed documents or no
    discriminative features, the model predicts the prior for every text.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the prior is a share between 0 and 1")
    ids_df = (
        confirmed_df.select("doc_id")
        .distinct()
        .orderBy(F.xxhash64(F.lit(config.seed), "doc_id"))
    )
    positives_df = checkpoint_step(ids_df.limit(config.max_positives)).withColumn(
        "positive", F.lit(True)
    )
    examples_df = docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
    examples_df = examples_df.join(F.broadcast(positives_df), "doc_id", "left").fillna(
        False, "positive"
    )
    n_rows, n_positives = examples_df.agg(F.count("*"), F.count_if("positive")).first()

    candidates = _rank_discriminative_features(examples_df, n_rows, n_positives)
    if not len(candidates):
        return ToxicityModel(candidates, np.zeros(0), _log_odds(prior))
    features = _select_features_by_vote(
        examples_df.where("positive"), candidates, config.max_features
    )
    x_positive = _sample_features(
        examples_df.where("positive"), n_positives, config.max_positives, features
    )
    x_unlabelled = _sample_features(
        examples_df, n_rows, config.max_unlabelled, features
    )
    coefficients = minimize_risk(x_positive, x_unlabelled, prior, config)
    return ToxicityModel(features, coefficients[:-1], float(coefficients[-1]))


def minimize_risk(
    x_positive: np.ndarray,
    x_unlabelled: np.ndarray,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> np.ndarray:
    """Minimize the non-negative PU risk with Adam and return the weights followed by the bias.

    Both feature matrices have one row per text. The sigmoid loss is bounded, so no single confident
    example can push the risk estimate below zero. Features indicate toxicity, so weights are
    constrained to be non-negative and benign content cannot offset toxic content.
    """
    coefficients = np.append(np.zeros(x_positive.shape[1]), _log_odds(prior))
    first_moment = np.zeros_like(coefficients)
    second_moment = np.zeros_like(coefficients)
    for step in range(1, config.steps + 1):
        positive_score, positive_grad = _mean_score(x_positive, coefficients)
        unlabelled_score, unlabelled_grad = _mean_score(x_unlabelled, coefficients)
        # risk = prior * (1 - positive_score) + max(0, unlabelled_score - prior * positive_score)
        gradient = -prior * positive_grad
        if unlabelled_score > prior * positive_score:
            gradient += unlabelled_grad - prior * positive_grad

        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        learning_rate = config.learning_rate * min(1, 2 * (1 - step / config.steps))
        step_sizes = learning_rate / (
            np.sqrt(second_moment / (1 - 0.99**step)) + config.sparsity + 1e-12
        )
        coefficients -= step_sizes * first_moment / (1 - 0.9**step)
        coefficients[:-1] = np.maximum(
            coefficients[:-1] - config.sparsity * step_sizes[:-1], 0
        )
    return coefficients


def _mean_score(
    sample: np.ndarray, coefficients: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the sample's mean score (its risk when labelled negative) and the gradient."""
    scores = _sigmoid(
        sample @ coefficients[:-1].astype(sample.dtype) + coefficients[-1]
    )
    derivatives = (scores * (1 - scores)).astype(sample.dtype)
    n_rows = np.float64(max(len(sample), 1))
    return (
        scores.sum() / n_rows,
        np.append(derivatives @ sample, derivatives.sum()) / n_rows,
    )


def _iter_feature_hashes(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text indices, feature hashes) for full terms, then for each stem length."""
    for feature_type, stem_bytes in enumerate(_STEM_BYTES):
        tokens = texts.terms(stem_bytes)
        yield tokens.owners, tokens.hashes.view(np.int64) ^ feature_type


def _build_feature_matrix(column: pa.Array, features: np.ndarray) -> np.ndarray:
    """Return log-scaled feature counts for each text.

    Counts are length-normalized because longer texts are more likely to match a feature by chance.
    """
    counts = np.zeros((len(column), len(features)), np.float32)
    index = pd.Index(features)
    for row_slice, texts in iter_text_slices(column):
        for text_indices, hashes in _iter_feature_hashes(texts):
            length_weights = (1 + np.bincount(text_indices) / _SHORT_TEXT_TERMS) ** -0.5
            feature_indices = index.get_indexer(hashes)
            text_indices = text_indices[feature_indices >= 0]
            feature_indices = feature_indices[feature_indices >= 0]
            np.add.at(
                counts[row_slice],
                (text_indices, feature_indices),
                length_weights[text_indices],
            )
    return np.log2(1 + counts)


def _rank_discriminative_features(
    examples_df: DataFrame, n_rows: int, n_positives: int
) -> np.ndarray:
    """Return the features overrepresented in toxic examples, ordered by descending z-score."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_positive = batch["positive"].to_numpy(zero_copy_only=False)
            for row_slice, texts in iter_text_slices(batch["text"], _COUNTING_BYTES):
                for text_indices, hashes in _iter_feature_hashes(texts):
                    codes, features = pd.factorize(hashes)
                    text_indices, codes = distinct_pairs(text_indices, codes)
                    positive_counts = np.bincount(
                        codes[is_positive[row_slice][text_indices]],
                        minlength=len(features),
                    )
                    yield pa.record_batch(
                        {
                            "feature": features,
                            "rows": np.bincount(codes),
                            "toxic": positive_counts,
                        }
                    )

    if not n_positives:
        return np.zeros(0, np.int64)
    partial_df = examples_df.mapInArrow(
        count_doc_frequencies, "feature long, rows long, toxic long"
    )
    counts_df = partial_df.groupBy("feature").agg(
        F.sum("rows").alias("rows"), F.sum("toxic").alias("toxic")
    )
    expected_count = F.col("rows") * (n_positives / n_rows)
    # The square root transform stabilizes variance, so rare features don't rank highly by chance.
    z_score = 2 * (F.sqrt("toxic") - F.sqrt(expected_count))
    significant_df = counts_df.where(
        (F.col("toxic") >= _MIN_EXAMPLES) & (z_score >= _MIN_Z_SCORE)
    )
    ranked_df = significant_df.orderBy(z_score.desc(), "feature").limit(_MAX_CANDIDATES)
    return ranked_df.toArrow()["feature"].to_numpy()


def _select_features_by_vote(
    positives_df: DataFrame, candidates: np.ndarray, max_features: int
) -> np.ndarray:
    """Select the candidates that most often rank among a toxic example's top features.

    Every word of a heavily duplicated text looks discriminative. Capping the votes per text keeps
    those words from crowding out other features.
    """

    def emit_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = pd.Index(candidates)
        for batch in batches:
            for _, texts in iter_text_slices(batch["text"]):
                text_indices, hashes = map(
                    np.concatenate, zip(*_iter_feature_hashes(texts))
                )
                ranks = index.get_indexer(hashes)
                text_indices, ranks = distinct_pairs(
                    text_indices[ranks >= 0], ranks[ranks >= 0]
                )
                rank_in_text = np.arange(len(text_indices)) - np.searchsorted(
                    text_indices, text_indices
                )
                yield pa.record_batch({"rank": ranks[rank_in_text < _VOTES_PER_TEXT]})

    votes_df = positives_df.mapInArrow(emit_votes, "rank long").groupBy("rank").count()
    return candidates[
        votes_df.orderBy(F.desc("count"), "rank").limit(max_features).toArrow()["rank"]
    ]


def _sample_features(
    df: DataFrame, n_rows: int, max_rows: int, features: np.ndarray
) -> np.ndarray:
    """Return the feature matrix for a hash-based sample of up to ``max_rows`` rows."""

    @F.arrow_udf("binary")
    def encode_features(column: pa.Array) -> pa.Array:
        matrix = _build_feature_matrix(column, features).astype(np.float16)
        return to_binary_array(
            matrix.ravel(), np.arange(len(matrix) + 1) * len(features)
        )

    sampling_key = F.xxhash64("doc_id", "text") / 2.0**64 + 0.5
    sampled_df = df.withColumn("chance", sampling_key).where(
        F.col("chance") <= max_rows / n_rows
    )
    features_df = checkpoint_step(
        sampled_df.select("chance", encode_features("text").alias("strengths"))
    )
    values, _ = from_binary_array(
        features_df.orderBy("chance").limit(max_rows).toArrow()["strengths"], np.float16
    )
    return values.reshape(-1, len(features)).astype(np.float32)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _log_odds(probability: float) -> float:
    return float(np.log((probability + 1e-9) / (1 - probability + 1e-9)))
