"""Huber regression of PM2.5 on temperature and humidity, with a fixed threshold.

MLlib's Huber regression rescales its threshold during fitting, so this uses damped Newton steps
instead. Each pass is one aggregation that evaluates several candidate steps and returns a few
statistics for each. The loss is piecewise quadratic, so a few passes reach its exact minimum.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dustvane.feeds import WEATHER
from dustvane.functions.numeric import clamp
from dustvane.functions.statistics import has_variation
from dustvane.sources.scratch import materialize

THRESHOLD = 10.0

# Weights for the outliers' curvature: 0 gives a Newton step, and 1 gives an iteratively reweighted
# least squares (IRLS) step, which converges slowly but always reduces the loss.
_DAMPINGS = (0.0, 1e-5, 1e-3, 0.02, 0.2, 1.0)
_MAX_PASSES = 200
_CONVERGENCE_TOLERANCE = 1e-9
_SINGULARITY_TOLERANCE = 1e-12
_RESULT_COLUMNS = ("intercept", "temperature_slope", "humidity_slope", "mean_loss")


@dataclass(frozen=True)
class _LossEvaluation:
    """The mean loss, negative gradient and curvature at a given set of coefficients."""

    coefficients: np.ndarray
    loss: float
    descent: np.ndarray
    inlier_curvature: np.ndarray
    outlier_curvature: np.ndarray

    def step(self, damping: float) -> np.ndarray:
        curvature = self.inlier_curvature + damping * self.outlier_curvature
        return np.linalg.lstsq(curvature, self.descent, rcond=_SINGULARITY_TOLERANCE)[0]


_Evaluate = Callable[[Sequence[np.ndarray]], list[_LossEvaluation]]


def robust_fit(site_hours: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return one row with the coefficients that minimise the Huber loss; null if not unique."""
    df = materialize(site_hours.select(*WEATHER.measures, "pm2_5"))
    n_rows, predictors_vary, median_pm, centres, scales = df.agg(
        F.count("*"),
        has_variation(F.col("temperature")) & has_variation(F.col("humidity")),
        F.percentile_approx("pm2_5", 0.5, 100),
        F.array(*map(F.avg, WEATHER.measures)),
        F.array(*map(F.stddev_pop, WEATHER.measures)),
    ).first()

    values = [None] * len(_RESULT_COLUMNS)
    if predictors_vary and np.isfinite(scales).all():
        evaluate = _make_evaluator(df, centres, scales, threshold)
        best = _minimise(evaluate, np.array([median_pm, 0.0, 0.0]))
        if _is_unique(evaluate, best, threshold, n_rows):
            slopes = best.coefficients[1:] / scales
            values = map(
                float, [best.coefficients[0] - slopes @ centres, *slopes, best.loss]
            )
    results = [
        F.lit(value).cast("double").alias(name)
        for name, value in zip(_RESULT_COLUMNS, values)
    ]
    return df.agg(F.count("*").alias("site_hours"), *results)


def _make_evaluator(
    df: DataFrame, centres: Sequence[float], scales: Sequence[float], threshold: float
) -> _Evaluate:
    """Build a single-pass evaluator for candidate coefficients of the standardised predictors."""
    scaling_params = zip(WEATHER.measures, centres, scales)
    x = [
        F.lit(1.0),
        *[(F.col(name) - centre) / scale for name, centre, scale in scaling_params],
    ]
    residual = F.col("pm2_5") - sum(
        F.col("trial")[i] * feature for i, feature in enumerate(x)
    )

    error = F.col("error")
    clipped_error = clamp(error, threshold)
    is_inlier = F.abs(error) < threshold * (1 - 1e-6)
    weights = [
        is_inlier.cast("double"),
        F.when(is_inlier, 0.0).otherwise(clipped_error / error),
    ]
    upper_idx = np.triu_indices(len(x))
    means = F.array(
        F.avg(clipped_error * (error - clipped_error / 2)),
        *[F.avg(clipped_error * feature) for feature in x],
        *[
            F.avg(weight * x[i] * x[j])
            for weight in weights
            for i, j in zip(*upper_idx)
        ],
    )

    def to_symmetric(triangle: np.ndarray) -> np.ndarray:
        matrix = np.empty((len(x), len(x)))
        matrix[upper_idx] = matrix.T[upper_idx] = triangle
        return matrix

    def evaluate(candidates: Sequence[np.ndarray]) -> list[_LossEvaluation]:
        indexed_candidates = F.posexplode(F.lit(np.array(candidates).tolist())).alias(
            "number", "trial"
        )
        residuals = df.select("*", indexed_candidates).withColumn("error", residual)
        trials = []
        for idx, (loss, *stats) in sorted(
            residuals.groupBy("number").agg(means).collect()
        ):
            curvatures = map(to_symmetric, np.reshape(stats[len(x) :], (2, -1)))
            trials.append(
                _LossEvaluation(
                    candidates[idx], loss, np.array(stats[: len(x)]), *curvatures
                )
            )
        return trials

    return evaluate


def _minimise(evaluate: _Evaluate, initial_coefficients: np.ndarray) -> _LossEvaluation:
    (best,) = evaluate([initial_coefficients])
    for _ in range(_MAX_PASSES):
        if np.abs(best.step(1.0)).max() <= _CONVERGENCE_TOLERANCE * (
            1 + np.abs(best.coefficients).max()
        ):
            return best
        trials = evaluate(
            [best.coefficients + best.step(damping) for damping in _DAMPINGS]
        )
        # Near the minimum, losses differ only by numerical noise. Break ties by smallest gradient.
        loss_cutoff = min(trial.loss for trial in trials) * (1 + _SINGULARITY_TOLERANCE)
        best = min(
            trials,
            key=lambda trial: (trial.loss > loss_cutoff, np.abs(trial.descent).max()),
        )
    raise ArithmeticError(f"the robust fit did not converge in {_MAX_PASSES} passes")


def _is_unique(
    evaluate: _Evaluate, best: _LossEvaluation, threshold: float, n_rows: int
) -> bool:
    """Return whether the minimum is unique, i.e. the loss increases in every direction.

    A single direction with zero inlier curvature is tested by perturbing the coefficients along it.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(best.inlier_curvature)
    null_space = eigenvectors.T[eigenvalues <= _SINGULARITY_TOLERANCE]
    if len(null_space) != 1:
        return not len(null_space)
    step_size = threshold / 100
    perturbed = evaluate(
        [best.coefficients + sign * step_size * null_space[0] for sign in (1, -1)]
    )
    return all(
        trial.loss - best.loss > 1e-6 * step_size**2 / n_rows for trial in perturbed
    )
