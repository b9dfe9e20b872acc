"""Per-site anomaly detection for hourly weather and particulate measurements."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dustvane.feeds import MEASURES
from dustvane.operators.history import hour_start

# 99.9th percentile of the chi-squared distribution with four degrees of freedom.
ANOMALY_THRESHOLD = 18.47
# Added to every variance so that a constant measure doesn't make the covariance matrix singular.
RIDGE = 0.01


def score_hourly_anomalies(site_hours: DataFrame, min_hours: int = 24) -> DataFrame:
    """Score each site-hour by its squared Mahalanobis distance from the site's mean.

    Measures are orthogonalized sequentially to avoid a matrix inversion: each adds its squared
    standardized residual to the score and is then regressed out of the remaining measures.
    Variances are computed directly from the residuals, because subtracting covariances would let a
    single outlier cause catastrophic cancellation. Ridge regularization is applied through one
    pseudo-observation per measure.
    """
    site_window = Window.partitionBy("site_id")

    def get_augmented_columns(measure: str) -> list[str]:
        return [measure, *[f"{measure}_in_ridge_of_{other}" for other in MEASURES]]

    def compute_covariance(a: str, b: str) -> Column:
        observed_product, *ridge_products = (
            F.col(x) * F.col(y)
            for x, y in zip(get_augmented_columns(a), get_augmented_columns(b))
        )
        return F.sum(observed_product).over(site_window) / (
            F.col("hours") - 1
        ) + RIDGE * sum(ridge_products)

    residuals_df = site_hours.select(
        "site_id",
        "hour",
        F.lit(0.0).alias("score"),
        F.count("*").over(site_window).alias("hours"),
        *[
            (F.col(measure) - F.avg(measure).over(site_window)).alias(measure)
            for measure in MEASURES
        ],
        *[
            F.lit(float(a == b)).alias(f"{a}_in_ridge_of_{b}")
            for a in MEASURES
            for b in MEASURES
        ],
    ).where(F.col("hours") >= min_hours)

    for i, pivot in enumerate(MEASURES):
        residuals_df = residuals_df.withColumns(
            {
                f"with_{measure}": compute_covariance(pivot, measure)
                for measure in MEASURES[i:]
            }
        )
        variance = F.col(f"with_{pivot}")
        updates = {"score": F.col("score") + F.col(pivot) * F.col(pivot) / variance}
        for measure in MEASURES[i + 1 :]:
            for target_col, pivot_col in zip(
                get_augmented_columns(measure), get_augmented_columns(pivot)
            ):
                updates[target_col] = F.col(target_col) - F.col(
                    f"with_{measure}"
                ) / variance * F.col(pivot_col)
        residuals_df = residuals_df.withColumns(updates)

    is_anomaly = (F.col("score") > ANOMALY_THRESHOLD).alias("unusual")
    return residuals_df.select("site_id", hour_start(), "score", is_anomaly)
