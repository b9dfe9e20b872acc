"""Estimate a site's air-quality level from its weather, as a fallback when its PM sensor fails.

A saved model has two parts: a table of per-site weather and PM2.5 baselines, and a classifier whose
features are the baseline PM2.5, the time of day and the weather's deviation from its baseline.
"""

import math
from collections.abc import Mapping
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dustvane.feeds import WEATHER
from dustvane.functions.environment import (
    air_quality_level,
    level_name,
    level_index,
    log_pm,
)
from dustvane.functions.numeric import clamp, round_for_comparison
from dustvane.models.holdout import starts_before
from dustvane.operators.history import hour_start

FALLBACK_LEVEL = "moderate"
MAX_DEVIATIONS = {"temperature": 15.0, "humidity": 40.0}

_DAILY_HARMONICS = (1, 2, 3)


def _with_features(weather_hours: DataFrame, model_path: str) -> DataFrame:
    """Add ``features``. Sites without history use the network baseline, stored with a null id."""
    baselines = weather_hours.sparkSession.read.parquet(f"{model_path}/sites")
    _, network_baseline, limits = baselines.where(F.col("site_id").isNull()).first()

    def get_baseline(name: str) -> Column:
        return F.coalesce(F.col("usual")[name], F.lit(network_baseline[name]))

    deviations = [
        clamp(F.col(name) - get_baseline(name), limits[name])
        for name in WEATHER.measures
    ]
    angle = F.pmod("hour", F.lit(24)) * (2 * math.pi / 24)
    features = F.array(
        get_baseline("pm2_5"),
        *deviations,
        *[
            trig_fn(harmonic * angle)
            for harmonic in _DAILY_HARMONICS
            for trig_fn in (F.sin, F.cos)
        ],
    )
    joined = weather_hours.join(baselines, "site_id", "left")
    return joined.withColumn("features", array_to_vector(features))


def train_stand_in(
    site_hours: DataFrame,
    cutoff: datetime,
    model_path: str,
    max_deviations: Mapping[str, float] = MAX_DEVIATIONS,
) -> bool:
    """Train on site-hours before the cutoff and save to a new path. Return False if there are none.

    Class weights are balanced so that the classifier doesn't ignore the rare high-pollution levels.
    Weather deviations from a site's baseline beyond ``max_deviations`` are treated as glitches and
    clipped. These limits are saved with the model; set them to infinity to disable clipping.
    """
    training = site_hours.where(starts_before(cutoff)).withColumn(
        "label", level_index(round_for_comparison(F.col("pm2_5")))
    )
    class_counts = dict(training.groupBy("label").count().collect())
    if not class_counts:
        return False

    baseline = F.struct(
        F.avg(log_pm(F.col("pm2_5"))).alias("pm2_5"),
        *[F.avg(name).alias(name) for name in WEATHER.measures],
    )
    limits = F.struct(
        *[F.lit(max_deviations[name]).alias(name) for name in WEATHER.measures]
    )
    per_site = training.rollup("site_id").agg(
        baseline.alias("usual"), limits.alias("largest")
    )
    per_site.write.parquet(f"{model_path}/sites")

    total = sum(class_counts.values())
    weights = [
        F.when(F.col("label") == label, total / count)
        for label, count in class_counts.items()
    ]
    examples = _with_features(training, model_path).withColumn(
        "weight", F.coalesce(*weights)
    )
    classifier = LogisticRegression(
        family="multinomial", weightCol="weight", regParam=0.01, tol=1e-4
    )
    classifier.fit(examples).save(f"{model_path}/classifier")
    return True


def estimate_levels(weather_hours: DataFrame, model_path: str | None) -> DataFrame:
    """Add ``predicted_level`` to hourly site weather, using the saved model if there is one."""
    if model_path is None:
        return weather_hours.withColumn("predicted_level", F.lit(FALLBACK_LEVEL))
    classifier = LogisticRegressionModel.load(f"{model_path}/classifier")
    predicted = level_name(F.col("prediction").cast("int")).alias("predicted_level")
    scored = classifier.transform(_with_features(weather_hours, model_path))
    return scored.select(*weather_hours.columns, predicted)


def compare_with_measured(site_hours: DataFrame, model_path: str | None) -> DataFrame:
    """Return the actual and predicted air-quality level for each site-hour."""
    actual = air_quality_level(round_for_comparison(F.col("pm2_5"))).alias(
        "actual_level"
    )
    estimated = estimate_levels(site_hours, model_path)
    return estimated.select("site_id", hour_start(), actual, "predicted_level")
