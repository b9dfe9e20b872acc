"""Forecast each site's PM2.5 one hour ahead.

The model predicts the change in log PM2.5 from the combination of land use and hour of day, and
from mean-reversion features that compare the previous hour with the site's rolling averages.
"""

from datetime import datetime

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dustvane.functions.environment import log_pm
from dustvane.functions.numeric import clamp
from dustvane.models.holdout import starts_before
from dustvane.operators.history import hour_start, or_unknown

_MEAN_REVERSION_HOURS = {"pull_of_last_hours": 3, "pull_of_last_day": 24}
_CALENDAR_HASH_BUCKETS = 1024


def forecast_examples(hourly_pm: DataFrame, sites: DataFrame) -> DataFrame:
    """Build lag and calendar features for each site-hour that directly follows another."""
    time_window = Window.partitionBy("site_id").orderBy("hour")
    level = log_pm(F.col("pm2_5"))
    previous_level = F.lag(level).over(time_window)
    reversion_features = [
        (
            F.avg(level).over(time_window.rangeBetween(-hours, -1)) - previous_level
        ).alias(name)
        for name, hours in _MEAN_REVERSION_HOURS.items()
    ]
    examples = hourly_pm.select(
        "*",
        F.lag("hour").over(time_window).alias("previous_hour"),
        F.lag("pm2_5").over(time_window).alias("previous_pm2_5"),
        (level - previous_level).alias("step"),
        *reversion_features,
    ).where(F.col("previous_hour") == F.col("hour") - 1)
    slot = F.concat_ws(" ", or_unknown("land_use"), F.pmod("hour", F.lit(24)))
    return examples.join(sites, "site_id", "left").select(
        *examples.columns, slot.alias("slot")
    )


def _with_features(examples: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=["slot"], outputCol="calendar", numFeatures=_CALENDAR_HASH_BUCKETS
    )
    assembler = VectorAssembler(
        inputCols=["calendar", *_MEAN_REVERSION_HOURS], outputCol="features"
    )
    return assembler.transform(hasher.transform(examples))


def train_forecaster(
    examples: DataFrame, cutoff: datetime, model_path: str, max_log_change: float = 0.5
) -> bool:
    """Train on the hours before the cutoff and save to a new path. Return False if there are none.

    Labels are clipped to a magnitude of ``max_log_change``, since larger changes are mostly sensor
    glitches. Pass infinity to disable clipping.
    """
    training = examples.where(starts_before(cutoff))
    if training.isEmpty():
        return False
    labelled = training.withColumn("label", clamp(F.col("step"), max_log_change))
    # L2 regularisation keeps the fit solvable with unused slots and shrinks rare ones towards zero.
    regression = LinearRegression(solver="normal", regParam=1e-5, standardization=False)
    regression.fit(_with_features(labelled)).save(model_path)
    return True


def forecast_next_hour(examples: DataFrame, model_path: str | None) -> DataFrame:
    """Score examples with the saved model. Without one, fall back to the previous hour's value."""
    forecast = previous = F.col("previous_pm2_5")
    if model_path is not None:
        examples = LinearRegressionModel.load(model_path).transform(
            _with_features(examples)
        )
        forecast = F.greatest(
            F.expm1(log_pm(previous) + F.col("prediction")), F.lit(0.0)
        )
    return examples.select(
        "site_id",
        hour_start(),
        F.col("pm2_5").alias("actual_pm2_5"),
        previous,
        forecast.alias("forecast_pm2_5"),
    )
