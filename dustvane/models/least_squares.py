"""Ordinary least squares regression of PM2.5 on temperature and humidity.

With two predictors, the coefficients and errors have a closed form in terms of means and
covariances, so a single aggregation fits either the network-wide model or all per-site models.
"""

from datetime import datetime
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dustvane.functions.statistics import has_variation
from dustvane.models.holdout import starts_before

STANDARD_TEMPERATURE = 20.0
STANDARD_HUMIDITY = 60.0

# Coefficients are null when the absolute temperature-humidity correlation exceeds these limits.
_NETWORK_COLLINEARITY = 1 - 1e-12
_SITE_COLLINEARITY = 0.9999


def _moments(condition: Column) -> Column:
    """Aggregate into a struct of ``n``, means ``t``, ``h``, ``p`` and covariances like ``tp``."""
    columns = {"t": "temperature", "h": "humidity", "p": "pm2_5"}
    series = {key: F.when(condition, F.col(name)) for key, name in columns.items()}
    return F.struct(
        F.count_if(condition).alias("n"),
        *[F.avg(values).alias(key) for key, values in series.items()],
        *[
            has_variation(values).alias(f"{key}_varies")
            for key, values in series.items()
        ],
        *[
            F.covar_pop(series[a], series[b]).alias(a + b)
            for a, b in combinations_with_replacement(series, 2)
        ],
    )


def _with_coefficients(df: DataFrame, m: Column, max_collinearity: float) -> DataFrame:
    """Add both slopes and the ``intercept`` from the moments ``m``; null if not identifiable."""
    not_collinear = m["th"] * m["th"] <= max_collinearity**2 * m["tt"] * m["hh"]
    is_solvable = m["t_varies"] & m["h_varies"] & not_collinear
    determinant = F.when(is_solvable, m["tt"] * m["hh"] - m["th"] * m["th"])
    slopes = {
        "temperature_slope": F.try_divide(
            m["tp"] * m["hh"] - m["hp"] * m["th"], determinant
        ),
        "humidity_slope": F.try_divide(
            m["hp"] * m["tt"] - m["tp"] * m["th"], determinant
        ),
    }
    return df.withColumns(slopes).withColumn(
        "intercept", m["p"] - _linear_term(m["t"], m["h"])
    )


def _linear_term(temperature: Column | float, humidity: Column | float) -> Column:
    return F.col("temperature_slope") * temperature + F.col("humidity_slope") * humidity


def _mean_squared_error(m: Column) -> Column:
    """Return the model's mean squared error on the rows summarised by the moments ``m``."""
    fitted_variance = _linear_term(
        _linear_term(m["tt"], m["th"]), _linear_term(m["th"], m["hh"])
    )
    bias = m["p"] - F.col("intercept") - _linear_term(m["t"], m["h"])
    return (
        F.abs(m["pp"] - 2 * _linear_term(m["tp"], m["hp"]) + fitted_variance)
        + bias * bias
    )


def network_regression(site_hours: DataFrame, cutoff: datetime) -> DataFrame:
    """Fit on the hours before the cutoff and return one row of coefficients and RMSEs.

    ``baseline_rmse`` is the test error of always predicting the training mean.
    """
    is_train = starts_before(cutoff)
    moments = site_hours.agg(
        _moments(is_train).alias("train"), _moments(~is_train).alias("test")
    )
    train, test = F.col("train"), F.col("test")
    baseline_rmse = F.sqrt(test["pp"] + (test["p"] - train["p"]) ** 2)
    return _with_coefficients(moments, train, _NETWORK_COLLINEARITY).select(
        train["n"].alias("train_hours"),
        test["n"].alias("test_hours"),
        "intercept",
        "temperature_slope",
        "humidity_slope",
        F.sqrt(_mean_squared_error(train)).alias("train_rmse"),
        F.sqrt(_mean_squared_error(test)).alias("test_rmse"),
        F.when(F.col("intercept").isNotNull(), baseline_rmse).alias("baseline_rmse"),
    )


def site_regressions(site_hours: DataFrame, min_hours: int = 24) -> DataFrame:
    """Fit one regression per site and predict at standard weather so that sites are comparable."""
    m = F.col("moments")
    moments = site_hours.groupBy("site_id").agg(_moments(F.lit(True)).alias("moments"))
    results = {
        "standard_pm2_5": F.col("intercept")
        + _linear_term(STANDARD_TEMPERATURE, STANDARD_HUMIDITY),
        "temperature_slope": F.col("temperature_slope"),
        "humidity_slope": F.col("humidity_slope"),
        "r_squared": 1 - F.try_divide(_mean_squared_error(m), m["pp"]),
    }
    return _with_coefficients(
        moments.where(m["n"] >= min_hours), m, _SITE_COLLINEARITY
    ).select(
        "site_id",
        m["n"].alias("site_hours"),
        *[
            F.when(m["p_varies"], result).alias(name)
            for name, result in results.items()
        ],
    )
