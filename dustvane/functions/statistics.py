"""Statistical aggregates that return null instead of raising when the result is undefined."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Differences between means below this tolerance are treated as floating-point noise.
NOISE_TOLERANCE = 1e-9

# Scale factor from median absolute deviation to standard deviation for normally distributed data.
MAD_TO_STDDEV = 1.4826


def _over(aggregate: Column, window: WindowSpec | None) -> Column:
    return aggregate if window is None else aggregate.over(window)


def has_variation(value: Column, window: WindowSpec | None = None) -> Column:
    """Return an aggregate that checks whether the series' range is at least the noise tolerance."""
    return _over(F.max(value), window) - _over(F.min(value), window) >= NOISE_TOLERANCE


def pearson(x: Column, y: Column, window: WindowSpec | None = None) -> Column:
    """Return an aggregate for Pearson's r, optionally over a window.

    Both series must be null in the same rows. The result is null for fewer than two pairs or a
    constant series, where Spark's ``corr`` raises an error or correlates rounding noise.
    """
    stddev_product = _over(F.stddev_pop(x), window) * _over(F.stddev_pop(y), window)
    r = F.try_divide(_over(F.covar_pop(x, y), window), stddev_product)
    return F.when(has_variation(x, window) & has_variation(y, window), r)
