"""Time-based train/test split for hourly data."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from dustvane.functions.utc import HOUR


def starts_before(cutoff: datetime) -> Column:
    """Return whether a row's ``hour`` starts before the cutoff, which must be timezone-aware."""
    if cutoff.tzinfo is None:
        raise ValueError("the cutoff needs a time zone")
    return F.col("hour") < cutoff.timestamp() / HOUR
