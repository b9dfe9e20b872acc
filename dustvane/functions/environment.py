"""Features derived from the measures of a single reading."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dustvane.functions.numeric import round_exact

# Air-quality levels and their inclusive PM2.5 upper bounds, in micrograms per cubic metre.
GOOD_LIMIT = 12.0
MODERATE_LIMIT = 35.4
SENSITIVE_LIMIT = 55.4
LEVELS = ("good", "moderate", "unhealthy_sensitive", "unhealthy")

# Degrees added to the temperature-humidity index per percentage point of relative humidity.
HUMIDITY_WEIGHT = 0.05

# Valid measurement ranges for a working sensor.
PLAUSIBLE_RANGES = {
    "temperature": (-35.0, 60.0),
    "humidity": (0.0, 100.0),
    "pm2_5": (0.0, 1000.0),
    "pm10": (0.0, 1000.0),
}


def temperature_humidity_index(temperature: Column, humidity: Column) -> Column:
    """Return temperature plus weighted humidity to three decimals, not the meteorological index."""
    return round_exact(temperature + HUMIDITY_WEIGHT * humidity, 3)


def level_index(pm2_5: Column) -> Column:
    """Return the index in :data:`LEVELS` for a PM2.5 value, or null for null input."""
    return (
        F.when(pm2_5 <= GOOD_LIMIT, 0)
        .when(pm2_5 <= MODERATE_LIMIT, 1)
        .when(pm2_5 <= SENSITIVE_LIMIT, 2)
        .when(pm2_5.isNotNull(), 3)
    )


def level_name(index: Column) -> Column:
    """Return the name of the air-quality level at ``index``."""
    return F.get(F.lit(list(LEVELS)), index)


def air_quality_level(pm2_5: Column) -> Column:
    """Return the air-quality level name for a PM2.5 value, or null for null input."""
    return level_name(level_index(pm2_5))


def level_counts(pm2_5: Column) -> list[Column]:
    """Return aggregates that count the rows at each level, named ``<level>_count``."""
    index = level_index(pm2_5)
    return [
        F.count_if(index == i).alias(f"{level}_count") for i, level in enumerate(LEVELS)
    ]


def log_pm(pm2_5: Column) -> Column:
    """Log-transform PM2.5 to make its variation roughly symmetric, clamping negatives to zero."""
    return F.log1p(F.greatest(pm2_5, F.lit(0.0)))


def is_plausible(**measures: Column) -> Column:
    """Check that all given measures are in range and PM2.5 is at most PM10, which includes it."""
    plausible = (
        measures["pm2_5"] <= measures["pm10"] if "pm10" in measures else F.lit(True)
    )
    for name, value in measures.items():
        plausible &= value.between(*PLAUSIBLE_RANGES[name])
    return plausible
