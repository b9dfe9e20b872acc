"""Deterministic rounding and summation, independent of how rows are partitioned."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# After the integer parts, each part of an exact sum holds the next nine decimal places.
_PARTS = ("high", "units", "nanos", "attos", "rontos")
EXACT_SUM_TYPE = (
    f"struct<high: double, {', '.join(f'{name}: bigint' for name in _PARTS[1:])}>"
)

_HIGH_UNIT = 2**30
_NANOS = 10**9
# Below this magnitude, adjacent doubles are less than 1e-9 apart.
_DENSE_LIMIT = 2**22


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities, using a range check for Parquet predicate pushdown."""
    return value.between(-sys.float_info.max, sys.float_info.max)


def clamp(value: Column, limit: Column | float) -> Column:
    """Clamp a non-null value between ``-limit`` and ``limit``."""
    return F.greatest(F.least(value, F.lit(limit)), F.lit(-limit))


def round_exact(value: Column, places: int) -> Column:
    """Round a double half-to-even by its exact binary value, to at most nine decimal places.

    ``round`` and ``bround`` use the shortest decimal representation instead, which introduces false
    ties. This function recovers the scaling error by scaling the value's high and low bits
    separately (Dekker, 1971) and uses it to break apparent ties. ``value`` is referenced several
    times, so prefer a named column.
    """
    if not 0 <= places <= 9:
        raise ValueError(f"places must be from 0 to 9, not {places}")
    scale = 10.0**places
    scaled = value * scale
    nearest = F.rint(scaled)
    high = value.cast("float").cast("double")
    error = (high * scale - scaled) + (value - high) * scale
    return (
        F.when(F.abs(scaled) >= 2.0**53, value)
        .when(
            F.abs(scaled - nearest) == 0.5, F.rint(scaled + F.signum(error) / 2) / scale
        )
        .otherwise(nearest / scale)
    )


def round_for_comparison(value: Column) -> Column:
    """Round a floating-point mean to six decimals so summation order can't affect a comparison."""
    return round_exact(value, 6)


def exact_sum(value: Column) -> Column:
    """Return an aggregate that sums doubles exactly by their decimal representation.

    Each value is split into integer parts, which sum without rounding error and several times
    faster than wide decimals. The parts cover 27 decimal places, enough for every digit of any
    value of magnitude 1e-10 or more. Only values with more than nine places need a decimal cast.
    Combine partial sums with :func:`merge_sums` and compute means with :func:`mean_from_sum`.
    """
    nanos = F.rint(value * _NANOS)
    use_fast_path = (F.abs(value) < _DENSE_LIMIT) & (nanos / _NANOS == value)
    high = F.rint(value / _HIGH_UNIT)
    fraction = F.coalesce(
        *[value.try_cast(f"decimal(38, {scale})") % _unit(0) for scale in (27, 9)]
    )

    def extract_digits(last_place: int) -> Column:
        return F.call_function(
            "div", fraction % _unit(last_place - 9), _unit(last_place)
        )

    def select_part(fast_value: Column | int, fallback: Column) -> Column:
        return F.when(use_fast_path, fast_value).otherwise(
            F.coalesce(fallback, F.lit(0))
        )

    return _sum_parts(
        high,
        select_part(
            value.try_cast("bigint"),
            (value - value % 1 - high * _HIGH_UNIT).try_cast("bigint"),
        ),
        select_part(nanos.try_cast("bigint") % _NANOS, extract_digits(9)),
        select_part(0, extract_digits(18)),
        select_part(0, extract_digits(27)),
    )


def merge_sums(partial_sum: Column) -> Column:
    """Return an aggregate that merges partial :func:`exact_sum` results."""
    return _sum_parts(*[partial_sum[name] for name in _PARTS])


def _sum_parts(*parts: Column) -> Column:
    return F.struct(
        *[F.sum(part).alias(name) for name, part in zip(_PARTS, parts, strict=True)]
    )


def _unit(places: int) -> Column:
    return F.expr(f"1E-{places}BD")


def mean_from_sum(total: Column, count: Column) -> Column:
    """Convert an :func:`exact_sum` to the nearest double and divide by ``count``; null if it is 0."""
    carry = F.call_function("div", total["nanos"], F.lit(_NANOS))
    units = total["high"] * _HIGH_UNIT + (total["units"] + carry)
    nanos = total["nanos"] % _NANOS
    rontos = units.try_cast("decimal(10, 0)")
    for part in (nanos, total["attos"], total["rontos"]):
        rontos = rontos * _NANOS + part
    # If the sum overflows the decimal, its last digits are beyond double precision anyway.
    fallback = units + (nanos + total["attos"] / _NANOS) / _NANOS
    return F.try_divide(
        F.coalesce(F.concat(rontos, F.lit("E-27")).cast("double"), fallback), count
    )
