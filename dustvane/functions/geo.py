"""Distances on a spherical Earth.

Locations are represented as 3D Cartesian points, which avoids special cases at the antimeridian and
near the poles. Chord (straight-line) distance increases monotonically with great-circle distance.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def to_cartesian(latitude: Column, longitude: Column) -> Column:
    """Convert coordinates to an Earth-centred struct of ``x``, ``y`` and ``z``, in kilometres."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    axis_distance = EARTH_RADIUS_KM * F.cos(lat_rad)
    return F.struct(
        (axis_distance * F.cos(lon_rad)).alias("x"),
        (axis_distance * F.sin(lon_rad)).alias("y"),
        (EARTH_RADIUS_KM * F.sin(lat_rad)).alias("z"),
    )


def arc_to_chord(distance_km: float) -> float:
    """Convert a great-circle distance to its chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(distance_km / (2 * EARTH_RADIUS_KM))


def vector_length(components: list[Column]) -> Column:
    """Return the Euclidean norm of a vector."""
    return F.sqrt(sum(component * component for component in components))


def chord_km(a: Column, b: Column) -> Column:
    """Return the straight-line distance between two points."""
    return vector_length([a[axis] - b[axis] for axis in AXES])


def great_circle_km(a: Column, b: Column) -> Column:
    """Return the great-circle distance between two points."""
    sin_half_angle = F.least(chord_km(a, b) / (2 * EARTH_RADIUS_KM), F.lit(1.0))
    return 2 * EARTH_RADIUS_KM * F.asin(sin_half_angle)


def grid_cell(point: Column, cell_size_km: Column | float) -> Column:
    """Return the cubic grid cell that contains the point."""
    return F.struct(*[F.floor(point[axis] / cell_size_km).alias(axis) for axis in AXES])


def bounding_box(point: Column) -> list[Column]:
    """Return aggregates for the ``low`` and ``high`` corners of the points' bounding box."""
    return [
        F.struct(*[agg_func(point[axis]).alias(axis) for axis in AXES]).alias(corner)
        for corner, agg_func in (("low", F.min), ("high", F.max))
    ]


def chord_to_box(point: Column, low: Column, high: Column) -> Column:
    """Return the minimum straight-line distance from a point to a bounding box."""
    return vector_length(
        [
            F.greatest(low[axis] - point[axis], point[axis] - high[axis], F.lit(0.0))
            for axis in AXES
        ]
    )
