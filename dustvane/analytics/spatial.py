"""Spatial analysis of daily PM2.5: grid interpolation, local hotspots and connected zones.

``daily_pm`` is the output of :func:`dustvane.operators.history.daily_site_pm`.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dustvane.functions.environment import MODERATE_LIMIT
from dustvane.functions.geo import EARTH_RADIUS_KM, to_cartesian, great_circle_km
from dustvane.functions.numeric import round_for_comparison
from dustvane.functions.statistics import NOISE_TOLERANCE
from dustvane.operators.neighbours import with_neighbour_medians
from dustvane.operators.zones import with_zones
from dustvane.sources.scratch import materialize

RADIUS_KM = 5.0
GRID_DEGREES = 0.02

_MAX_LATITUDE = 80
_MIN_DISTANCE_KM = 0.1


def get_geolocated_sites(sites: DataFrame) -> DataFrame:
    """Return sites with coordinates in the supported range, adding their Cartesian ``point``."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    in_bounds = latitude.between(-_MAX_LATITUDE, _MAX_LATITUDE) & longitude.between(
        -180, 180
    )
    point = to_cartesian(latitude, longitude).alias("point")
    return sites.where(in_bounds).select("site_id", "latitude", "longitude", point)


def interpolate_pm_grid(
    daily_pm: DataFrame, sites: DataFrame, radius_km: float = RADIUS_KM
) -> DataFrame:
    """Interpolate PM2.5 at grid points within ``radius_km`` of a site by inverse squared distance.

    Each site is exploded into its few nearby grid points once for all days, so the cost is linear.
    """

    def explode_grid_indexes(centre_col: str, radius_degrees: Column | float) -> Column:
        first = F.floor((F.col(centre_col) - radius_degrees) / GRID_DEGREES)
        last = F.ceil((F.col(centre_col) + radius_degrees) / GRID_DEGREES)
        return F.explode(F.sequence(first.cast("int"), last.cast("int")))

    angular_radius = radius_km / EARTH_RADIUS_KM
    longitude_delta = F.degrees(
        F.asin(math.sin(angular_radius) / F.cos(F.radians("latitude")))
    )
    grid_point = to_cartesian(
        F.col("grid_row") * GRID_DEGREES, F.col("grid_col") * GRID_DEGREES
    )
    half_cols = round(180 / GRID_DEGREES)
    weights = (
        get_geolocated_sites(sites)
        .withColumn(
            "grid_row", explode_grid_indexes("latitude", math.degrees(angular_radius))
        )
        .withColumn("grid_col", explode_grid_indexes("longitude", longitude_delta))
        .withColumn("distance", great_circle_km(F.col("point"), grid_point))
        .where(F.col("distance") <= radius_km)
        .withColumns(
            {
                "grid_col": F.pmod(F.col("grid_col") + half_cols, F.lit(2 * half_cols))
                - half_cols,
                "weight": F.greatest("distance", F.lit(_MIN_DISTANCE_KM)) ** -2,
            }
        )
    )
    return (
        daily_pm.join(weights, "site_id")
        .groupBy("reading_date", "grid_row", "grid_col")
        .agg(
            F.count("*").alias("site_count"),
            (F.sum(F.col("weight") * F.col("day_pm2_5")) / F.sum("weight")).alias(
                "pm2_5"
            ),
        )
    )


def find_local_hotspots(
    daily_pm: DataFrame,
    sites: DataFrame,
    radius_km: float = RADIUS_KM,
    min_neighbours: int = 3,
    factor: float = 1.5,
) -> DataFrame:
    """Compare each site's daily PM2.5 with the exact median of other sites within ``radius_km``."""
    points = materialize(
        daily_pm.join(get_geolocated_sites(sites).select("site_id", "point"), "site_id")
    )
    with_medians = with_neighbour_medians(
        points, "reading_date", "day_pm2_5", radius_km
    )
    exceeds_threshold = (
        F.col("day_pm2_5") - factor * F.col("neighbour_median") > NOISE_TOLERANCE
    )
    return with_medians.drop("point").withColumn(
        "hotspot", (F.col("neighbours") >= min_neighbours) & exceeds_threshold
    )


def cluster_pollution_zones(
    daily_pm: DataFrame, sites: DataFrame, radius_km: float = RADIUS_KM
) -> DataFrame:
    """Group each day's polluted sites into connected components, linked within ``radius_km``."""
    polluted = daily_pm.where(round_for_comparison(F.col("day_pm2_5")) > MODERATE_LIMIT)
    points = polluted.join(
        get_geolocated_sites(sites).select("site_id", "point"), "site_id"
    )
    return with_zones(points, "reading_date", "site_id", radius_km).select(
        "reading_date",
        "site_id",
        "day_pm2_5",
        "zone_id",
        F.col("zone_size").alias("zone_sites"),
    )
