"""Test spatial operators against brute force on chains, dense clusters and the antimeridian."""

import math
import random
import statistics
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from dustvane.analytics.spatial import find_local_hotspots, get_geolocated_sites
from dustvane.operators import neighbours as neighbourhoods
from dustvane.operators.zones import with_zones
from tests.building import make_df
from tests.comparing import assert_rows

DAY = date(2026, 1, 1)


def haversine_km(a: tuple[float, float], b: tuple[float, float]) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return (
        2 * 6371 * math.asin(math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term))
    )


@pytest.fixture(scope="module")
def places() -> dict[int, tuple[float, float]]:
    rng = random.Random(4)
    antimeridian_chain = [
        (10.0, (178 + 0.04 * step + 180) % 360 - 180) for step in range(100)
    ]
    scattered = [(rng.uniform(-0.3, 0.3), rng.uniform(-0.3, 0.3)) for _ in range(200)]
    high_latitude = [(rng.uniform(79.7, 80), rng.uniform(-1, 1)) for _ in range(60)]
    coords = (
        antimeridian_chain
        + scattered
        + high_latitude
        + [(0.1, 0.1)] * 40
        + [(-45.0, 7.0)]
    )
    return dict(zip(rng.sample(range(-500, 500), len(coords)), coords))


@pytest.fixture(scope="module")
def neighbours(places) -> dict[int, set[int]]:
    return {
        site: {
            other
            for other in places
            if other != site and haversine_km(coords, places[other]) <= 5
        }
        for site, coords in places.items()
    }


def make_sites(places):
    return make_df(
        "sites", [(site, None, None, *coords) for site, coords in places.items()]
    )


@pytest.mark.parametrize("tile_cells", [2, 128])
def test_zones_match_connected_components(places, neighbours, tile_cells):
    expected, unvisited = [], set(places)
    while unvisited:
        component = [min(unvisited)]
        for site in component:
            component += neighbours[site] - set(component)
        unvisited -= set(component)
        expected += [(site, component[0], len(component)) for site in component]

    points = get_geolocated_sites(make_sites(places)).withColumn("day", F.lit(DAY))
    zones = with_zones(points, "day", "site_id", 5, tile_cells)
    assert_rows(zones.select("site_id", "zone_id", "zone_size"), expected)


def test_neighbour_median_excludes_own_site(places, neighbours, as_if_large):
    rng = random.Random(6)
    pm_by_site = {site: float(rng.randrange(1, 12)) for site in places}
    expected = []
    for site, value in pm_by_site.items():
        neighbour_values = [pm_by_site[other] for other in neighbours[site]]
        median = statistics.median(neighbour_values) if neighbour_values else None
        is_hotspot = len(neighbour_values) >= 3 and value > 1.5 * median
        expected.append((site, DAY, value, len(neighbour_values), median, is_hotspot))

    rows = [(site, DAY, value) for site, value in pm_by_site.items()]
    daily = make_df("site_id bigint, reading_date date, day_pm2_5 double", rows)
    assert_rows(find_local_hotspots(daily, make_sites(places)), expected)


def test_neighbour_medians_are_exact_when_dense_cluster_is_partitioned(as_if_large):
    rng = random.Random(2)
    locations = {site: (rng.gauss(48, 0.03), rng.gauss(9, 0.04)) for site in range(600)}
    points = get_geolocated_sites(make_sites(locations)).withColumns(
        {"day": F.lit(DAY), "x": F.col("site_id") % 97 / 2}
    )
    expected = []
    for site, coords in locations.items():
        neighbour_values = [
            other % 97 / 2
            for other in locations
            if other != site and haversine_km(coords, locations[other]) <= 5
        ]
        expected.append(
            (
                site,
                len(neighbour_values),
                statistics.median(neighbour_values) if neighbour_values else None,
            )
        )
    result = neighbourhoods.with_neighbour_medians(
        points, "day", "x", 5, block_points=150
    )
    assert_rows(result.select("site_id", "neighbours", "neighbour_median"), expected)


def test_distance_computations_scale_subquadratically(monkeypatch):
    original_length = neighbourhoods._length
    distance_counts = []

    def spy_on_length(vectors: np.ndarray) -> np.ndarray:
        distance_counts[-1] += vectors[0].size
        return original_length(vectors)

    monkeypatch.setattr(neighbourhoods, "_length", spy_on_length)
    for num_sites in (6000, 24_000):
        distance_counts.append(0)
        coords = np.random.default_rng(0).uniform(0, 10, (2, num_sites))
        neighbourhoods.neighbour_medians(
            coords, np.arange(num_sites, dtype=float), np.arange(num_sites), 5
        )
    assert distance_counts[1] < 9 * distance_counts[0]
