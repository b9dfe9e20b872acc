"""Cluster points into connected components by distance, without enumerating all point pairs.

This follows grid-based density clustering (Gan and Tao, 2015). Space is divided into cells small
enough that all points in a cell are within the distance threshold, so only cells need to be
connected, and one close pair of points is enough to connect two of them. The number of cells in a
region is bounded by its area, regardless of the number of points.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dustvane.functions.geo import (
    AXES,
    bounding_box,
    chord_km,
    arc_to_chord,
    chord_to_box,
    grid_cell,
)
from dustvane.operators.joins import blocked_join, explode_to_nearby_cubes
from dustvane.sources.scratch import materialize

TILE_CELLS = 128

_TILE_GROWTH = 8


def with_zones(
    points: DataFrame,
    key: str,
    id_col: str,
    distance_km: float,
    tile_cells: int = TILE_CELLS,
) -> DataFrame:
    """Add ``zone_id``, the minimum point id in each row's zone, and ``zone_size``.

    Rows with the same ``key`` are connected if their ``point`` columns are at most ``distance_km``
    apart, and a zone is a connected component. ``id_col`` must be a bigint column, unique per key.
    """
    max_chord = arc_to_chord(distance_km)
    cell_size = max_chord / math.sqrt(3)
    gridded = materialize(
        points.withColumn("cell", grid_cell(F.col("point"), cell_size))
    )
    cell_aggs = F.min(id_col).alias("node"), F.count("*").alias("members")
    cells = materialize(
        gridded.groupBy(key, "cell").agg(*cell_aggs, *bounding_box(F.col("point")))
    )
    roots = _connected_components(
        _linked_cells(gridded, cells, key, max_chord), key, tile_cells
    )

    cell_zones = cells.join(roots, [key, "node"], "left").select(
        key, "cell", "members", F.coalesce("root", "node").alias("zone_id")
    )
    cell_zones = materialize(cell_zones)
    zone_sizes = cell_zones.groupBy(key, "zone_id").agg(
        F.sum("members").alias("zone_size")
    )
    labelled = gridded.join(
        cell_zones.join(zone_sizes, [key, "zone_id"]), [key, "cell"]
    )
    return labelled.select(*points.columns, "zone_id", "zone_size")


def _linked_cells(
    gridded: DataFrame, cells: DataFrame, key: str, max_chord: float
) -> DataFrame:
    """Return an edge (``node``, its ``cell``, ``other_node``) per directly connected cell pair."""
    points = gridded.select(key, "cell", "point").distinct()
    points = points.join(cells.select(key, "cell", "node"), [key, "cell"])
    boxes = cells.select(key, F.col("node").alias("other_node"), "low", "high")

    point = F.col("point")
    box_distance = chord_to_box(point, F.col("low"), F.col("high"))
    candidates = materialize(
        points.withColumn("cube", grid_cell(point, 2 * max_chord))
        .join(
            explode_to_nearby_cubes(
                boxes, "low", "high", max_chord, side=2 * max_chord
            ),
            [key, "cube"],
        )
        .where((F.col("node") < F.col("other_node")) & (box_distance <= max_chord))
        .select(
            key, "cell", "node", "other_node", "point", box_distance.alias("to_box")
        )
    )

    targets = points.select(
        key, F.col("node").alias("other_node"), point.alias("target")
    )
    edge_cols = [key, "cell", "node", "other_node"]

    def find_edges(probes: DataFrame) -> DataFrame:
        pairs = blocked_join(targets, probes, [key, "other_node"])
        return (
            pairs.where(chord_km(point, F.col("target")) <= max_chord)
            .select(*edge_cols)
            .distinct()
        )

    # Checking the point nearest to the other cell resolves almost every pair of dense cells. The
    # remaining points are only compared for pairs that are still unresolved.
    nearest = F.min(F.struct("to_box", "point"))["point"]
    edges = materialize(
        find_edges(candidates.groupBy(*edge_cols).agg(nearest.alias("point")))
    )
    return edges.unionByName(find_edges(candidates.join(edges, edge_cols, "left_anti")))


def _connected_components(edges: DataFrame, key: str, tile_cells: int) -> DataFrame:
    """Map each ``node`` with an edge to ``root``, the minimum node in its connected component.

    Components are first computed per tile. Those that share a node on a tile border are then merged
    recursively within larger tiles, which only process the connections between the smaller ones.
    """
    schema = edges.select(key, "cell", "node", F.col("node").alias("root")).schema

    def find_components(tile_edges: pa.Table) -> pa.Table:
        nodes, endpoints = np.unique(
            [tile_edges["node"], tile_edges["other_node"]], return_inverse=True
        )
        roots = nodes[component_labels(len(nodes), *endpoints.reshape(2, -1))]
        tile_keys = tile_edges.select([key, "cell"]).take(np.zeros(len(nodes), int))
        return tile_keys.append_column("node", [nodes]).append_column("root", [roots])

    # Tiles are centred on the origin, so that a large enough tile covers the whole Earth.
    tile_id = F.xxhash64(
        *[F.floor(F.col("cell")[axis] / tile_cells + 0.5) for axis in AXES]
    )
    components = (
        edges.withColumn("tile", tile_id)
        .groupBy(key, "tile")
        .applyInArrow(find_components, schema)
    )
    node_aggs = [
        F.collect_set("root").alias("pieces"),
        F.min("root").alias("piece"),
        F.min("cell").alias("cell"),
    ]
    by_node = materialize(components.groupBy(key, "node").agg(*node_aggs))

    border_nodes = by_node.where(F.size("pieces") > 1)
    if border_nodes.isEmpty():
        return by_node.select(key, "node", F.col("piece").alias("root"))
    border_edges = border_nodes.select(
        key,
        "cell",
        F.col("piece").alias("node"),
        F.explode("pieces").alias("other_node"),
    )
    merged_roots = _connected_components(
        border_edges.distinct(), key, tile_cells * _TILE_GROWTH
    )
    joined = by_node.join(
        merged_roots.withColumnRenamed("node", "piece"), [key, "piece"], "left"
    )
    return joined.select(key, "node", F.coalesce("root", "piece").alias("root"))


def component_labels(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the minimum node in its connected component."""
    labels = np.arange(num_nodes)
    while (labels[src] != labels[dst]).any():
        endpoint_labels = np.sort([labels[src], labels[dst]], axis=0)
        np.minimum.at(labels, endpoint_labels[1], endpoint_labels[0])
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels
