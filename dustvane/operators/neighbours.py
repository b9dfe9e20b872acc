"""Compute the exact median of each point's neighbours without enumerating point pairs.

Space is partitioned into tiles, and dense tiles into smaller blocks. Each task receives the points
within the search radius of one block and recursively bisects that block. A point within the radius
of an entire half needs no further distance checks, and among such points only those near the middle
value remain median candidates. The remaining candidates shrink with the half's boundary, so a block
of n points that are all near each other costs about O(n ** 1.5).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dustvane.functions.geo import bounding_box, arc_to_chord, chord_to_box, grid_cell
from dustvane.operators.joins import blocked_join, explode_to_nearby_cubes
from dustvane.session import get_shuffle_partitions
from dustvane.sources.scratch import materialize

BLOCK_POINTS = 4096

_TILE_REACHES = 4
_LEAF_POINTS = 48


def with_neighbour_medians(
    points: DataFrame,
    key: str,
    value: str,
    distance_km: float,
    block_points: int = BLOCK_POINTS,
) -> DataFrame:
    """Add the number of ``neighbours`` and the ``neighbour_median`` of their values.

    A row's neighbours are the other rows with the same ``key`` whose ``point`` is at most
    ``distance_km`` away. ``points`` is scanned several times and should be materialized.
    """
    radius = arc_to_chord(distance_km)
    point = F.col("point")
    tile_size = _TILE_REACHES * radius
    tiled = points.withColumn("cube", grid_cell(point, tile_size))
    num_splits = F.ceil(F.sqrt(F.count("*") / block_points)).alias("cuts")
    tiles = materialize(
        tiled.groupBy(key, "cube").agg(num_splits, *bounding_box(point))
    )
    extent = F.expr("greatest(high.x - low.x, high.y - low.y, high.z - low.z) + 1e-6")
    offset = F.expr(
        "struct(point.x - low.x AS x, point.y - low.y AS y, point.z - low.z AS z)"
    )
    block_id = F.xxhash64("cube", grid_cell(offset, extent / F.col("cuts"))).alias(
        "home"
    )
    blocked = tiled.join(tiles, [key, "cube"]).select(*tiled.columns, block_id)

    boxes = blocked.groupBy(key, F.col("home").alias("target")).agg(
        *bounding_box(point)
    )
    nearby_cubes = explode_to_nearby_cubes(
        materialize(boxes), "low", "high", radius, tile_size
    )
    candidates = blocked_join(blocked, nearby_cubes, [key, "cube"], block_points)
    candidates = candidates.where(
        chord_to_box(point, F.col("low"), F.col("high")) <= radius
    )

    def compute_medians(table: pa.Table) -> pa.Table:
        table = table.sort_by(value)
        query_indices = np.flatnonzero(table["at_home"].to_numpy())
        coords = np.stack([axis.to_numpy() for axis in table["point"].flatten()])
        counts, medians = neighbour_medians(
            coords, table[value].to_numpy(), query_indices, radius
        )
        result = table.drop_columns(["target", "at_home"]).take(query_indices)
        result = result.append_column("neighbours", [counts])
        return result.append_column(
            "neighbour_median", pa.array(medians, mask=counts == 0)
        )

    new_fields = StructType.fromDDL("neighbours bigint, neighbour_median double")
    flagged = candidates.select(
        *points.columns, "target", F.expr("home = target AS at_home")
    )
    partitioned = flagged.repartition(
        get_shuffle_partitions(points.sparkSession), key, "target"
    )
    return partitioned.groupBy(key, "target").applyInArrow(
        compute_medians, StructType([*points.schema, *new_fields])
    )


def neighbour_medians(
    coords: np.ndarray, values: np.ndarray, query_indices: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the count and median value of the other points within ``radius`` of each query point.

    ``coords`` has one row per axis, and ``values`` must be sorted in ascending order.
    """
    counts = np.zeros(len(values), np.int64)
    medians = np.zeros(len(values))
    stack = [(query_indices, np.arange(len(values)), query_indices[:0], 0)]
    while stack:
        group, candidates, confirmed, num_pruned = stack.pop()
        group_coords = coords[:, group]
        other_coords = coords[:, candidates]
        low = group_coords.min(axis=1, keepdims=True)
        high = group_coords.max(axis=1, keepdims=True)
        near_all = (
            _length(np.maximum(other_coords - low, high - other_coords)) <= radius
        )
        near_box = (
            _length(np.maximum(low - other_coords, other_coords - high).clip(0))
            <= radius
        )
        confirmed = np.sort(np.concatenate([confirmed, candidates[near_all]]))
        candidates = candidates[near_box & ~near_all]
        # Prune values that cannot be a median. Trimming both ends equally preserves every median.
        trim = max((len(confirmed) - len(candidates)) // 2 - 2, 0)
        confirmed, num_pruned = (
            confirmed[trim : len(confirmed) - trim],
            num_pruned + 2 * trim,
        )

        if len(group) > _LEAF_POINTS and len(candidates):
            halves = np.array_split(
                group[np.argsort(group_coords[np.argmax(high - low)])], 2
            )
            stack += [(half, candidates, confirmed, num_pruned) for half in halves]
            continue
        remaining = np.sort(np.concatenate([confirmed, candidates]))
        ranks = np.cumsum(
            _length(group_coords[:, :, None] - coords[:, None, remaining]) <= radius,
            axis=1,
        )
        num_neighbours = ranks[:, -1] - 1
        counts[group] = num_neighbours + num_pruned
        for median_rank in ((num_neighbours + 1) // 2, num_neighbours // 2 + 1):
            # Excluding the point's own value shifts all greater or equal values down one rank.
            rank_value, next_value = (
                values[remaining[(ranks >= rank[:, None]).argmax(axis=1)]]
                for rank in (median_rank, median_rank + 1)
            )
            medians[group] += (
                np.where(rank_value < values[group], rank_value, next_value) / 2
            )
    return counts[query_indices], medians[query_indices]


def _length(parts: np.ndarray) -> np.ndarray:
    return np.sqrt((parts * parts).sum(axis=0))
