"""Estimate each sensor's temperature level, controlling for district-wide hourly effects.

Hourly values follow a two-way fixed effects model: a sensor level plus a district-hour effect.
Given the coefficients of one factor, those of the other are simple means and can be eliminated.
That leaves one equation per hour or per sensor in each district, whichever is fewer, so the system
stays small for a district with either many sensors or a long history.

The normal equations are accumulated in parallel over blocks of the eliminated factor. Each
district's system is then solved directly, which is exact even when sensors' hours barely overlap.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dustvane.feeds import WEATHER
from dustvane.operators.history import (
    hourly_sensor_values,
    filter_identified,
    sensor_districts,
)
from dustvane.operators.joins import lookup_join
from dustvane.operators.zones import component_labels
from dustvane.sources.scratch import materialize

BLOCK_SIZE = 1000

_FAN_IN = 16
_SYSTEM_SCHEMA = (
    "district string, block bigint, unknowns binary, matrix binary, target binary"
)
_SOLUTION_SCHEMA = "district string, unknown bigint, group bigint, term double"


def sensor_levels(
    weather: DataFrame,
    sensors: DataFrame,
    sites: DataFrame,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each sensor's raw mean temperature and its level adjusted for missing hours.

    Hourly effects are centred on zero within each group of sensors connected by shared hours.
    """
    hourly = hourly_sensor_values(filter_identified(weather, WEATHER), "temperature")
    values = materialize(hourly.join(sensor_districts(sensors, sites), "sensor_id"))
    n_sensors = F.count_distinct("sensor_id")
    n_hours = F.count_distinct("hour")
    district_sizes = materialize(
        values.groupBy("district").agg(
            (n_hours <= n_sensors).alias("by_hour"),
            F.ceil(F.greatest(n_sensors, n_hours) / block_size).alias("blocks"),
        )
    )
    by_hour = F.col("by_hour")
    sensor_hash = F.xxhash64("sensor_id")
    hour = F.col("hour")
    cells = lookup_join(values, district_sizes, ["district"]).withColumns(
        {
            "unknown": F.when(by_hour, hour).otherwise(sensor_hash),
            "eliminated": F.when(by_hour, sensor_hash).otherwise(hour),
        }
    )
    terms = _solve(cells, district_sizes.agg(F.max("blocks")).first()[0] or 1)

    effect = F.avg(
        F.when(by_hour, F.col("term")).otherwise(F.col("value") - F.col("term"))
    )
    centred = F.col("effect") - F.avg("effect").over(
        Window.partitionBy("district", "group")
    )
    effects = (
        cells.join(terms, ["district", "unknown"])
        .groupBy("district", "group", "hour")
        .agg(effect.alias("effect"))
        .withColumn("effect", centred)
    )
    return (
        values.join(effects, ["district", "hour"])
        .groupBy("sensor_id", "district")
        .agg(
            F.count("*").alias("hours_used"),
            F.avg("value").alias("raw_mean"),
            F.avg(F.col("value") - F.col("effect")).alias("sensor_level"),
        )
    )


def _solve(cells: DataFrame, max_blocks: int) -> DataFrame:
    """Return the coefficient (``term``) and connected component (``group``) of each ``unknown``."""
    systems = (
        cells.withColumn("block", F.pmod(F.xxhash64("eliminated"), F.col("blocks")))
        .select("district", "block", "eliminated", "unknown", "value")
        .groupBy("district", "block")
        .applyInPandas(_build_block_system, _SYSTEM_SCHEMA)
    )
    while max_blocks > _FAN_IN:
        max_blocks = math.ceil(max_blocks / _FAN_IN)
        regrouped = systems.withColumn("block", F.floor(F.col("block") / _FAN_IN))
        systems = regrouped.groupBy("district", "block").applyInPandas(
            _merge_systems, _SYSTEM_SCHEMA
        )
    return systems.groupBy("district").applyInPandas(_solve_systems, _SOLUTION_SCHEMA)


def _system_row(group: pd.DataFrame, *arrays: np.ndarray) -> pd.DataFrame:
    unknowns, matrix, target = ([array.tobytes()] for array in arrays)
    return (
        group[["district", "block"]]
        .head(1)
        .assign(unknowns=unknowns, matrix=matrix, target=target)
    )


def _build_block_system(cells: pd.DataFrame) -> pd.DataFrame:
    """Build the partial normal equations for one block of the eliminated factor."""
    row_idx, _ = pd.factorize(cells["eliminated"])
    unknowns, col_idx = np.unique(cells["unknown"].to_numpy(), return_inverse=True)
    values = cells["value"].to_numpy()
    counts = np.bincount(row_idx)
    incidence = np.zeros((len(counts), len(unknowns)))
    incidence[row_idx, col_idx] = 1
    matrix = np.diag(incidence.sum(axis=0)) - (incidence.T / counts) @ incidence
    centred = values - (np.bincount(row_idx, values) / counts)[row_idx]
    return _system_row(cells, unknowns, matrix, np.bincount(col_idx, centred))


def _add_systems(systems: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    block_unknowns = [np.frombuffer(buffer, np.int64) for buffer in systems["unknowns"]]
    unknowns = np.unique(np.concatenate(block_unknowns))
    matrix = np.zeros((len(unknowns), len(unknowns)))
    target = np.zeros(len(unknowns))
    for ids, block_matrix, block_target in zip(
        block_unknowns, systems["matrix"], systems["target"]
    ):
        idx = np.searchsorted(unknowns, ids)
        matrix[np.ix_(idx, idx)] += np.frombuffer(block_matrix).reshape(
            len(idx), len(idx)
        )
        target[idx] += np.frombuffer(block_target)
    return unknowns, matrix, target


def _merge_systems(systems: pd.DataFrame) -> pd.DataFrame:
    return _system_row(systems, *_add_systems(systems))


def _solve_systems(systems: pd.DataFrame) -> pd.DataFrame:
    unknowns, matrix, target = _add_systems(systems)
    # Enforce a sum-to-zero constraint by adding each component's sum of terms to its equations.
    group = component_labels(len(unknowns), *np.nonzero(matrix))
    terms = np.linalg.solve(matrix + (group[:, None] == group), target)
    district = systems["district"].iloc[0]
    return pd.DataFrame(
        {"district": district, "unknown": unknowns, "group": group, "term": terms}
    )
