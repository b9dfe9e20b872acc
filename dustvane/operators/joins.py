"""Skew-resistant joins that balance work across tasks for hot keys and dense locations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dustvane.functions.geo import AXES
from dustvane.operators.execution import fits_broadcast
from dustvane.operators.slicing import Slices
from dustvane.session import get_shuffle_partitions

BLOCK_ROWS = 256


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join to a materialized lookup table with at most one row per join key.

    A small lookup is broadcast. Otherwise only non-hot keys are shuffled, and rows with hot keys
    are broadcast-joined to their few matching lookup rows.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), keys, how)
    slices = Slices(df, keys)
    if not slices.any_hot:
        return df.join(lookup, keys, how)
    is_hot = slices.has_hot_key()
    hot_joined = df.where(is_hot).join(F.broadcast(lookup.where(is_hot)), keys, how)
    return df.where(~is_hot).join(lookup, keys, how).unionByName(hot_joined)


def blocked_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Perform a salted inner equi-join that spreads each hot key across multiple tasks.

    Each key's left rows, which should be distinct, are hashed into blocks of about ``block_rows``,
    and its right rows are replicated for each block. Spark's built-in skew handling is based on
    input bytes, so it misses keys with a small input but a large join output.
    """
    block_counts = left.groupBy(*keys).agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    salt = F.pmod(F.xxhash64(*left.columns), F.col("blocks"))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    salted = (
        left.join(block_counts, list(keys)).withColumn("block", salt).drop("blocks")
    )
    replicated = (
        right.join(block_counts, list(keys))
        .withColumn("block", all_salts)
        .drop("blocks")
    )

    on = [*keys, "block"]
    num_partitions = get_shuffle_partitions(left.sparkSession)
    return (
        salted.repartition(num_partitions, *on)
        .join(replicated.repartition(num_partitions, *on), on)
        .drop("block")
    )


def explode_to_nearby_cubes(
    df: DataFrame, low_col: str, high_col: str, radius: float, side: float
) -> DataFrame:
    """Explode each row into one row per grid ``cube`` within ``radius`` of its bounding box.

    ``low_col`` and ``high_col`` name the box's corners. For a point, pass the same column for both.
    """
    for axis in AXES:
        first_cell = F.floor((F.col(low_col)[axis] - radius) / side)
        last_cell = F.floor((F.col(high_col)[axis] + radius) / side)
        df = df.withColumn(axis, F.explode(F.sequence(first_cell, last_cell)))
    return df.withColumn("cube", F.struct(*AXES)).drop(*AXES)
