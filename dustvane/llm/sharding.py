"""Shuffle rows uniformly into exactly sized shards using a hypergeometric communication matrix.

Under a uniformly random permutation, the row counts sent from each input partition to each shard
form a random contingency table with fixed margins. Sampling that table first (Gustedt, 2003) leaves
three steps: permute each partition, route the sampled row counts to shards, and permute each shard.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dustvane.llm.frames import (
    checkpoint_step,
    unpack_row,
    pack_row,
    with_exclusive_prefix_sum,
)

# monotonically_increasing_id() stores the row number in these low bits, below the partition ID.
_ROW_BITS = 33
_NUMPY_LIMIT = 10**9
BAND_PARTITIONS = 1024


def shuffle_into_shards(
    df: DataFrame,
    num_shards: int,
    seed: int = 0,
    band_partitions: int = BAND_PARTITIONS,
) -> DataFrame:
    """Assign each row a random ``shard`` and a contiguous, zero-based ``slot`` within it.

    Shard sizes differ by at most one row. Assignment ignores row values: nulls, long texts and
    duplicates are shuffled individually like any other row. The result is deterministic given the
    same seed and the same input, partitioning and row order.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    row_id = F.monotonically_increasing_id()
    keyed_df = df.select(pack_row(df), F.xxhash64(F.lit(seed), row_id).alias("draw"))
    # Checkpoint so that row IDs stay stable if downstream tasks are retried.
    permuted_df = checkpoint_step(
        keyed_df.sortWithinPartitions("draw").select("row", row_id.alias("place"))
    )
    permuted_df = permuted_df.withColumn("part", F.shiftright("place", _ROW_BITS))

    matrix_df = _communication_matrix(
        permuted_df.groupBy("part").count(), num_shards, seed, band_partitions
    )
    routed_df = _with_shard(permuted_df.join(matrix_df, "part"), num_shards).select(
        "row", "place", "shard"
    )
    slot_sort_key = F.xxhash64(F.lit(seed), F.lit("slot"), "place")
    slotted_df = with_exclusive_prefix_sum(
        routed_df, "shard", slot_sort_key, "place", F.lit(1), "slot"
    )
    return unpack_row(slotted_df, "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by ``shard`` to a new path. File name order follows slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def sample_contingency_table(
    rng: np.random.Generator, row_sums: np.ndarray, col_sums: np.ndarray
) -> np.ndarray:
    """Sample a contingency table with the given margins, as induced by a uniform permutation."""
    table = np.zeros((len(row_sums), len(col_sums)), np.int64)
    capacities = col_sums.tolist()
    for row, remaining in enumerate(row_sums.tolist()):
        tail_capacity = sum(capacities)
        for col in range(len(capacities)):
            tail_capacity -= capacities[col]
            count = sample_hypergeometric(
                rng, capacities[col], tail_capacity, remaining
            )
            table[row, col] = count
            capacities[col] -= count
            remaining -= count
    return table


def sample_hypergeometric(
    rng: np.random.Generator, good: int, bad: int, draws: int
) -> int:
    """Sample the number of good items in ``draws`` without replacement, for any population size."""
    if max(good, bad) < _NUMPY_LIMIT:
        return int(rng.hypergeometric(good, bad, draws))
    # By Hoeffding's bound, less than 1e-21 of the probability mass lies outside this radius.
    mean = draws * good // (good + bad)
    radius = 5 * math.isqrt(min(good, draws)) + 6
    min_count = max(mean - radius, draws - bad, 0)
    max_count = min(mean + radius, good, draws)
    counts = np.arange(min_count, max_count, dtype=float)
    ratios = (
        (good - counts) * (draws - counts) / ((counts + 1) * (bad - draws + counts + 1))
    )
    log_weights = np.concatenate([[0.0], np.cumsum(np.log(ratios))])
    weights = np.exp(log_weights - log_weights.max())
    return min_count + int(rng.choice(len(weights), p=weights / weights.sum()))


def _communication_matrix(
    sizes_df: DataFrame, num_shards: int, seed: int, band_partitions: int
) -> DataFrame:
    """Return the cumulative per-shard row counts (``ends``) of each input partition (``part``).

    Shard capacity is first allocated to bands of partitions, then tasks sample each band's table.
    """
    sizes_df = sizes_df.withColumn("band", F.floor(F.col("part") / band_partitions))
    rows_by_band = dict(sorted(sizes_df.groupBy("band").sum("count").collect()))
    base_size, remainder = divmod(sum(rows_by_band.values()), num_shards)
    shard_sizes = base_size + (np.arange(num_shards) < remainder)
    band_sizes = np.array(list(rows_by_band.values()))
    band_quotas = dict(
        zip(
            rows_by_band,
            sample_contingency_table(
                np.random.default_rng(seed), band_sizes, shard_sizes
            ),
        )
    )

    def sample_band(partitions: pa.Table) -> pa.Table:
        partitions, band = partitions.sort_by("part"), partitions["band"][0].as_py()
        rng = np.random.default_rng([seed, band + 1])
        table = sample_contingency_table(
            rng, partitions["count"].to_numpy(), band_quotas[band]
        )
        return pa.table(
            {"part": partitions["part"], "ends": list(table.cumsum(axis=1))}
        )

    return checkpoint_step(
        sizes_df.groupBy("band").applyInArrow(
            sample_band, "part long, ends array<long>"
        )
    )


def _with_shard(df: DataFrame, num_shards: int) -> DataFrame:
    """Add ``shard`` by binary search for each row's rank in its partition's ``ends``."""
    rank = F.col("place").bitwiseAND(2**_ROW_BITS - 1)
    df = df.withColumn("shard", F.lit(0))
    for bit in reversed(range(num_shards.bit_length())):
        candidate_shard = F.col("shard") + 2**bit
        should_advance = F.get("ends", candidate_shard - 1) <= rank
        df = df.withColumn(
            "shard", F.when(should_advance, candidate_shard).otherwise(F.col("shard"))
        )
    return df
