"""Sharing blocks of several sources among shards at random, in SQL expressions alone.

A node of the tree is a range of shards with the number of blocks that it holds of each source. It
hands its first half exactly as many blocks as those shards have room for, by one multivariate
hypergeometric draw, and its second half the rest. Only counts are drawn, so the work hardly depends
on the number of blocks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dustvane.session import get_shuffle_partitions

_LEVELS_PER_STAGE = 6
_GROUP_KINDS = 128


def split_quotas(quotas: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Share each source's ``blocks`` among shards whose totals are at most one apart.

    ``quotas`` has a row for each ``source_no`` from 0 on. The result has ``shard``, ``source_no``
    and a range of that source's blocks, as ``first`` and a positive number of ``blocks``. A
    source's ranges are disjoint and cover its quota.
    """
    by_source = F.sort_array(F.collect_list(F.struct("source_no", "blocks")))
    root = quotas.agg(
        by_source["blocks"].alias("counts"), F.sum("blocks").alias("total")
    )
    nodes = root.select(
        "total",
        F.lit(0).alias("low"),
        F.lit(shards).alias("high"),
        "counts",
        F.transform("counts", lambda count: count * 0).alias("firsts"),
    )
    for level in range((shards - 1).bit_length()):
        if level and level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                get_shuffle_partitions(quotas.sparkSession), "low"
            )
        nodes = _bisect_nodes(nodes, shards, seed)
    shares = F.posexplode(F.arrays_zip("firsts", "counts")).alias("source_no", "share")
    leaves = nodes.select(F.col("low").alias("shard"), shares).where("share.counts > 0")
    return leaves.selectExpr(
        "shard", "source_no", "share.firsts AS first", "share.counts AS blocks"
    )


def _bisect_nodes(nodes: DataFrame, shards: int, seed: int) -> DataFrame:
    """The next level: each node's shards from ``low`` up to ``high``, cut in the middle."""
    low, high = F.col("low"), F.col("high")
    middle = F.shiftright(low + high, 1)

    def room_before(shard: Column) -> Column:
        return F.expr(f"total div {shards}") * shard + F.least(
            F.col("total") % shards, shard
        )

    wanted = room_before(middle) - room_before(low)
    drawn = _draw_multivariate(
        F.col("counts"), wanted, F.xxhash64(F.lit(seed), low, high)
    )
    first_half = F.struct(
        low, middle.alias("high"), F.col("drawn").alias("counts"), "firsts"
    )
    second_half = F.struct(
        middle.alias("low"),
        high,
        F.zip_with("counts", "drawn", lambda count, taken: count - taken).alias(
            "counts"
        ),
        F.zip_with("firsts", "drawn", lambda first, taken: first + taken).alias(
            "firsts"
        ),
    )
    both = F.inline(F.array(first_half, second_half))
    return nodes.withColumn("drawn", drawn).select("total", both).where(low < high)


def _draw_multivariate(counts: Column, draws: Column, salt: Column) -> Column:
    """How many of each kind are drawn: first of groups of kinds, which keeps all arrays short."""
    starts = F.sequence(F.lit(1), F.size(counts) + 1, F.lit(_GROUP_KINDS))

    def group(start: Column) -> Column:
        return F.slice(counts, start, _GROUP_KINDS)

    def within(start: Column, share: Column) -> Column:
        return _draw_sequentially(group(start), share, F.xxhash64(salt, -start))

    shares = _draw_sequentially(
        F.transform(starts, lambda start: _array_sum(group(start))), draws, salt
    )
    return F.flatten(F.zip_with(starts, shares, within))


def _array_sum(counts: Column) -> Column:
    return F.aggregate(
        counts, F.lit(0).cast("long"), lambda total, count: total + count
    )


def _draw_sequentially(counts: Column, draws: Column, salt: Column) -> Column:
    """Draw one kind after another, each against all later ones."""

    def state(total: Column, draws: Column, drawn: Column) -> Column:
        return F.struct(
            total.alias("total"), draws.alias("draws"), drawn.alias("drawn")
        )

    def next_kind(left: Column, count: Column) -> Column:
        def after(taken: Column) -> Column:
            return state(
                left.total - count,
                left.draws - taken,
                F.array_append(left.drawn, taken),
            )

        own_salt = F.xxhash64(salt, F.size(left.drawn))
        # Passing the draw through a one-element array evaluates it once for both of its uses.
        taken = F.array(hypergeometric(count, left.total - count, left.draws, own_salt))
        return F.transform(taken, after)[0]

    start = state(_array_sum(counts), draws, F.array().cast("array<long>"))
    return F.aggregate(counts, start, next_kind).drawn


def hypergeometric(good: Column, bad: Column, draws: Column, salt: Column) -> Column:
    """How many good items are among ``draws`` taken without replacement, as decided by ``salt``.

    The count with the largest sum of log-probability and Gumbel noise is an exact sample, and it is
    found in one pass without normalising. By Hoeffding's bound, less than 1e-21 of the probability
    lies outside the counts that are tried.
    """
    mean = F.floor(draws * (good / F.greatest(good + bad, F.lit(1))))
    reach = F.ceil(5 * F.sqrt(F.least(good, draws))) + 1
    first = F.greatest(mean - reach, draws - bad, F.lit(0))
    last = F.least(mean + reach, good, draws)

    def ranked(merit: Column, count: Column) -> Column:
        return F.struct(merit.alias("merit"), count.alias("count"))

    def try_count(seen: Column, count: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(salt, count), 12) + 0.5) / 2**52
        best = F.greatest(
            seen.best, ranked(seen.log_weight - F.log(-F.log(uniform)), count)
        )
        ratio = (
            (good - count) / (count + 1) * (draws - count) / (bad - draws + count + 1)
        )
        return F.struct(
            (seen.log_weight + F.log(ratio)).alias("log_weight"), best.alias("best")
        )

    nothing = ranked(F.lit(float("-inf")), first).alias("best")
    start = F.struct(F.lit(0.0).alias("log_weight"), nothing)
    return F.aggregate(F.sequence(first, last), start, try_count).best["count"]
