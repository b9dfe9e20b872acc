"""Mix sources according to target weights, using only DataFrame operations.

Each source's documents are put in a random order, which is repeated for each epoch and split into
blocks of words. The source's target determines its exact block quota. A splitting tree distributes
the quotas across the output shards, each shard takes its own range of every source's permuted
blocks, and its documents are then shuffled. All randomness is hash-based, so reruns are
deterministic.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dustvane.llm.frames import (
    WORD_PATTERN,
    document_key,
    count_chunks,
    checkpoint_step,
    unpack_row,
    pack_row,
    with_exclusive_prefix_sum,
)
from dustvane.llm.splitting_tree import split_quotas

# Maps a source's name and index (in code-point order, nulls last) to its weight.
Weights = Callable[[Column, Column], Column]


def cyclic_weights(*weights: float) -> Weights:
    """Assign the given weights to the sources round-robin."""
    return lambda _, source_no: F.lit(list(weights))[source_no % len(weights)]


def weights_by_name(weights: Mapping[str, float], default: float = 0.0) -> Weights:
    """Look up weights by source name. Each unlisted source, including null, gets ``default``."""

    def get_weight(source: Column, _: Column) -> Column:
        weight_map = F.map_from_arrays(
            F.lit(list(weights)), F.lit(list(weights.values()))
        )
        return F.coalesce(weight_map[source], F.lit(default))

    return get_weight


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a source mix.

    The mix has ``share`` times the corpus's word count and uses each document at most
    ``max_epochs`` times. It has at least ``min_shards`` shards, and more if a shard would
    otherwise exceed ``shard_words``.
    """

    weights: Weights
    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 2**12
    shard_words: int = 2**26
    min_shards: int = 64
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a source mix.

    ``documents`` has ``doc``, ``source``, ``size``, ``source_size`` and the source's ``target``.
    ``draws`` has one row per sampled copy: ``doc``, ``epoch``, ``shard`` and ``position``.
    """

    documents: DataFrame
    draws: DataFrame

    def usage(self) -> DataFrame:
        """Return every document with its number of ``copies`` in the mix, which may be 0."""
        copy_counts = self.draws.groupBy("doc").agg(F.count("*").alias("copies"))
        return self.documents.join(copy_counts, "doc", "left").fillna(0, "copies")


def plan_mix(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Plan which documents to sample, how often and into which shards, without shuffling text.

    Each source meets its target to within half a document. Any shortfall caused by ``max_epochs``
    is redistributed to the other sources by weight. Null is treated as a separate source.
    Documents with no words are never sampled, and rows are deduplicated by id, text and source.
    A source may be of any size, but each splitting tree node holds a count per source, so avoid
    having millions of sources.
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    doc_sizes = checkpoint_step(
        docs.select(
            document_key("source"), "source", word_count.alias("size")
        ).distinct()
    )
    sources = checkpoint_step(
        _compute_source_targets(doc_sizes, config)
    ).withColumnRenamed("source", "name")
    documents = doc_sizes.join(sources, F.col("source").eqNullSafe(F.col("name"))).drop(
        "name"
    )

    target_words = sources.agg(F.sum("target")).first()[0]
    n_shards = max(config.min_shards, count_chunks(target_words, config.shard_words))
    blocks = _assign_blocks_to_shards(sources, n_shards, config)
    copies = _assign_copies_to_blocks(documents, config).join(
        blocks, ["source_no", "block"]
    )
    random_key = F.xxhash64(F.lit(config.seed), "doc", "epoch")
    position = (
        F.row_number().over(
            Window.partitionBy("shard").orderBy(random_key, "doc", "epoch")
        )
        - 1
    )
    return MixPlan(
        documents.select("doc", "source", "size", "source_size", "target"),
        copies.select("doc", "epoch", "shard", position.alias("position")),
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per sampled copy, with its ``epoch``, ``shard`` and ``position``."""
    rows = docs.select(document_key("source"), pack_row(docs)).dropDuplicates(["doc"])
    return unpack_row(
        rows.join(plan_mix(docs, config).draws, "doc"), "epoch", "shard", "position"
    )


def _compute_source_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target word count: weight times a common rate, capped at capacity.

    This is a water-filling allocation. Sources are exhausted in order of capacity per unit weight.
    Assuming all earlier sources are exhausted, each source gives a candidate rate of remaining
    budget over remaining weight. The common rate is the largest candidate.
    """
    source_no = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("source_no", source_no)
    weight = config.weights(F.col("source"), F.col("source_no")).cast("double")
    capacity = F.col("source_size") * config.max_epochs

    global_window = Window.partitionBy()
    running_frame = (Window.unboundedPreceding, Window.currentRow)
    exhaustion_order = F.struct(
        weight == 0, F.try_divide(capacity, weight), "source_no"
    )
    budget = F.sum("source_size").over(global_window) * config.share
    preceding_capacity = (
        F.sum(capacity).over(
            Window.orderBy(exhaustion_order).rowsBetween(*running_frame)
        )
        - capacity
    )
    remaining_weight = F.sum(weight).over(
        Window.orderBy(exhaustion_order.desc()).rowsBetween(*running_frame)
    )
    source_rates = sources.withColumn(
        "rate", F.try_divide(budget - preceding_capacity, remaining_weight)
    )
    target = F.least(
        capacity, weight * F.coalesce(F.max("rate").over(global_window), F.lit(0.0))
    )
    return source_rates.select(
        "source", "source_no", "source_size", target.alias("target")
    )


def _assign_blocks_to_shards(
    sources: DataFrame, n_shards: int, config: MixConfig
) -> DataFrame:
    """Assign each ``block`` of each source to a ``shard``."""
    quota = F.ceil(F.col("target") / config.block_words).alias("blocks")
    shard_quotas = split_quotas(
        sources.select("source_no", quota), n_shards, config.seed
    )
    slot = F.explode(F.expr("sequence(first, first + blocks - 1)")).alias("turn")
    slots = checkpoint_step(
        shard_quotas.repartition("shard").select("source_no", "shard", slot)
    )
    random_key = F.xxhash64(F.lit(config.seed), "source_no", "turn")
    return with_exclusive_prefix_sum(
        slots, "source_no", random_key, "turn", F.lit(1), "block"
    ).drop("turn")


def _assign_copies_to_blocks(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return the copies whose midpoint is within their source's target, with their start block."""
    nonempty_docs = documents.where("size > 0")
    random_key = F.xxhash64(F.lit(config.seed), "doc")
    ordered = with_exclusive_prefix_sum(
        nonempty_docs, "source_no", random_key, "doc", F.col("size"), "before"
    )
    copies = ordered.withColumn(
        "epoch", F.explode(F.lit(list(range(config.max_epochs))))
    )
    start = F.col("epoch") * F.col("source_size") + F.col("before")
    block = F.floor(start / config.block_words).alias("block")
    sampled = copies.where(start + F.col("size") / 2 < F.col("target"))
    return sampled.select("doc", "epoch", "source_no", block)
