"""From raw documents to shuffled training shards, in five stages.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All but
the last preserve the input columns. Null, empty and duplicate rows are handled as defined by the
underlying operators: the first stage drops rows without words, and the second drops duplicates.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dustvane.llm.decontamination import find_benchmark_overlaps, drop_contaminated
from dustvane.llm.frames import checkpoint_step, unpack_row, pack_row
from dustvane.llm.jaccard import drop_near_duplicates
from dustvane.llm.mixing import mix_sources
from dustvane.llm.quality import drop_low_quality
from dustvane.llm.queries import MIX_CONFIG, SHARDS, read_table
from dustvane.llm.sharding import shuffle_into_shards, write_shards
from dustvane.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass every quality rule."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(
        docs, find_benchmark_overlaps(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Repeated documents keep their id."""
    packed_docs = docs.select(pack_row(docs), "doc_id", "text", "source")
    return unpack_row(mix_sources(packed_docs, MIX_CONFIG))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and ``slot`` using a uniform shuffle."""
    return shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in order, checkpointing after each one."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint_step(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args(argv)
    write_shards(
        run(SparkSession.getActiveSession() or build_session(), args.tables),
        args.output,
    )


if __name__ == "__main__":
    main()
