"""Queries that apply each corpus operator to the full ``documents`` table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dustvane.llm import measures
from dustvane.llm.decontamination import find_benchmark_overlaps, flag_contamination
from dustvane.llm.jaccard import find_near_duplicate_groups
from dustvane.llm.licenses import scan_licenses
from dustvane.llm.mixing import MixConfig, cyclic_weights, plan_mix
from dustvane.llm.passages import PASSAGE_WORDS
from dustvane.llm.quality import MAX_REPEAT_PERCENT, MIN_WORDS, evaluate_quality
from dustvane.llm.scoring import score_texts
from dustvane.llm.sharding import shuffle_into_shards
from dustvane.llm.substrings import remove_repeated_substrings
from dustvane.llm.suffix_tree import fit_suffix_tree
from dustvane.llm.token_files import read_token_files, write_token_files
from dustvane.llm.toxicity import fit_toxicity
from dustvane.sources.scratch import new_scratch_path

MIX_CONFIG = MixConfig(cyclic_weights(5, 2, 1), share=1.0, max_epochs=3)
SHARDS = 24
TOXICITY_THRESHOLD = 0.7
TOKENIZER_FILE, END_ID = "byte_bpe_50k.json", 2


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, whether they alone reject it, and the cascade result."""
    report = {
        "n_words": measures.n_words,
        "word_chars": measures.word_chars,
        "n_symbols": measures.n_symbols,
        "n_dup_lines": measures.n_dup_lines,
        "n_repeat_words": measures.n_repeat_words,
    }
    evaluated = evaluate_quality(
        read_table(spark, data_dir).select("doc_id", "text"), report=report
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | is_repetitive
    return evaluated.select("doc_id", *report, base_failed.alias("base_failed"), "kept")


def repeated_substring_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's bytes in repeated 400-byte substrings, and a digest of the rest.

    ``n_shared_words`` counts the words in passages of over 50 words shared with another document,
    including passages that are too short in bytes to be removed.
    """
    docs = read_table(spark, data_dir)
    removed_bytes = F.col("n_bytes") - F.length("kept")
    shared_words = F.expr(
        "aggregate(passages, 0L, (words, span) -> words + span.end - span.start)"
    )
    return remove_repeated_substrings(docs, passage_words=PASSAGE_WORDS).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        shared_words.alias("n_shared_words"),
        (F.size("passages") > 0).alias("shares_passage"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the item each one covers best."""
    docs = read_table(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    return flag_contamination(docs, find_benchmark_overlaps(docs, benchmark))


def token_file_contents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read them back and summarize each document."""
    output_dir = new_scratch_path(spark, "tokens")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_files(read_table(spark, data_dir), output_dir, tokenizer_path, END_ID)
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix the same size as the corpus."""
    usage = plan_mix(read_table(spark, data_dir), MIX_CONFIG).usage()
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return usage.select(
        "doc.doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one third of the documents from training."""
    docs = read_table(spark, data_dir)
    held_out = _in_fold(1, of=3)
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    # Labels of 0 are used only to estimate the class prior, never as negative examples.
    prior = labels.agg(F.avg((F.col("toxic") == 1).cast("int"))).first()[0] or 0.0
    model = fit_toxicity(docs.where(~held_out), labels.where("toxic = 1"), prior)
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and its near-duplicate group's minimum id and size."""
    return find_near_duplicate_groups(read_table(spark, data_dir)).selectExpr(
        "doc.doc_id",
        "n_shingles",
        "leader.doc_id AS component_id",
        "group_rows AS component_size",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability, holding out one seventh of them from training."""
    docs = read_table(spark, data_dir)
    held_out = _in_fold(2, of=7)
    model = fit_suffix_tree(docs.where(~held_out))
    count_columns = (
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
    )
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), *count_columns, "base_score", "score"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical digest and the known licences it matches or contains."""
    return scan_licenses(read_table(spark, data_dir))


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's placement in a uniform shuffle into shards with equal row counts."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    doc_metadata = read_table(spark, data_dir).select(
        "doc_id",
        (F.octet_length(content).cast("long") + 8).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return shuffle_into_shards(doc_metadata, SHARDS).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the id's CRC-32 modulo ``of`` equals ``fold``. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
