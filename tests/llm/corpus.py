"""Helpers for building small test corpora. All texts are synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})
CONFLICTING_COLUMNS = [
    "row",
    "doc",
    "key",
    "size",
    "count",
    "lane",
    "draw",
    "place",
    "part",
    "verdict",
    "a.b",
]


def make_random_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate random alphabetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    word_ids = (str(rng.randrange(vocab_size)) for _ in range(num_words))
    return " ".join(word_ids).translate(str.maketrans("0123456789", "aeioudlnrs"))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text with new ones."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"x{seed}x{i}"
    return " ".join(words)


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def lowered_words(text: str | None) -> list[bytes]:
    return [word.lower() for word in split_words(text)]


EDGE_CASE_ROWS = [
    (1001, None, "web"),
    (1002, "", "web"),
    (1003, " \t\r\n\x0b\x0c ", None),
    (1004, "One", None),
    (1005, "Größe ÉTÉ 日本語 🙂 \x00nul\x1f end", "wiki"),
    (1006, make_random_text(1006, 60_000, 10**6), "books"),
    (1007, "z" * 3000, "web"),
    (1008, make_random_text(1008, 120), "web"),
    (1008, make_random_text(1008, 120), "web"),
    (1008, make_random_text(1009, 120), "wiki"),
    (None, make_random_text(1010, 120), "web"),
    (None, None, None),
    (-(2**63), make_random_text(1011, 40), ""),
]


def documents(rows: list[tuple], num_partitions: int = 3) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    return (
        SparkSession.active().createDataFrame(_table(rows)).repartition(num_partitions)
    )


def make_document_rows(texts: list[str]) -> list[tuple]:
    return [(doc_id, text, "web") for doc_id, text in enumerate(texts)]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return docs.select("*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def write_table(data_dir, rows: list[tuple]) -> str:
    pq.write_table(_table(rows), data_dir / "documents.parquet")
    return str(data_dir)


def read_texts(data_dir: str, table_name: str = "documents") -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table["text"].to_pylist()))


def run_sql(data_dir: str, statement: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(statement).fetchall()


def _table(rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
