import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dustvane.llm import queries
from dustvane.llm.pfor import BLOCK_SIZE, decode_blocks, encode_blocks
from dustvane.llm.texts import Texts
from dustvane.llm.token_files import (
    TokenFile,
    read_token_files,
    write_file,
    write_token_files,
)
from dustvane.llm.tokenizing import Encoder
from dustvane.session import scoped_settings
from tests.comparing import assert_rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_ROWS, documents

TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0   　'.7é日",
    "  ",
    "'ll",
    "word",
    "<|endoftext|>",
]


def get_tokenizer_path(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@given(
    st.lists(st.integers(1000, 1015) | st.integers(0, 2**32 - 1), max_size=400),
    st.sampled_from([1, 50, 90, 100]),
)
def test_blocks_round_trip(values, percentile):
    decoded = decode_blocks(*encode_blocks(np.array(values, np.uint32), percentile))
    assert decoded[: len(values)].tolist() == values


def test_outliers_are_encoded_as_exceptions_without_increasing_bit_width():
    values = 50_000 + np.arange(BLOCK_SIZE, dtype=np.uint32) % 8
    values[[5, 77]] = 50_000 + 2**18
    encoded, sizes = encode_blocks(values)
    assert encoded[:7].tobytes() == (50_000).to_bytes(4, "little") + bytes([3, 2, 2])
    assert encoded[-6:].tolist() == [5, 77, 0, 128, 0, 128]
    assert sizes.tolist() == [7 + 3 * BLOCK_SIZE // 8 + 2 * 3]
    assert encode_blocks(np.full(BLOCK_SIZE, 9))[1].tolist() == [7]


def test_token_file_supports_random_access():
    ids = np.random.default_rng(0).zipf(1.3, 1000).astype(np.uint32)
    batches = [
        (pa.array([None, 4]), np.array([1, 299]), ids[:300]),
        (pa.array([9]), np.array([700]), ids[300:]),
    ]
    sink = pa.BufferOutputStream()
    assert write_file(sink, batches) == (3, 1000)
    content = sink.getvalue()
    file = TokenFile(pa.BufferReader(content))
    assert (file.doc_ids.to_pylist(), file.doc_starts.tolist()) == (
        [None, 4, 9],
        [0, 1, 300, 1000],
    )
    for start, stop in [(0, 1000), (127, 129), (128, 256), (999, 1000), (256, 256)]:
        assert file.ids(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(ValueError, match="not a complete token file"):
        TokenFile(pa.BufferReader(content[:-1]))


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
@pytest.mark.parametrize("plain_specials", [False, True])
def test_cached_encoding_matches_tokenizers_library(name, plain_specials):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = plain_specials
    encoder = Encoder(tokenizer.to_str(), plain_specials)

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
            max_size=4,
        )
    )
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(Texts(pa.array(texts, pa.string())))
        ids_per_text = [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ]
        assert ids_per_text == [encode_token_ids(tokenizer, text) for text in texts]

    assert_ids_match()


def test_edge_case_rows_are_written_in_order_and_orphan_files_are_ignored(
    spark, tmp_path
):
    output_dir = tmp_path / "odd tokens"
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    docs_df = corpus.with_conflicting_columns(documents(EDGE_CASE_ROWS))
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(docs_df, str(output_dir), get_tokenizer_path(), end_id=2)
    assert len(list(output_dir.glob("*.pfor"))) > 1
    (output_dir / "tokens-000000-lost.pfor").write_bytes(b"half a file")

    stored_df = read_token_files(spark, str(output_dir))
    expected = [
        (doc_id, as_bytes([*encode_token_ids(tokenizer, text), 2]))
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert_rows(stored_df.select("doc_id", "ids"), expected)
    rows = stored_df.orderBy("doc_id", "start").collect()
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([len(row.ids) // 4 for row in rows[:-1]]),
    ]
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(output_dir), get_tokenizer_path(), end_id=2)


def test_empty_table_round_trips(spark, tmp_path):
    write_token_files(
        documents([]), str(tmp_path / "tokens"), get_tokenizer_path(), end_id=2
    )
    assert read_token_files(spark, str(tmp_path / "tokens")).isEmpty()


def test_token_file_contents_match_tokenizer_on_sample_table(spark, medium_tables):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    offset = 0
    expected = []
    for doc_id, text in sorted(corpus.read_texts(medium_tables).items()):
        ids = [*encode_token_ids(tokenizer, text), 2]
        expected.append((doc_id, offset, len(ids), zlib.crc32(as_bytes(ids))))
        offset += len(ids)
    assert_rows(queries.token_file_contents(spark, medium_tables), expected)
