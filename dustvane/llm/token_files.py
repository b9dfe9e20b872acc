"""Read and write a tokenized corpus as binary files of patched frame-of-reference (PFOR) blocks.

A token dataset is a directory with one ``.pfor`` file per range of document ids and a Parquet
``manifest`` that lists them. Each file has the following layout, where all numbers after the blocks
are little-endian 64-bit integers::

    blocks                 as described in ``pfor``
    block index            byte offset of each block, plus the final end offset
    document index         token offset of each document, plus the final end offset
    document ids           non-null ids only; documents with a null id come first
    footer                 block, document and document id counts, and the magic bytes "PFORIDS1"

Each task attempt writes to a unique file name, and a file belongs to the dataset only once Spark
commits a manifest that lists it. Executor loss can leave orphaned files but cannot corrupt results.
"""

import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dustvane.llm.arrays import to_binary_array, counts_to_offsets, run_offsets
from dustvane.llm.frames import broadcast_object, document_key
from dustvane.llm.pfor import BLOCK_SIZE, PERCENTILE, decode_blocks, encode_blocks
from dustvane.llm.texts import iter_text_slices
from dustvane.llm.tokenizing import Encoder
from dustvane.sources.files import FileStore, escape_glob_path

_FOOTER, _MARK = "<3q8s", b"PFORIDS1"
_FOOTER_BYTES = struct.calcsize(_FOOTER)
_FILE_COLUMNS = "part int, file string, n_docs long, n_tokens long"
_ENCODING_BYTES = 4 * 2**20
_DECODING_TOKENS = 2**18


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    percentile: int = PERCENTILE,
    split_special_tokens: bool = False,
) -> None:
    """Tokenize each text, append ``end_id`` and write the token ids in ``doc_id`` order.

    ``output_dir`` must not exist and must be accessible to all executors through ``pyarrow.fs``.
    ``tokenizer_path`` is read only on the driver. A null or empty text yields only ``end_id``. Rows
    are not deduplicated. Null document ids sort first, and ties are broken by a hash of the text.
    """
    spark = docs.sparkSession
    store = FileStore(spark, output_dir)
    if store.exists(output_dir):
        raise FileExistsError(output_dir)
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    encoder = broadcast_object(spark, Encoder(tokenizer_json, split_special_tokens))
    store.make_folder(output_dir)
    base_uri = store.uri(output_dir)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch["text"], _ENCODING_BYTES):
                token_ids, offsets = encoder.value.encode(texts)
                doc_ids = batch["doc"].field("doc_id")[row_slice]
                yield doc_ids, np.diff(offsets) + 1, np.insert(
                    token_ids, offsets[1:], end_id
                )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        partition_id = TaskContext.get().partitionId()
        file_name = f"tokens-{partition_id:06d}-{uuid.uuid4().hex}.pfor"
        fs, path = FileSystem.from_uri(f"{base_uri}/{file_name}")
        with fs.open_output_stream(path) as sink:
            n_docs, n_tokens = write_file(
                sink, encode_batches(chain([first_batch], batches)), percentile
            )
        columns = [
            pa.array([partition_id], pa.int32()),
            [file_name],
            [n_docs],
            [n_tokens],
        ]
        yield pa.record_batch(columns, ["part", "file", "n_docs", "n_tokens"])

    texts_df = docs.select(document_key(), F.make_valid_utf8("text").alias("text"))
    sorted_df = texts_df.repartitionByRange("doc").sortWithinPartitions("doc")
    start_offset = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    manifest_df = sorted_df.mapInArrow(write_partition, _FILE_COLUMNS).withColumn(
        "start", start_offset
    )
    manifest_df.write.parquet(f"{output_dir}/manifest")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's ``doc_id``, global token offset (``start``) and token ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers.
    """
    base_uri = FileStore(spark, input_dir).uri(input_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            fs, path = FileSystem.from_uri(f"{base_uri}/{entry['file']}")
            with fs.open_input_file(path) as source:
                token_file = TokenFile(source)
                boundaries = run_offsets(token_file.doc_starts[:-1] // _DECODING_TOKENS)
                for start_doc, end_doc in zip(boundaries, boundaries[1:]):
                    offsets = token_file.doc_starts[start_doc : end_doc + 1]
                    token_ids = to_binary_array(
                        token_file.ids(offsets[0], offsets[-1]), offsets - offsets[0]
                    )
                    columns = [
                        token_file.doc_ids[start_doc:end_doc],
                        entry["start"] + offsets[:-1],
                        token_ids,
                    ]
                    yield pa.record_batch(columns, ["doc_id", "start", "ids"])

    manifest_df = spark.read.parquet(escape_glob_path(f"{input_dir}/manifest"))
    repartitioned_df = manifest_df.repartition(max(manifest_df.count(), 1))
    return repartitioned_df.mapInArrow(
        read_partition, "doc_id long, start long, ids binary"
    )


def write_file(
    sink: pa.NativeFile,
    batches: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]],
    percentile: int = PERCENTILE,
) -> tuple[int, int]:
    """Stream (doc ids, lengths, token ids) batches to a file. Return document and token counts."""
    doc_ids, lengths, block_sizes = [], [], []

    def write_blocks(token_ids: np.ndarray) -> None:
        encoded, sizes = encode_blocks(token_ids, percentile)
        sink.write(encoded)
        block_sizes.append(sizes)

    buffered_ids = np.zeros(0, np.uint32)
    for batch_doc_ids, batch_lengths, token_ids in batches:
        doc_ids.append(batch_doc_ids.drop_null().to_numpy().copy())
        lengths.append(batch_lengths)
        token_ids = np.concatenate([buffered_ids, token_ids])
        full_blocks, buffered_ids = np.split(
            token_ids, [len(token_ids) - len(token_ids) % BLOCK_SIZE]
        )
        write_blocks(full_blocks)
    write_blocks(buffered_ids)

    block_sizes, lengths, doc_ids = map(np.concatenate, (block_sizes, lengths, doc_ids))
    sink.write(
        np.concatenate(
            [counts_to_offsets(block_sizes), counts_to_offsets(lengths), doc_ids],
            dtype="<i8",
        )
    )
    sink.write(
        struct.pack(_FOOTER, len(block_sizes), len(lengths), len(doc_ids), _MARK)
    )
    return len(lengths), int(lengths.sum())


class TokenFile:
    """Random-access reader for an open token file. Reads only the blocks a request needs."""

    def __init__(self, source: pa.NativeFile) -> None:
        footer_start = source.size() - _FOOTER_BYTES
        footer = (
            source.read_at(_FOOTER_BYTES, footer_start) if footer_start >= 0 else b""
        )
        if not footer.endswith(_MARK):
            raise ValueError("not a complete token file")
        n_blocks, n_docs, n_doc_ids, _ = struct.unpack(_FOOTER, footer)
        index_bytes = 8 * (n_blocks + n_docs + n_doc_ids + 2)
        index = np.frombuffer(
            source.read_at(index_bytes, footer_start - index_bytes), "<i8"
        )
        self._source = source
        self._block_starts, self.doc_starts, doc_ids = np.split(
            index, [n_blocks + 1, n_blocks + n_docs + 2]
        )
        self.doc_ids = pa.concat_arrays(
            [pa.nulls(n_docs - n_doc_ids, pa.int64()), pa.array(doc_ids)]
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)`` of this file."""
        block_offsets = self._block_starts[
            start // BLOCK_SIZE : -(-stop // BLOCK_SIZE) + 1
        ]
        encoded = self._source.read_at(
            block_offsets[-1] - block_offsets[0], block_offsets[0]
        )
        decoded = decode_blocks(
            np.frombuffer(encoded, np.uint8), np.diff(block_offsets)
        )
        return decoded[start % BLOCK_SIZE :][: stop - start].astype("<u4", copy=False)
