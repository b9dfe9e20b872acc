"""Vectorized tokenization and 64-bit hashing of the texts in an Arrow batch, using NumPy."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from dustvane.llm.arrays import (
    ODD_MULTIPLIER,
    from_binary_array,
    counts_to_offsets,
    offsets_to_run_ids,
    run_offsets,
    mix64,
)

# Keep slices small: intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 2**20

_LOW_BYTES = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_LONG_SPAN = 32


@dataclass(frozen=True)
class Tokens:
    """Token hashes for a batch of texts. Text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return offsets_to_run_ids(self.offsets)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every n-gram of ``length`` tokens within a text."""
        n_windows = max(len(self.hashes) - length + 1, 0)
        hashes = self.hashes[:n_windows].copy()
        for offset in range(1, length):
            hashes *= ODD_MULTIPLIER
            hashes += self.hashes[offset : offset + n_windows]
        starts = np.flatnonzero(self.owners[:n_windows] == self.owners[length - 1 :])
        return starts, mix64(hashes[starts])


class Texts:
    """A batch of texts backed by a single UTF-8 buffer. Nulls are treated as empty strings."""

    def __init__(self, array: pa.Array) -> None:
        self.array = array
        self.data, self.offsets = from_binary_array(self.array, np.uint8)

    def __len__(self) -> int:
        return len(self.array)

    def where(self, mask: np.ndarray) -> "Texts":
        return self if mask.all() else Texts(self.array.filter(mask))

    def count(self, byte_mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``byte_mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask), self.offsets))

    @cached_property
    def in_word(self) -> np.ndarray:
        return ~((self.data == ord(" ")) | between(self.data, "\t", "\r"))

    @cached_property
    def word_spans(self) -> tuple[np.ndarray, np.ndarray]:
        return self.runs(self.in_word)

    @cached_property
    def words(self) -> Tokens:
        return self.tokens(*self.word_spans)

    def lowered_words(self) -> Tokens:
        """Return the words with ASCII letters lowercased."""
        return Texts(pc.ascii_lower(self.array)).words

    def terms(self, stem_bytes: int | None = None) -> Tokens:
        """Return lowercase words split on punctuation, optionally truncated to ``stem_bytes``."""
        lowercased, starts, ends = self._term_spans
        return lowercased.tokens(
            starts, np.minimum(ends, starts + stem_bytes) if stem_bytes else ends
        )

    @cached_property
    def _term_spans(self) -> tuple["Texts", np.ndarray, np.ndarray]:
        lowercased = Texts(pc.utf8_lower(self.array))
        data = lowercased.data
        in_term = between(data, "a", "z") | between(data, "0", "9") | (data >= 0x80)
        latin1_symbol_starts = np.flatnonzero(data[:-1] == 0xC2)
        punctuation_starts = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))
        in_term[latin1_symbol_starts[:, None] + np.arange(2)] = False
        in_term[punctuation_starts[:, None] + np.arange(3)] = False
        return lowercased, *lowercased.runs(in_term)

    def runs(self, byte_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end of each run of selected bytes, split at text boundaries."""
        padded = np.concatenate([[False], byte_mask, [False]])
        before, after = padded[:-1], padded[1:]
        is_boundary = before != after
        is_boundary[self.offsets] = True
        return np.flatnonzero(is_boundary & after), np.flatnonzero(is_boundary & before)

    def tokens(self, starts: np.ndarray, ends: np.ndarray) -> Tokens:
        return Tokens(
            hash_spans(self.data, starts, ends), np.searchsorted(starts, self.offsets)
        )


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive range of ASCII characters."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span. Short spans use a vectorized path that reads eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = lengths.view(np.uint64) * ODD_MULTIPLIER
    pending = slice(None)
    for offset in range(0, _LONG_SPAN, 8):
        chunk_sizes = np.minimum(lengths[pending] - offset, 8)
        chunks = uint64_windows[starts[pending] + offset] & _LOW_BYTES[chunk_sizes]
        hashes[pending] = mix64(hashes[pending] ^ chunks)
        pending = np.flatnonzero(lengths > offset + 8)
    view = memoryview(padded)
    long_spans = zip(starts[pending].tolist(), ends[pending].tolist())
    digests = (xxhash.xxh3_64_intdigest(view[start:end]) for start, end in long_spans)
    hashes[pending] = np.fromiter(digests, np.uint64, len(pending))
    return hashes


def iter_text_slices(
    column: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, Texts]]:
    """Split a text column evenly, yielding (row range, texts) slices of about ``target_bytes``."""
    offsets = counts_to_offsets(pc.binary_length(column).fill_null(0).to_numpy() + 1)
    boundaries = run_offsets(
        offsets[:-1] * round(offsets[-1] / target_bytes) // max(offsets[-1], 1)
    )
    for start, end in zip(boundaries, boundaries[1:]):
        yield slice(start, end), Texts(column[start:end])
