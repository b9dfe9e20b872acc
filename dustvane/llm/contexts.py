"""Probabilistic suffix tree contexts and per-task next-symbol counts."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from dustvane.llm.arrays import (
    to_binary_array,
    find_sorted,
    from_binary_array,
    counts_to_offsets,
    run_offsets,
    run_start_mask,
    sum_by_key,
)
from dustvane.llm.texts import Texts, Tokens

ROOT = 0
BOUNDARY = np.uint64(0x243F6A8885A308D3)
KEY_COLUMNS = "address long, symbols binary, repeats binary, states binary"
COUNT_COLUMNS = f"{KEY_COLUMNS}, counts binary"

_STATE_MASK = 2**32 - 1
_KEY_BATCH_SIZE = 2**16
_MERGE_ROWS = 2**19
# Parquet buffers 100 rows at a time off-heap, so pages must be small.
_PAGE_ROWS = 2**12


def tokenize_with_boundaries(texts: Texts) -> Tokens:
    """Tokenize each text into ASCII-lowercased words with a boundary token at each end.

    The leading boundary is used only as context. The trailing one is predicted as end-of-text.
    """
    words = texts.lowered_words()
    hashes = np.insert(words.hashes, np.repeat(words.offsets, 2)[1:-1], BOUNDARY)
    return Tokens(hashes, words.offsets + 2 * np.arange(len(words.offsets)))


@dataclass(frozen=True)
class Contexts:
    """Hashed token sequences, indexed starting from the empty context ``ROOT``.

    A context's parent is its suffix without the first token. Its index is also called a state.
    """

    hashes: np.ndarray
    parents: np.ndarray
    depths: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.hashes)

    def events(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, longest known context and symbol of each predicted token."""
        tokens = tokenize_with_boundaries(texts)
        states = np.full(len(tokens.hashes) + 1, ROOT, np.int32)
        for depth in range(1, self.depths.max() + 1):
            starts, hashes = tokens.windows(depth)
            matched_states = self._index.get_indexer(hashes)
            states[starts[matched_states > ROOT] + depth] = matched_states[
                matched_states > ROOT
            ]
        is_predicted = ~run_start_mask(tokens.owners)
        return (
            tokens.owners[is_predicted],
            states[:-1][is_predicted],
            tokens.hashes[is_predicted],
        )


@dataclass(frozen=True)
class Counts:
    """Next-symbol counts per context. Each key packs an index into ``symbols`` and a state."""

    symbols: np.ndarray
    keys: np.ndarray
    values: np.ndarray

    @cached_property
    def codes(self) -> np.ndarray:
        return self.keys >> 32

    @cached_property
    def states(self) -> np.ndarray:
        return self.keys & _STATE_MASK

    @staticmethod
    def of_events(
        states: np.ndarray, symbols: np.ndarray
    ) -> tuple["Counts", np.ndarray]:
        """Count (state, symbol) events and return the counts with each event's key."""
        symbols, codes = np.unique(symbols, return_inverse=True)
        keys = codes << 32 | states
        return Counts(symbols, *np.unique(keys, return_counts=True)), keys

    @staticmethod
    def from_pages(pages: list[pa.RecordBatch], schema: pa.Schema) -> "Counts":
        """Rebuild counts from a subset of the rows produced by :meth:`pages`, in any order."""
        table = pa.Table.from_batches(pages, schema)
        symbols, offsets = from_binary_array(table["symbols"], np.uint64)
        return _unpack_counts(table.take(np.argsort(symbols[offsets[:-1]])))

    @staticmethod
    def summed(batches: Iterable[pa.RecordBatch]) -> "Counts":
        """Sum packed counts. Memory use scales with the number of distinct keys, not input size."""
        partials = []
        for batch in batches:
            if sum(len(partial.keys) for partial in partials[1:]) > _MERGE_ROWS:
                partials = [_merge_counts(partials)]
            partials.append(_unpack_counts(batch))
        return _merge_counts(partials)

    def with_suffixes(self, contexts: Contexts) -> "Counts":
        """Propagate each context's counts to all of its suffixes."""
        keys, values = [self.keys], [self.values]
        for _ in range(contexts.depths.max()):
            non_root = np.flatnonzero(keys[-1] & _STATE_MASK != ROOT)
            child_keys = keys[-1][non_root]
            keys.append(
                child_keys & ~_STATE_MASK | contexts.parents[child_keys & _STATE_MASK]
            )
            values.append(values[-1][non_root])
        return Counts(
            self.symbols, *sum_by_key(np.concatenate(keys), np.concatenate(values))
        )

    def where(self, mask: np.ndarray) -> "Counts":
        return Counts(self.symbols, self.keys[mask], self.values[mask])

    def lookup(self, codes: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Look up counts by code and state. A code indexes ``symbols``, or is -1 if unknown."""
        indices = find_sorted(self.keys, codes << 32 | states)
        counts = np.zeros(len(indices), np.int64)
        counts[indices >= 0] = self.values[indices[indices >= 0]]
        return counts

    def packed(self, addresses: np.ndarray) -> pa.RecordBatch:
        """Pack each run of symbols with the same address into one row, storing each symbol once."""
        symbol_offsets = run_offsets(self.codes)
        distinct_codes = self.codes[symbol_offsets[:-1]]
        row_offsets = run_offsets(addresses[distinct_codes])
        columns = {
            "address": addresses[distinct_codes][row_offsets[:-1]],
            "symbols": to_binary_array(self.symbols[distinct_codes], row_offsets),
            "repeats": to_binary_array(
                np.diff(symbol_offsets).astype(np.int32), row_offsets
            ),
            "states": to_binary_array(
                self.states.astype(np.int32), symbol_offsets[row_offsets]
            ),
            "counts": to_binary_array(self.values, symbol_offsets[row_offsets]),
        }
        return pa.record_batch(columns)

    def pages(self, address: int) -> pa.RecordBatch:
        """Pack the counts into rows of bounded size, never splitting a symbol across rows."""
        batch = self.packed(
            np.searchsorted(self.codes, np.arange(len(self.symbols))) // _PAGE_ROWS
        )
        return batch.set_column(0, "address", pa.array(np.full(len(batch), address)))


def runs_by_address(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield small single-address slices, each containing only counts or only lookup requests."""
    for batch in batches:
        addresses = batch["address"].to_numpy()
        has_counts = np.asarray(batch["counts"].is_valid())
        key_offsets = from_binary_array(batch["states"], np.int32)[1][:-1]
        boundaries = run_offsets(addresses, has_counts, key_offsets // _KEY_BATCH_SIZE)
        for start, end in zip(boundaries, boundaries[1:]):
            yield addresses[start], batch[start:end]


def unpack_keys(rows: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, ...]:
    """Unpack rows into symbols, the number of states per symbol, states and row offsets."""
    symbols = from_binary_array(rows["symbols"], np.uint64)
    repeats = from_binary_array(rows["repeats"], np.int32)
    return symbols[0], repeats[0], *from_binary_array(rows["states"], np.int32)


def _unpack_counts(rows: pa.RecordBatch | pa.Table) -> Counts:
    """Unpack and concatenate counts. The resulting symbols may be unsorted and duplicated."""
    symbols, repeats, states, _ = unpack_keys(rows)
    keys = np.repeat(np.arange(len(symbols)) << 32, repeats)
    keys |= states
    return Counts(symbols, keys, from_binary_array(rows["counts"], np.int64)[0])


def _merge_counts(partials: list[Counts]) -> Counts:
    all_symbols = np.concatenate([partial.symbols for partial in partials])
    symbols, codes = np.unique(all_symbols, return_inverse=True)
    offsets = counts_to_offsets([len(partial.symbols) for partial in partials])
    keys = [
        codes[offset + partial.codes] << 32 | partial.states
        for offset, partial in zip(offsets, partials)
    ]
    values = np.concatenate([partial.values for partial in partials])
    return Counts(symbols, *sum_by_key(np.concatenate(keys), values))


@dataclass(frozen=True)
class ContextTree:
    """Contexts with their total counts, distinct next-symbol counts and a mask of those retained."""

    contexts: Contexts
    totals: np.ndarray
    followers: np.ndarray
    kept: np.ndarray

    @cached_property
    def kept_suffix(self) -> np.ndarray:
        """The longest retained suffix of each context, which may be the context itself."""
        suffix = np.arange(len(self.kept))
        for _ in range(self.contexts.depths.max()):
            suffix = np.where(self.kept[suffix], suffix, self.contexts.parents[suffix])
        return suffix

    def probability(
        self, counts: Counts, codes: np.ndarray, states: np.ndarray, left_out: int = 0
    ) -> np.ndarray:
        """Return each symbol's smoothed probability given its state, excluding ``left_out`` events.

        Each context's counts are interpolated with the distribution of its longest retained proper
        suffix, weighted by the context's number of distinct next symbols (Witten and Bell, 1991).
        The root uses add-one smoothing over the known symbols and the unknown symbol.
        """
        vocab_size = self.followers[ROOT] + 1
        backoff_probs = np.full(len(codes), 1 / vocab_size)
        weights = np.full(len(codes), vocab_size)
        non_root = np.flatnonzero(states != ROOT)
        if len(non_root):
            backoff_states = self.kept_suffix[self.contexts.parents[states[non_root]]]
            backoff_probs[non_root] = self.probability(
                counts, codes[non_root], backoff_states, left_out
            )
            weights[non_root] = self.followers[states[non_root]]
        observed_counts = counts.lookup(codes, states) - left_out
        return (observed_counts + weights * backoff_probs) / (
            self.totals[states] - left_out + weights
        )
