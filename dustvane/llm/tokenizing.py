"""Encode texts as token ids using a ``tokenizers`` file, caching the ids of each distinct word."""

import json
import os
import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from dustvane.llm.arrays import to_binary_array
from dustvane.llm.texts import Texts, between

_IDS = pa.large_list(pa.uint32())
_MEMO_BYTES = 64 * 2**20
_PIECES_PER_CALL = 4096
_PUNCTUATION = ".,"


class Encoder:
    """Caching encoder that exactly matches ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer never merges a word with the whitespace, period or comma that follows it,
    so texts are split at those boundaries and token ids are cached per piece. Other tokenizers
    receive whole texts. With ``split_special_tokens``, special tokens that appear in the input are
    encoded as ordinary text.
    """

    def __init__(self, tokenizer_json: str, split_special_tokens: bool = False) -> None:
        self._definition = tokenizer_json
        self._plain_specials = split_special_tokens
        self._splits_after_words = _splits_after_words(json.loads(tokenizer_json))
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], _IDS)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        boundaries = (
            _piece_boundaries(texts)
            if self._splits_after_words
            else np.unique(texts.offsets)
        )
        pieces = to_binary_array(texts.data, boundaries).dictionary_encode()
        token_ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        offsets = token_ids.offsets.to_numpy()[
            np.searchsorted(boundaries, texts.offsets)
        ]
        return token_ids.values.to_numpy(), offsets

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Avoid oversubscribing CPUs: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = self._plain_specials
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _ids_of(self, distinct_pieces: pa.Array) -> pa.Array:
        if self._pieces.nbytes + self._ids.nbytes > _MEMO_BYTES:
            # Evict the newer half of the cache, since frequent pieces tend to be seen first.
            midpoint = len(self._pieces) // 2
            self._pieces, self._ids = self._pieces[:midpoint], self._ids[:midpoint]
        input_indices = (
            pc.index_in(self._pieces, distinct_pieces).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = distinct_pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(
            len(cache_misses)
        )

        id_chunks = [self._ids]
        for start in range(0, len(cache_misses), _PIECES_PER_CALL):
            pieces = (
                cache_misses[start : start + _PIECES_PER_CALL]
                .cast(pa.string())
                .to_pylist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                pieces, add_special_tokens=False
            )
            id_chunks.append(pa.array([encoding.ids for encoding in encodings], _IDS))
        self._pieces, self._ids = pa.concat_arrays(
            [self._pieces, cache_misses]
        ), pa.concat_arrays(id_chunks)
        return self._ids.take(cache_indices)


def _splits_after_words(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    delimiters = set(string.whitespace + _PUNCTUATION)
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not any(
            token["rstrip"] or delimiters & set(token["content"])
            for token in added_tokens
        )
    )


def _piece_boundaries(texts: Texts) -> np.ndarray:
    """Return the byte offsets at which to split texts into pieces.

    Splits occur at text boundaries, at ASCII whitespace that follows non-whitespace, and at periods
    or commas that follow an ASCII letter.
    """
    data, in_word = texts.data, texts.in_word
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[:-1] > ord(" ")) & ~in_word[1:]
    # Non-ASCII whitespace is either two bytes starting with C2 or three starting with E1 to E3.
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    after_letter = between(data[:-1] | 0x20, "a", "z")
    for delimiter in _PUNCTUATION:
        is_boundary[1:-1] |= after_letter & (data[1:] == ord(delimiter))
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
