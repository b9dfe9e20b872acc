"""Per-text counts, computed over a batch and used to build quality rules."""

import numpy as np

from dustvane.llm.arrays import ODD_MULTIPLIER, coverage_mask, run_start_mask
from dustvane.llm.texts import Texts, Tokens, between

REPEAT_WINDOW = 8

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def n_words(texts: Texts) -> np.ndarray:
    return np.diff(np.searchsorted(texts.word_spans[0], texts.offsets))


def word_chars(texts: Texts) -> np.ndarray:
    """Count the code points inside words."""
    is_continuation_byte = texts.data & 0xC0 == 0x80
    return np.diff(texts.offsets) - texts.count(is_continuation_byte | ~texts.in_word)


def n_symbols(texts: Texts) -> np.ndarray:
    """Count characters that are typical of markup and spam: ``#*$%&|<>``."""
    return texts.count(_IS_SYMBOL[texts.data])


def n_capitals(texts: Texts) -> np.ndarray:
    """Count uppercase ASCII letters."""
    return texts.count(between(texts.data, "A", "Z"))


def n_digits(texts: Texts) -> np.ndarray:
    return texts.count(between(texts.data, "0", "9"))


def n_lines(texts: Texts) -> np.ndarray:
    """Count non-blank lines. Only a line feed ends a line."""
    return np.diff(np.searchsorted(_nonblank_line_spans(texts)[0], texts.offsets))


def n_dup_lines(texts: Texts) -> np.ndarray:
    """Count non-blank lines that duplicate an earlier line of the same text."""
    lines = texts.tokens(*_nonblank_line_spans(texts))
    _, first_indices = np.unique(
        _salt_hashes_by_text(lines.hashes, lines.owners), return_index=True
    )
    return lines.counts - _count_per_text(lines, first_indices)


def n_repeat_words(texts: Texts) -> np.ndarray:
    """Count words covered by 8-grams that repeat within a text, including first occurrences."""
    words = texts.words
    starts, hashes = words.windows(REPEAT_WINDOW)
    keys = _salt_hashes_by_text(hashes, words.owners[starts])
    order = np.argsort(keys)
    is_run_start = run_start_mask(keys[order])
    repeated_starts = starts[order[~(is_run_start & np.roll(is_run_start, -1))]]
    return _count_per_text(
        words, coverage_mask(repeated_starts, REPEAT_WINDOW, len(words.hashes))
    )


def n_echoes(texts: Texts) -> np.ndarray:
    """Count words that repeat the immediately preceding word."""
    return _count_per_text(
        texts.words, ~run_start_mask(texts.words.hashes, texts.words.owners)
    )


def _nonblank_line_spans(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = texts.runs(texts.data != ord("\n"))
    word_starts = texts.word_spans[0]
    has_words = np.searchsorted(word_starts, ends) > np.searchsorted(
        word_starts, starts
    )
    return starts[has_words], ends[has_words]


def _salt_hashes_by_text(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    return hashes + text_indices.view(np.uint64) * ODD_MULTIPLIER


def _count_per_text(tokens: Tokens, selection: np.ndarray) -> np.ndarray:
    return np.bincount(tokens.owners[selection], minlength=len(tokens.counts))
