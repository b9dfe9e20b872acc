"""Running Karp-Rabin Greedy String Tiling (RKR-GST) of two token sequences (Wise, 1993)."""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

_MODULUS = 2**61 - 1
_BASE = 1_000_003
_FIRST_SEARCH_LENGTH = 20


class Tile(NamedTuple):
    pattern_start: int
    text_start: int
    length: int


class _HashedSequence:
    """A token sequence with a rolling hash and a mask of the tokens not yet marked by a tile."""

    def __init__(self, tokens: Sequence[int | None]) -> None:
        self.tokens = tokens
        # The trailing sentinel is also index -1, so it stops matches at both ends of the sequence.
        self.free = [token is not None for token in tokens] + [False]
        self._prefixes = [0]
        for token in tokens:
            self._prefixes.append(
                (self._prefixes[-1] * _BASE + (token or 0)) % _MODULUS
            )

    def windows(self, length: int) -> Iterator[tuple[int, int]]:
        """Yield the start index and hash of every window of ``length`` unmarked tokens."""
        shift = pow(_BASE, length, _MODULUS)
        run_length = 0
        for end, is_free in enumerate(self.free, 1):
            run_length = run_length + 1 if is_free else 0
            if run_length >= length:
                start = end - length
                yield start, (
                    self._prefixes[end] - self._prefixes[start] * shift
                ) % _MODULUS


def greedy_tiles(
    pattern: Sequence[int], text: Sequence[int | None], min_match: int
) -> list[Tile]:
    """Greedily select non-overlapping matches of at least ``min_match`` tokens, longest first.

    Ties go to the earliest position in the pattern, then in the text. ``None`` marks a gap and
    never matches.
    """
    sequences = _HashedSequence(pattern), _HashedSequence(text)
    tiles = []
    search_length = 2 * max(_FIRST_SEARCH_LENGTH, min_match)
    while search_length > min_match:
        search_length = max(search_length // 2, min_match)
        tiles += _mark_tiles(
            *sequences, _maximal_matches(*sequences, search_length), search_length
        )
    return tiles


def _maximal_matches(
    pattern: _HashedSequence, text: _HashedSequence, search_length: int
) -> list[Tile]:
    starts_by_hash = defaultdict(list)
    for start, window_hash in pattern.windows(search_length):
        starts_by_hash[window_hash].append(start)

    def tokens_match(pattern_pos: int, text_pos: int) -> bool:
        both_free = pattern.free[pattern_pos] and text.free[text_pos]
        return both_free and pattern.tokens[pattern_pos] == text.tokens[text_pos]

    matches = []
    for text_start, window_hash in text.windows(search_length):
        for pattern_start in starts_by_hash.get(window_hash, ()):
            if tokens_match(pattern_start - 1, text_start - 1):
                continue
            length = 0
            while tokens_match(pattern_start + length, text_start + length):
                length += 1
            if length >= search_length:
                matches.append(Tile(pattern_start, text_start, length))
    return matches


def _mark_tiles(
    pattern: _HashedSequence,
    text: _HashedSequence,
    matches: list[Tile],
    search_length: int,
) -> Iterator[Tile]:
    """Mark matches as tiles, requeuing the unmarked parts of any that overlap an existing tile."""
    heap = sorted(
        (-length, pattern_start, text_start)
        for pattern_start, text_start, length in matches
    )
    while heap:
        priority, pattern_start, text_start = heapq.heappop(heap)
        length = -priority
        free_mask = [
            pattern.free[pattern_start + offset] and text.free[text_start + offset]
            for offset in range(length)
        ]
        if all(free_mask):
            pattern.free[pattern_start : pattern_start + length] = [False] * length
            text.free[text_start : text_start + length] = [False] * length
            yield Tile(pattern_start, text_start, length)
            continue
        for is_free, run in groupby(range(length), free_mask.__getitem__):
            offsets = list(run)
            if is_free and len(offsets) >= search_length:
                heapq.heappush(
                    heap,
                    (
                        -len(offsets),
                        pattern_start + offsets[0],
                        text_start + offsets[0],
                    ),
                )
