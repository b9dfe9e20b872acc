"""A suffix array with common-prefix lengths by external induced sorting (Bingmann et al., 2013).

A suffix is *rising* if it is smaller than the one that starts a symbol later, and else *falling*. A
rising suffix after a falling one is a *valley*. Given the valleys in order, one sweep through a
priority queue induces the order of all falling suffixes, and a sweep back that of the rising ones.
The valleys' own order comes from the same procedure on a text of at most half the length.

An entry of a queue is a suffix's position together with the length of the prefix that it shares
with the entry before it. An induced suffix shares one symbol more with its neighbour than the least
such length between the two entries that induced them.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from dustvane.llm.arrays import run_offsets
from dustvane.llm.spilling import SpillingQueue, Workspace

# Positions and common-prefix lengths, a chunk at a time.
Suffixes = Iterable[tuple[np.ndarray, np.ndarray]]

_PREFIX_BITS = 16
MAX_PREFIX = 2**_PREFIX_BITS - 1
_FALLING, _RISING, _VALLEY = range(3)


def sorted_suffixes(
    text: np.ndarray, alphabet: int, limit: int, space: Workspace
) -> Suffixes:
    """All suffixes in ascending order, each with the prefix length shared with the one before.

    ``text`` has two or more symbols below ``alphabet`` and ends in its only 0. Lengths are counted
    up to ``limit``, which is at most ``MAX_PREFIX``.
    """
    level = _RecursionLevel(text, alphabet, space)
    return level.induce(level.sorted_valleys(limit), limit)


class _RecursionLevel:
    """One text of the recursion, with the kind of each suffix and the size of each bucket."""

    def __init__(self, text: np.ndarray, alphabet: int, space: Workspace) -> None:
        self.text = text
        self.alphabet = alphabet
        self.space = space
        self.kinds = space.zeros(len(text), np.int8)
        self.counts = space.zeros(3 * alphabet).reshape(3, alphabet)
        self.longest_runs = space.zeros(3 * alphabet).reshape(3, alphabet)
        self._classify()
        self.counts[_RISING, 1:] += self.counts[_VALLEY, 1:]
        np.maximum(*self.longest_runs[_RISING:], out=self.longest_runs[_RISING])

    def _classify(self) -> None:
        """Go through the text from its end, since a run of one symbol takes after what follows."""
        later_symbol, later_rises, later_run = 0, True, 0
        for chunk in reversed(self.space.chunks(len(self.text))):
            symbols = self.text[chunk]
            borders = run_offsets(symbols)
            heads = symbols[borders[:-1]]
            lengths = np.diff(borders)
            continued = heads[-1] == later_symbol
            last_rises = later_rises if continued else heads[-1] < later_symbol
            rises = np.append(heads[:-1] < heads[1:], last_rises)
            after_fall = np.append(self.text[chunk.start - 1] > heads[0], ~rises[:-1])

            kinds = np.repeat(rises.view(np.int8), lengths)
            kinds[borders[:-1]] += rises & after_fall
            self.kinds[chunk] = kinds
            cells = kinds * np.int64(self.alphabet) + symbols
            np.add.at(self.counts.ravel(), cells, 1)
            lengths[-1] += later_run * continued
            np.maximum.at(self.longest_runs.ravel(), cells[borders[:-1]], lengths)
            later_symbol = heads[0]
            later_rises = rises[0]
            later_run = lengths[0]

    def sorted_valleys(self, limit: int) -> Suffixes:
        fits = len(self.text) <= self.space.memory_rows
        valleys, names, order = (
            self._named_in_memory() if fits else self._named_valleys()
        )
        alphabet = int(names[order[-1]]) + 1
        if alphabet == len(names):
            ordered = ((order[chunk], 0) for chunk in self.space.chunks(len(order)))
        else:
            ordered = sorted_suffixes(names, alphabet, limit // 2 + 1, self.space)

        previous = len(valleys) - 1
        for indexes, equal_names in ordered:
            earlier = np.append(previous, indexes[:-1])
            previous = indexes[-1]
            here = valleys[indexes + equal_names]
            there = valleys[earlier + equal_names]
            known = np.minimum(here - valleys[indexes], limit)
            allowed = np.where(indexes == earlier, 0, limit - known)
            yield valleys[indexes], known + _common_prefix_lengths(
                self.text, here, there, allowed
            )

    def _named_valleys(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The valleys, the rank of each one's stretch up to the next, and their order by rank."""
        space = self.space
        total = int(self.counts[_VALLEY].sum())
        index_type = np.int32 if len(self.text) < 2**31 else np.int64
        valleys = space.zeros(total)
        index_of = space.zeros(len(self.text) // 2 + 1, index_type)
        done = 0
        for chunk in space.chunks(len(self.text)):
            found = chunk.start + np.flatnonzero(self.kinds[chunk] == _VALLEY)
            valleys[done : done + len(found)] = found
            index_of[found >> 1] = np.arange(done, done + len(found))
            done += len(found)

        names = space.zeros(total, index_type)
        order = space.zeros(total, index_type)
        done, name, previous = 0, -1, total - 1
        for positions, _ in self.induce(
            ((valleys[chunk], 0) for chunk in space.chunks(total)), 0
        ):
            found = positions[self.kinds[positions] == _VALLEY]
            indexes = np.append(previous, index_of[found >> 1])
            starts = valleys[indexes]
            spans = valleys.take(indexes + 1, mode="clip") - starts
            comparable = (spans[1:] == spans[:-1]) & (spans[1:] > 0)
            allowed = (spans[1:] + 1) * comparable
            shared = _common_prefix_lengths(self.text, starts[1:], starts[:-1], allowed)
            differs = shared <= spans[1:]
            names[indexes[1:]] = name + np.cumsum(differs)
            order[done : done + len(differs)] = indexes[1:]
            done = done + len(differs)
            name = name + differs.sum()
            previous = indexes[-1]
        return valleys, names, order

    def _named_in_memory(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same without two sweeps, by sorting the stretches a few packed symbols at a time.

        A stretch is padded with the largest symbol, since it rises where a longer one still falls.
        """
        valleys = np.flatnonzero(self.kinds == _VALLEY)
        lasts = np.append(valleys[1:], valleys[-1])
        padding = np.int64(self.alphabet)
        bits = self.alphabet.bit_length()
        width = (63 - len(valleys).bit_length()) // bits
        order = np.arange(len(valleys))
        differs = np.zeros(len(valleys), bool)
        tied, depth = order.copy(), 0
        while len(tied):
            indexes = order[tied]
            keys = np.cumsum(differs[tied])
            starts = valleys[indexes] + depth
            left = lasts[indexes] - starts + 1
            for step in range(width):
                keys <<= bits
                keys |= np.where(
                    step < left, self.text.take(starts + step, mode="clip"), padding
                )
            by_key = np.argsort(keys)
            borders = run_offsets(keys[by_key])
            order[tied], differs[tied[borders[:-1]]] = indexes[by_key], True
            sizes = np.diff(borders)
            tied = tied[np.repeat(sizes > 1, sizes) & (left[by_key] >= width)]
            depth = depth + width
        names = np.empty(len(valleys), np.int32)
        names[order] = np.cumsum(differs) - 1
        return valleys, names, order

    def induce(self, valleys: Suffixes, limit: int) -> Suffixes:
        """All suffixes in the order that these valleys induce. A limit of 0 skips the prefixes."""
        falling = self._sweep(valleys, _VALLEY, _FALLING, limit)
        only_falling = (
            entries[self.kinds[entries >> _PREFIX_BITS] == _FALLING]
            for entries in falling
        )
        seeds = self._reversed(only_falling, int(self.counts[_FALLING].sum()))
        yield np.array([len(self.text) - 1]), np.array([0])
        yield from self._reversed(
            self._sweep(seeds, _FALLING, _RISING, limit), len(self.text) - 1
        )

    def _sweep(
        self, seeds: Suffixes, seeded: int, induced: int, limit: int
    ) -> Iterator[np.ndarray]:
        """Pop entries in order, and push the suffix before each one if it is of the induced kind.

        A symbol's bucket serves its induced suffixes as they came, and then its seeds. Rising
        suffixes are swept from the largest symbol down.
        """
        space = self.space
        step = 1 if induced == _FALLING else -1
        next_seed = space.zeros(self.alphabet)
        next_induced = space.zeros(self.alphabet)
        np.add(self.counts[seeded], self.counts[induced], out=next_induced)
        size = int(np.cumsum(next_induced[::step], out=next_seed[::step])[-1])
        next_seed -= self.counts[seeded]
        np.subtract(next_seed, self.counts[induced], out=next_induced)

        queue = None
        for positions, shared in seeds:
            # Made only now, so that it takes no memory while the seeds are still being sorted.
            queue = queue or SpillingQueue(size, space)
            symbols = self.text[positions]
            if limit:
                # Where two kinds meet in a bucket, they share just the shorter run of its symbol.
                firsts = np.flatnonzero(shared == 0)
                runs = self.longest_runs[[[seeded], [induced]], symbols[firsts]]
                shared[firsts] = np.minimum(runs.min(axis=0), limit)
            order, _, _, priorities = _allocate_priorities(next_seed, symbols)
            queue.push(priorities, (positions << _PREFIX_BITS | shared)[order])

        history = _LcpMinStack(space.zeros(self.alphabet))
        for entries in queue.drain():
            before = (entries >> _PREFIX_BITS) - 1
            falls = self.kinds[before] == _FALLING
            sources = np.flatnonzero(
                falls if induced == _FALLING else ~falls & (before >= 0)
            )
            order, borders, buckets, priorities = _allocate_priorities(
                next_induced, self.text[before[sources]]
            )
            sources = sources[order]
            pushed = before[sources] << _PREFIX_BITS
            if limit:
                shared = history.advance(
                    entries & MAX_PREFIX, sources, borders, buckets
                )
                pushed |= np.minimum(shared, limit)
            queue.push(priorities, pushed)
            yield entries

    def _reversed(self, chunks: Iterable[np.ndarray], size: int) -> Suffixes:
        """Entries in the opposite order, in which each prefix length moves to the neighbour."""
        entries, done = self.space.zeros(size + 1), 0
        for chunk in chunks:
            entries[done : done + len(chunk)] = chunk
            done += len(chunk)
        for rows in reversed(self.space.chunks(size)):
            yield entries[rows][::-1] >> _PREFIX_BITS, entries[1:][rows][
                ::-1
            ] & MAX_PREFIX


class _LcpMinStack:
    """The least prefix length since each bucket was last pushed to.

    Of the entries popped so far, only those that are smaller than all later ones can still be such
    a minimum, and there is at most one of those for each length.
    """

    def __init__(self, unseen_from: np.ndarray) -> None:
        self._unseen_from, self._popped = unseen_from, 0
        self._ranks = np.zeros(0, np.int64)
        self._lengths = np.zeros(0, np.uint16)

    def advance(
        self,
        popped: np.ndarray,
        sources: np.ndarray,
        borders: np.ndarray,
        buckets: np.ndarray,
    ) -> np.ndarray:
        """Take in popped lengths, and give those of the suffixes that ``sources`` push."""
        kept, firsts = len(self._ranks), borders[:-1]
        lengths = np.concatenate([self._lengths, popped.astype(np.uint16)])
        ranks = np.concatenate([self._ranks, self._popped + np.arange(len(popped))])
        ends = sources + (kept + 1)
        unseen = self._unseen_from[buckets]
        starts = np.empty_like(ends)
        starts[1:], starts[firsts] = ends[:-1], self._ranks.searchsorted(unseen)
        shared = _range_minima(lengths, starts, ends) + np.int64(1)
        shared[firsts[unseen == 0]] = 0

        self._unseen_from[buckets] = sources[borders[1:] - 1] + (self._popped + 1)
        self._popped += len(popped)
        floor = np.minimum.accumulate(lengths[::-1])[::-1]
        steps = run_offsets(floor)[1:] - 1
        self._ranks, self._lengths = ranks[steps], lengths[steps]
        return shared


def _allocate_priorities(
    next_free: np.ndarray, symbols: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Give each symbol the next priority of its bucket.

    Returns the stable order by symbol and, in that order, the borders between buckets, the buckets
    and the priorities.
    """
    rows = np.arange(len(symbols))
    row_bits = len(symbols).bit_length()
    keys = symbols.astype(np.int64) << row_bits | rows
    keys.sort()
    ordered = keys >> row_bits
    borders = run_offsets(ordered)
    firsts = borders[:-1]
    buckets = ordered[firsts]
    counts = borders[1:] - firsts
    free = next_free[buckets]
    next_free[buckets] = free + counts
    return (
        keys & (2**row_bits - 1),
        borders,
        buckets,
        rows + (free - firsts).repeat(counts),
    )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """The least value of each non-empty range, from a table of ranges of doubling length."""
    levels = np.frexp(ends - starts)[1] - np.int64(1)
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 2 ** (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    rows = levels * len(values)
    return np.minimum(
        table.take(rows + starts), table.take(rows + ends - (1 << levels))
    )


def _common_prefix_lengths(
    text: np.ndarray, here: np.ndarray, there: np.ndarray, allowed: np.ndarray
) -> np.ndarray:
    """For how many symbols, up to ``allowed``, the text agrees from each pair of positions."""
    lengths = np.zeros(len(here), np.int64)
    agreeing = np.flatnonzero(allowed > 0)
    step = 0
    while len(agreeing):
        agreeing = agreeing[text[here[agreeing] + step] == text[there[agreeing] + step]]
        step += 1
        lengths[agreeing] = step
        agreeing = agreeing[allowed[agreeing] > step]
    return lengths
