"""Prefix signatures from single rare shingles and combinations of frequent ones (Wang et al., 2016).

Each set is sorted by ascending document frequency. Shingles are partitioned into groups, each with
an arity k, and any k shingles of one group within a set's prefix form a signature. If two sets
share no signature, their prefixes have at most k - 1 shingles in common per group. The prefix is
extended until the implied mismatches exceed what the similarity threshold allows, so similar sets
always share a signature.
"""

from dataclasses import dataclass

import numpy as np

from dustvane.llm.arrays import (
    ODD_MULTIPLIER,
    distinct_pairs,
    counts_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    run_offsets,
    mix64,
)
from dustvane.llm.texts import Texts, Tokens


@dataclass(frozen=True)
class Similarity:
    """Texts are similar if their sets of word shingles have a Jaccard index of ``percent`` or more.

    A shingle's arity is one more than the number of ``class_limits`` that its frequency exceeds.
    The limits affect only the number of candidates compared, never the result.
    """

    shingle_words: int = 5
    percent: int = 80
    class_limits: tuple[int, ...] = (32, 4096)

    def reached(self, overlap, size, other_size):
        """Return whether the overlap meets the Jaccard threshold. Accepts arrays or columns."""
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        return -(-self.percent * size // 100)


@dataclass(frozen=True)
class ShingleSets:
    """Shingle sets for a batch of texts.

    ``shingles`` is sorted and distinct. Text ``owners[i]`` contains ``shingles[members[i]]``.
    """

    shingles: np.ndarray
    owners: np.ndarray
    members: np.ndarray

    @staticmethod
    def of(texts: Texts, shingle_words: int) -> "ShingleSets":
        """Build the shingle set of each text.

        A text shorter than ``shingle_words`` yields one shingle, or none if it has no words.
        """
        words = texts.lowered_words()
        starts, hashes = words.windows(shingle_words)
        all_text_ids = [words.owners[starts]]
        all_hashes = [hashes]
        for word_count in range(1, shingle_words):
            short_text_ids = np.flatnonzero(words.counts == word_count)
            counts = words.counts[short_text_ids]
            short_text_words = Tokens(
                words.hashes[concat_ranges(words.offsets[short_text_ids], counts)],
                counts_to_offsets(counts),
            )
            all_text_ids.append(short_text_ids)
            all_hashes.append(short_text_words.windows(word_count)[1])
        shingles, shingle_ids = np.unique(
            np.concatenate(all_hashes), return_inverse=True
        )
        return ShingleSets(
            shingles, *distinct_pairs(np.concatenate(all_text_ids), shingle_ids)
        )


def prefix_signatures(
    shared_shingles: Tokens,
    frequencies: np.ndarray,
    sizes: np.ndarray,
    similarity: Similarity,
) -> tuple[Tokens, np.ndarray]:
    """Return each set's signatures and the overlap upper bound if each one is the first match.

    ``shared_shingles`` holds the shingles that also occur in other sets, in frequency order. The
    rest counted in ``sizes`` are unique to their set, so they sort first and never match.

    Larger sets use more groups to keep the number of combinations proportional to set size. Two
    sets are matched in the smaller one's size tier, so each set gets signatures for every tier that
    a similar set of equal or smaller size could be in.
    """
    arities = 1 + np.searchsorted(similarity.class_limits, frequencies)
    max_arity = len(similarity.class_limits) + 1
    max_tier = _size_tier(sizes)
    min_tier = _size_tier(similarity.least_overlap(sizes))
    signatures = []
    for tier_offset in range((max_tier - min_tier).max(initial=0) + 1):
        tier = np.maximum(max_tier - tier_offset, 0)
        # Limit the groups so that their k - 1 allowed matches total at most half the minimum overlap.
        num_groups = (similarity.percent << tier) // (
            100 * max(max_arity * (max_arity - 1), 1)
        )
        in_tier = (max_tier - tier_offset >= min_tier)[shared_shingles.owners]
        is_eligible = in_tier & ((arities > 1) | (tier_offset == 0))
        signatures += _tier_signatures(
            shared_shingles,
            arities,
            num_groups[shared_shingles.owners],
            is_eligible,
            sizes,
            similarity,
        )

    text_ids, hashes, overlap_bounds = map(np.concatenate, zip(*signatures))
    order = np.argsort(text_ids, kind="stable")
    offsets = counts_to_offsets(np.bincount(text_ids, minlength=len(sizes)))
    return Tokens(hashes[order], offsets), overlap_bounds[order]


def _size_tier(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(np.maximum(sizes, 1))[1].astype(np.int64) - 1


def _tier_signatures(
    shared_shingles: Tokens,
    arities: np.ndarray,
    num_groups: np.ndarray,
    is_eligible: np.ndarray,
    sizes: np.ndarray,
    similarity: Similarity,
) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Return per-arity (text IDs, hashes, overlap bounds) of signatures ending in eligible shingles."""
    text_ids = shared_shingles.owners
    hashes = shared_shingles.hashes
    arities = np.where(num_groups > 0, arities, 1)
    group_ids = hashes.view(np.int64) % np.maximum(num_groups, 1)
    group_order = np.lexsort((group_ids, arities, text_ids))
    group_offsets = run_offsets(
        text_ids[group_order], arities[group_order], group_ids[group_order]
    )
    group_start = np.empty_like(group_order)
    rank = np.empty_like(group_order)
    group_start[group_order] = group_offsets[offsets_to_run_ids(group_offsets)]
    rank[group_order] = np.arange(len(group_order)) - group_start[group_order]

    cum_mismatches = counts_to_offsets(rank >= arities - 1)
    overlap_bounds = shared_shingles.counts[text_ids] - (
        cum_mismatches[:-1] - cum_mismatches[shared_shingles.offsets[text_ids]]
    )
    last_indices = np.flatnonzero(
        is_eligible & (overlap_bounds >= similarity.least_overlap(sizes)[text_ids])
    )

    signatures = []
    first_indices = last_indices
    combined_hashes = hashes[last_indices]
    for arity in range(1, arities.max(initial=1) + 1):
        is_complete = arities[last_indices] == arity
        signatures.append(
            (
                text_ids[last_indices[is_complete]],
                combined_hashes[is_complete],
                overlap_bounds[last_indices[is_complete]],
            )
        )
        num_choices = np.where(is_complete, 0, rank[first_indices])
        first_indices = group_order[
            concat_ranges(group_start[first_indices], num_choices)
        ]
        last_indices = np.repeat(last_indices, num_choices)
        combined_hashes = np.repeat(combined_hashes, num_choices)
        combined_hashes = mix64(
            combined_hashes * ODD_MULTIPLIER + hashes[first_indices]
        )
        combined_hashes += num_groups[last_indices].view(np.uint64)
    return signatures
