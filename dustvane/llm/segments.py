"""Split texts into overlapping segments so that identical byte windows get the same key.

A window's anchor is its minimizer: the fixed-length substring with the smallest hash. It depends
only on the window's bytes. Adjacent windows usually share an anchor, and a segment is the byte
range covered by such a run of windows. Every window belongs to exactly one segment.
"""

from typing import NamedTuple

import numpy as np

from dustvane.llm.arrays import offsets_to_run_ids, run_offsets, mix64, run_start_mask
from dustvane.llm.texts import Texts, hash_spans

_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
_BLOCK_WINDOWS = 2**15


class Segments(NamedTuple):
    """Columnar segment metadata.

    A segment is ``periodic`` if its anchor recurs within it, so it may contain duplicate windows.
    """

    owner: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    digest: np.ndarray
    periodic: np.ndarray


def split_into_segments(texts: Texts, window_bytes: int, anchor_bytes: int) -> Segments:
    """Split all texts into segments, each shorter than three times ``window_bytes``."""
    change_points, anchor_positions = _minimizers(
        texts.data, window_bytes, anchor_bytes
    )
    window_stops = np.maximum(texts.offsets[1:] - window_bytes + 1, texts.offsets[:-1])
    split_points = np.sort(np.concatenate([change_points, texts.offsets, window_stops]))
    split_points = split_points[run_start_mask(split_points)]
    text_ids = np.searchsorted(texts.offsets, split_points[:-1], "right") - 1
    in_bounds = split_points[:-1] < window_stops[text_ids]
    first_windows = split_points[:-1][in_bounds]
    last_windows = split_points[1:][in_bounds] - 1
    text_ids = text_ids[in_bounds]
    anchor_positions = anchor_positions[
        np.searchsorted(change_points, first_windows, "right") - 1
    ]
    anchors = hash_spans(texts.data, anchor_positions, anchor_positions + anchor_bytes)

    # Repetitive text yields many short runs with the same anchor. Merge them, up to a size limit.
    anchor_runs = run_offsets(text_ids, anchors)
    block_ids = (
        first_windows - first_windows[anchor_runs[offsets_to_run_ids(anchor_runs)]]
    ) // (window_bytes - anchor_bytes + 1)
    segment_offsets = run_offsets(text_ids, anchors, block_ids)
    first_indices = segment_offsets[:-1]
    starts = first_windows[first_indices]
    ends = last_windows[segment_offsets[1:] - 1] + window_bytes
    text_ids = text_ids[first_indices]
    return Segments(
        text_ids,
        starts - texts.offsets[text_ids],
        ends - texts.offsets[text_ids],
        anchors[first_indices].view(np.int64),
        hash_spans(texts.data, starts, ends).view(np.int64),
        np.diff(segment_offsets) > 1,
    )


def _minimizers(
    data: np.ndarray, window_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows at which the anchor position changes, and the new anchor positions."""
    change_points = [np.zeros(0, np.int64)]
    anchor_positions = [np.zeros(0, np.int64)]
    for block_start in range(0, len(data) - window_bytes + 1, _BLOCK_WINDOWS):
        block = _BYTE_HASHES.take(
            data[block_start : block_start + _BLOCK_WINDOWS + window_bytes - 1]
        )
        hashes = fold_windows(block, anchor_bytes, _hash_pair)
        keys = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
        min_keys = fold_windows(keys, window_bytes - anchor_bytes + 1, np.minimum)
        run_starts = np.flatnonzero(run_start_mask(min_keys))
        change_points.append(block_start + run_starts)
        anchor_positions.append(block_start + (min_keys[run_starts] & (2**31 - 1)))
    change_points = np.concatenate(change_points)
    anchor_positions = np.concatenate(anchor_positions)
    return (
        change_points[run_start_mask(anchor_positions)],
        anchor_positions[run_start_mask(anchor_positions)],
    )


def fold_windows(values: np.ndarray, length: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``length`` values by combining windows of doubling width."""
    width = 1
    while width < length:
        step = min(width, length - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * np.uint32(0x9E3779B1)
    mixed ^= mixed >> np.uint32(15)
    mixed += right
    return mixed
