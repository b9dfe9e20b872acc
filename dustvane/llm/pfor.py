"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit values (Zukowski et al., 2006).

A block stores 128 values as offsets from its minimum. The low bits are packed at a bit width that
fits most offsets, and the few larger ones are patched from a list of exceptions::

    base u32 | width u8 | exceptions u8 | patch size u8
    width bit planes of 16 bytes, least significant first
    each exception's position u8
    each exception's high bits, in patch size bytes

All numbers are little-endian. Every function is vectorized over blocks.
"""

import numpy as np

from dustvane.llm.arrays import counts_to_offsets

BLOCK_SIZE = 128
PERCENTILE = 90

_HEADER = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("patch_size", "u1")]
)
_PLANE_BYTES = BLOCK_SIZE // 8


def encode_blocks(
    values: np.ndarray, percentile: int = PERCENTILE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and block sizes, padding the last block with the last value."""
    padding = np.repeat(values[-1:], -len(values) % BLOCK_SIZE)
    blocks = np.concatenate([values, padding]).astype(np.uint32).reshape(-1, BLOCK_SIZE)
    sorted_blocks = np.sort(blocks, axis=1)
    base, percentile_value, max_value = sorted_blocks[
        :, [0, -(-percentile * BLOCK_SIZE // 100) - 1, -1]
    ].T
    deltas = blocks - base[:, None]
    width = _bit_length(percentile_value - base)
    high_bits = deltas >> width[:, None]
    block_indices, positions = np.nonzero(high_bits)

    headers = np.zeros(len(blocks), _HEADER)
    headers["base"], headers["width"] = base, width
    headers["exceptions"] = np.bincount(block_indices, minlength=len(blocks))
    headers["patch_size"] = (_bit_length(max_value - base) - width + 7) // 8

    planes = np.zeros((len(blocks), width.max(initial=0), _PLANE_BYTES), np.uint8)
    for bit in range(planes.shape[1]):
        planes[:, bit] = np.packbits(
            deltas & np.uint32(1 << bit) != 0, axis=1, bitorder="little"
        )
    patches = (
        high_bits[block_indices, positions].astype("<u4").view(np.uint8).reshape(-1, 4)
    )
    contents = (
        headers.view(np.uint8),
        planes[_prefix_mask(width, planes.shape[1])].ravel(),
        positions,
        patches[_prefix_mask(headers["patch_size"][block_indices], 4)],
    )
    section_ids = _byte_section_ids(headers)
    encoded = np.empty(len(section_ids), np.uint8)
    for section, content in enumerate(contents):
        encoded[section_ids == section] = content
    return encoded, _section_sizes(headers).sum(axis=1)


def decode_blocks(encoded: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Decode consecutive blocks, given the size of each in bytes."""
    header_bytes = encoded[
        counts_to_offsets(sizes)[:-1, None] + np.arange(_HEADER.itemsize)
    ]
    headers = header_bytes.ravel().view(_HEADER)
    section_ids = _byte_section_ids(headers)
    width = headers["width"].astype(np.uint32)
    packed, positions, patch_bytes = (
        encoded[section_ids == section] for section in (1, 2, 3)
    )

    planes = np.zeros((len(headers), width.max(initial=0), _PLANE_BYTES), np.uint8)
    planes[_prefix_mask(width, planes.shape[1])] = packed.reshape(-1, _PLANE_BYTES)
    deltas = np.zeros((len(headers), BLOCK_SIZE), np.uint32)
    for bit in reversed(range(planes.shape[1])):
        deltas <<= 1
        deltas |= np.unpackbits(planes[:, bit], axis=1, bitorder="little")

    block_indices = np.repeat(np.arange(len(headers)), headers["exceptions"])
    patches = np.zeros((len(block_indices), 4), np.uint8)
    patches[_prefix_mask(headers["patch_size"][block_indices], 4)] = patch_bytes
    deltas[block_indices, positions] |= (
        patches.ravel().view("<u4") << width[block_indices]
    )
    return (deltas + headers["base"][:, None]).ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(float))[1].astype(np.uint32)


def _prefix_mask(counts: np.ndarray, n_columns: int) -> np.ndarray:
    """Return a mask selecting the first ``counts[i]`` columns of row ``i``."""
    return np.arange(n_columns) < counts[:, None]


def _section_sizes(headers: np.ndarray) -> np.ndarray:
    width = headers["width"].astype(int)
    n_exceptions = headers["exceptions"].astype(int)
    header_sizes = np.full(len(headers), _HEADER.itemsize)
    total_patch_bytes = n_exceptions * headers["patch_size"]
    return np.column_stack(
        [header_sizes, width * _PLANE_BYTES, n_exceptions, total_patch_bytes]
    )


def _byte_section_ids(headers: np.ndarray) -> np.ndarray:
    section_ids = np.tile(np.arange(4, dtype=np.uint8), len(headers))
    return np.repeat(section_ids, _section_sizes(headers).ravel())
