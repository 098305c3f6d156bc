"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers.

Based on Zukowski, Héman, Nes and Boncz, "Super-scalar RAM-CPU cache compression", 2006. Each block
of 128 values is stored as deltas from its minimum, at a bit width that fits most of them:

====================  ===========================================================================
header, 7 bytes       the minimum, bit width, exception count and bytes per patch
``width`` x 16 bytes  the low bits of all deltas, stored as consecutive bit planes
exceptions            the position and high bits (the patch) of each delta that exceeds the width
====================  ===========================================================================
"""

from __future__ import annotations

from math import ceil

import numpy as np

BLOCK = 128
PERCENTILE = 90

_PLANE_BYTES = BLOCK // 8
_HEADER = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("patch_bytes", "u1")]
)
_EXCEPTION = np.dtype([("position", "u1"), ("patch", "<u4")])


def encode(
    values: np.ndarray, percentile: float = PERCENTILE
) -> tuple[bytes, np.ndarray]:
    """Encode a non-empty array, returning the encoded blocks and each block's size in bytes.

    The last block is padded with the last value. Each block uses the smallest bit width that fits
    ``percentile`` percent of its deltas.
    """
    blocks = np.pad(values, (0, -len(values) % BLOCK), "edge").reshape(-1, BLOCK)
    headers = np.zeros(len(blocks), _HEADER)
    headers["base"] = blocks.min(axis=1)
    deltas = blocks - headers["base"][:, None]
    rank = max(ceil(BLOCK * percentile / 100), 1) - 1
    headers["width"] = _bit_length(np.sort(deltas, axis=1)[:, rank])

    patches = deltas >> headers["width"][:, None].astype(np.uint32)
    block_index, position = np.divmod(np.flatnonzero(patches != 0), BLOCK)
    headers["exceptions"] = np.bincount(block_index, minlength=len(blocks))
    headers["patch_bytes"] = (_bit_length(patches.max(axis=1)) + 7) // 8

    frames, byte_mask, exception_mask = _allocate_frames(headers)
    frames["header"] = headers
    for bit in range(headers["width"].max()):
        if bit % 8 == 0:
            delta_bytes = (deltas >> bit).astype(np.uint8)
        frames["planes"][:, bit] = np.packbits(delta_bytes & (1 << bit % 8)).reshape(
            -1, _PLANE_BYTES
        )
    frames["exceptions"]["position"][exception_mask] = position
    frames["exceptions"]["patch"][exception_mask] = patches[block_index, position]
    return frames.view(np.uint8)[byte_mask.ravel()].tobytes(), np.count_nonzero(
        byte_mask, axis=1
    )


def decode(data: bytes, block_offsets: np.ndarray) -> np.ndarray:
    """Decode all values in ``data``, which holds consecutive blocks starting at ``block_offsets``."""
    raw = np.frombuffer(data, np.uint8)
    headers = (
        raw[block_offsets[:, None] + np.arange(_HEADER.itemsize)].view(_HEADER).ravel()
    )
    frames, byte_mask, exception_mask = _allocate_frames(headers)
    frames.view(np.uint8)[byte_mask.ravel()] = raw

    blocks = np.zeros((len(headers), BLOCK), np.uint32)
    num_planes = int(headers["width"].max())
    for low_bit in range(0, num_planes, 8):
        delta_bytes = np.zeros(blocks.size, np.uint8)
        for bit in range(low_bit, min(low_bit + 8, num_planes)):
            delta_bytes += np.unpackbits(frames["planes"][:, bit]) * np.uint8(
                1 << bit - low_bit
            )
        blocks |= delta_bytes.reshape(blocks.shape).astype(np.uint32) << low_bit
    block_index = np.nonzero(exception_mask)[0]
    exceptions = frames["exceptions"]
    patches = exceptions["patch"][exception_mask] << headers["width"][block_index]
    blocks[block_index, exceptions["position"][exception_mask]] |= patches
    return (blocks + headers["base"][:, None]).ravel()


def _allocate_frames(headers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Allocate zeroed, fixed-size records that fit every block, so the codec can be vectorised.

    Also returns masks for each record's serialised bytes and for its exception slots in use.
    """
    plane_mask = np.arange(max(headers["width"].max(), 1)) < headers["width"][:, None]
    exception_mask = (
        np.arange(max(headers["exceptions"].max(), 1)) < headers["exceptions"][:, None]
    )
    entry_byte_mask = np.arange(_EXCEPTION.itemsize) <= headers["patch_bytes"][:, None]
    byte_mask = np.hstack(
        [
            np.ones((len(headers), _HEADER.itemsize), bool),
            plane_mask.repeat(_PLANE_BYTES, axis=1),
            (exception_mask[:, :, None] & entry_byte_mask[:, None, :]).reshape(
                len(headers), -1
            ),
        ]
    )
    frame_dtype = [
        ("header", _HEADER),
        ("planes", np.uint8, (plane_mask.shape[1], _PLANE_BYTES)),
        ("exceptions", _EXCEPTION, (exception_mask.shape[1],)),
    ]
    return np.zeros(len(headers), frame_dtype), byte_mask, exception_mask


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]
