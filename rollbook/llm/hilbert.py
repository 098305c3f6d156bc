"""Hilbert curve indexing, based on Skilling, "Programming the Hilbert curve", 2004."""

from __future__ import annotations

import numpy as np

KEY_BITS = 62


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of ``cells``, using ``bits`` bits per coordinate.

    Cells with consecutive keys are spatially adjacent.
    """
    axes = np.array(cells.T, np.int64)
    if len(axes) * bits > KEY_BITS:
        raise ValueError(f"{len(axes)} coordinates of {bits} bits do not fit a key")
    # From the coarsest level down, reflect or swap axes to give each sub-cube the same orientation.
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    # The interleaved bits are now the Gray code of the key.
    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys
