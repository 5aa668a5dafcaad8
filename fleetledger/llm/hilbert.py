"""Hilbert space-filling curve: grid cells that are close on the curve are close in space."""

from __future__ import annotations

import numpy as np


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of coordinates (Skilling, AIP 2004).

    Each coordinate has ``bits`` bits, and a row may use at most 63 bits in total.
    """
    axes = coordinates.T.astype(np.int64)
    bit_masks = [1 << level for level in range(bits - 1, 0, -1)]
    # Undo the reflection and rotation of each cell's subcube, from the coarsest level down.
    for mask in bit_masks:
        for axis in axes:
            is_set = (axis & mask) != 0
            swap_bits = np.where(is_set, 0, (axes[0] ^ axis) & (mask - 1))
            axes[0] ^= np.where(is_set, mask - 1, swap_bits)
            axis ^= swap_bits

    # Interleaving the bits of the transformed axes gives the key's Gray code; decode it.
    keys = np.zeros(len(coordinates), np.int64)
    parity = 0
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            parity = parity ^ (axis >> bit & 1)
            keys = keys << 1 | parity
    return keys
