"""Compact windows (Peng, Wang and Deng, SIGMOD 2023): all subsequences, grouped by min-hash.

The token with the lowest hash is the min-hash of every subsequence that contains it. Splitting at
that token and recursing on both sides builds a Cartesian tree. Each node is a *window*, which
represents all subsequences that lie within its subtree and contain its root. For ``n`` tokens,
only about ``2 n / length`` windows contain a subsequence of ``length`` tokens.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from fleetledger.llm.arrays import interleave, parent_indices

_POSITION_MODULUS = 2**32
# Break ties between equal tokens by hashed position, so repetitive text does not skew the tree.
_HASH_MULTIPLIER = 2654435761
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, _POSITION_MODULUS)


@dataclass(frozen=True)
class Windows:
    """Subtrees covering the token range ``[left, right)``, each with its ``root`` position."""

    text: np.ndarray
    left: np.ndarray
    root: np.ndarray
    right: np.ndarray

    def starts(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's first and last start position for subsequences of ``length``."""
        first_start = np.maximum(self.left, self.root - length + 1)
        return first_start, np.minimum(self.root, self.right - length)


def tie_breakers(offsets: np.ndarray) -> np.ndarray:
    """Return an invertible 32-bit hash of each token's position within its text."""
    positions = np.arange(offsets[-1]) - offsets[parent_indices(offsets)]
    return positions.view(np.uint64) * _HASH_MULTIPLIER & (_POSITION_MODULUS - 1)


def compact_windows(
    hashes: np.ndarray,
    tie_keys: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    length: int,
) -> Windows:
    """Build the tree of each ``hashes[start:end]`` by level, pruning subtrees under ``length``."""
    keys = np.append(hashes >> 32 << 32 | tie_keys, np.uint64(0))
    text = np.arange(len(starts))
    left = starts
    right = ends
    levels = [np.zeros((4, 0), np.int64)]
    while (long_enough := right - left >= length).any():
        text = text[long_enough]
        left = left[long_enough]
        right = right[long_enough]
        min_keys = np.minimum.reduceat(keys[: right[-1] + 1], interleave(left, right))[
            ::2
        ]
        root = starts[text] + (
            min_keys * _HASH_MULTIPLIER_INVERSE & (_POSITION_MODULUS - 1)
        ).view(np.int64)
        levels.append(np.stack((text, left, root, right)))
        text = np.repeat(text, 2)
        left = interleave(left, root + 1)
        right = interleave(root, right)
    return Windows(*np.concatenate(levels, axis=1))
