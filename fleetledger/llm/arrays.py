"""Shared NumPy array utilities.

A ragged array (list of lists) is stored as one flat array plus ``offsets``: list ``i`` is
``flat[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def salt_hashes(group_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Salt each hash with its group id so that equal hashes match only within a group."""
    return hashes + group_ids.astype(np.uint64) * GOLDEN_RATIO_64


def lengths_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    offsets = lengths_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def interleave(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Interleave the elements of two arrays."""
    return np.column_stack((first, second)).ravel()


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices at which any column changes value, including index 0."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def lookup_sorted(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search for ``values``. Return match indices in ``values`` and in ``sorted_array``."""
    if not len(sorted_array):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    positions = np.minimum(sorted_array.searchsorted(values), len(sorted_array) - 1)
    match_indices = np.flatnonzero(sorted_array[positions] == values)
    return match_indices, positions[match_indices]


def min_component_ids(ids: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Map each id to the minimum id in its connected component. Edges index into ``ids``."""
    order = np.argsort(ids)
    rank = np.argsort(order)
    roots = np.arange(len(ids))
    src = rank[src]
    dst = rank[dst]
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((next_roots := roots[roots]) != roots).any():
            roots = next_roots
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return ids[order[roots[rank]]]
