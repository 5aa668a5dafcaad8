"""Apply BPE merges to many pieces of text at once, using an inverted index of pair positions.

The symbols of all pieces are stored in one doubly linked list. The index maps the rank of each
mergeable pair to its positions. Each step applies the lowest-ranked merge at all of its positions,
and reindexes only the adjacent pairs.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from fleetledger.llm.arrays import lookup_sorted, run_starts

_DELETED = -1


class Merges:
    """BPE merge rules as ``(left, right, merged)`` token id triples, ordered by rank."""

    def __init__(self, triples: Sequence[tuple[int, int, int]]):
        self.triples = np.array(triples, np.int64).reshape(-1, 3)
        self._pairs, ranks = np.unique(
            self._key(*self.triples.T[:2]), return_index=True
        )
        self._ranks = ranks.astype(np.min_scalar_type(len(triples)))

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right

    def ranks_of(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the mergeable pairs, and their ranks."""
        mergeable, rule_indices = lookup_sorted(self._pairs, self._key(left, right))
        return mergeable, self._ranks[rule_indices]


class _PairIndex:
    """A linked list of symbols with an index of pair positions. The last slot is a sentinel."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, merges: Merges):
        self.merges, sentinel = merges, len(symbols)
        self.symbols = np.append(symbols.astype(np.int32), np.int32(_DELETED))
        self.next = np.arange(1, sentinel + 2, dtype=np.int32)
        self.previous = np.arange(-1, sentinel, dtype=np.int32)
        self.next[offsets[1:] - 1] = self.previous[offsets[:-1]] = sentinel
        self.positions: dict[int, list[np.ndarray]] = {}
        self.active: list[int] = []

    def file(self, positions: np.ndarray) -> None:
        """Index the mergeable pairs that start at ``positions``."""
        left = self.symbols[positions]
        right = self.symbols[self.next[positions]]
        mergeable, ranks = self.merges.ranks_of(left, right)
        order = np.argsort(ranks, kind="stable")
        positions = positions[mergeable[order]]
        ranks = ranks[order]
        starts = run_starts(ranks)
        for rank, (start, end) in zip(
            ranks[starts].tolist(), pairwise([*starts.tolist(), None])
        ):
            if rank not in self.positions:
                self.positions[rank] = []
                heapq.heappush(self.active, rank)
            self.positions[rank].append(positions[start:end])

    def _leftmost_first(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of equal symbols, keeping every other one from the left."""
        positions = np.sort(positions)
        indices = np.arange(len(positions))
        overlaps = np.append(False, self.next[positions[:-1]] == positions[1:])
        return positions[
            (indices - np.maximum.accumulate(np.where(overlaps, 0, indices))) % 2 == 0
        ]

    def apply_lowest_rank(self) -> None:
        """Merge all pairs of the lowest rank, skipping entries made stale by earlier merges."""
        rank = heapq.heappop(self.active)
        left, right, merged = self.merges.triples[rank].tolist()
        left_pos = np.concatenate(self.positions.pop(rank))
        left_pos = left_pos[
            (self.symbols[left_pos] == left)
            & (self.symbols[self.next[left_pos]] == right)
        ]
        if not len(left_pos):
            return
        if left == right:
            left_pos = self._leftmost_first(left_pos)
        right_pos = self.next[left_pos]
        self.symbols[left_pos] = self.symbols[right_pos] = _DELETED
        prev_pos = self.previous[left_pos]
        prev_pos = prev_pos[self.symbols[prev_pos] != _DELETED]
        self.symbols[left_pos] = merged
        self.next[left_pos] = next_pos = self.next[right_pos]
        self.previous[next_pos] = left_pos
        self.file(np.concatenate((prev_pos, left_pos)))


def merge_pieces(
    symbols: np.ndarray, offsets: np.ndarray, merges: Merges
) -> tuple[np.ndarray, np.ndarray]:
    """Apply all merges to non-empty pieces, and return the token ids with per-piece offsets."""
    index = _PairIndex(symbols, offsets, merges)
    for positions in np.array_split(np.arange(len(symbols), dtype=np.int32), 8):
        index.file(positions)
    while index.active:
        index.apply_lowest_rank()
    remaining = np.flatnonzero(index.symbols != _DELETED)
    return index.symbols[remaining], remaining.searchsorted(offsets)
