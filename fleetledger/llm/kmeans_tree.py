"""A hierarchical k-means tree with best-bin-first search (Muja and Lowe, TPAMI 2014)."""

from __future__ import annotations

import heapq
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from fleetledger.llm.vectors import k_means, nearest_centroids

ROOT = 0


@dataclass(frozen=True)
class KMeansTree:
    """A tree stored as the centroid of every node and the children of each internal node."""

    centres: np.ndarray
    children: dict[int, range]

    @classmethod
    def fit(cls, sample: np.ndarray, branching: int, leaf_size: float) -> KMeansTree:
        """Fit a tree on a shuffled sample, splitting nodes with more than ``leaf_size`` points."""
        centroids = [np.zeros(sample.shape[1])]
        children = {}
        queue = deque([(ROOT, sample)])
        while queue:
            node, points = queue.popleft()
            if len(points) <= leaf_size:
                continue
            _, distinct_idx = np.unique(points, axis=0, return_index=True)
            n_clusters = min(branching, int(len(points) / leaf_size) + 1)
            child_centroids = k_means(
                points, points[np.sort(distinct_idx)[:n_clusters]]
            )
            labels = nearest_centroids(points, child_centroids)
            if labels.min() == labels.max():
                continue
            children[node] = range(
                len(centroids), len(centroids) + len(child_centroids)
            )
            centroids.extend(child_centroids)
            queue.extend(
                (child, points[labels == i]) for i, child in enumerate(children[node])
            )
        return cls(np.array(centroids), children)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by descending to the nearest child at every level."""
        leaves = np.zeros(len(points), np.int64)
        stack = [(ROOT, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            leaves[rows] = node
            if len(rows) and (children := self.children.get(node)):
                labels = nearest_centroids(points[rows], self.centres[children])
                stack.extend(
                    (child, rows[labels == i]) for i, child in enumerate(children)
                )
        return leaves

    def best_bin_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves, always backtracking to the unexplored branch nearest to ``query``."""
        heap = [(0.0, ROOT)]
        while heap:
            _, node = heapq.heappop(heap)
            while children := self.children.get(node):
                deltas = self.centres[children.start : children.stop] - query
                (_, node), *siblings = sorted(
                    zip((deltas**2).sum(axis=1).tolist(), children)
                )
                for sibling in siblings:
                    heapq.heappush(heap, sibling)
            yield node
