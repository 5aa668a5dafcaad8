"""Exact top-k search by dot product in a block-max inverted index (Ding and Suel, SIGIR 2011).

The indexed rows are split into blocks, and each term's posting list stores its maximum weight per
block. This gives an upper bound on a query's score for any row in a block. Blocks are scored in
descending order of that bound, stopping once it drops below the current k-th best score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from fleetledger.llm.arrays import lengths_to_offsets, parent_indices, ranges

BLOCK_ROWS = 64
NO_ROW = -1
# Round scores so that floating-point summation order does not affect ties.
_DECIMALS = 12


class SparseRows(NamedTuple):
    """Sparse vectors in CSR format, with positive ``weights`` for their ``terms``."""

    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @property
    def count(self) -> int:
        """The number of vectors."""
        return len(self.offsets) - 1

    def take(self, rows: np.ndarray) -> SparseRows:
        """Return the vectors at the given row indices, in that order."""
        lengths = np.diff(self.offsets)[rows]
        indices = ranges(self.offsets[rows], lengths)
        return SparseRows(
            lengths_to_offsets(lengths), self.terms[indices], self.weights[indices]
        )


class BlockMaxIndex:
    """Postings sorted by (block, term) cell, with each cell's start offset and maximum weight.

    Only non-empty cells are stored, so index size depends on the postings, not the vocabulary size.
    """

    def __init__(self, rows: SparseRows, term_count: int, block_rows: int = BLOCK_ROWS):
        self.block_rows = block_rows
        self.blocks = -(-rows.count // block_rows)
        block_ids, slots = np.divmod(parent_indices(rows.offsets), block_rows)
        self.term_count = term_count
        cell_ids = block_ids * term_count + rows.terms
        order = np.argsort(cell_ids, kind="stable")
        self.slots = slots[order]
        self.weights = rows.weights[order]
        self.cells, cell_sizes = np.unique(cell_ids, return_counts=True)
        self.starts = lengths_to_offsets(cell_sizes)
        self.maxima = np.maximum.reduceat(self.weights, self.starts[:-1])

    def upper_bounds(self, queries: SparseRows) -> np.ndarray:
        """Return an upper bound on each query's score in each block."""
        bounds = np.zeros((queries.count, self.blocks))
        query_idx = parent_indices(queries.offsets)
        block_offsets = self.cells.searchsorted(
            np.arange(self.blocks + 1) * self.term_count
        )
        for block in range(self.blocks):
            cells = slice(*block_offsets[block : block + 2])
            max_weights = np.zeros(self.term_count)
            max_weights[self.cells[cells] - block * self.term_count] = self.maxima[
                cells
            ]
            products = max_weights[queries.terms] * queries.weights
            bounds[:, block] = np.bincount(query_idx, products, queries.count)
        return bounds

    def score_blocks(self, queries: SparseRows, block_ids: np.ndarray) -> np.ndarray:
        """Score each query against the rows of its corresponding block in ``block_ids``."""
        query_idx = parent_indices(queries.offsets)
        cell_ids = block_ids[query_idx] * self.term_count + queries.terms
        starts = self.starts[self.cells.searchsorted(cell_ids)]
        counts = self.starts[self.cells.searchsorted(cell_ids, "right")] - starts
        postings = ranges(starts, counts)
        score_idx = (
            np.repeat(query_idx * self.block_rows, counts) + self.slots[postings]
        )
        products = np.repeat(queries.weights, counts) * self.weights[postings]
        scores = np.bincount(score_idx, products, queries.count * self.block_rows)
        return scores.reshape(-1, self.block_rows).round(_DECIMALS)

    def search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` rows and their scores, breaking ties by lowest row index.

        Only rows sharing a term with the query match. Results are padded with ``NO_ROW``, score 0.
        """
        top_rows = np.full((queries.count, k), NO_ROW)
        top_scores = np.zeros((queries.count, k))
        bounds = self.upper_bounds(queries)
        active = np.arange(queries.count)
        for block_ids in np.argsort(-bounds, axis=1, kind="stable").T:
            bound = bounds[active, block_ids[active]]
            active = active[
                (bound > 0) & (bound + 10.0**-_DECIMALS >= top_scores[active, -1])
            ]
            if not len(active):
                break
            scores = self.score_blocks(queries.take(active), block_ids[active])
            may_improve = scores.max(axis=1) >= top_scores[active, -1]
            to_update = active[may_improve]
            rows = block_ids[to_update, None] * self.block_rows + np.arange(
                self.block_rows
            )
            rows = np.hstack((top_rows[to_update], rows))
            scores = np.hstack((top_scores[to_update], scores[may_improve]))
            top_idx = np.lexsort((rows, -scores))[:, :k]
            top_rows[to_update] = np.take_along_axis(rows, top_idx, axis=1)
            top_scores[to_update] = np.take_along_axis(scores, top_idx, axis=1)
        return top_rows, top_scores
