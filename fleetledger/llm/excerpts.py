"""Extract and count shingles in excerpts (``doc_id``, ``start`` in bytes, ``text``, ``lot``)."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fleetledger.llm.arrays import lookup_sorted, parent_indices, run_starts
from fleetledger.llm.batches import Columns, map_batches, iter_sorted_groups
from fleetledger.llm.tallies import PACKED_COUNTS_SCHEMA, pack_counts
from fleetledger.llm.words import (
    SHINGLE_WORDS,
    tokenize_words,
    hash_runs,
    shingle_starts,
)

EXCERPT_KEYS = ("doc_id", "start")


class Shingles(NamedTuple):
    """Shingles sorted by excerpt and word position (``place``).

    ``row`` is the index of the excerpt's first row.
    """

    row: np.ndarray
    place: np.ndarray
    first_byte: np.ndarray
    end_byte: np.ndarray
    shingle: np.ndarray
    count: np.ndarray
    least: np.ndarray

    def take(self, selection: np.ndarray | slice) -> Shingles:
        """Return the selected shingles."""
        return Shingles(*(column[selection] for column in self))

    def offsets(self) -> np.ndarray:
        """Return the offsets delimiting each excerpt's shingles, omitting excerpts with none."""
        return np.append(run_starts(self.row), len(self.row))


def flag_conflicting_rows(batch: pa.RecordBatch) -> np.ndarray:
    """Flag rows whose excerpt key maps to different texts, e.g. due to a duplicate ``doc_id``."""
    keys = np.column_stack([batch[name].to_numpy() for name in EXCERPT_KEYS])
    _, first_rows, excerpt_idx = np.unique(
        keys, axis=0, return_index=True, return_inverse=True
    )
    first = first_rows[excerpt_idx.ravel()]
    return np.isin(
        first, first[np.asarray(pc.not_equal(batch["text"], batch["text"].take(first)))]
    )


def count_shingles(
    excerpts: DataFrame, buckets: int, make_fields: Callable[[np.ndarray], dict]
) -> DataFrame:
    """Return packed shingle counts. ``make_fields`` maps doc ids to ``count`` and ``least``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in iter_sorted_groups(batches, ["lot"]):
            words = tokenize_words(batch["text"])
            starts, offsets = shingle_starts(words, SHINGLE_WORDS)
            hashes = hash_runs(words.hashes, SHINGLE_WORDS)[starts]
            doc_ids = batch["doc_id"].to_numpy()[parent_indices(offsets)]
            yield pack_counts(
                buckets, batch["lot"][0].as_py(), key=hashes, **make_fields(doc_ids)
            )

    return map_batches(
        excerpts.select("lot", "doc_id", "text"), count_partition, PACKED_COUNTS_SCHEMA
    )


def shingles_with_totals(batch: pa.RecordBatch, totals: np.ndarray) -> Shingles:
    """Return the shingles in a batch of excerpts that have a matching key in ``totals``."""
    words = tokenize_words(batch["text"])
    starts, offsets = shingle_starts(words, SHINGLE_WORDS)
    hashes = hash_runs(words.hashes, SHINGLE_WORDS)[starts]
    # Look up the hashes in sorted order for better CPU cache locality.
    order = np.argsort(hashes)
    total_idx = np.full(len(hashes), -1)
    found, positions = lookup_sorted(np.ascontiguousarray(totals["key"]), hashes[order])
    total_idx[order[found]] = positions
    found = np.flatnonzero(total_idx >= 0)
    starts = starts[found]
    row_idx = parent_indices(offsets)[found]
    totals = totals.take(total_idx[found])

    keys = np.column_stack([batch[name].to_numpy() for name in EXCERPT_KEYS])
    _, first_rows, excerpt_idx = np.unique(
        keys, axis=0, return_index=True, return_inverse=True
    )
    base_offsets = keys[row_idx, 1]
    shingles = Shingles(
        first_rows[excerpt_idx.ravel()][row_idx],
        starts - words.offsets[row_idx],
        base_offsets + words.start_of(starts, row_idx),
        base_offsets + words.end_of(starts + SHINGLE_WORDS - 1, row_idx),
        totals["key"].view(np.int64),
        totals["count"],
        totals["least"],
    )
    # Duplicate ids produce multiple texts for the same excerpt, so their shingles need re-sorting.
    return (
        shingles
        if len(first_rows) == len(batch)
        else shingles.take(np.lexsort(shingles[4::-1]))
    )
