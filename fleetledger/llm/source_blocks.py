"""Search large sets of sources block by block, using an inverted index of each block's shingles.

A *query* is a part of an excerpt that may still contain duplicate passages. It probes each block
once, however many sources in the block share its shingles. Sources that share enough shingles are
deduplicated by layout, and the query is paired only with the first that adds to its spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import TYPE_CHECKING, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, get, lit, struct, xxhash64

from fleetledger.llm.arrays import mix64, parent_indices, ranges
from fleetledger.llm.batches import Columns, flatten_lists
from fleetledger.llm.excerpts import EXCERPT_KEYS
from fleetledger.llm.source_classes import SOURCE_KEYS, find_families
from fleetledger.llm.tiles import FIRST, SECOND, Tile, map_tiles
from fleetledger.operators.joins import join_on, semi_join
from fleetledger.operators.ranking import exclusive_cumsum_by_range
from fleetledger.operators.rows import count_by, union_all
from fleetledger.workspace import stage, temporary_stage

if TYPE_CHECKING:
    from fleetledger.llm.substring_dedup import PassageConfig

BLOCK_SHINGLES = 2**18
# Roughly one block of sources. A smaller family is cheaper to probe than to prune.
FAMILY_MEMBERS = 1024
# Queries dominate a tile's run time, so their shingles are weighted more heavily.
_QUERY_WEIGHT = 8
_ABSENT = np.iinfo(np.int32).min


class SourceBlocks(NamedTuple):
    """Sources partitioned into blocks, each identified by its ``group``.

    ``blocks`` maps each ``circle`` to the blocks that contain its members, with their minimum
    ``rank``. A block belongs to at most one ``family``, whose outline is in ``outlines``.
    """

    sources: DataFrame
    blocks: DataFrame
    outlines: DataFrame


def assign_source_blocks(
    sources: DataFrame, postings: DataFrame, probes: DataFrame
) -> SourceBlocks:
    """Partition into blocks the sources that ``postings`` lists for the probed circles.

    Sources are sorted by their most probed circle, so that hot circles span few blocks.
    """
    probed = stage(
        join_on(postings, count_by(probes, ["circle"], "demand"), ["circle"], "inner")
    )
    hottest = probed.groupBy(*SOURCE_KEYS).agg(
        F.max(struct("demand", "circle")).alias("busiest")
    )
    with temporary_stage(
        sources.drop("telling").join(hottest, list(SOURCE_KEYS))
    ) as members:
        families, outlines = find_families(members, FAMILY_MEMBERS)
        with_positions = exclusive_cumsum_by_range(
            members.drop("family").join(families, list(SOURCE_KEYS), "left"),
            ["family"],
            ["busiest", *SOURCE_KEYS],
            position=F.size("shingle"),
        )
        block_id = expr(f"xxhash64(family, position DIV {BLOCK_SHINGLES})")
        assigned = stage(
            with_positions.withColumn("group", block_id).drop("busiest", "position")
        )
    joined = join_on(
        probed, assigned.select(*SOURCE_KEYS, "family", "group"), SOURCE_KEYS, "inner"
    )
    blocks = joined.groupBy("circle", "family", "group").agg(
        F.min("rank").alias("rank")
    )
    return SourceBlocks(assigned.drop("family"), stage(blocks), outlines)


class _Postings(NamedTuple):
    """The first ``offset`` of each ``shingle`` in each source (``holder``), sorted by shingle."""

    shingle: np.ndarray
    holder: np.ndarray
    offset: np.ndarray

    def take(self, indices: np.ndarray) -> _Postings:
        return _Postings(*(column[indices] for column in self))

    def of(self, shingles: np.ndarray) -> _Postings:
        """Return the postings for ``shingles``, replacing each hash with its index in that array."""
        starts = self.shingle.searchsorted(shingles)
        counts = self.shingle.searchsorted(shingles, "right") - starts
        indices = ranges(starts, counts)
        shingle_ids = np.repeat(np.arange(len(shingles)), counts)
        return _Postings(shingle_ids, self.holder[indices], self.offset[indices])


def _deduplicate_by_layout(postings: _Postings, eligible: np.ndarray) -> np.ndarray:
    """Return the first eligible source per layout.

    Sources with the same shingles at the same relative offsets would all give the same result.
    """
    base = np.full(len(eligible), _ABSENT, np.int32)
    digests = np.zeros(len(eligible), np.uint64)
    np.maximum.at(base, postings.holder, postings.offset)
    packed = (postings.shingle + 1) << 32 | (base[postings.holder] - postings.offset)
    np.add.at(digests, postings.holder, mix64(packed.view(np.uint64)))
    candidates = np.flatnonzero(eligible)
    return np.sort(candidates[np.unique(digests[candidates], return_index=True)[1]])


def _find_first_covering_sources(
    postings: _Postings,
    eligible: np.ndarray,
    positions: np.ndarray,
    shingles: np.ndarray,
    rules: PassageConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query segments covered by a passage, and the first source that covers each.

    Segment ``2 n`` is shingle ``n``, and segment ``2 n + 1`` connects it to the next shingle.
    """
    candidates = _deduplicate_by_layout(postings, eligible)
    no_source = len(eligible)
    first_source = np.full(2 * len(positions), no_source)
    chunk_size = 1 + BLOCK_SHINGLES // len(positions)
    for chunk_start in range(0, len(candidates), chunk_size):
        chunk = candidates[chunk_start : chunk_start + chunk_size]
        # Sources outside this chunk are written to a scratch row.
        row_by_source = np.full(len(eligible), len(chunk))
        row_by_source[chunk] = np.arange(len(chunk))
        offsets = np.full((len(chunk) + 1, len(positions)), _ABSENT, np.int32)
        offsets[row_by_source[postings.holder], postings.shingle] = postings.offset
        source_offsets = offsets[:-1, shingles]
        row, col = np.nonzero(is_shared := source_offsets != _ABSENT)
        first, last = rules.passages(
            row << 32 | positions[col], source_offsets[is_shared], row
        )
        lengths = 2 * (col[last] - col[first]) + 1
        np.minimum.at(
            first_source,
            ranges(2 * col[first], lengths),
            chunk[row[first]].repeat(lengths),
        )
    segments = np.flatnonzero(first_source < no_source)
    return segments, first_source[segments]


class _SourceBlockIndex:
    """A tile's sources sorted by id, with an inverted index of their shingles."""

    def __init__(self, sources: pa.RecordBatch):
        sources = sources.sort_by([(name, "ascending") for name in SOURCE_KEYS])
        self.names = sources.select(SOURCE_KEYS)
        self.ids = sources["source_id"].to_numpy()
        self.mixed = np.asarray(sources["mixed"])
        shingles, bounds = flatten_lists(sources["shingle"])
        postings = _Postings(
            shingles, parent_indices(bounds), flatten_lists(sources["own_offset"])[0]
        )
        self.index = postings.take(np.argsort(shingles))

    def useful_to(self, query: pa.StructScalar, rules: PassageConfig) -> np.ndarray:
        """Return indices of the sources that extend a query span or precede its known origin."""
        positions, start, end, shingles = map(
            np.asarray, query["known"].values.flatten()
        )
        distinct, shingles, counts = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        postings = self.index.of(distinct)
        probe_shingles = np.asarray(query["telling"].values)
        shared_counts = np.bincount(
            postings.holder, counts[postings.shingle], len(self.ids)
        )
        eligible = np.zeros(len(self.ids), bool)
        eligible[self.index.of(probe_shingles).holder] = True
        eligible &= (self.ids < query["doc_id"].as_py()) & rules.are_enough(
            shared_counts
        )
        # An excerpt that represents several texts can only be verified against those texts.
        ambiguous = np.flatnonzero(eligible & (self.mixed | query["mixed"].as_py()))
        eligible[ambiguous] = False
        if not eligible.any():
            return ambiguous

        postings = postings.take(eligible[postings.holder])
        segments, matches = _find_first_covering_sources(
            postings, eligible, positions, shingles, rules
        )
        span_starts, span_ends, origins = map(
            np.asarray, query["spans"].values.flatten()
        )
        span_idx = span_ends.searchsorted(end[(segments + 1) // 2])
        covered = span_idx < span_starts.searchsorted(start[segments // 2], "right")
        covered[covered] = origins[span_idx[covered]] <= self.ids[matches[covered]]
        return np.union1d(ambiguous, matches[~covered])


def _emit_candidate_pairs(
    tiles: Iterator[Tile], rules: PassageConfig
) -> Iterator[Columns]:
    for tile in tiles:
        for source_rows, query_rows in tile.meetings:
            block, queries = (
                _SourceBlockIndex(tile.rows[source_rows]),
                tile.rows[query_rows],
            )
            matches = [
                block.useful_to(query, rules) for query in queries.to_struct_array()
            ]
            query_idx = np.repeat(np.arange(len(queries)), [*map(len, matches)])
            keys = queries.select(EXCERPT_KEYS).take(query_idx), block.names.take(
                np.concatenate(matches)
            )
            yield [column for side in keys for column in side.columns]


def find_candidate_pairs(
    queries: DataFrame, sources: DataFrame, rules: PassageConfig
) -> DataFrame:
    """Pair staged queries with the sources in the same ``group`` that add to their ``spans``.

    A source must contain at least one of the query's probe shingles, listed in ``telling``. The
    ``known`` column holds the position, start byte, end byte and hash of every query shingle.
    """
    probed_sources = semi_join(sources, queries, ["group"])
    sides = (
        (probed_sources, FIRST, SOURCE_KEYS, F.size("shingle")),
        (
            queries,
            SECOND,
            (*EXCERPT_KEYS, get("known", 0)),
            _QUERY_WEIGHT * F.size("known"),
        ),
    )
    members = union_all(
        df.withColumns({"side": lit(side), "id": xxhash64(*key_cols), "size": size})
        for df, side, key_cols, size in sides
    )
    schema = "doc_id long, start int, source_id long, source_start int"
    emit_pairs = partial(_emit_candidate_pairs, rules=rules)
    return map_tiles(members, emit_pairs, schema, 2 * BLOCK_SHINGLES, F.col("size"))
