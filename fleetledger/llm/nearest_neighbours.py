"""Find each query's nearest embeddings in a k-means tree, at a recall that is measured beforehand.

The tree is fitted on a bounded sample, and every vector is filed under a leaf. A few queries are
answered by brute force, which shows how many leaves a search has to visit to find enough of the
true neighbours. Every query then visits that many, and meets the vectors of each leaf in tiles.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, lit

from fleetledger.llm.arrays import run_starts
from fleetledger.llm.batches import Columns, map_batches
from fleetledger.llm.kmeans_tree import KMeansTree
from fleetledger.llm.samples import bounded_sample
from fleetledger.llm.tiles import FIRST, SECOND, Tile, map_tiles
from fleetledger.llm.vectors import (
    Vectors,
    as_matrix,
    row_blocks,
    squared_distances,
    select_valid_vectors,
)
from fleetledger.operators.ranking import top_k
from fleetledger.workspace import stage

NEIGHBOURS = 10
TARGET_RECALL = 0.95
SAMPLE_SIZE = 32_768
CALIBRATION_QUERIES = 128
BRANCHING_FACTOR = 16
BLOCK_VECTORS = 2048

_SAMPLE_PER_LEAF = 8
_MAX_PENDING_MATCHES = 2**18
_QUERY, _INDEXED = FIRST, SECOND
_MATCH_SCHEMA = "query_id long, vec_id long, score double, leaf long"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class VectorIndex:
    """All vectors under their leaf, called ``group``, and a broadcast of tree and leaf sizes."""

    entries: DataFrame
    layout: Broadcast
    dimension: int


def _assign_to_leaves(
    batches: Iterator[pa.RecordBatch], tree: Broadcast
) -> Iterator[Columns]:
    for batch in batches:
        points = as_matrix(batch["embedding"], tree.value.centres.shape[1])
        yield tree.value.leaves_of(points), *batch.columns


def build_index(
    embeddings: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    branching: int = BRANCHING_FACTOR,
) -> VectorIndex:
    """Index every usable vector, under about twice the square root of their number in leaves."""
    context = embeddings.sparkSession.sparkContext
    vectors = select_valid_vectors(embeddings)
    sample = vectors.sample(sample_size)
    leaf_size = max(_SAMPLE_PER_LEAF, len(sample) / math.sqrt(vectors.count or 1))
    tree = KMeansTree.fit(sample, branching, leaf_size)
    filing = partial(_assign_to_leaves, tree=context.broadcast(tree))
    entries = stage(
        map_batches(vectors.rows, filing, f"group long, id long, {vectors.column}")
    )
    sizes = dict(entries.groupBy("group").count().collect())
    return VectorIndex(entries, context.broadcast((tree, sizes)), vectors.dimension)


def _find_nearest_entries(
    queries: pa.RecordBatch, entries: pa.RecordBatch, dimension: int, k: int
) -> Iterator[Columns]:
    """Yield each query's ``k`` nearest entries, and any that only rounding tells from them."""
    points = as_matrix(entries["embedding"], dimension)
    ids = entries["id"].to_numpy()
    leaves = entries["group"].to_numpy()
    origin = points[0]
    for block in (queries[rows] for rows in row_blocks(len(queries), len(entries))):
        asking = as_matrix(block["embedding"], dimension)
        query_ids = block["id"].to_numpy()
        rough = squared_distances(asking - origin, points - origin)
        rounding = 1e-12 * rough.max(axis=1)
        own = query_ids[:, None] == ids
        rough[own] = np.inf
        last = min(k, len(ids)) - 1
        limit = np.partition(rough, last, axis=1)[:, last] + rounding
        shortlist = np.argwhere(~(rough > limit[:, None]) & ~own)
        for query, entry in (
            shortlist[part].T for part in row_blocks(len(shortlist), dimension)
        ):
            scores = np.linalg.norm(asking[query] - points[entry], axis=1)
            yield query_ids[query], ids[entry], scores, leaves[entry]


def _keep_top_k(matches: Iterable[Columns], k: int) -> Iterator[Columns]:
    """Gather matches up to a bound, and send on only each query's best ``k`` of them."""

    def best_of(pending: list[Columns]) -> Columns:
        query_ids, ids, scores, _ = columns = [
            np.concatenate(parts) for parts in zip(*pending)
        ]
        order = np.lexsort((ids, scores, query_ids))
        starts = run_starts(query_ids[order])
        ranks = np.arange(len(order)) - np.repeat(
            starts, np.diff(starts, append=len(order))
        )
        return [column[order[ranks < k]] for column in columns]

    pending, count = [], 0
    for found in matches:
        pending.append(found)
        count += len(found[0])
        if count >= _MAX_PENDING_MATCHES:
            yield best_of(pending)
            pending, count = [], 0
    if pending:
        yield best_of(pending)


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    return top_k(matches, ["query_id"], ["score", "vec_id"], k, "rank")


def find_exact_neighbours(
    index: VectorIndex, queries: pa.RecordBatch, k: int
) -> DataFrame:
    """Hold a bounded batch of queries against every entry of the index."""
    shared = index.entries.sparkSession.sparkContext.broadcast(queries)
    dimension = index.dimension

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        found = (
            each
            for batch in batches
            for each in _find_nearest_entries(shared.value, batch, dimension, k)
        )
        return _keep_top_k(found, k)

    return _rank_matches(map_batches(index.entries, scan, _MATCH_SCHEMA), k)


def calibrate_probe_count(
    index: VectorIndex, queries: Vectors, k: int, recall: float, trials: int
) -> int:
    """Widen the search until, on ``trials`` queries, it beats ``recall`` by two standard errors.

    Returns the number of leaves to visit.
    """
    drawn = bounded_sample(queries.rows, "id", trials, queries.count).toArrow()
    if not drawn.num_rows:
        return 1
    (batch,), (tree, _) = drawn.combine_chunks().to_batches(), index.layout.value
    truth = (
        find_exact_neighbours(index, batch, k)
        .groupBy("query_id")
        .agg(collect_list("leaf"))
    )
    points = dict(
        zip(batch["id"].to_pylist(), as_matrix(batch["embedding"], index.dimension))
    )
    curves = []
    for query_id, leaves in truth.collect():
        shares = np.bincount(leaves, minlength=len(tree.centres)) / len(leaves)
        curves.append(shares[list(tree.best_bin_first(points[query_id]))].cumsum())
    if not curves:
        return 1
    mean = np.mean(curves, axis=0)
    error = np.std(curves, axis=0) / math.sqrt(len(curves))
    visits = int(np.argmax(mean - 2 * error >= recall - 1e-9)) + 1
    log.info(
        "visiting %d of %d leaves, for a recall of %.3f",
        visits,
        len(mean),
        mean[visits - 1],
    )
    return visits


def _route_queries(
    batches: Iterator[pa.RecordBatch], layout: Broadcast, visits: int, k: int
) -> Iterator[Columns]:
    """Yield each query for ``visits`` leaves, and for more while those hold too few vectors."""
    tree, sizes = layout.value
    for batch in batches:
        for row, query in enumerate(
            as_matrix(batch["embedding"], tree.centres.shape[1])
        ):
            leaves, reached = [], 0
            for leaf in tree.best_bin_first(query):
                leaves.append(leaf)
                reached += sizes.get(leaf, 0)
                if len(leaves) >= visits and reached > k:
                    break
            yield leaves, *batch.take(np.full(len(leaves), row)).columns


def _search_tiles(tiles: Iterator[Tile], dimension: int, k: int) -> Iterator[Columns]:
    meetings = (
        (tile.rows[left], tile.rows[right])
        for tile in tiles
        for left, right in tile.meetings
    )
    return _keep_top_k(
        (
            each
            for sides in meetings
            for each in _find_nearest_entries(*sides, dimension, k)
        ),
        k,
    )


def find_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = NEIGHBOURS,
    recall: float = TARGET_RECALL,
    calibration_queries: int = CALIBRATION_QUERIES,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's ``k`` nearest found.

    The score is the Euclidean distance in double precision. Ties go to the lower id, and a query
    never finds its own id. With fewer than ``k`` other vectors, it finds them all.

    In the index as among the queries, a vector takes no part if it is null or zero, has a null or
    non-finite component, lacks an id or is not of the index's length. Rows that repeat an id count
    once, with the greatest of their vectors. Other columns are ignored, and an empty table on
    either side gives an empty result.
    """
    asking = select_valid_vectors(queries, index.dimension)
    visits = calibrate_probe_count(index, asking, k, recall, calibration_queries)
    routing = partial(_route_queries, layout=index.layout, visits=visits, k=k)
    probes = map_batches(asking.rows, routing, f"group long, id long, {asking.column}")
    members = probes.withColumn("side", lit(_QUERY)).unionByName(
        index.entries.withColumn("side", lit(_INDEXED))
    )
    search = partial(_search_tiles, dimension=index.dimension, k=k)
    matches = map_tiles(members, search, _MATCH_SCHEMA, block_vectors)
    return _rank_matches(matches, k).select("query_id", "rank", "vec_id", "score")
