"""Deduplicate embeddings by cosine similarity, keeping one vector per group.

Spherical k-means partitions the vectors into cells and recursively splits oversized ones, so cells
stay small at any table size. Similarities are computed within each cell by blocked matrix
multiplication. Similar vectors can fall on opposite sides of a cell boundary, so a vector near a
boundary is assigned to both cells, and each pair is counted only in the first cell it shares.
Links are counted and reduced to components there, without materializing the full edge list.

Vectors within half the threshold angle of a centroid are all linked to each other. This *core* is
only counted, so a large group of duplicates, which attracts a centroid, needs no pairwise
comparisons among its own members.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, pmod, size, when, xxhash64

from fleetledger.llm.arrays import (
    salt_hashes,
    min_component_ids,
    mix64,
    lengths_to_offsets,
    parent_indices,
    ranges,
)
from fleetledger.llm.batches import (
    Columns,
    flatten_lists,
    list_array,
    map_batches,
    iter_sorted_groups,
)
from fleetledger.llm.tiles import FIRST, MEETS_ALL, SECOND, Tile, map_tiles
from fleetledger.llm.vectors import (
    Vectors,
    as_matrix,
    k_means,
    normalize_rows,
    select_valid_vectors,
)
from fleetledger.operators.graph import connected_components
from fleetledger.operators.joins import broadcast_if_small, join_on
from fleetledger.operators.rows import count_by, union_all
from fleetledger.workspace import stage

COSINE_THRESHOLD = 0.95

_CORE_SIDE = FIRST
_SAMPLE_PER_CELL = 32
_SEED_CANDIDATES = 8


@dataclass(frozen=True)
class CellConfig:
    """Settings for partitioning vectors into cells.

    A cell is split into at most ``branching`` child cells, fitted on about ``sample_size`` of its
    vectors, and children larger than ``cell_size`` are split again. A vector is also assigned to a
    neighbouring cell if the boundary is within ``reach`` standard deviations of a link's length.
    The default misses fewer than one in 1,000 links exactly at the threshold; an infinite reach
    misses none. Each task compares two blocks of about ``block_size`` vectors at a time.
    """

    branching: int = 256
    sample_size: int = 8192
    cell_size: int = 8192
    reach: float = 1.75
    block_size: int = 1024


def _deduplicate_centroids(centroids: np.ndarray, cosine: float) -> np.ndarray:
    """Drop centroids similar to an earlier one, so duplicate vectors land in a single cell."""
    return centroids[~np.tril(centroids @ centroids.T >= cosine, -1).any(axis=1)]


def _fit_centroids(
    batches: Iterator[pa.RecordBatch], dimension: int, cosine: float, branching: int
) -> Iterator[Columns]:
    """Yield the centroids fitted on each cell's sample, which must be in random order."""
    for sample in iter_sorted_groups(batches, ["group"]):
        points = normalize_rows(as_matrix(sample["embedding"], dimension))
        n_clusters = min(branching, 1 + len(points) // _SAMPLE_PER_CELL)
        seeds = _deduplicate_centroids(points[: _SEED_CANDIDATES * n_clusters], cosine)[
            :n_clusters
        ]
        centroids = _deduplicate_centroids(
            k_means(points, seeds, spherical=True), cosine
        )
        yield sample["group"][:1], [centroids.astype(np.float32).tobytes()]


def _assign_to_cells(
    tiles: Iterator[Tile], dimension: int, cosine: float, reach: float
) -> Iterator[Columns]:
    """Yield a row per vector and assigned child cell, listing its ``earlier`` assignments."""
    # If a link crosses a boundary, one endpoint is within half the link's length of that boundary.
    margin = math.sqrt(2 - 2 * cosine) * min(0.5, reach / math.sqrt(dimension))
    core_cosine = math.sqrt((1 + cosine) / 2) + 1e-12
    for tile in (tile for tile in tiles if tile.meetings):
        flat = np.frombuffer(tile.rows["centres"][0].as_py(), np.float32)
        rows = tile.rows[1:]
        centroids = normalize_rows(flat.astype(np.float64).reshape(-1, dimension))
        distances = np.sqrt(np.maximum(2 - 2 * centroids @ centroids.T, 0))
        cosines = normalize_rows(as_matrix(rows["embedding"], dimension)) @ centroids.T
        gaps = cosines.max(axis=1, keepdims=True) - cosines
        row_idx, cluster = np.nonzero(
            gaps <= margin * distances[cosines.argmax(axis=1)] + 1e-12
        )

        cell_ids = mix64(
            salt_hashes(cluster + 1, rows["group"].to_numpy().view(np.uint64)[0])
        ).view(np.int64)
        first_idx = row_idx.searchsorted(row_idx)
        n_earlier = np.arange(len(row_idx)) - first_idx
        earlier = list_array(
            cell_ids[ranges(first_idx, n_earlier)], lengths_to_offsets(n_earlier)
        )
        columns = (
            rows.select(["id", "embedding", "passed", "parent_size"])
            .take(row_idx)
            .columns
        )
        yield cell_ids, cosines[row_idx, cluster] >= core_cosine, earlier, *columns


def _split_cells(
    members: DataFrame, vectors: Vectors, cosine: float, rules: CellConfig
) -> DataFrame:
    """Split each cell (``group``) into child cells. ``passed`` lists a vector's earlier cells."""
    cell_sizes = broadcast_if_small(
        stage(count_by(members, ["group", "side"], "parent_size"))
    )
    with_sizes = members.drop("parent_size").join(cell_sizes, ["group", "side"])
    # Sample the core separately so that a very large core cannot dominate the sample.
    sample = (
        with_sizes.filter(pmod(xxhash64("id"), "parent_size") < rules.sample_size)
        .select("group", "id", "embedding")
        .repartition("group")
        .sortWithinPartitions("group", xxhash64("group", "id"))
    )
    common_kwargs = {"dimension": vectors.dimension, "cosine": cosine}
    fit = partial(_fit_centroids, branching=rules.branching, **common_kwargs)
    centroids = stage(map_batches(sample, fit, "group long, centres binary"))
    tile_inputs = [
        with_sizes.withColumn("side", lit(SECOND)),
        centroids.withColumns({"side": lit(FIRST), "id": col("group")}),
    ]
    assigned = map_tiles(
        union_all(tile_inputs),
        partial(_assign_to_cells, reach=rules.reach, **common_kwargs),
        f"group long, central boolean, earlier array<long>, id long, {vectors.column}, "
        "passed array<long>, parent_size long",
        rules.block_size,
    )
    in_core = col("central") & (size("passed") == 0)
    return stage(
        assigned.withColumn("passed", concat("passed", "earlier"))
        .withColumn("side", when(in_core, _CORE_SIDE).otherwise(MEETS_ALL))
        .drop("central", "earlier")
    )


def partition_into_cells(
    vectors: Vectors, cosine: float, rules: CellConfig
) -> list[DataFrame]:
    """Return the members of the leaf cells, as one DataFrame per level.

    An oversized cell stays a leaf if the last split did not halve it: its vectors are too close.
    """
    # All vectors start in cell 0. A literal 0 would be constant-folded, leaving no join key.
    members = vectors.rows.selectExpr(
        "*",
        "id % 1 AS group",
        f"{MEETS_ALL} AS side",
        "CAST(array() AS array<long>) AS passed",
    )
    levels = []
    while True:
        members = _split_cells(members, vectors, cosine, rules)
        oversized_cells = stage(
            members.filter(col("side") == MEETS_ALL)
            .groupBy("group")
            .agg(count("*").alias("size"), F.max("parent_size").alias("parent_size"))
            .filter(f"size > {rules.cell_size} AND 2 * size <= parent_size")
        )
        if oversized_cells.isEmpty():
            return [*levels, members]
        oversized_cells = broadcast_if_small(oversized_cells)
        levels.append(members.join(oversized_cells, "group", "anti"))
        members = members.join(oversized_cells, "group", "semi")


def _shares_earlier_cell(
    earlier_cells: pa.ListArray, left: slice, right: slice
) -> np.ndarray:
    """Return a boolean mask of the pairs that share an earlier cell."""
    cell_ids, offsets = flatten_lists(earlier_cells)
    distinct_cells, cell_idx = np.unique(cell_ids, return_inverse=True)
    membership = np.zeros((len(earlier_cells), len(distinct_cells)), np.float32)
    membership[parent_indices(offsets), cell_idx] = 1
    return membership[left] @ membership[right].T > 0


def _link_similar_vectors(
    tiles: Iterator[Tile], dimension: int, cosine: float
) -> Iterator[Columns]:
    """Yield each linked vector's id, link count and lowest connected id within the tile."""
    for tile in tiles:
        ids = tile.rows["id"].to_numpy()
        normed = normalize_rows(as_matrix(tile.rows["embedding"], dimension))
        for left, right in tile.meetings:
            linked = np.triu(
                normed[left] @ normed[right].T >= cosine, left.start - right.start + 1
            )
            if linked.any():
                linked &= ~_shares_earlier_cell(tile.rows["passed"], left, right)
                pairs = np.argwhere(linked) + (left.start, right.start)
                degree = np.bincount(pairs.ravel("K"), minlength=len(ids))
                yield ids[degree > 0], degree[degree > 0], min_component_ids(
                    ids, *pairs.T
                )[degree > 0]


def _find_core_links(members: DataFrame) -> DataFrame:
    core = members.filter(col("side") == _CORE_SIDE).select("group", "id")
    core_stats = core.groupBy("group").agg(
        (count("*") - 1).alias("links"), F.min("id").alias("lowest")
    )
    return join_on(core, core_stats, ["group"]).filter("links > 0").drop("group")


def group_similar_embeddings(
    embeddings: DataFrame,
    cosine: float = COSINE_THRESHOLD,
    rules: CellConfig = CellConfig(),
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    Two vectors are linked if their cosine similarity, in double precision, is at least ``cosine``.
    Each connected component is identified by its lowest id, which is the one kept. Sampling is
    only used to fit the centroids; every vector is assigned and compared.

    A vector has no links if it is null or zero, has a null or non-finite element, or does not
    match the table's usual dimension. A row with a null id has no links and a null component.
    Rows with the same id are deduplicated to their maximum vector and share its result. Other
    columns are ignored, and empty input returns an empty DataFrame.
    """
    vectors = select_valid_vectors(embeddings)
    members = union_all(partition_into_cells(vectors, cosine, rules)).drop(
        "parent_size"
    )
    tile_links = map_tiles(
        members,
        partial(_link_similar_vectors, dimension=vectors.dimension, cosine=cosine),
        "id long, links long, lowest long",
        rules.block_size,
    )
    all_links = stage(tile_links.unionByName(_find_core_links(members)))
    link_counts = all_links.groupBy(col("id").alias("vec_id")).agg(
        F.sum("links").alias("links")
    )
    components = connected_components(
        all_links.selectExpr("id AS source", "lowest AS target")
    )
    linked_vectors = link_counts.join(
        components.withColumnRenamed("node", "vec_id"), "vec_id"
    )
    return join_on(embeddings.select("vec_id"), linked_vectors, ["vec_id"]).selectExpr(
        "vec_id",
        "coalesce(links, 0) AS n_links",
        "coalesce(component, vec_id) AS component_id",
        "coalesce(component = vec_id, true) AS kept",
    )
