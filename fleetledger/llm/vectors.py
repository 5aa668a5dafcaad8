"""Embedding validation, matrix helpers and k-means clustering for building vector indexes."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    col,
    expr,
    greatest,
)

from fleetledger.llm.samples import bounded_sample
from fleetledger.operators.rows import count_by, filter_not_null
from fleetledger.workspace import stage

_KMEANS_ITERATIONS = 10
_MAX_PRODUCT_ENTRIES = 2**21


@dataclass(frozen=True)
class Vectors:
    """Validated ``id`` and ``embedding`` rows, with their row count and shared dimension."""

    rows: DataFrame
    count: int
    dimension: int

    @property
    def column(self) -> str:
        """The DDL definition of the ``embedding`` column, for use in a schema string."""
        return f"embedding {dict(self.rows.dtypes)['embedding']}"

    def sample(self, size: int) -> np.ndarray:
        """Collect a deterministic sample of at most ``size`` vectors."""
        sampled = bounded_sample(self.rows, "id", size, self.count).toArrow()
        return as_matrix(sampled["embedding"].combine_chunks(), self.dimension)


def select_valid_vectors(
    embeddings: DataFrame, dimension: int | None = None
) -> Vectors:
    """Keep finite, non-zero vectors without nulls, deduplicated to the greatest vector per id.

    Distance is undefined between vectors of different lengths, so only those of length
    ``dimension`` are kept. It defaults to the most common length, with ties going to the larger.
    """
    length = F.size("embedding")
    max_abs = greatest(array_max("embedding"), -array_min("embedding"))
    # array_contains returns null, not false, if the array holds a null. NaN sorts above infinity.
    has_no_nulls = ~array_contains("embedding", math.inf)
    valid_df = embeddings.select(
        col("vec_id").cast("long").alias("id"), "embedding"
    ).filter(
        col("id").isNotNull() & has_no_nulls & (max_abs > 0) & (max_abs < math.inf)
    )
    if dimension is None:
        length_counts = valid_df.groupBy(length.alias("length")).count()
        dimension = (
            length_counts.agg(expr("max(struct(count, length)).length")).first()[0] or 1
        )
    rows = valid_df.filter(length == dimension)
    duplicate_ids = count_by(
        filter_not_null(embeddings, "vec_id"), ["vec_id"], "rows"
    ).filter("rows > 1")
    if duplicate_ids.count():
        rows = stage(rows.groupBy("id").agg(F.max("embedding").alias("embedding")))
    return Vectors(rows, rows.count(), dimension)


def as_matrix(embeddings: pa.Array, dimension: int) -> np.ndarray:
    """Convert embeddings to a float64 matrix with one row per vector."""
    return embeddings.flatten().to_numpy().astype(np.float64).reshape(-1, dimension)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize rows without overflow or underflow. Zero rows stay zero."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True)
    scaled = matrix / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances via one matrix product, up to rounding error."""
    return (
        (points**2).sum(axis=1)[:, None]
        + (others**2).sum(axis=1)
        - 2 * points @ others.T
    )


def row_blocks(num_rows: int, columns: int) -> list[slice]:
    """Return slices that split a matrix's rows into blocks of bounded size."""
    step = max(1, _MAX_PRODUCT_ENTRIES // max(columns, 1))
    return [slice(start, start + step) for start in range(0, num_rows, step)]


def nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each point."""
    nearest = np.zeros(len(points), np.int64)
    for block in row_blocks(len(points), len(centroids)):
        nearest[block] = squared_distances(points[block], centroids).argmin(axis=1)
    return nearest


def k_means(
    points: np.ndarray, centroids: np.ndarray, spherical: bool = False
) -> np.ndarray:
    """Refine the centroids with Lloyd's algorithm, dropping empty clusters."""
    for _ in range(_KMEANS_ITERATIONS):
        nearest = nearest_centroids(points, centroids)
        order = np.argsort(nearest, kind="stable")
        _, starts, counts = np.unique(
            nearest[order], return_index=True, return_counts=True
        )
        sums = np.add.reduceat(points[order], starts)
        centroids = normalize_rows(sums) if spherical else sums / counts[:, None]
    return centroids
