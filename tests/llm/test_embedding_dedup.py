"""Test embedding deduplication against brute-force pairwise cosine similarity."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from fleetledger.llm.embedding_dedup import (
    CellConfig,
    partition_into_cells,
    group_similar_embeddings,
)
from fleetledger.llm.queries import embedding_duplicates
from fleetledger.llm.sql import EMBEDDING_DUPLICATES_SQL
from fleetledger.llm.tiles import MEETS_ALL
from fleetledger.llm.vectors import select_valid_vectors
from tests.comparing import assert_matches_sql, collect_sorted_tuples
from tests.llm.corpus import (
    find_connected_components,
    make_embeddings_df,
    make_invalid_vectors,
)


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_with_cosine(rng, vectors, cosine):
    """Generate unit vectors with exactly the given cosine similarity to ``vectors``."""
    vectors, noise = l2_normalize(vectors), rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vectors):
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    return [
        (n, adjacency[n].sum() - 1, min_id, n == min_id)
        for n, min_id in enumerate(find_connected_components(adjacency))
    ]


def test_counts_each_pair_once_across_cells_cores_and_tiles(spark, without_broadcasts):
    rng = np.random.default_rng(1)
    duplicates = np.tile(rng.normal(size=4), (100, 1))
    vectors = rng.permutation(
        np.vstack(
            (
                rng.normal(size=(300, 4)),
                duplicates,
                3 * make_vectors_with_cosine(rng, duplicates, 0.98),
            )
        )
    )
    config = CellConfig(branching=6, cell_size=60, block_size=16)
    grouped_df = group_similar_embeddings(
        make_embeddings_df(spark, vectors), rules=config
    )
    assert collect_sorted_tuples(grouped_df) == brute_force_dedup(vectors)


def test_matches_pairs_just_above_threshold_but_not_below_in_high_dimensions(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(1_500, 64))
    above = make_vectors_with_cosine(rng, base[:1_000], 0.9500001)
    below = make_vectors_with_cosine(rng, base[1_000:], 0.9499999)
    embeddings_df = make_embeddings_df(spark, np.vstack((base, above, below)))
    config = CellConfig(sample_size=800, cell_size=250)
    match_counts = [
        row[1]
        for row in collect_sorted_tuples(
            group_similar_embeddings(embeddings_df, rules=config)
        )
    ]
    assert sum(match_counts[:1_000]) >= 995 and sum(match_counts[1_000:1_500]) == 0


def test_splits_oversized_cells_and_assigns_near_duplicates_to_one_core(spark):
    rng = np.random.default_rng(4)
    near_duplicates = make_vectors_with_cosine(
        rng, np.tile(rng.normal(size=200), (1_000, 1)), 0.999
    )
    vectors_df = select_valid_vectors(
        make_embeddings_df(spark, [*near_duplicates, *rng.normal(size=(2_000, 200))])
    )
    levels = partition_into_cells(
        vectors_df, 0.95, CellConfig(branching=16, cell_size=200)
    )
    members = [
        row
        for level in levels
        for row in collect_sorted_tuples(level, "id", "side", "group")
    ]
    assert len(levels) > 1
    assert (
        max(Counter(cell for _, side, cell in members if side == MEETS_ALL).values())
        <= 200
    )
    assert [*Counter(row[1:] for row in members if row[0] < 1_000).values()] == [1_000]


def test_invalid_vectors_have_no_matches(spark):
    invalid_rows = list(enumerate(make_invalid_vectors(3) * 2, 10))
    vector = [1.0, 1.0, 1.0]
    rows = [(1, vector), (1, vector), (2, [1e300] * 3), (3, [1e-300] * 3)]
    rows += [(4, [-1.0] * 3), (None, vector)]
    assert collect_sorted_tuples(
        group_similar_embeddings(make_embeddings_df(spark, rows + invalid_rows))
    ) == [
        (None, 0, None, True),
        *[
            (1, 2, 1, True),
            (1, 2, 1, True),
            (2, 2, 1, False),
            (3, 2, 1, False),
            (4, 0, 4, True),
        ],
        *[(n, 0, n, True) for n, _ in invalid_rows],
    ]


def test_empty_input_returns_no_rows(spark):
    assert group_similar_embeddings(make_embeddings_df(spark, [])).collect() == []


def test_transitive_float32_duplicates_match_sql(spark, tmp_path):
    rng = np.random.default_rng(3)
    vectors = list(rng.normal(size=(200, 8)))
    for _ in range(12):
        vectors.append(make_vectors_with_cosine(rng, vectors[-1], 0.96))
    embeddings = [*(vector.tolist() for vector in vectors), None, [0.0] * 8]
    columns = {
        "vec_id": range(len(embeddings)),
        "embedding": pa.array(embeddings, pa.list_(pa.float32())),
    }
    pq.write_table(pa.table(columns), tmp_path / "embeddings.parquet")
    grouped_df = embedding_duplicates(spark, str(tmp_path))
    assert_matches_sql(grouped_df, tmp_path, EMBEDDING_DUPLICATES_SQL)
