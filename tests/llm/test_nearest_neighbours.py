"""Test that the tree search meets its recall target against brute force and returns exact distances."""

import numpy as np
import pytest

from fleetledger.llm.kmeans_tree import KMeansTree
from fleetledger.llm.nearest_neighbours import (
    build_index,
    calibrate_probe_count,
    find_neighbours,
)
from fleetledger.llm.queries import nearest_embeddings
from fleetledger.llm.vectors import select_valid_vectors
from tests.comparing import fetch_sql_rows, collect_sorted_tuples
from tests.llm.corpus import make_embeddings_df, make_invalid_vectors


def check_and_compute_recall(neighbours, vectors, query_ids):
    """Validate ranks and scores, and return recall@10 against a brute-force search."""
    hits = 0
    assert len(neighbours) == 10 * len(query_ids)
    for i, query_id in enumerate(query_ids):
        result_query_ids, ranks, neighbour_ids, scores = zip(
            *neighbours[10 * i : 10 * i + 10]
        )
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        assert {*result_query_ids} == {query_id} and ranks == tuple(range(1, 11))
        assert scores == pytest.approx(distances[list(neighbour_ids)], rel=1e-12)
        assert [*zip(scores, neighbour_ids)] == sorted(zip(scores, neighbour_ids))
        hits += len({*neighbour_ids} & {*np.argsort(distances, kind="stable")[:10]})
    return hits / len(neighbours)


def test_traversal_starts_at_assigned_leaf_and_visits_all_leaves():
    points = np.random.default_rng(0).normal(size=(600, 5))
    tree = KMeansTree.fit(points, branching=4, leaf_size=10)
    leaves = tree.leaves_of(points)
    assert len(tree.children) > 5 and np.bincount(leaves).max() <= 10
    for point, leaf in zip(points[:20], leaves):
        visited = list(tree.best_bin_first(point))
        assert (
            visited[0] == leaf
            and len(visited) == len({*visited})
            and {*visited} >= {*leaves}
        )


def test_clustered_vectors_reach_target_recall_with_few_probes(spark):
    rng = np.random.default_rng(1)
    vectors = 3 * rng.normal(size=(40, 16))[rng.integers(0, 40, 4_000)]
    vectors += rng.normal(size=vectors.shape)
    embeddings_df = make_embeddings_df(spark, vectors)
    index = build_index(embeddings_df, sample_size=1_500)
    queries_df = embeddings_df.filter("vec_id % 10 = 0")
    assert index.entries.count() == len(vectors)
    assert (
        calibrate_probe_count(index, select_valid_vectors(queries_df), 10, 0.95, 64)
        < len(index.layout.value[1]) / 5
    )
    neighbours = collect_sorted_tuples(
        find_neighbours(index, queries_df, calibration_queries=64)
    )
    assert check_and_compute_recall(neighbours, vectors, range(0, 4_000, 10)) >= 0.93


def test_breaks_ties_by_lowest_id_in_oversized_leaf(spark, without_broadcasts):
    vectors = np.random.default_rng(2).normal(size=(300, 4)) + 1e6
    vectors[::2] = vectors[0]
    embeddings_df = make_embeddings_df(spark, vectors)
    neighbours_df = find_neighbours(
        build_index(embeddings_df),
        embeddings_df.filter("vec_id % 4 = 0"),
        block_vectors=16,
    )
    assert (
        check_and_compute_recall(
            collect_sorted_tuples(neighbours_df), vectors, range(0, 300, 4)
        )
        == 1
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [(1, [1.0, 0.0, 0.0])] * 2 + [(2, [4.0, 4.0, 0.0]), (3, [1.0, 0.0, 2.0])]
    embeddings_df = make_embeddings_df(
        spark, [*rows, (None, [1.0] * 3), *enumerate(make_invalid_vectors(3), 10)]
    )
    index = build_index(embeddings_df)
    neighbours_df = find_neighbours(
        index, embeddings_df.filter("vec_id IS NULL OR vec_id NOT IN (2, 3)")
    )
    assert collect_sorted_tuples(neighbours_df) == [(1, 1, 3, 2.0), (1, 2, 2, 5.0)]
    assert find_neighbours(index, make_embeddings_df(spark, [])).collect() == []


def test_handles_empty_index(spark):
    index = build_index(make_embeddings_df(spark, []))
    assert find_neighbours(index, make_embeddings_df(spark, [[1.0]])).collect() == []


def test_recall_on_sample_data(spark, large_sample_dir):
    embedding_rows = fetch_sql_rows(
        large_sample_dir, "SELECT embedding FROM embeddings ORDER BY vec_id"
    )
    vectors = np.array(embedding_rows)[:, 0]
    neighbours = collect_sorted_tuples(nearest_embeddings(spark, large_sample_dir))
    assert (
        check_and_compute_recall(neighbours, vectors, range(0, len(vectors), 100))
        >= 0.95
    )
