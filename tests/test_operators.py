"""Test the generic operators against brute-force reference implementations in plain Python."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import permutations, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from fleetledger.operators import graph
from fleetledger.operators.graph import connected_components, nearest_seeds
from fleetledger.operators.heavy_hitters import lossy_counts
from fleetledger.operators.itemsets import greedy_cover, mine_pair_rules
from fleetledger.operators.joins import fan_out_join
from fleetledger.operators.ranking import block_id, exclusive_cumsum
from fleetledger.operators.rows import keep_first
from fleetledger.operators.sampling import stratified_sample
from fleetledger.operators.set_similarity import top_k_similar
from fleetledger.workspace import stage
from tests.comparing import executed_plan, collect_sorted_tuples

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)
small_or_null = st.none() | st.integers(0, 2)
keyed_values = st.dictionaries(
    st.integers(-20, 20), st.tuples(small_or_null, small_or_null), min_size=5
)


def make_keyed_df(spark, rows):
    return spark.createDataFrame(
        [(n, *row) for n, row in rows.items()], "arrival_no long, key long, value long"
    )


@few_examples
@given(keyed_values)
def test_keep_first_returns_entire_first_row_per_key(spark, rows):
    expected = {
        key: (key, arrival_no, value)
        for arrival_no, (key, value) in sorted(rows.items(), reverse=True)
    }
    assert set(
        collect_sorted_tuples(keep_first(make_keyed_df(spark, rows), ["key"]))
    ) == set(expected.values())


@few_examples
@given(keyed_values, st.booleans())
def test_exclusive_cumsum_accumulates_across_block_boundaries(spark, rows, descending):
    cumsum_df = exclusive_cumsum(
        make_keyed_df(spark, rows),
        ["key"],
        [block_id("arrival_no", 2)],
        ["arrival_no"],
        descending,
        total=col("value"),
    )
    sign = -1 if descending else 1
    assert dict(collect_sorted_tuples(cumsum_df, "arrival_no", "total")) == {
        arrival_no: sum(
            v or 0
            for n, (k, v) in rows.items()
            if k == key and sign * n < sign * arrival_no
        )
        for arrival_no, (key, _) in rows.items()
    }


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_join_does_not_drop_or_duplicate_rows(spark, how, nulls_match):
    left = [(key, n) for n, key in enumerate([1] * 5 + [2, 3, None, None])]
    right = [(key, n) for n, key in enumerate([1] * 9 + [2, 4] + [None] * 4)]
    expected = []
    for key, left_id in left:
        matches = [
            n
            for right_key, n in right
            if right_key == key and (key is not None or nulls_match)
        ]
        expected += [
            (key, left_id, n) for n in matches or ([None] if how == "left" else [])
        ]
    joined_df = fan_out_join(
        spark.createDataFrame(left, "key long, own long"),
        spark.createDataFrame(right, "key long, partner long"),
        ["key"],
        how,
        nulls_match,
        partners_per_salt=1,
    )
    assert Counter(collect_sorted_tuples(joined_df)) == Counter(expected)


def edit_distance(left, right):
    if not left or not right:
        return len(left + right)
    if left[0] == right[0]:
        return edit_distance(left[1:], right[1:])
    return 1 + min(
        edit_distance(*suffixes)
        for suffixes in [(left[1:], right), (left, right[1:]), (left[1:], right[1:])]
    )


def compute_shortest_distances(edges, start):
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in [b for a, b in edges if a == node] + [
            a for a, b in edges if b == node
        ]:
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def make_graphs(path_length):
    """Return edge lists by scope, with node IDs that overlap across scopes.

    The graphs are a random graph with a hub, a path with shuffled IDs, and a small graph.
    """
    rng = random.Random(3)
    path = rng.sample(range(path_length), path_length)
    random_edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [
        (7, n) for n in range(60, 80)
    ]
    return {1: random_edges, 2: list(zip(path, path[1:])), 3: [(0, 1), (1, 0), (5, 5)]}


def make_edges_df(spark, edges_by_scope):
    rows = [(scope, *edge) for scope, edges in edges_by_scope.items() for edge in edges]
    return spark.createDataFrame(rows, "scope long, source long, target long")


@pytest.fixture
def passes(monkeypatch):
    """Capture the DataFrames staged by the graph operators, one per iteration."""
    staged_dfs = []
    monkeypatch.setattr(graph, "stage", lambda df: staged_dfs.append(df) or stage(df))
    return staged_dfs


def test_connected_components_converges_in_few_iterations_on_long_path(spark, passes):
    edges_by_scope = make_graphs(1_000)
    components_df = connected_components(
        make_edges_df(spark, edges_by_scope), ["scope"]
    )
    expected = {}
    for scope, edges in edges_by_scope.items():
        for node in sorted({endpoint for edge in edges for endpoint in edge}):
            if (scope, node) not in expected:
                expected |= {
                    (scope, member): node
                    for member in compute_shortest_distances(edges, node)
                }
    assert collect_sorted_tuples(components_df) == sorted(
        (*node, min_id) for node, min_id in expected.items()
    )
    assert len(passes) <= 12
    assert not re.search("Python|Arrow", executed_plan(passes[-1]))


def test_nearest_seeds_converges_in_few_iterations_on_long_path(spark, passes):
    edges_by_scope = make_graphs(1_000)
    origins = {0: 900, 3: 800, 8: 850}
    edges_by_scope[4] = edges_by_scope[2] + [
        (node, node + 5_000) for node in range(1_000)
    ]
    edges_by_scope[5] = [
        (10, 11),
        (11, 12),
        (12, 10),
        (12, 13),
        (0, 1),
        (1, 2),
        (2, 4),
        (4, 1),
    ]
    nearest = {}
    for (scope, edges), (seed, origin) in product(
        edges_by_scope.items(), origins.items()
    ):
        for node, distance in compute_shortest_distances(edges, seed).items():
            nearest[scope, node] = min(
                (distance, origin), nearest.get((scope, node), (math.inf,))
            )
    seeds_df = spark.createDataFrame(
        [(scope, *seed) for scope, seed in product(edges_by_scope, origins.items())],
        "scope long, node long, origin long",
    )
    assert collect_sorted_tuples(
        nearest_seeds(make_edges_df(spark, edges_by_scope), seeds_df, ["scope"])
    ) == sorted(
        (*node, origin, distance)
        for node, (distance, origin) in nearest.items()
        if distance
    )
    assert len(passes) <= 20


@pytest.fixture(scope="module")
def baskets():
    rng = random.Random(5)
    small_baskets = [set(rng.sample(range(12), rng.randint(1, 5))) for _ in range(60)]
    return (
        small_baskets
        + small_baskets[:5]
        + [set(range(150)), set(range(20, 170)), {500}]
    )


def make_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return spark.createDataFrame(rows, "basket long, item long")


def test_pair_rules_are_complete_for_large_baskets(spark, baskets):
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    rules_df = mine_pair_rules(
        make_basket_items_df(spark, baskets), ["basket"], "item", 2, 0.01, 0.4
    )
    assert collect_sorted_tuples(
        rules_df, "antecedent", "consequent", "pair_count"
    ) == sorted(
        (*pair, count)
        for pair, count in pair_counts.items()
        if count >= 2 and count / item_counts[pair[0]] >= 0.4
    )


def test_greedy_cover_stops_when_all_baskets_are_covered(spark, baskets):
    expected, uncovered = [], baskets
    while uncovered:
        counts = Counter(item for basket in uncovered for item in basket)
        expected.append(min(counts.items(), key=lambda pick: (-pick[1], pick[0])))
        uncovered = [basket for basket in uncovered if expected[-1][0] not in basket]
    picks = collect_sorted_tuples(
        greedy_cover(make_basket_items_df(spark, baskets), ["basket"], "item", picks=50)
    )
    assert [pick[1:3] for pick in picks] == expected
    assert picks[-1][3:] == (len(baskets), 1.0)


def test_top_k_similar_finds_near_duplicates_with_many_shuffle_partitions(
    spark, settings
):
    settings(
        {
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    # Baskets come in consecutive pairs that share 18 of their 20 items.
    items_df = spark.range(40_000).selectExpr(
        "id DIV 20 AS basket",
        "pmod(hash(id DIV IF(id % 20 < 18, 40, 20), id % 20), 700) AS item",
    )
    top_matches_df = top_k_similar(items_df, "basket", "item", 1)
    assert top_matches_df.filter("basket DIV 2 = peer DIV 2").count() >= 0.99 * 2_000


def test_similarities_stay_exact_when_sets_are_sharded(spark, baskets):
    similar_df = top_k_similar(
        make_basket_items_df(spark, baskets), "basket", "item", 3, items_per_shard=40
    )
    peers_by_basket = defaultdict(list)
    for basket_id, _, peer, similarity in collect_sorted_tuples(
        similar_df, "basket", "peer_rank", "peer", "similarity"
    ):
        assert (
            similarity
            == len(baskets[basket_id] & baskets[peer])
            / len(baskets[basket_id] | baskets[peer])
            > 0
        )
        peers_by_basket[basket_id].append((-similarity, peer))
    assert all(
        peers == sorted(set(peers)) and len(peers) <= 3
        for peers in peers_by_basket.values()
    )
    assert peers_by_basket[0][0][0] == -1.0 and len(baskets) - 1 not in peers_by_basket


def test_lossy_counts_stay_within_error_bound(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "200"})
    df = spark.range(0, 20_000, 1, 3).selectExpr(
        "nullif(bigint(5000 / (1 + pmod(hash(id), 5000))), 2) AS value"
    )
    exact_counts = Counter(str(value) for (value,) in df.collect() if value is not None)
    estimates = dict(
        lossy_counts(df, "value", 0.01, rows_per_chunk=1_000)
        .groupBy("value")
        .sum()
        .collect()
    )
    assert estimates.pop(None) == exact_counts.total()
    assert len(estimates) < len(exact_counts) / 3
    assert all(
        0 <= count - estimates.get(value, 0) <= 0.01 * exact_counts.total()
        for value, count in exact_counts.items()
    )


def test_stratified_sample_is_uniform_within_each_stratum(spark):
    df = spark.range(7 * 3_000).selectExpr("id", "id DIV 7 AS stratum")
    sample = stratified_sample(df, ["stratum"], "id", one_in=5, seed=0).collect()
    assert set(Counter(row.stratum for row in sample).values()) == {2}
    position_counts = Counter(row.id % 7 for row in sample)
    assert [
        position_counts[position] / 3_000 for position in range(7)
    ] == pytest.approx([2 / 7] * 7, abs=0.03)
