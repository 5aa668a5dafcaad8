"""Connected components and shortest paths, using only joins and aggregations at any scale.

The ``scope`` columns identify independent graphs that are processed together; an empty scope means
a single graph. Each iteration is checkpointed to shared storage, so losing an executor recomputes
at most one iteration.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from fleetledger.operators.joins import anti_join, join_on, semi_join
from fleetledger.operators.rows import count_by
from fleetledger.workspace import stage


def _symmetrize_edges(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    return edges.selectExpr(
        *scope, "stack(2, source, target, target, source) AS (node, target)"
    )


def _contract_stars(
    edges: DataFrame, min_neighbours: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Run one large-star and one small-star step on edges directed from higher to lower nodes."""
    parents = min_neighbours.filter("lowest < node").selectExpr(
        *scope, "node AS target", "lowest"
    )
    rewired_edges = join_on(edges, parents, [*scope, "target"]).selectExpr(
        *scope, "source", "coalesce(lowest, target) AS target"
    )
    centres = rewired_edges.groupBy(*scope, "source").agg(
        F.min("target").alias("centre")
    )
    return (
        join_on(rewired_edges, centres, [*scope, "source"])
        .selectExpr(
            *scope, "if(target = centre, source, target) AS source", "centre AS target"
        )
        .distinct()
    )


def connected_components(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Label each ``node`` of the undirected edges ``source``-``target`` with its ``component``.

    The component ID is its minimum node ID. Edges are rewired towards that node until every
    component is a star (Kiveris et al., SoCC 2014). The edge count never grows, and even a path
    graph converges in a logarithmic number of iterations.
    """
    edges = edges.selectExpr(
        *scope, "greatest(source, target) AS source", "least(source, target) AS target"
    )
    while True:
        edges = stage(edges)
        neighbours = (
            _symmetrize_edges(edges, scope)
            .groupBy(*scope, "node")
            .agg(F.min("target").alias("lowest"), F.max("target").alias("highest"))
        )
        if not neighbours.filter("lowest < node AND lowest != highest").count():
            return neighbours.selectExpr(
                *scope, "node", "least(node, lowest) AS component"
            )
        edges = _contract_stars(edges, neighbours, scope)


def _compress_paths(
    edges: DataFrame, seeds: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Connect each non-seed ``node`` to the next seed or branch node, ``length`` hops away.

    Edges into leaves are pruned first. Along the remaining degree-2 chains, pointer jumping doubles
    the arc length in each iteration. Cycles with no seed or branch node have no exit and are dropped.
    """
    node_key = [*scope, "node"]
    target_key = [*scope, "target"]
    adjacency = _symmetrize_edges(edges.filter("source != target"), scope).distinct()
    adjacency = stage(anti_join(adjacency, seeds, node_key))
    leaves = (
        count_by(adjacency, node_key, "ways")
        .filter("ways = 1")
        .withColumnRenamed("node", "target")
    )
    adjacency = join_on(adjacency, leaves, target_key, "anti")
    degrees = count_by(adjacency, node_key, "ways").withColumnRenamed("node", "target")
    arcs = adjacency.join(degrees, target_key, "left").selectExpr(
        *node_key,
        "target AS via",
        "node AS last",
        "target",
        "1 AS length",
        "ways <=> 2 AS passing",
    )
    previous_active_count = None
    while True:
        arcs = stage(arcs)
        # An arc from a leaf can extend in two directions, so deduplicate to count it once.
        active_count = (
            arcs.filter("passing").select(*node_key, "via").distinct().count()
        )
        if active_count in (0, previous_active_count):
            return arcs.filter("NOT passing").select(*node_key, "target", "length")
        previous_active_count = active_count
        chain_nodes = arcs.filter("passing").selectExpr(*scope, "target AS node")
        next_arcs = semi_join(arcs, chain_nodes, node_key).select(
            *[col(column).alias(f"onward_{column}") for column in arcs.columns]
        )
        join_conditions = [f"`{column}` <=> `onward_{column}`" for column in scope]
        join_conditions += ["target = onward_node", "last != onward_via", "passing"]
        arcs = arcs.join(
            next_arcs, expr(" AND ".join(join_conditions)), "left"
        ).selectExpr(
            *node_key,
            "via",
            "coalesce(onward_last, last) AS last",
            "coalesce(onward_target, target) AS target",
            "length + coalesce(onward_length, 0) AS length",
            "coalesce(onward_passing, false) AS passing",
        )


def nearest_seeds(
    edges: DataFrame, seeds: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return each reachable ``node`` with its nearest seed's ``origin`` and ``distance``.

    ``edges`` are undirected ``source``-``target`` pairs. ``seeds`` has one ``origin`` per ``node``;
    ties are broken by lowest origin. Seeds are excluded from the result. Chains are first collapsed
    by pointer jumping, so the search takes one iteration per branch node rather than per edge.
    """
    node_key = [*scope, "node"]
    arcs = _compress_paths(edges, seeds, scope)
    best_paths = seeds.selectExpr(
        *node_key, "struct(0 AS distance, origin) AS way", "true AS improved"
    )
    while True:
        frontier = best_paths.filter("improved").selectExpr(
            *scope, "node AS target", "way"
        )
        candidate_paths = join_on(
            arcs, frontier, [*scope, "target"], "inner"
        ).selectExpr(
            *node_key,
            "struct(way.distance + length AS distance, way.origin) AS way",
            "true AS improved",
        )
        best_paths = stage(
            best_paths.withColumn("improved", lit(False))
            .unionByName(candidate_paths)
            .groupBy(*node_key)
            .agg(F.min(struct("way", "improved")).alias("best"))
            .select(*node_key, "best.*")
        )
        if best_paths.filter("improved").isEmpty():
            return best_paths.filter("way.distance > 0").select(
                *node_key, "way.origin", "way.distance"
            )
