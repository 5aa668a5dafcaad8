"""Approximate nearest neighbours by Jaccard similarity, without an all-pairs comparison."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from fleetledger.operators.joins import join_on
from fleetledger.operators.ranking import rank_by_range, top_k
from fleetledger.workspace import materialize

NUM_SORT_ORDERS = 32
NEIGHBOUR_WINDOW = 2
# MinHash indexes each ordering sorts by, relative to its own index. No two orderings share a pair.
_SORT_OFFSETS = (0, 1, 3, 7)

ITEMS_PER_SHARD = 10_000


def _candidate_pairs(sketches: DataFrame) -> DataFrame:
    """Generate candidates by sorting MinHash sketches in several orders and pairing neighbours.

    More similar sets tend to share a longer prefix, as in an LSH forest (Bawa, Condie and Ganesan,
    WWW 2005). Unlike LSH bucketing, this gives every set the same number of candidates, even when
    many sets are similar or identical. Each ordering is ranked across range partitions, so the
    pairs do not depend on the number of tasks.
    """
    prefix = [
        f"hashes[(ordering + {offset}) % {NUM_SORT_ORDERS}]" for offset in _SORT_OFFSETS
    ]
    replicated = sketches.selectExpr(
        "*", f"explode(sequence(0, {NUM_SORT_ORDERS - 1})) AS ordering"
    )
    sort_keys = replicated.selectExpr(
        "owner",
        "ordering",
        f"array({', '.join(prefix)}, xxhash64(ordering, owner)) AS place",
    )
    ranked = materialize(
        rank_by_range(sort_keys, ["ordering"], ["place"], "rank").drop("place")
    )
    next_ranks = sequence(col("rank") + 1, col("rank") + NEIGHBOUR_WINDOW)
    neighbour_ranks = ranked.withColumn("rank", explode(next_ranks))
    return (
        neighbour_ranks.join(
            ranked.withColumnRenamed("owner", "peer"), ["ordering", "rank"]
        )
        .selectExpr("least(owner, peer) AS owner", "greatest(owner, peer) AS peer")
        .distinct()
    )


def _compute_similarities(
    pairs: DataFrame, set_items: DataFrame, sizes: DataFrame, num_shards: int
) -> DataFrame:
    """Compute each pair's exact Jaccard similarity, sharding the sets to bound array sizes."""
    shards = set_items.groupBy(
        "owner", pmod("item", lit(num_shards)).alias("shard")
    ).agg(collect_list("item").alias("items"))
    shards = materialize(join_on(shards, sizes, ["owner"]))
    peer_shards = shards.selectExpr(
        "owner AS peer", "shard", "items AS peer_items", "size AS peer_size"
    )
    return (
        join_on(
            join_on(pairs, shards, ["owner"], "inner"),
            peer_shards,
            ["peer", "shard"],
            "inner",
        )
        .groupBy("owner", "peer", "size", "peer_size")
        .agg(F.sum(size(array_intersect("items", "peer_items"))).alias("shared"))
        .filter("shared > 0")
        .selectExpr(
            "owner", "peer", "shared / (size + peer_size - shared) AS similarity"
        )
    )


def top_k_similar(
    rows: DataFrame,
    owner_col: str,
    item_col: str,
    k: int,
    items_per_shard: int = ITEMS_PER_SHARD,
) -> DataFrame:
    """Return up to ``k`` peers per ``owner_col`` with the most similar sets of ``item_col``.

    The choice of each ``peer`` is approximate, but its ``similarity`` is exact. ``peer_rank``
    starts at 1, with ties broken by lowest peer.
    """
    set_items = materialize(
        rows.select(
            col(owner_col).alias("owner"), xxhash64(item_col).alias("item")
        ).distinct()
    )
    min_hashes = ", ".join(
        f"min(xxhash64(item, {seed}))" for seed in range(NUM_SORT_ORDERS)
    )
    sketches = materialize(
        set_items.groupBy("owner").agg(
            count("*").alias("size"), expr(f"array({min_hashes}) AS hashes")
        )
    )
    num_shards = math.ceil(
        (sketches.agg(F.max("size")).first()[0] or 1) / items_per_shard
    )
    scored = _compute_similarities(
        _candidate_pairs(sketches), set_items, sketches.drop("hashes"), num_shards
    )
    symmetric_pairs = scored.selectExpr(
        f"stack(2, owner, peer, peer, owner) AS ({owner_col}, peer)", "similarity"
    )
    return top_k(
        symmetric_pairs, [owner_col], [desc("similarity"), "peer"], k, "peer_rank"
    )
