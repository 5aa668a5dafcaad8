"""Run pairwise comparisons within each group, in tiles of bounded size.

A group that fits in two blocks is a single tile. A larger group is hash-partitioned into blocks,
and each pair of blocks that needs comparing forms a tile, so a task holds at most two blocks
regardless of group size. Pairs exist only as matrix entries inside a task and are never
materialized as rows.

A member's ``side`` determines which members it is compared with. Pairs within ``FIRST`` and pairs
within ``SECOND`` are skipped, so the tile count grows only linearly for a group that is mostly on
one of these sides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    when,
)

from fleetledger.llm.batches import Columns, map_batches, iter_sorted_groups
from fleetledger.operators.joins import broadcast_if_small
from fleetledger.workspace import stage

MEETS_ALL, FIRST, SECOND = SIDES = range(3)
TILE_KEYS = ("group", "low_block", "high_block")


@dataclass(frozen=True)
class Tile:
    """A tile's rows and the pairs of row slices to compare.

    Where two slices overlap, each row is compared only with later rows.
    """

    rows: pa.RecordBatch
    meetings: list[tuple[slice, slice]]


def _build_tile(rows: pa.RecordBatch) -> Tile:
    low_block = rows["low_block"][0].as_py()
    high_block = rows["high_block"][0].as_py()
    num_rows = len(rows)
    if low_block != high_block:
        boundary = int(rows["block"].to_numpy().searchsorted(high_block))
        slice_bounds = [(0, boundary, boundary, num_rows)]
    else:
        first_start, second_start = (
            rows["side"].to_numpy().searchsorted([FIRST, SECOND]).tolist()
        )
        slice_bounds = [
            (0, first_start, 0, num_rows),
            (first_start, second_start, second_start, num_rows),
        ]
    return Tile(
        rows,
        [(slice(a, b), slice(c, d)) for a, b, c, d in slice_bounds if a < b and c < d],
    )


def replicate_to_tiles(
    members: DataFrame, block_size: int, weight: Column
) -> DataFrame:
    """Replicate each member row once for every tile it belongs to."""
    weight = least(weight, lit(block_size))
    blocks_by_side = [
        ceil(F.sum(when(col("side") == side, weight).otherwise(0)) / block_size)
        for side in SIDES
    ]
    bounds = array(*accumulate(blocks_by_side, initial=lit(0))).cast("array<int>")
    group_sizes = members.groupBy("group").agg(
        bounds.alias("bounds"), F.sum(weight).alias("load")
    )
    large_groups = stage(group_sizes.filter(col("load") > 2 * block_size).drop("load"))
    block_sql = (
        "bounds[side] + int(pmod(xxhash64(id), bounds[side + 1] - bounds[side]))"
    )
    other_blocks_sql = f"""CASE
        WHEN bounds IS NULL THEN array(0)
        WHEN side = {MEETS_ALL} THEN sequence(0, bounds[3] - 1)
        ELSE concat(
            if(bounds[side] > 0, sequence(0, bounds[side] - 1), array()),
            if(bounds[side + 1] < bounds[3], sequence(bounds[side + 1], bounds[3] - 1), array()))
        END"""
    return (
        members.join(broadcast_if_small(large_groups, 96), "group", "left")
        .withColumn("block", expr(f"coalesce({block_sql}, 0)"))
        .withColumn("other", explode(expr(other_blocks_sql)))
        .withColumn("low_block", least("block", "other"))
        .withColumn("high_block", greatest("block", "other"))
        .drop("bounds", "other")
    )


def map_tiles(
    members: DataFrame,
    func: Callable[[Iterator[Tile]], Iterable[Columns]],
    schema: str,
    block_size: int,
    weight: Column | int = 1,
) -> DataFrame:
    """Apply ``func`` to the tiles of each partition. Each required pair is compared exactly once.

    ``members`` is read twice and must have the integer columns ``group``, ``side`` and ``id``. The
    total ``weight`` of the members in a block is approximately ``block_size``.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterable[Columns]:
        return func(map(_build_tile, iter_sorted_groups(batches, TILE_KEYS)))

    replicated = replicate_to_tiles(members, block_size, lit(weight)).repartition(
        *TILE_KEYS
    )
    return map_batches(
        replicated.sortWithinPartitions(*TILE_KEYS, "block", "side", "id"),
        process_partition,
        schema,
    )
