"""Ranks and cumulative sums within groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    expr,
    lit,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
)

from fleetledger.workspace import stage

# Blocking on a unique row number gives at most 2**17 rows per block.
ROW_BLOCK_BITS = 17


def block_id(column: str, bits: int = ROW_BLOCK_BITS) -> Column:
    """Return the block ID of an integer column, for blocks of ``2**bits`` consecutive values."""
    return shiftright(column, bits)


def exclusive_cumsum(
    rows: DataFrame,
    group: Sequence[str],
    blocks: Sequence[Column],
    order_by: Sequence[str],
    descending: bool = False,
    **measures: Column,
) -> DataFrame:
    """Add a per-group cumulative sum, excluding the current row, for each of ``measures``.

    Rows in a group are ordered by ``blocks`` and then by ``order_by``. Each block is summed
    independently and then offset by the totals of the preceding blocks, so the group-wide window
    processes only one row per block. ``rows`` is read twice.
    """
    block_position = struct(
        *[block.alias(f"level_{i}") for i, block in enumerate(blocks)]
    )
    block_key = struct(struct(*group).alias("group"), block_position.alias("place"))
    blocked = rows.withColumns({"_block": block_key, **measures})
    direction = desc if descending else asc
    preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)

    preceding_blocks = preceding_frame.partitionBy("_block.group").orderBy(
        direction("_block.place")
    )
    offset_names = [f"_offset_{name}" for name in measures]
    offsets = (
        blocked.groupBy("_block")
        .agg(*[F.sum(name).alias(name) for name in measures])
        .select("_block", *[F.sum(name).over(preceding_blocks) for name in measures])
        .toDF("_block", *offset_names)
        .dropna(how="all", subset=offset_names)
    )

    preceding_rows = preceding_frame.partitionBy("_block").orderBy(
        *map(direction, order_by)
    )
    totals = {
        name: expr(f"coalesce(`{name}`, 0) + coalesce(`{offset}`, 0)")
        for name, offset in zip(measures, offset_names)
    }
    return (
        blocked.withColumns(
            {name: F.sum(name).over(preceding_rows) for name in measures}
        )
        .join(offsets, "_block", "left")
        .withColumns(totals)
        .drop("_block", *offset_names)
    )


def rank_by_block(
    rows: DataFrame,
    group: Sequence[str],
    blocks: Sequence[Column],
    order_by: Sequence[str],
    name: str,
    start: int = 1,
    descending: bool = False,
) -> DataFrame:
    """Number each group's rows from ``start``, using blocks as in :func:`exclusive_cumsum`."""
    numbered = exclusive_cumsum(
        rows, group, blocks, order_by, descending, **{name: lit(1)}
    )
    return numbered.withColumn(name, col(name) + start)


def exclusive_cumsum_by_range(
    rows: DataFrame, group: Sequence[str], order_by: Sequence[str], **measures: Column
) -> DataFrame:
    """Compute :func:`exclusive_cumsum` for sort keys with an arbitrary distribution.

    The blocks are range partitions whose boundaries Spark derives by sampling, so each is about
    the size of a shuffle partition. They are staged before summing so that a retry sees the
    same blocks.
    """
    partitioned = rows.repartitionByRange(*group, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    return exclusive_cumsum(
        stage(partitioned), group, [col("_range")], order_by, **measures
    ).drop("_range")


def rank_by_range(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str],
    name: str,
    start: int = 1,
) -> DataFrame:
    """Number each group's rows from ``start``, using :func:`exclusive_cumsum_by_range`."""
    numbered = exclusive_cumsum_by_range(rows, group, order_by, **{name: lit(1)})
    return numbered.withColumn(name, col(name) + start)


def top_k(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    name: str,
) -> DataFrame:
    """Keep each group's first ``k`` rows and number them from 1.

    For ``k`` up to 1,000, Spark pushes the limit below the shuffle, so each task shuffles at most
    ``k`` rows per group.
    """
    rank = row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    return rows.withColumn(name, rank).filter(col(name) <= k)
