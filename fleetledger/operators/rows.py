"""Helpers to filter, union and deduplicate rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_xor, count, expr, xxhash64


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this allows filter pushdown."""
    return rows.filter(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    unioned, *rest = tables
    for table in rest:
        unioned = unioned.unionByName(table, allowMissingColumns=True)
    return unioned


def keep_first(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = ("arrival_no",),
    **aggregates: Column,
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the entire first row, including its null values.

    Null keys form their own group. ``order_by`` must break ties between differing rows of a key.
    ``aggregates`` adds columns computed over all rows of the key.

    This uses an aggregation rather than a window, so each task shuffles one row per key regardless
    of the number of duplicates, and unused columns are pruned from the scan.
    """
    sort_key = ", ".join(f"`{column}`" for column in order_by)
    if len(order_by) > 1:
        sort_key = f"struct({sort_key})"
    first_values = [
        expr(f"min_by(`{column}`, {sort_key}) AS `{column}`")
        for column in rows.columns
        if column not in keys
    ]
    extra_aggregates = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return rows.groupBy(*keys).agg(*first_values, *extra_aggregates)


def count_by(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Return the row count per key in the column ``name``."""
    return rows.groupBy(*keys).agg(count("*").alias(name))


def fingerprint(*columns: str) -> Column:
    """Aggregate a group's rows into an order-independent hash. The rows must be distinct."""
    return bit_xor(xxhash64(*columns))
