"""Change tracking across a series of extract runs.

Window partitions here hold one row per run, for either a series or a single entity in it. Their
size depends on extract frequency, not on data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lag, lead, max_by, struct


def add_adjacent_runs(runs: DataFrame, series_key: Sequence[str]) -> DataFrame:
    """Add ``previous_run_at`` and ``next_run_at`` to a table with one row per series and run."""
    run_window = Window.partitionBy(*series_key).orderBy("run_at")
    return runs.withColumns(
        {
            "previous_run_at": lag("run_at").over(run_window),
            "next_run_at": lead("run_at").over(run_window),
        }
    )


def compare_consecutive(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    order_by: Sequence[str] = ("run_at",),
) -> DataFrame:
    """Return each key's ``old`` and ``new`` value for every pair of consecutive runs.

    ``rows`` must have the columns from :func:`add_adjacent_runs`. If a key is duplicated in a run,
    its first row by ``order_by`` is used. A side is null if the key is missing from that run. Each
    row is emitted as the new side of its own run and the old side of the next, so one aggregation
    replaces two deduplications and a full outer join.
    """
    sides_expr = """inline(array(
        struct(previous_run_at, run_at, true AS is_new),
        struct(run_at AS previous_run_at, next_run_at AS run_at, false AS is_new)
    ))"""
    return (
        rows.select(
            *keys, value_col, struct(*order_by).alias("_order"), expr(sides_expr)
        )
        .filter("previous_run_at IS NOT NULL AND run_at IS NOT NULL")
        .groupBy(*keys, "previous_run_at", "run_at")
        .agg(
            expr(f"min_by(`{value_col}`, _order) FILTER (WHERE NOT is_new) AS old"),
            expr(f"min_by(`{value_col}`, _order) FILTER (WHERE is_new) AS new"),
        )
    )


def merge_periods(
    periods: DataFrame, keys: Sequence[str], state_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge each key's contiguous periods that have the same values in ``state_cols``.

    Periods run from ``valid_from`` to ``valid_to`` (null if open-ended) and must not overlap.
    ``version_no`` numbers each key's merged periods from 1.
    """
    period_window = Window.partitionBy(*keys).orderBy("valid_from")
    start = struct(col("valid_from").alias("at"), *state_cols)
    end = struct(col("valid_to").alias("at"), *state_cols)
    return (
        periods.withColumn("_is_first", ~lag(end).over(period_window).eqNullSafe(start))
        .withColumn("version_no", count_if("_is_first").over(period_window).cast("int"))
        .groupBy(*keys, "version_no", *state_cols)
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "valid_from").alias("valid_to"),
        )
        .select(*keys, "valid_from", "valid_to", "version_no", *state_cols)
    )
