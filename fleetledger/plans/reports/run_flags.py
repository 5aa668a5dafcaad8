"""Per-run flags that adapt a report to the feeds and fields present in each run.

A report's lookup conditions are evaluated into one row of flags per run. This allows all runs to
share the same joins, with the flags applied to the joined result. A field is present in a feed if
any of the feed's retained records has that key, even with a null value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.operators.joins import flag_matches
from fleetledger.plans.reports.definition import (
    REQUIRED_BASE_FIELD,
    Lookup,
    ReportDefinition,
)
from fleetledger.sources.catalog import FEEDS, RUN_KEY, json_key
from fleetledger.sources.tables import Tables

# Maps each descriptive field to its source feed.
_FEED_BY_COLUMN = {
    column: name for name, feed in FEEDS.items() for column in feed.columns
}


def lookup_fields(report: ReportDefinition) -> dict[str, Lookup]:
    """Map each looked-up record field to its lookup. Hardware records may also have the field."""
    return {
        column: lookup
        for lookup in report.lookups
        for column in lookup.columns
        if column in _FEED_BY_COLUMN
    }


def _condition_sql(condition: str) -> str:
    """Convert a :class:`Lookup` condition to a SQL predicate on the ``delivered`` column."""
    feed, _, column = condition.partition(".")
    if column:
        return (
            f"(array_contains(delivered['{feed}'].keys, '{json_key(column)}') IS TRUE)"
        )
    return f"(delivered['{feed}'] IS NOT NULL)"


def _add_lookup_flag(runs: DataFrame, feeds: Tables, lookup: Lookup) -> DataFrame:
    flag_column = f"uses_{lookup.feed}"
    conditions = [_condition_sql(condition) for condition in lookup.used_if]
    if lookup.derived_rows:
        runs = flag_matches(runs, lookup.derived_rows(feeds), RUN_KEY, flag_column)
        conditions.append(flag_column)
    return runs.withColumn(flag_column, F.expr(" AND ".join(conditions)))


def _missing_fields_sql(report: ReportDefinition) -> str:
    requirements = [("true", REQUIRED_BASE_FIELD)]
    requirements += [
        (f"uses_{lookup.feed}", field)
        for lookup in report.lookups
        for field in lookup.needs
    ]
    checks = ", ".join(
        f"IF({enabled} AND NOT {_condition_sql(field)}, '{field}', NULL)"
        for enabled, field in requirements
    )
    return f"array_sort(array_distinct(array_compact(array({checks}))))"


def _column_conflict_sql(column: str, lookup: Lookup) -> str:
    presence_checks = [
        _condition_sql(f"{feed}.{column}")
        for feed in ("hardware", _FEED_BY_COLUMN[column])
    ]
    return " AND ".join([f"uses_{lookup.feed}", *presence_checks])


def flag_runs(
    deliveries: DataFrame, feeds: Tables, report: ReportDefinition
) -> DataFrame:
    """Return one row of flags for each run in ``deliveries``.

    * ``uses_<feed>``: the lookup from that feed is enabled;
    * ``missing``: the required fields that are absent from the run, as ``feed.column``;
    * ``clash_<column>``: the field is present in both hardware and an enabled lookup;
    * ``has_product_column``: hardware has the preferred product id column.
    """
    runs = deliveries
    for lookup in report.lookups:
        runs = _add_lookup_flag(runs, feeds, lookup)
    product_field = f"hardware.{report.product_columns[0]}"
    return runs.selectExpr(
        "* EXCEPT (delivered)",
        f"{_missing_fields_sql(report)} AS missing",
        f"{_condition_sql(product_field)} AS has_product_column",
        *[
            f"{_column_conflict_sql(column, lookup)} AS clash_{column}"
            for column, lookup in lookup_fields(report).items()
        ],
    )


def apply_flags(
    joined: DataFrame, report: ReportDefinition, merge_overlaps: bool
) -> DataFrame:
    """Resolve final values using the run flags and hardware's ``own_*`` columns in ``joined``."""
    preferred, fallback = report.product_columns
    column_exprs = {preferred: f"IF(has_product_column, {preferred}, {fallback})"}
    for lookup in report.lookups:
        column_exprs |= {
            column: f"IF(uses_{lookup.feed}, {column}, NULL)"
            for column in lookup.columns
        }
    for column in lookup_fields(report):
        coalesced = f"coalesce({column_exprs[column]}, own_{column})"
        column_exprs[column] = (
            coalesced if merge_overlaps else f"IF(clash_{column}, NULL, {coalesced})"
        )
    return joined.withColumns(
        {column: F.expr(expr) for column, expr in column_exprs.items()}
    )


def format_flags(runs: DataFrame, report: ReportDefinition) -> DataFrame:
    """Format each run's flags as comma-separated lists."""
    skipped_feed_exprs = [
        f"IF(uses_{lookup.feed}, NULL, '{lookup.feed}')" for lookup in report.lookups
    ]
    blanked_field_exprs = [
        f"IF(clash_{column}, '{column}', NULL)" for column in lookup_fields(report)
    ]
    preferred, fallback = report.product_columns
    return runs.selectExpr(
        *RUN_KEY,
        "array_join(missing, ',') AS missing_fields",
        f"concat_ws(',', {', '.join(skipped_feed_exprs)}) AS skipped_feeds",
        f"concat_ws(',', {', '.join(blanked_field_exprs)}) AS blanked_fields",
        f"IF(has_product_column, '{preferred}', '{fallback}') AS product_column",
    )
