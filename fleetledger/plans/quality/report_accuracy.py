"""Report quality checks: completeness, inflated counts, date mismatches and null-key matches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    expr,
    inline,
    isnull,
    lit,
    posexplode,
    struct,
    try_divide,
)

from fleetledger.concurrency import run_concurrently
from fleetledger.functions.text import parse_date
from fleetledger.operators.joins import join_on, semi_join
from fleetledger.operators.rows import count_by, filter_not_null, union_all
from fleetledger.plans.reports.full import FULL_REPORT, LOOKUP_KEYS
from fleetledger.plans.reports.lookups import add_advisory_weights
from fleetledger.plans.reports.template import COLUMN_HEADERS
from fleetledger.plans.support.lifecycle import get_milestone_dates
from fleetledger.sources.catalog import ADVISORY_ID, ELEMENT_KEY, UNIT_KEY
from fleetledger.sources.tables import Tables, read_feeds, read_tables
from fleetledger.workspace import stage

_COLUMN_NAME = f"array{tuple(COLUMN_HEADERS)}[place]"

# milestone -> (hardware column, bulletin column)
_MILESTONE_DATE_COLUMNS = {
    "support": ("ldos_date", "last_date_of_support"),
    "maintenance": ("eosm_date", "eo_sw_maintenance_releases_date"),
}


def measure_completeness(report: DataFrame) -> DataFrame:
    """Count non-empty cells and their distinct values per customer and template column."""
    cells = report.select(
        "customer_id", posexplode(array(*COLUMN_HEADERS)).alias("place", "cell")
    )
    return (
        count_by(cells, ["customer_id", "place", "cell"], "cells")
        .groupBy("customer_id", "place")
        .agg(
            F.sum("cells").alias("row_count"),
            expr("sum(IF(cell = '', 0, cells)) AS filled_count"),
            expr("count_if(cell != '') AS distinct_count"),
        )
        .selectExpr(
            "customer_id",
            f"{_COLUMN_NAME} AS column_name",
            "row_count",
            "filled_count",
            "distinct_count",
            "filled_count / row_count AS filled_share",
        )
    )


def measure_count_inflation(
    advisories: DataFrame, bulletins: DataFrame, hardware: DataFrame
) -> DataFrame:
    """Measure how much each step inflates each customer's advisory count.

    Starting from ``distinct_findings``, ``feed_rows`` adds duplicate records, ``joined_rows`` adds
    the join fan-out from duplicate bulletins, and ``report_sum`` repeats each element's count for
    every one of its units.
    """
    findings = count_by(
        filter_not_null(advisories, "ne_instance_id"),
        [*ELEMENT_KEY, ADVISORY_ID],
        "copies",
    )
    per_element = (
        add_advisory_weights(findings, bulletins)
        .groupBy(*ELEMENT_KEY)
        .agg(
            count(ADVISORY_ID).alias("findings"),
            F.sum("copies").alias("copies"),
            expr("sum(copies * weight) AS weight"),
        )
    )
    return (
        per_element.join(
            count_by(hardware, ELEMENT_KEY, "units"), list(ELEMENT_KEY), "left"
        )
        .groupBy("customer_id")
        .agg(
            F.sum("findings").alias("distinct_findings"),
            F.sum("copies").alias("feed_rows"),
            F.sum("weight").alias("joined_rows"),
            expr("sum(weight * coalesce(units, 0)) AS report_sum"),
        )
        .withColumn("inflation", try_divide("report_sum", "distinct_findings"))
    )


def find_date_mismatches(
    hardware: DataFrame, notices: DataFrame, bulletins: DataFrame
) -> DataFrame:
    """Return one row per hardware row and milestone whose hardware and bulletin dates differ."""
    milestones = [
        struct(
            lit(milestone).alias("milestone"),
            parse_date(hardware_column).alias("hardware_date"),
            col(bulletin_column).alias("bulletin_date"),
        )
        for milestone, (
            hardware_column,
            bulletin_column,
        ) in _MILESTONE_DATE_COLUMNS.items()
    ]
    return (
        join_on(hardware, get_milestone_dates(notices, bulletins), UNIT_KEY)
        .select("arrival_no", *UNIT_KEY, inline(array(*milestones)))
        .filter("NOT hardware_date <=> bulletin_date")
        .select("arrival_no", "milestone", *UNIT_KEY, "hardware_date", "bulletin_date")
        .withColumn("days_apart", datediff("bulletin_date", "hardware_date"))
    )


def _filter_null_key_affected(feeds: Tables) -> Tables:
    """Filter the feeds to the units that null-key matching can affect, and their lookup rows.

    Such a unit has a null join key, or has an advisory or notice with a null bulletin id.
    """
    units = feeds["hardware"]
    has_null_key = expr(
        "hw_instance_id IS NULL OR ne_instance_id IS NULL OR serial_number IS NULL"
    )
    non_null_keys = units.filter(~has_null_key).select(
        "arrival_no", *UNIT_KEY, "ne_instance_id"
    )
    affected_dfs = [
        units.filter(has_null_key),
        semi_join(
            non_null_keys, feeds["advisories"].filter(isnull(ADVISORY_ID)), ELEMENT_KEY
        ),
        semi_join(
            non_null_keys,
            feeds["eol_notices"].filter(isnull("hw_eol_instance_id")),
            UNIT_KEY,
        ),
    ]
    arrival_numbers = stage(union_all(df.select("arrival_no") for df in affected_dfs))
    hardware = stage(semi_join(units, arrival_numbers, ["arrival_no"]))
    lookup_tasks = {
        name: partial(stage, semi_join(feeds[name], hardware, key, nulls_match=True))
        for name, key in LOOKUP_KEYS.items()
    }
    return {
        **feeds,
        "hardware": hardware,
        **run_concurrently(units.sparkSession, lookup_tasks),
    }


def find_null_key_effects(feeds: Tables) -> DataFrame:
    """Return the cells of the full report that would change with strict keys.

    Only the few rows that null keys can affect are built in both modes.
    """
    feeds = _filter_null_key_affected(feeds)
    cells_expr = f"array({', '.join(COLUMN_HEADERS)})"
    null_safe_report = FULL_REPORT.build(feeds).selectExpr(
        "arrival_no", "customer_id", f"{cells_expr} AS shown"
    )
    strict_report = FULL_REPORT.build(feeds, nulls_match=False).selectExpr(
        "arrival_no", f"{cells_expr} AS strict"
    )
    return (
        null_safe_report.join(strict_report, "arrival_no")
        .filter("shown != strict")
        .selectExpr("*", "posexplode(shown) AS (place, shown_value)")
        .selectExpr(
            "arrival_no",
            "customer_id",
            f"{_COLUMN_NAME} AS column_name",
            "shown_value",
            "strict[place] AS strict_value",
        )
        .filter("shown_value != strict_value")
    )


def report_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the fill rate of each column in each customer's full report."""
    return measure_completeness(FULL_REPORT.build(read_feeds(spark, data_dir)))


def null_key_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which report cells would change if null-safe joins were disabled."""
    return find_null_key_effects(read_feeds(spark, data_dir))


def advisory_count_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's distinct finding count with the report's inflated totals."""
    feeds = read_tables(spark, data_dir, "advisories", "advisory_bulletins", "hardware")
    return measure_count_inflation(*feeds)


def lifecycle_date_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List units whose end-of-life dates differ between the two reports."""
    feeds = read_tables(spark, data_dir, "hardware", "eol_notices", "eol_bulletins")
    return find_date_mismatches(*feeds)
