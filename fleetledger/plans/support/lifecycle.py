"""Hardware lifecycle: end-of-support dates, forecasts and risk ranking."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from fleetledger.functions.text import is_active, parse_date
from fleetledger.operators.joins import join_on, flag_matches
from fleetledger.operators.ranking import rank_by_range
from fleetledger.operators.rows import count_by, keep_first, filter_not_null
from fleetledger.plans.reports.lookups import MILESTONE_COLUMNS, build_milestone_lookup
from fleetledger.plans.security.findings import critical_findings
from fleetledger.plans.support.coverage import PLANNING_DAY
from fleetledger.sources.catalog import ELEMENT_KEY, FEEDS, RAW_SERIAL_KEY, UNIT_KEY
from fleetledger.sources.tables import Tables, read_feeds, read_tables
from fleetledger.workspace import materialize


def get_milestone_dates(notices: DataFrame, bulletins: DataFrame) -> DataFrame:
    """Return each unit's announced milestones as dates. Null join keys never match."""
    parsed_bulletins = bulletins.withColumns(
        {milestone: parse_date(milestone) for milestone in MILESTONE_COLUMNS}
    )
    return build_milestone_lookup(notices, parsed_bulletins, nulls_match=False).select(
        *UNIT_KEY, *MILESTONE_COLUMNS
    )


def _get_units_with_support_end(
    hardware: DataFrame, notices: DataFrame, bulletins: DataFrame
) -> DataFrame:
    """Keep each unit's first row and add ``ends``: the bulletin's date, else ``ldos_date``."""
    units = keep_first(filter_not_null(hardware, "hw_instance_id"), UNIT_KEY)
    support_end = coalesce("last_date_of_support", parse_date("ldos_date"))
    return join_on(units, get_milestone_dates(notices, bulletins), UNIT_KEY).withColumn(
        "ends", support_end
    )


def find_earliest_expiring_units(
    hardware: DataFrame, notices: DataFrame, bulletins: DataFrame
) -> DataFrame:
    """Return each element's unit with the earliest end-of-support date, ignoring null dates."""
    units = filter_not_null(
        _get_units_with_support_end(hardware, notices, bulletins),
        "ne_instance_id",
        "ends",
    )
    return keep_first(
        units.selectExpr(
            *ELEMENT_KEY, "ends AS support_end", "hw_instance_id", "product_id"
        ),
        ELEMENT_KEY,
        order_by=["support_end", "hw_instance_id"],
        dated_units=count("*"),
        last_support_end=F.max("support_end"),
    )


def forecast_support_ends(
    hardware: DataFrame,
    notices: DataFrame,
    bulletins: DataFrame,
    first_year: int = PLANNING_DAY.year,
    years: int = 5,
) -> DataFrame:
    """Count the units reaching end of support per customer and quarter, with a cumulative total.

    The date comes from the unit's bulletin, falling back to its ``ldos_date``. Units with neither
    are treated as supported indefinitely.
    """
    quarter_index = expr(f"(year(ends) - {first_year}) * 4 + quarter(ends)")
    unit_quarters = _get_units_with_support_end(
        hardware, notices, bulletins
    ).withColumn("quarter", quarter_index)
    # Index 0 counts units unsupported before the forecast; index n is cumulative through quarter n.
    cumulative_counts = ", ".join(
        f"count_if(quarter <= {index})" for index in range(4 * years + 1)
    )
    return (
        unit_quarters.groupBy("customer_id")
        .agg(count("*").alias("units"), expr(f"array({cumulative_counts}) AS ended_by"))
        .withColumn("quarter", expr(f"explode(sequence(1, {4 * years}))"))
        .selectExpr(
            "customer_id",
            f"add_months(make_date({first_year}, 1, 1), 3 * (quarter - 1)) AS quarter_start",
            "ended_by[quarter] - ended_by[quarter - 1] AS ending_units",
            "ended_by[quarter] AS unsupported_units",
            "ended_by[quarter] / units AS unsupported_share",
        )
    )


def rank_risks(feeds: Tables, as_of_date: date = PLANNING_DAY) -> DataFrame:
    """Rank each customer's hardware rows with at least two of three risks on ``as_of_date``.

    The risks are a critical advisory on the unit's element, no active contract for its exact
    serial, and an announced end-of-support date that has passed.
    """
    critical = critical_findings(feeds["advisories"], feeds["advisory_bulletins"])
    milestone_dates = get_milestone_dates(feeds["eol_notices"], feeds["eol_bulletins"])
    units = join_on(
        feeds["hardware"],
        count_by(critical, ELEMENT_KEY, "critical_count"),
        ELEMENT_KEY,
    )
    units = join_on(units, milestone_dates, UNIT_KEY)
    units = flag_matches(
        units, feeds["coverage"].filter(is_active()), RAW_SERIAL_KEY, "covered"
    )
    at_risk = (
        units.selectExpr(
            "arrival_no",
            *RAW_SERIAL_KEY,
            "coalesce(critical_count, 0) AS critical_count",
            "NOT covered AS no_contract",
            f"(last_date_of_support < DATE '{as_of_date}') IS TRUE AS past_support",
        )
        .withColumn(
            "risk_count",
            expr("int(critical_count > 0) + int(no_contract) + int(past_support)"),
        )
        .filter("risk_count >= 2")
    )
    sort_key = expr(
        "struct(-risk_count AS risks, -critical_count AS findings, arrival_no)"
    )
    with_sort_key = materialize(at_risk.withColumn("urgency", sort_key))
    return rank_by_range(with_sort_key, ["customer_id"], ["urgency"], "risk_rank").drop(
        "urgency"
    )


def end_of_support_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count units reaching end of support per quarter over five years, to budget replacements."""
    feeds = read_tables(spark, data_dir, "hardware", "eol_notices", "eol_bulletins")
    return forecast_support_ends(*feeds)


def device_support_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each device's first unit to lose support; replacing it may extend the device's life."""
    feeds = read_tables(spark, data_dir, "hardware", "eol_notices", "eol_bulletins")
    return find_earliest_expiring_units(*feeds)


def asset_risk_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the units with at least two of: a critical advisory, no contract, expired support."""
    return rank_risks(read_feeds(spark, data_dir, FEEDS.keys() - {"network_elements"}))
