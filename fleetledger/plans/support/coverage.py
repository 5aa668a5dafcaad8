"""Contract coverage: uncovered hardware, upcoming renewals and coverage past end of support."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    expr,
    grouping_id,
    last_day,
    lit,
    min_by,
    struct,
    trunc,
    when,
)

from fleetledger.functions.text import clean_serial, is_active, parse_date
from fleetledger.operators.joins import join_on, flag_matches
from fleetledger.operators.rows import keep_first, filter_not_null
from fleetledger.sources.catalog import CLEAN_SERIAL_KEY, RAW_SERIAL_KEY
from fleetledger.sources.tables import read_table, read_tables

# Default as-of date for the support jobs.
PLANNING_DAY = date(2026, 1, 1)

# Sentinel end date for contracts that never expire.
OPEN_ENDED = date(9999, 12, 31)


def clean_coverage(coverage: DataFrame) -> DataFrame:
    """Add a normalized ``serial`` and a parsed ``end_date``, dropping rows with no valid serial."""
    parsed_columns = {
        "serial": clean_serial(),
        "end_date": parse_date("coverage_end_date"),
    }
    return filter_not_null(coverage.withColumns(parsed_columns), "serial")


def is_active_on(as_of_date: Column) -> Column:
    """Return whether a :func:`clean_coverage` row is active and unexpired on ``as_of_date``."""
    return is_active() & (col("end_date").isNull() | (col("end_date") >= as_of_date))


def find_uncovered_hardware(
    hardware: DataFrame, coverage: DataFrame, as_of_date: date = PLANNING_DAY
) -> DataFrame:
    """Return the hardware rows with no active, unexpired contract line on ``as_of_date``."""
    in_force = is_active_on(lit(as_of_date))
    coverage_by_serial = (
        clean_coverage(coverage)
        .groupBy(*CLEAN_SERIAL_KEY)
        .agg(
            bool_or(in_force).alias("in_force"),
            F.max("end_date").alias("last_end_date"),
        )
    )
    reason = (
        when(col("serial").isNull(), "no_serial")
        .when(col("in_force").isNull(), "no_contract")
        .otherwise("not_in_force")
    )
    return (
        join_on(
            hardware.withColumn("serial", clean_serial()),
            coverage_by_serial,
            CLEAN_SERIAL_KEY,
        )
        .filter("in_force IS NOT TRUE")
        .select(
            "arrival_no",
            *RAW_SERIAL_KEY,
            "product_id",
            reason.alias("reason"),
            "last_end_date",
        )
    )


def roll_up_coverage(hardware: DataFrame, coverage: DataFrame) -> DataFrame:
    """Count hardware rows, and those under active contract, by customer, family and type.

    ``depth`` is the number of dimensions a row is grouped by; the rolled-up dimensions are null.
    """
    dimensions = ["customer_id", "product_family", "product_type"]
    units = hardware.withColumn("serial", clean_serial()).fillna("", dimensions[1:])
    active_coverage = clean_coverage(coverage).filter(is_active())
    # Pre-aggregate so the rollup does not expand every input row into four grouping sets.
    return (
        flag_matches(units, active_coverage, CLEAN_SERIAL_KEY, "covered")
        .groupBy(*dimensions)
        .agg(count("*").alias("units"), count_if("covered").alias("covered"))
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - bit_count(grouping_id())).alias("depth"),
            F.sum("units").alias("unit_count"),
            F.sum("covered").alias("covered_count"),
        )
        .select("depth", *dimensions, "unit_count", "covered_count")
        .withColumn("covered_share", col("covered_count") / col("unit_count"))
    )


def build_renewal_calendar(
    coverage: DataFrame, year: int = PLANNING_DAY.year
) -> DataFrame:
    """Count expiring serials per contract and month of ``year``, split by renewal status.

    A serial is renewed if any of its contract lines ends after that month.
    """
    contract_lines = clean_coverage(coverage)
    expiring = (
        filter_not_null(contract_lines, "contract_number")
        .filter(F.year("end_date") == year)
        .groupBy(
            *CLEAN_SERIAL_KEY,
            "contract_number",
            trunc("end_date", "month").alias("end_month"),
        )
        .agg(F.min("end_date").alias("first_end_date"))
    )
    latest_end_dates = contract_lines.groupBy(*CLEAN_SERIAL_KEY).agg(
        F.max("end_date").alias("last_end_date")
    )
    is_renewed = col("last_end_date") > last_day("end_month")
    return (
        join_on(expiring, latest_end_dates, CLEAN_SERIAL_KEY)
        .groupBy("customer_id", "contract_number", "end_month")
        .agg(
            count("*").alias("serial_count"),
            count_if(is_renewed).alias("renewed_count"),
            count_if(~is_renewed).alias("open_count"),
            F.min("first_end_date").alias("first_end_date"),
        )
    )


def find_superseded_contracts(coverage: DataFrame) -> DataFrame:
    """Return the serials whose first contract line, which reports show, is not the last to end."""
    contract_line = struct(
        "arrival_no",
        col("contract_number").alias("contract"),
        col("coverage_status").alias("status"),
        "end_date",
    )
    latest_first = expr("struct(end_date IS NULL, -unix_date(end_date), arrival_no)")
    return (
        filter_not_null(coverage, "serial_number")
        .withColumn("end_date", parse_date("coverage_end_date"))
        .groupBy(*RAW_SERIAL_KEY)
        .agg(
            min_by(contract_line, "arrival_no").alias("shown"),
            min_by(contract_line, latest_first).alias("best"),
        )
        .filter("shown.arrival_no != best.arrival_no")
        .selectExpr(
            *RAW_SERIAL_KEY,
            *[
                f"{prefix}.{field} AS {prefix}_{field}"
                for prefix in ("shown", "best")
                for field in ("contract", "status", "end_date")
            ],
        )
    )


def find_coverage_beyond_support(coverage: DataFrame, hardware: DataFrame) -> DataFrame:
    """Sum the days each active contract extends past its serials' end-of-support dates."""
    contract_key = ["customer_id", "contract_number"]
    coverage_end_dates = (
        filter_not_null(clean_coverage(coverage), "contract_number")
        .filter(is_active() & (col("end_date") != OPEN_ENDED))
        .groupBy(*contract_key, "serial")
        .agg(F.max("end_date").alias("end_date"))
    )
    units = hardware.withColumns(
        {"serial": clean_serial(), "support_end": parse_date("ldos_date")}
    )
    support_end_dates = keep_first(units, CLEAN_SERIAL_KEY).select(
        *CLEAN_SERIAL_KEY, "support_end"
    )
    return (
        join_on(coverage_end_dates, support_end_dates, CLEAN_SERIAL_KEY, "inner")
        .withColumn("excess", datediff("end_date", "support_end"))
        .filter("excess > 0")
        .groupBy(*contract_key)
        .agg(
            count("*").alias("serial_count"),
            F.sum("excess").alias("excess_days"),
            F.max("excess").alias("max_excess_days"),
        )
    )


def uncovered_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the units that have no support contract in force, with the reason."""
    return find_uncovered_hardware(
        *read_tables(spark, data_dir, "hardware", "coverage")
    )


def coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the installed base and its share under active contract, with subtotals."""
    return roll_up_coverage(*read_tables(spark, data_dir, "hardware", "coverage"))


def contract_renewal_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the planning year's renewals by contract and month."""
    return build_renewal_calendar(read_table(spark, data_dir, "coverage"))


def superseded_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find serials for which the reports show an outdated contract because it arrived first."""
    return find_superseded_contracts(read_table(spark, data_dir, "coverage"))


def coverage_beyond_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contracts whose coverage extends past the hardware's last date of support."""
    return find_coverage_beyond_support(
        *read_tables(spark, data_dir, "coverage", "hardware")
    )
