"""Lookup tables for the reports, each reduced to one row per join key before any join.

Deduplication keeps the entire first row by arrival order. Keys are scoped to a customer and, if
the feeds have ``run_at``, to a run. Bulletins without those columns apply to all customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from fleetledger.functions.text import device_name
from fleetledger.operators.joins import join_on
from fleetledger.operators.rows import count_by, keep_first, filter_not_null, union_all
from fleetledger.sources.catalog import (
    ADVISORY_ID,
    ELEMENT_KEY,
    RAW_SERIAL_KEY,
    RUN_KEY,
)
from fleetledger.sources.tables import read_table, read_tables

CRITICAL = "Critical"
MILESTONE_COLUMNS = ("last_date_of_support", "eo_sw_maintenance_releases_date")
CONTRACT_COLUMNS = (
    "contract_number",
    "coverage_end_date",
    "coverage_status",
    "service_level",
    "service_program",
)


def scoped_key(feed: DataFrame, key: str) -> list[str]:
    """Return a composite key: the ``RUN_KEY`` columns present in ``feed``, followed by ``key``."""
    return [*(column for column in RUN_KEY if column in feed.columns), key]


def deduplicate_elements(network_elements: DataFrame) -> DataFrame:
    """Return the first row of each element, and its ``row_count``."""
    key = scoped_key(network_elements, "ne_instance_id")
    return keep_first(network_elements, key, row_count=count("*"))


def build_element_lookup(network_elements: DataFrame) -> DataFrame:
    """Return the first row of each element with a non-null id, adding its display ``name``."""
    elements_with_id = filter_not_null(network_elements, "ne_instance_id")
    return deduplicate_elements(elements_with_id).withColumn("name", device_name())


def deduplicate_contracts(coverage: DataFrame) -> DataFrame:
    """Return the first coverage line per serial, regardless of status, and its ``line_count``."""
    return keep_first(
        coverage, scoped_key(coverage, "serial_number"), line_count=count("*")
    )


def add_advisory_weights(
    advisories: DataFrame, bulletins: DataFrame, nulls_match: bool = True
) -> DataFrame:
    """Add ``weight`` and ``critical_weight``, each advisory row's contribution to the counts.

    A row counts once per matching bulletin row, and at least once. Pre-aggregating the bulletins
    gives the same totals as joining them directly, without the fan-out.
    """
    key = scoped_key(bulletins, ADVISORY_ID)
    weights = bulletins.groupBy(*key).agg(
        count("*").alias("weight"),
        count_if(col("security_impact_rating") == CRITICAL).alias("critical_weight"),
    )
    weighted_advisories = join_on(advisories, weights, key, nulls_match=nulls_match)
    return weighted_advisories.fillna({"weight": 1, "critical_weight": 0})


def count_advisories(
    advisories: DataFrame, bulletins: DataFrame, nulls_match: bool = True
) -> DataFrame:
    """Return ``advisory_count`` and ``critical_count`` per element; empty if ``bulletins`` is."""
    return (
        add_advisory_weights(
            filter_not_null(advisories, "ne_instance_id"), bulletins, nulls_match
        )
        .groupBy(*scoped_key(advisories, "ne_instance_id"))
        .agg(
            F.sum("weight").alias("advisory_count"),
            F.sum("critical_weight").alias("critical_count"),
        )
        .filter(bulletins.exists())
    )


def build_milestone_lookup(
    notices: DataFrame, bulletins: DataFrame, nulls_match: bool = True
) -> DataFrame:
    """Return each unit's end-of-life dates as strings, or no rows if ``bulletins`` is empty.

    The dates come from the first bulletin matching the unit's first notice. If that notice has no
    bulletin they are null, even if a later notice has one.
    """
    unit_key = scoped_key(notices, "hw_instance_id")
    bulletin_key = scoped_key(bulletins, "hw_eol_instance_id")
    first_notices = keep_first(notices, unit_key, notice_count=count("*"))
    dates = keep_first(bulletins, bulletin_key).select(
        *bulletin_key, *MILESTONE_COLUMNS
    )
    return (
        join_on(first_notices, dates, bulletin_key, nulls_match=nulls_match)
        .select(*unit_key, "hw_eol_instance_id", *MILESTONE_COLUMNS, "notice_count")
        .filter(bulletins.exists())
    )


def id_pairs(hardware: DataFrame, coverage: DataFrame) -> DataFrame:
    """Union the non-null (element id, serial) pairs of both feeds, ranking hardware first."""
    sources = {"hardware": hardware, "coverage": coverage}
    return union_all(
        filter_not_null(feed, "ne_instance_id", "serial_number").selectExpr(
            *scoped_key(feed, "ne_instance_id"),
            "serial_number",
            f"'{name}' AS source_feed",
            f"{rank} AS source_rank",
            "arrival_no",
        )
        for rank, (name, feed) in enumerate(sources.items(), start=1)
    )


def build_bridge(hardware: DataFrame, coverage: DataFrame) -> DataFrame:
    """Map each element to its top-ranked serial and add ``pair_count``. Supports streaming."""
    element_key = scoped_key(hardware, "ne_instance_id")
    pairs = id_pairs(hardware, coverage)
    top_pairs = keep_first(
        pairs, element_key, ["source_rank", "arrival_no"], pair_count=count("*")
    )
    return top_pairs.drop("source_rank")


def build_contract_lookup(coverage: DataFrame, hardware: DataFrame) -> DataFrame:
    """Return each serial's first contract and the number of matching ``hardware_rows``."""
    contracts = deduplicate_contracts(coverage).select(
        *RAW_SERIAL_KEY, "arrival_no", *CONTRACT_COLUMNS, "line_count"
    )
    hardware_counts = count_by(hardware, RAW_SERIAL_KEY, "hardware_rows")
    return join_on(contracts, hardware_counts, RAW_SERIAL_KEY, nulls_match=True).fillna(
        {"hardware_rows": 0}
    )


def element_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated network elements used by both reports, with display names."""
    return deduplicate_elements(read_table(spark, data_dir, "network_elements")).select(
        *ELEMENT_KEY,
        "arrival_no",
        device_name().alias("name"),
        "ip_address",
        "sw_type",
        "sw_version",
        "collector_id",
        "sys_location",
        "row_count",
    )


def contract_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contract the reports select for each serial, and the candidate line count."""
    return build_contract_lookup(*read_tables(spark, data_dir, "coverage", "hardware"))


def advisory_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and critical advisories per element, using the full report's logic."""
    return count_advisories(
        *read_tables(spark, data_dir, "advisories", "advisory_bulletins")
    )


def lifecycle_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's end-of-support and end-of-maintenance dates from its first notice."""
    return build_milestone_lookup(
        *read_tables(spark, data_dir, "eol_notices", "eol_bulletins")
    )


def id_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map element ids to serial numbers, with hardware taking precedence over coverage."""
    return build_bridge(*read_tables(spark, data_dir, "hardware", "coverage"))
