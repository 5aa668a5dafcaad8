"""Individual report joins with their keys retained, for tracing the lineage of report values."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetledger.functions.text import device_name
from fleetledger.operators.joins import fan_out_join, join_on
from fleetledger.operators.ranking import rank_by_range
from fleetledger.operators.rows import filter_not_null
from fleetledger.plans.reports.bridged import bridged_elements
from fleetledger.plans.reports.export import export_report, read_snapshot
from fleetledger.plans.reports.lookups import (
    count_advisories,
    deduplicate_contracts,
    deduplicate_elements,
    build_milestone_lookup,
    id_pairs,
)
from fleetledger.sources.catalog import (
    ADVISORY_ID,
    ELEMENT_KEY,
    RAW_SERIAL_KEY,
    UNIT_KEY,
)
from fleetledger.sources.tables import read_feeds, read_table, read_tables
from fleetledger.workspace import new_scratch_path

UNIT_KEYS = (
    "arrival_no",
    "customer_id",
    "hw_instance_id",
    "ne_instance_id",
    "serial_number",
)


def join_lookup(
    hardware: DataFrame, lookup: DataFrame, key: tuple[str, str]
) -> DataFrame:
    """Left join the hardware key columns to ``lookup`` using null-safe equality."""
    lookup = lookup.withColumnRenamed("arrival_no", "lookup_arrival_no").drop(
        "fetched_at"
    )
    return join_on(hardware.select(*UNIT_KEYS), lookup, key, nulls_match=True)


def join_bulletins(df: DataFrame, bulletins: DataFrame, key: str) -> DataFrame:
    """Left join ``df`` to ``bulletins``: one row per match, or one with nulls if unmatched."""
    bulletins = bulletins.withColumnRenamed("arrival_no", "bulletin_arrival_no")
    return fan_out_join(
        df.drop("fetched_at"), bulletins.drop("fetched_at"), [key], nulls_match=True
    )


def join_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each unit to the element record that supplies its name, IP address and software."""
    hardware, elements = read_tables(spark, data_dir, "hardware", "network_elements")
    return join_lookup(
        hardware,
        deduplicate_elements(elements).withColumn("name", device_name()),
        ELEMENT_KEY,
    )


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each unit to the coverage line that supplies its contract."""
    hardware, coverage = read_tables(spark, data_dir, "hardware", "coverage")
    return join_lookup(
        hardware, deduplicate_contracts(coverage).drop("ne_instance_id"), RAW_SERIAL_KEY
    )


def join_advisory_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each unit to its element's advisory counts; unmatched units get null, not zero."""
    hardware, *advisory_feeds = read_tables(
        spark, data_dir, "hardware", "advisories", "advisory_bulletins"
    )
    return join_lookup(hardware, count_advisories(*advisory_feeds), ELEMENT_KEY)


def join_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each unit to the end-of-life bulletin that supplies its dates."""
    hardware, *eol_feeds = read_tables(
        spark, data_dir, "hardware", "eol_notices", "eol_bulletins"
    )
    return join_lookup(hardware, build_milestone_lookup(*eol_feeds), UNIT_KEY)


def join_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the advisory rows aggregated into the advisory counts, with severity ratings."""
    advisories, bulletins = read_tables(
        spark, data_dir, "advisories", "advisory_bulletins"
    )
    eligible_advisories = filter_not_null(advisories, "ne_instance_id").filter(
        bulletins.exists()
    )
    return join_bulletins(eligible_advisories, bulletins, ADVISORY_ID)


def join_eol_bulletins(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all end-of-life dates announced for each unit; the report uses only the first."""
    feeds = read_tables(spark, data_dir, "eol_notices", "eol_bulletins")
    return join_bulletins(*feeds, "hw_eol_instance_id")


def union_id_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the candidate (element id, serial) pairs for the bridge table."""
    return id_pairs(*read_tables(spark, data_dir, "hardware", "coverage"))


def join_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the devices with a serial in the bridge table; the bridged report omits the rest."""
    return bridged_elements(
        read_feeds(spark, data_dir, ["hardware", "network_elements", "coverage"])
    )


def join_network_by_serial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each unit to every bridged device with the same serial number."""
    hardware = read_table(spark, data_dir, "hardware").select(*UNIT_KEYS)
    return fan_out_join(hardware, join_bridge(spark, data_dir), RAW_SERIAL_KEY)


def arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's ``row_no`` in its customer's full report, which has no id columns."""
    units = read_table(spark, data_dir, "hardware").select(*UNIT_KEYS)
    return rank_by_range(units, ["customer_id"], ["arrival_no"], "row_no")


def snapshot_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each customer's full report and read it back as a downstream consumer would."""
    output_dir = new_scratch_path(spark, "report")
    snapshot = export_report(
        spark, data_dir, output_dir, datetime.now(), per_customer=True
    )
    return read_snapshot(spark, snapshot.path)
