"""The full report: one row per hardware row, enriched from the six other feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetledger.operators.joins import join_on
from fleetledger.plans.reports.definition import Lookup, ReportDefinition
from fleetledger.plans.reports.lookups import (
    CONTRACT_COLUMNS,
    MILESTONE_COLUMNS,
    count_advisories,
    deduplicate_contracts,
    deduplicate_elements,
    build_milestone_lookup,
    scoped_key,
)
from fleetledger.sources.catalog import ELEMENT_KEY, FEEDS, RAW_SERIAL_KEY, UNIT_KEY
from fleetledger.sources.tables import Tables

# Join keys from each customer-scoped lookup feed to hardware.
LOOKUP_KEYS = {
    "network_elements": ELEMENT_KEY,
    "advisories": ELEMENT_KEY,
    "coverage": RAW_SERIAL_KEY,
    "eol_notices": UNIT_KEY,
}

DEVICE_LOOKUP = Lookup(
    "network_elements",
    columns=(
        "hostname",
        "sys_name",
        "ip_address",
        "sw_type",
        "sw_version",
        "collector_id",
        "sys_location",
    ),
    used_if=("network_elements",),
    needs=("network_elements.ne_instance_id", "hardware.ne_instance_id"),
)
CONTRACT_LOOKUP = Lookup(
    "coverage",
    columns=CONTRACT_COLUMNS,
    used_if=("coverage",),
    needs=("coverage.serial_number",),
)
ADVISORY_COUNTS_LOOKUP = Lookup(
    "advisories",
    columns=("advisory_count", "critical_count"),
    used_if=("advisories.security_advisory_instance_id", "advisory_bulletins"),
    needs=(
        "advisory_bulletins.security_advisory_instance_id",
        "advisory_bulletins.security_impact_rating",
        "advisories.ne_instance_id",
        "hardware.ne_instance_id",
    ),
)
LIFECYCLE_LOOKUP = Lookup(
    "eol_notices",
    columns=MILESTONE_COLUMNS,
    used_if=("eol_notices.hw_eol_instance_id", "eol_bulletins"),
    needs=(
        "eol_bulletins.hw_eol_instance_id",
        "eol_bulletins.last_date_of_support",
        "eol_bulletins.eo_sw_maintenance_releases_date",
        "eol_notices.hw_instance_id",
        "hardware.hw_instance_id",
    ),
)


def join_all_feeds(
    feeds: Tables, nulls_match: bool = True, counts: DataFrame | None = None
) -> DataFrame:
    """Enrich hardware with end-of-life dates, contract, device details and advisory counts.

    With ``nulls_match``, joins are null-safe: a unit with a null id or serial matches the
    customer's first lookup row in which that key is also null. Advisories with a null element id
    are never counted. If precomputed per-element ``counts`` are passed, the advisory feeds are not
    needed.
    """
    hardware = feeds["hardware"]
    unit_key = scoped_key(hardware, "hw_instance_id")
    serial_key = scoped_key(hardware, "serial_number")
    element_key = scoped_key(hardware, "ne_instance_id")

    milestone_dates = build_milestone_lookup(
        feeds["eol_notices"], feeds["eol_bulletins"], nulls_match
    )
    contracts = deduplicate_contracts(feeds["coverage"])
    if counts is None:
        counts = count_advisories(
            feeds["advisories"], feeds["advisory_bulletins"], nulls_match
        )
    # Both sides are already partitioned by element, and combining them saves a join with hardware.
    devices = deduplicate_elements(feeds["network_elements"]).join(
        counts, element_key, "full"
    )

    # Join the narrowest lookups first, since their columns are carried through later shuffles.
    for lookup, key, columns in (
        (milestone_dates, unit_key, LIFECYCLE_LOOKUP.columns),
        (contracts, serial_key, CONTRACT_LOOKUP.columns),
        (devices, element_key, DEVICE_LOOKUP.columns + ADVISORY_COUNTS_LOOKUP.columns),
    ):
        hardware = join_on(
            hardware, lookup.select(*key, *columns), key, nulls_match=nulls_match
        )
    return hardware


FULL_REPORT = ReportDefinition(
    label="asset_report",
    feeds=tuple(FEEDS),
    lookups=(DEVICE_LOOKUP, CONTRACT_LOOKUP, ADVISORY_COUNTS_LOOKUP, LIFECYCLE_LOOKUP),
    join=join_all_feeds,
    product_columns=("product_id", "base_pid"),
    sources={
        "name": "device_name",
        "product_id": "product_id",
        "product_description": "product_description",
        "advisories": "advisory_count",
        "critical_security_advisories": "critical_count",
        "location": "sys_location",
        "coverage_status": "coverage_status",
        "software_type": "sw_type",
        "software_release": "sw_version",
        "ip_address": "ip_address",
        "contract_number": "contract_number",
        "managed_by": "collector_id",
        "coverage_end_date": "coverage_end_date",
        "support_coverage": "service_level",
        "cx_level": "service_program",
        "last_date_of_support": "last_date_of_support",
        "end_of_software_maintenance": "eo_sw_maintenance_releases_date",
        "product_family": "product_family",
        "product_type": "product_type",
        "serial_number": "serial_number",
    },
)
