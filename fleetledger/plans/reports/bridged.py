"""The bridged report: three feeds, with device details joined to hardware by serial number.

The bridge table maps each element to one serial. When several elements map to the same serial,
the join fans out to one report row per element.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetledger.operators.joins import fan_out_join, join_on
from fleetledger.plans.reports.definition import Lookup, ReportDefinition
from fleetledger.plans.reports.lookups import (
    build_bridge,
    deduplicate_contracts,
    deduplicate_elements,
    scoped_key,
)
from fleetledger.sources.tables import Tables

_DEVICE_COLUMNS = ("hostname", "sys_name", "ip_address", "sw_type", "sw_version")


def bridged_elements(feeds: Tables) -> DataFrame:
    """Return the deduplicated network elements that have a serial in the bridge table."""
    element_key = scoped_key(feeds["hardware"], "ne_instance_id")
    bridge = build_bridge(feeds["hardware"], feeds["coverage"]).select(
        *element_key, "serial_number"
    )
    return (
        deduplicate_elements(feeds["network_elements"])
        .select(*element_key, *_DEVICE_COLUMNS)
        .join(bridge, element_key)
        .withColumnRenamed("ne_instance_id", "bridged_ne_instance_id")
    )


DEVICE_LOOKUP = Lookup(
    "network_elements",
    columns=_DEVICE_COLUMNS,
    used_if=("network_elements.ne_instance_id",),
    derived_rows=bridged_elements,
)
CONTRACT_LOOKUP = Lookup(
    "coverage",
    columns=(
        "contract_number",
        "coverage_end_date",
        "coverage_status",
        "service_level",
    ),
    used_if=("coverage",),
    needs=("coverage.serial_number",),
)


def join_by_serial(feeds: Tables, nulls_match: bool = True) -> DataFrame:
    """Join each hardware row to its contract and all its bridged elements by serial number."""
    serial_key = scoped_key(feeds["hardware"], "serial_number")
    contracts = deduplicate_contracts(feeds["coverage"]).select(
        *serial_key, *CONTRACT_LOOKUP.columns
    )
    with_contracts = join_on(
        feeds["hardware"], contracts, serial_key, nulls_match=nulls_match
    )
    return fan_out_join(with_contracts, bridged_elements(feeds), serial_key)


BRIDGED_REPORT = ReportDefinition(
    label="bridged_asset_report",
    feeds=("hardware", "network_elements", "coverage"),
    lookups=(DEVICE_LOOKUP, CONTRACT_LOOKUP),
    join=join_by_serial,
    product_columns=("base_pid", "product_id"),
    sources={
        "name": "device_name",
        "product_id": "base_pid",
        "product_description": "item_description",
        "coverage_status": "coverage_status",
        "software_type": "sw_type",
        "software_release": "sw_version",
        "ip_address": "ip_address",
        "contract_number": "contract_number",
        "coverage_end_date": "coverage_end_date",
        "support_coverage": "service_level",
        "last_date_of_support": "ldos_date",
        "end_of_software_maintenance": "eosm_date",
        "product_family": "product_family",
        "product_type": "product_type",
        "serial_number": "serial_number",
    },
    tie_breakers=("bridged_ne_instance_id",),
)
