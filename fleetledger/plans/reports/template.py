"""The 26-column output schema shared by all asset reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from fleetledger.functions.text import device_name

# Maps each column to its CSV header, in report order.
COLUMN_HEADERS = {
    "telemetry": "Telemetry",
    "name": "Name",
    "product_id": "Product ID",
    "product_description": "Product Description",
    "advisories": "Advisories",
    "critical_security_advisories": "Critical Security Advisories",
    "location": "Location",
    "coverage_status": "Coverage Status",
    "software_type": "Software Type",
    "software_release": "Software Release",
    "ip_address": "IP Address",
    "asset_groups": "Asset Groups",
    "contract_number": "Contract Number",
    "managed_by": "Managed By",
    "coverage_end_date": "Coverage End Date",
    "support_coverage": "Support Coverage",
    "cx_level": "CX Level",
    "last_date_of_support": "Last Date of Support",
    "end_of_software_maintenance": "End of Software maintenance",
    "last_scan": "Last Scan",
    "product_family": "Product Family",
    "product_type": "Product Type",
    "role": "Role",
    "serial_number": "Serial Number",
    "asset_type": "Asset Type",
    "sales_order_number": "Sales Order Number",
}

# Columns with the same value on every row.
CONSTANT_VALUES = {"telemetry": "Connected", "asset_type": "Hardware"}


def apply_template(
    df: DataFrame, column_mapping: Mapping[str, str], keep: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns followed by the 26 template columns cast to strings.

    ``column_mapping`` maps template columns to columns of ``df`` or the derived ``device_name``.
    Nulls, and columns with neither a mapping nor a constant value, become empty strings.
    """
    column_exprs = [
        (
            f"coalesce(CAST(`{column_mapping[column]}` AS string), '') AS {column}"
            if column in column_mapping
            else f"'{CONSTANT_VALUES.get(column, '')}' AS {column}"
        )
        for column in COLUMN_HEADERS
    ]
    return df.withColumn("device_name", device_name()).selectExpr(*keep, *column_exprs)
