"""Parse and normalize free-text feed fields: serials, dates, names, IP addresses and versions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    length,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    regexp_replace,
    substring,
    transform,
    trim,
    upper,
    when,
)

# Placeholder values that the feeds use for a missing serial number.
SERIAL_PLACEHOLDERS = ("", "N/A", "UNKNOWN")

_OCTET = "(25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
_IPV4 = rf"\A{_OCTET}(\.{_OCTET}){{3}}\z"


def clean_serial(column: str = "serial_number") -> Column:
    """Trim and uppercase a serial number, mapping placeholders to null."""
    serial = upper(trim(column))
    return when(~serial.isin(*SERIAL_PLACEHOLDERS), serial)


def parse_date(column: str) -> Column:
    """Parse the first ten characters as a ``yyyy-MM-dd`` date, or null if invalid."""
    is_well_formed = col(column).rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}")
    return when(is_well_formed, substring(column, 1, 10).try_cast("date"))


def parse_id(text: Column) -> Column:
    """Parse a string as a 64-bit integer, or null for any other value, such as ``pending``."""
    return when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))


def is_active(column: str = "coverage_status") -> Column:
    """Return whether the trimmed contract status is ACTIVE, ignoring case. Never null."""
    return upper(trim(column)).eqNullSafe("ACTIVE")


def device_name() -> Column:
    """Return ``hostname``, or ``sys_name`` if it is null or empty. Whitespace is not empty."""
    return expr("coalesce(nullif(hostname, ''), sys_name)")


def site_name(column: str = "sys_location") -> Column:
    """Normalize a location's whitespace and case, mapping null to an empty string."""
    single_spaced = regexp_replace(coalesce(column, lit("")), r"[ \t\r\n]+", " ")
    return lower(trim(single_spaced))


def clean_address(column: str = "ip_address") -> Column:
    """Trim and lowercase an IPv4 or IPv6 address; null for invalid values and ``0.0.0.0``."""
    address = lower(trim(column))
    return when(
        address.contains(":") | (address.rlike(_IPV4) & (address != "0.0.0.0")), address
    )


def version_sort_key(column: str = "sw_version") -> Column:
    """Return a version's numeric components as an array that sorts naturally: 7.9 before 7.12.

    Each component is a length-prefixed digit string, so long numbers compare without overflow.
    """
    components = regexp_extract_all(column, lit("0*([0-9]+)"), 1)
    return transform(
        components,
        lambda digits: concat(lpad(length(digits).cast("string"), 10, "0"), digits),
    )
