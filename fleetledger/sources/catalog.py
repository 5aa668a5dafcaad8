"""Schemas and keys for the seven inventory feeds and the saved API responses."""

from __future__ import annotations

from dataclasses import dataclass

# Composite keys. Element ids, hardware ids and serial numbers are scoped to a customer.
ELEMENT_KEY = ("customer_id", "ne_instance_id")
UNIT_KEY = ("customer_id", "hw_instance_id")
RAW_SERIAL_KEY = ("customer_id", "serial_number")
CLEAN_SERIAL_KEY = ("customer_id", "serial")
ADVISORY_ID = "security_advisory_instance_id"
RUN_KEY = ("customer_id", "run_at")
RUN_FEED_KEY = (*RUN_KEY, "feed")
PAGE_KEY = (*RUN_FEED_KEY, "page_no")


def json_key(column: str) -> str:
    """Convert a snake_case column name to its camelCase JSON key."""
    first, *rest = column.split("_")
    return first + "".join(word.capitalize() for word in rest)


def is_id_column(column: str) -> bool:
    """Return whether a feed column is a 64-bit id. All others, including dates, are strings."""
    return column.endswith("_instance_id")


@dataclass(frozen=True)
class Feed:
    """The definition of one API feed.

    ``required`` lists the columns that the reports depend on. A ``shared`` feed is landed once
    for all customers.
    """

    name: str
    endpoint: str
    columns: tuple[str, ...]
    required: tuple[str, ...]
    shared: bool = False

    @property
    def schema(self) -> str:
        """The DDL schema of the landed table."""
        customer_fields = [] if self.shared else ["customer_id bigint"]
        feed_fields = [
            f"{column} {'bigint' if is_id_column(column) else 'string'}"
            for column in self.columns
        ]
        return ", ".join(
            [
                "arrival_no bigint",
                *customer_fields,
                *feed_fields,
                "fetched_at timestamp_ntz",
            ]
        )

    @property
    def table_columns(self) -> list[str]:
        """The column names in :attr:`schema`."""
        return [field.split()[0] for field in self.schema.split(", ")]


FEEDS = {
    feed.name: feed
    for feed in (
        Feed(
            "hardware",
            "inventory/hardware",
            columns=(
                "hw_instance_id",
                "ne_instance_id",
                "serial_number",
                "product_id",
                "base_pid",
                "product_description",
                "item_description",
                "product_family",
                "product_type",
                "ldos_date",
                "eosm_date",
            ),
            required=("hw_instance_id", "ne_instance_id", "serial_number"),
        ),
        Feed(
            "network_elements",
            "inventory/network-elements",
            columns=(
                "ne_instance_id",
                "ip_address",
                "hostname",
                "sys_name",
                "sw_type",
                "sw_version",
                "collector_id",
                "sys_location",
            ),
            required=("ne_instance_id",),
        ),
        Feed(
            "coverage",
            "contracts/coverage",
            columns=(
                "serial_number",
                "ne_instance_id",
                "contract_number",
                "coverage_end_date",
                "coverage_status",
                "service_level",
                "service_program",
            ),
            required=("serial_number",),
        ),
        Feed(
            "advisories",
            "product-alerts/security-advisories",
            columns=("ne_instance_id", ADVISORY_ID),
            required=("ne_instance_id", ADVISORY_ID),
        ),
        Feed(
            "advisory_bulletins",
            "product-alerts/security-advisory-bulletins",
            columns=(ADVISORY_ID, "security_impact_rating"),
            required=(ADVISORY_ID, "security_impact_rating"),
            shared=True,
        ),
        Feed(
            "eol_notices",
            "product-alerts/hardware-eol",
            columns=("hw_instance_id", "hw_eol_instance_id"),
            required=("hw_eol_instance_id", "hw_instance_id"),
        ),
        Feed(
            "eol_bulletins",
            "product-alerts/hardware-eol-bulletins",
            columns=(
                "hw_eol_instance_id",
                "last_date_of_support",
                "eo_sw_maintenance_releases_date",
            ),
            required=(
                "eo_sw_maintenance_releases_date",
                "hw_eol_instance_id",
                "last_date_of_support",
            ),
            shared=True,
        ),
    )
}

CUSTOMER_FEEDS = tuple(name for name, feed in FEEDS.items() if not feed.shared)
SHARED_FEEDS = tuple(name for name, feed in FEEDS.items() if feed.shared)

RESPONSES_TABLE = "api_pages"
RESPONSE_SCHEMA = (
    "response_id bigint, customer_id bigint, run_at timestamp_ntz, feed string, page_no int, "
    "fetched_at timestamp_ntz, http_status int, body string"
)

SCHEMAS = {name: feed.schema for name, feed in FEEDS.items()} | {
    RESPONSES_TABLE: RESPONSE_SCHEMA
}
