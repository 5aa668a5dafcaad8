"""Build a report from landed feeds and export it as a timestamped CSV snapshot."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count

from fleetledger.concurrency import run_concurrently
from fleetledger.errors import EmptyFeedError, MissingFieldError
from fleetledger.folders import publishing, write_json
from fleetledger.operators.rows import union_all
from fleetledger.plans.reports.bridged import BRIDGED_REPORT
from fleetledger.plans.reports.definition import REQUIRED_BASE_FIELD, ReportDefinition
from fleetledger.plans.reports.full import FULL_REPORT
from fleetledger.plans.reports.template import COLUMN_HEADERS
from fleetledger.sinks.csv_files import read_csv, write_csv, write_sorted_csv
from fleetledger.sources.catalog import SCHEMAS
from fleetledger.sources.tables import Tables, empty_table, read_table, stored_columns
from fleetledger.workspace import materialize, new_scratch_path

log = logging.getLogger(__name__)

INVENTORY_COLUMNS = (
    "arrival_no",
    "customer_id",
    "hw_instance_id",
    "ne_instance_id",
    "serial_number",
    "product_id",
    "product_description",
    "product_family",
    "ldos_date",
)


@dataclass(frozen=True)
class Snapshot:
    """An exported report: its output path, its rows, and the input and output row counts."""

    path: str
    rows: DataFrame
    row_counts: Mapping[str, int]


def _count_rows(feeds: Tables) -> dict[str, int]:
    counts = union_all(
        feed.selectExpr(f"'{name}' AS feed", "count(*) AS total")
        for name, feed in feeds.items()
    )
    return dict(counts.collect())


def load_feeds(
    spark: SparkSession, input_dir: str, report: ReportDefinition
) -> tuple[Tables, dict[str, int]]:
    """Load and validate a report's feeds, and return them with their row counts.

    Missing or empty lookup feeds are skipped. Raises ``EmptyFeedError`` if hardware is empty, and
    ``MissingFieldError`` if a field required by a join is missing.
    """
    columns_by_feed = run_concurrently(
        spark,
        {
            name: partial(stored_columns, spark, input_dir, name)
            for name in report.feeds
        },
    )
    feeds = {
        name: (
            read_table(spark, input_dir, name)
            if columns
            else empty_table(spark, SCHEMAS[name])
        )
        for name, columns in columns_by_feed.items()
    }
    row_counts = _count_rows(feeds)
    if not row_counts["hardware"]:
        raise EmptyFeedError("hardware")

    non_empty_feeds = {name for name in feeds if row_counts[name]}
    available = non_empty_feeds | {
        f"{name}.{column}"
        for name in non_empty_feeds
        for column in columns_by_feed[name]
    }
    required_fields = [REQUIRED_BASE_FIELD]
    for lookup in report.lookups:
        if available.issuperset(lookup.used_if):
            required_fields += lookup.needs
        else:
            log.warning("%s skips the feed %s", report.label, lookup.feed)
            feeds[lookup.feed] = feeds[lookup.feed].limit(0)
    for field in required_fields:
        if field not in available:
            raise MissingFieldError(*field.split("."))

    preferred, fallback = report.product_columns
    if preferred not in columns_by_feed["hardware"]:
        feeds["hardware"] = feeds["hardware"].withColumn(preferred, col(fallback))
    return feeds, row_counts


def write_report_files(
    rows: DataFrame, path: str, folders: Sequence[str], order_by: Sequence[str]
) -> int:
    """Write the template columns as CSV with their display headers, and return the row count.

    ``folders`` lists the partition columns. If ``customer_id`` is not one of them, it is appended
    after the template columns. The sort uses range partitioning, so a large customer is spread
    across many tasks and part-file numbers follow the sort order. ``rows`` is scanned twice, once
    to sample the range boundaries.
    """
    headers = (
        COLUMN_HEADERS
        if "customer_id" in folders
        else COLUMN_HEADERS | {"customer_id": "Customer ID"}
    )
    write_metrics = Observation()
    sorted_df = rows.orderBy("customer_id", *order_by).observe(
        write_metrics, count("*").alias("rows")
    )
    output_df = sorted_df.select(*folders, *headers).withColumnsRenamed(headers)
    write_sorted_csv(output_df, path, folders)
    return write_metrics.get["rows"]


def export_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_time: datetime,
    report: ReportDefinition = FULL_REPORT,
    strict_keys: bool = False,
    per_customer: bool = False,
) -> Snapshot:
    """Write a report to ``<output_dir>/<yyyyMMdd_HHmmss>_<label>``.

    Rows are sorted by customer, then by hardware arrival order. The snapshot is published
    atomically and never overwrites an existing one. By default it is a few large files with the
    customer id after the 26 template columns. ``per_customer`` instead partitions by customer and
    writes only those 26 columns, ready for delivery, at the cost of a file per customer.

    With ``strict_keys``, null keys never match, so a unit with no id or serial is not joined to an
    unrelated device, contract or dates.
    """
    feeds, row_counts = load_feeds(spark, input_dir, report)
    path = f"{output_dir}/{run_time:%Y%m%d_%H%M%S}_{report.label}"
    partition_columns = ["customer_id"] if per_customer else []
    order_by = ["arrival_no", *report.tie_breakers]
    with publishing(spark, path) as staging_path:
        rows = materialize(report.build(feeds, nulls_match=not strict_keys))
        row_counts[report.label] = write_report_files(
            rows, staging_path, partition_columns, order_by
        )
        write_json(spark, f"{staging_path}/_row_counts.json", row_counts)
    log.info("wrote %s; row counts: %s", path, row_counts)
    return Snapshot(path, rows, row_counts)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read an :func:`export_report` snapshot in either layout, with blanks as empty strings."""
    schema = ", ".join(
        [*(f"{column} string" for column in COLUMN_HEADERS), "customer_id bigint"]
    )
    return read_csv(spark, path, schema).fillna("")


def export_inventory(hardware: DataFrame, path: str) -> DataFrame:
    """Write the hardware inventory in the reports' CSV format and read it back."""
    inventory = hardware.select(*INVENTORY_COLUMNS)
    write_csv(inventory, path)
    return read_csv(hardware.sparkSession, path, inventory.schema)


def asset_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full report: each unit with its device, contract, advisories and dates."""
    return export_report(
        spark, data_dir, new_scratch_path(spark, "report"), datetime.now()
    ).rows


def asset_report_strict_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full report with null-safe joins disabled, so null keys never match."""
    output_dir = new_scratch_path(spark, "report")
    return export_report(
        spark, data_dir, output_dir, datetime.now(), strict_keys=True
    ).rows


def bridged_asset_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the bridged report, which joins devices to hardware by serial number."""
    output_dir = new_scratch_path(spark, "report")
    return export_report(
        spark, data_dir, output_dir, datetime.now(), BRIDGED_REPORT
    ).rows


def csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the hardware inventory through CSV; only empty strings change, becoming null."""
    return export_inventory(
        read_table(spark, data_dir, "hardware"), new_scratch_path(spark, "inventory")
    )
