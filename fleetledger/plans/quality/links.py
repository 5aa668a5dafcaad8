"""Referential integrity and consistency checks across feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from fleetledger.operators.joins import anti_join, join_on
from fleetledger.operators.rows import count_by, filter_not_null, union_all
from fleetledger.plans.reports.lookups import build_bridge, scoped_key
from fleetledger.sources.catalog import ADVISORY_ID, ELEMENT_KEY, RAW_SERIAL_KEY
from fleetledger.sources.tables import Tables, read_feeds, read_tables
from fleetledger.workspace import materialize

# (referencing feed, referenced feed, join key)
FOREIGN_KEYS = (
    ("hardware", "network_elements", "ne_instance_id"),
    ("network_elements", "hardware", "ne_instance_id"),
    ("advisories", "hardware", "ne_instance_id"),
    ("coverage", "hardware", "serial_number"),
    ("eol_notices", "hardware", "hw_instance_id"),
    ("advisories", "advisory_bulletins", ADVISORY_ID),
    ("eol_notices", "eol_bulletins", "hw_eol_instance_id"),
)


def find_orphans(feeds: Tables) -> DataFrame:
    """Return the rows with a null or unmatched key for each of :data:`FOREIGN_KEYS`."""
    return union_all(
        anti_join(
            feeds[source], feeds[target], scoped_key(feeds[target], key)
        ).selectExpr(
            f"'{source}' AS source_feed",
            f"'{target}' AS target_feed",
            "arrival_no",
            "customer_id",
            f"CAST({key} AS string) AS key_value",
            f"IF({key} IS NULL, 'null_key', 'no_match') AS reason",
        )
        for source, target, key in FOREIGN_KEYS
    )


def find_bridge_conflicts(hardware: DataFrame, coverage: DataFrame) -> DataFrame:
    """Return the (element, serial) pairs that appear in coverage but not in hardware.

    ``kind`` is ``moved`` if hardware maps the serial to another element, ``unplaced`` if it maps
    the serial to no element, and ``unknown_serial`` if the serial is missing from hardware.
    """
    pair_key = [*ELEMENT_KEY, "serial_number"]
    coverage_pairs = count_by(
        filter_not_null(coverage, *pair_key), pair_key, "line_count"
    )
    hardware_by_serial = hardware.groupBy(*RAW_SERIAL_KEY).agg(
        expr("IF(count(ne_instance_id) > 0, 'moved', 'unplaced') AS kind"),
        expr(
            "min_by(ne_instance_id, arrival_no) FILTER (WHERE ne_instance_id IS NOT NULL)"
            " AS hardware_ne_instance_id"
        ),
    )
    return (
        join_on(
            anti_join(coverage_pairs, hardware, pair_key),
            hardware_by_serial,
            RAW_SERIAL_KEY,
        )
        .fillna({"kind": "unknown_serial"})
        .select(*pair_key, "kind", "hardware_ne_instance_id", "line_count")
    )


def find_report_disagreements(
    hardware: DataFrame, network_elements: DataFrame, coverage: DataFrame
) -> DataFrame:
    """Return the hardware rows whose element id and serial resolve to different devices.

    Bridged elements are aggregated per serial before the join, so hardware rows do not fan out.
    """
    bridge = build_bridge(hardware, coverage).select(*ELEMENT_KEY, "serial_number")
    elements = materialize(
        filter_not_null(network_elements, "ne_instance_id")
        .select(*ELEMENT_KEY)
        .distinct()
        .join(bridge, list(ELEMENT_KEY), "left")
    )
    by_id = elements.selectExpr(
        *ELEMENT_KEY,
        "ne_instance_id AS direct_ne_instance_id",
        "serial_number AS direct_serial",
    )
    by_serial = elements.groupBy(*RAW_SERIAL_KEY).agg(
        count("*").alias("bridged_count"),
        F.min("ne_instance_id").alias("lowest_bridged_id"),
    )
    kind_expr = """CASE
        WHEN bridged_count = 0 THEN nvl2(direct_ne_instance_id, 'direct_only', NULL)
        WHEN direct_ne_instance_id IS NULL THEN 'bridge_only'
        WHEN NOT direct_serial <=> serial_number THEN 'different'
        WHEN bridged_count > 1 THEN 'extra_elements'
    END AS kind"""
    return (
        join_on(join_on(hardware, by_id, ELEMENT_KEY), by_serial, RAW_SERIAL_KEY)
        .fillna({"bridged_count": 0})
        .selectExpr(
            "arrival_no",
            *RAW_SERIAL_KEY,
            "direct_ne_instance_id",
            "bridged_count",
            "lowest_bridged_id",
            kind_expr,
        )
        .filter("kind IS NOT NULL")
    )


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rows that the reports drop or leave blank because their key is null or unmatched."""
    return find_orphans(read_feeds(spark, data_dir))


def bridge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contracts whose serial-to-device mapping is not in the hardware inventory."""
    return find_bridge_conflicts(*read_tables(spark, data_dir, "hardware", "coverage"))


def report_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List units for which the full and the bridged report show different devices."""
    feeds = read_tables(spark, data_dir, "hardware", "network_elements", "coverage")
    return find_report_disagreements(*feeds)
