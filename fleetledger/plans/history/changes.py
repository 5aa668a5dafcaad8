"""Detect changes between each customer's consecutive snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, count_distinct, expr, size, struct

from fleetledger.functions.text import version_sort_key
from fleetledger.operators.rows import filter_not_null
from fleetledger.operators.timelines import compare_consecutive, merge_periods
from fleetledger.plans.history.snapshots import snapshot_records
from fleetledger.plans.security.findings import FINDING_KEY
from fleetledger.plans.security.releases import SOFTWARE_KEY
from fleetledger.sources.catalog import ADVISORY_ID, ELEMENT_KEY, RUN_KEY, UNIT_KEY
from fleetledger.sources.responses import RECORD_ORDER
from fleetledger.sources.tables import read_responses

COMPARED_FIELDS = ("serial_number", "product_id", "ne_instance_id")
_SECONDS_PER_DAY = 24 * 60 * 60


def diff_hardware(responses: DataFrame) -> DataFrame:
    """Return the units added, removed or changed in each hardware snapshot after the first."""
    records = snapshot_records(
        responses, "hardware", ["hw_instance_id", *COMPARED_FIELDS]
    )
    units = filter_not_null(records, "hw_instance_id").withColumn(
        "state", struct(*COMPARED_FIELDS)
    )
    return (
        compare_consecutive(units, UNIT_KEY, "state", RECORD_ORDER)
        .filter("NOT old <=> new")
        .selectExpr(
            *RUN_KEY,
            "hw_instance_id",
            "previous_run_at",
            "nvl2(old, nvl2(new, 'changed', 'removed'), 'added') AS change_type",
            *[
                f"{side}.{field} AS {side}_{field}"
                for field in COMPARED_FIELDS
                for side in ("old", "new")
            ],
        )
    )


def measure_remediation(responses: DataFrame) -> DataFrame:
    """Count open, closed and reopened exposure periods per customer and advisory.

    An exposure period is a sequence of consecutive snapshots in which a network element has the
    advisory. It closes at the first snapshot without it.
    """
    records = snapshot_records(responses, "advisories", ["ne_instance_id", ADVISORY_ID])
    finding_intervals = (
        filter_not_null(records, "ne_instance_id", ADVISORY_ID)
        .selectExpr(*FINDING_KEY, "run_at AS valid_from", "next_run_at AS valid_to")
        .distinct()
    )
    seconds_to_close = expr("CAST(valid_to - valid_from AS decimal(20, 6))")
    return (
        merge_periods(finding_intervals, FINDING_KEY)
        .groupBy("customer_id", ADVISORY_ID)
        .agg(
            expr("count_if(valid_to IS NULL) AS open_count"),
            count("valid_to").alias("closed_count"),
            expr("count_if(version_no > 1) AS reopened_count"),
            (avg(seconds_to_close).cast("double") / _SECONDS_PER_DAY).alias(
                "mean_days_to_close"
            ),
        )
    )


def count_version_transitions(responses: DataFrame) -> DataFrame:
    """Count network element transitions between versions of the same software type."""
    records = snapshot_records(
        responses, "network_elements", ["ne_instance_id", *SOFTWARE_KEY]
    )
    elements = filter_not_null(records, "ne_instance_id").withColumn(
        "software", struct(*SOFTWARE_KEY)
    )
    from_key = version_sort_key("from_version")
    to_key = version_sort_key("to_version")
    return (
        compare_consecutive(elements, ELEMENT_KEY, "software", RECORD_ORDER)
        .filter("old.sw_type = new.sw_type AND old.sw_version != new.sw_version")
        .selectExpr(
            "customer_id",
            "new.sw_type",
            "old.sw_version AS from_version",
            "new.sw_version AS to_version",
        )
        .filter((size(from_key) > 0) & (size(to_key) > 0) & (from_key != to_key))
        .groupBy("sw_type", "from_version", "to_version")
        .agg(
            count("*").alias("move_count"),
            count_distinct("customer_id").alias("customer_count"),
        )
        .withColumn("is_upgrade", to_key > from_key)
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each customer's hardware changed between complete extracts."""
    return diff_hardware(read_responses(spark, data_dir))


def advisory_remediation_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of remediated and reopened findings and the mean time to remediate."""
    return measure_remediation(read_responses(spark, data_dir))


def software_upgrade_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the software upgrades and rollbacks observed across customers."""
    return count_version_transitions(read_responses(spark, data_dir))
