"""Streaming advisory counts and alerts, updated as findings arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from fleetledger.operators.joins import join_on, semi_join
from fleetledger.operators.rows import filter_not_null
from fleetledger.plans.reports.lookups import build_element_lookup, add_advisory_weights
from fleetledger.plans.security.findings import FINDING_KEY, critical_bulletins
from fleetledger.sinks.stored_table import VersionedTable
from fleetledger.sources.catalog import ADVISORY_ID, ELEMENT_KEY
from fleetledger.sources.tables import read_table, read_tables
from fleetledger.streaming.inputs import replay_table
from fleetledger.streaming.runner import deduplicate_stream, write_stream_to_table
from fleetledger.workspace import new_scratch_path, stage


def maintain_advisory_counts(
    advisories: DataFrame,
    bulletins: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Upsert each element's updated counts into ``advisory_counts``, and return that table.

    ``advisories`` is a stream and ``bulletins`` is static. The counts match the full report, so
    none are produced if ``bulletins`` is empty.
    """
    valid_advisories = filter_not_null(advisories, "ne_instance_id").filter(
        lit(not bulletins.isEmpty())
    )
    counts = (
        add_advisory_weights(valid_advisories, bulletins)
        .groupBy(*ELEMENT_KEY)
        .agg(
            F.sum("weight").alias("advisory_count"),
            F.sum("critical_weight").alias("critical_count"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    table = VersionedTable(
        advisories.sparkSession, f"{output_dir}/advisory_counts", key=ELEMENT_KEY
    )
    return write_stream_to_table(counts, table, interval)


def raise_critical_alerts(
    advisories: DataFrame,
    bulletins: DataFrame,
    network_elements: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Append one alert per element and critical advisory to ``alerts``, and return that table.

    ``advisories`` is a stream. Each alert is written exactly once, by the first micro-batch that
    contains its finding.
    """
    critical_findings = semi_join(
        filter_not_null(advisories, "ne_instance_id"),
        critical_bulletins(bulletins),
        [ADVISORY_ID],
    )
    unique_findings = deduplicate_stream(
        critical_findings.select(*FINDING_KEY, "arrival_no"), FINDING_KEY
    )
    devices = stage(
        build_element_lookup(network_elements).select(
            *ELEMENT_KEY, "name", "ip_address"
        )
    )
    alerts = join_on(unique_findings, devices, ELEMENT_KEY).selectExpr(
        *FINDING_KEY, "name", "ip_address", "arrival_no AS trigger_arrival_no"
    )
    table = VersionedTable(advisories.sparkSession, f"{output_dir}/alerts")
    return write_stream_to_table(alerts, table, interval)


def stream_advisory_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the landed advisories to compute running counts per device."""
    return maintain_advisory_counts(
        replay_table(spark, data_dir, "advisories"),
        read_table(spark, data_dir, "advisory_bulletins"),
        new_scratch_path(spark, "stream"),
    )


def stream_critical_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the landed advisories to emit one alert per critical finding."""
    return raise_critical_alerts(
        replay_table(spark, data_dir, "advisories"),
        *read_tables(spark, data_dir, "advisory_bulletins", "network_elements"),
        new_scratch_path(spark, "stream"),
    )
