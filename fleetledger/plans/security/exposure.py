"""Security advisory exposure by device, by site and across customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, desc, expr

from fleetledger.functions.text import site_name
from fleetledger.operators.joins import fan_out_join, join_on, flag_matches
from fleetledger.operators.ranking import top_k
from fleetledger.operators.rows import count_by, filter_not_null
from fleetledger.plans.reports.lookups import build_element_lookup
from fleetledger.plans.security.findings import (
    FINDING_KEY,
    critical_bulletins,
    distinct_findings,
    build_severity_lookup,
)
from fleetledger.sources.catalog import ADVISORY_ID, ELEMENT_KEY, UNIT_KEY
from fleetledger.sources.tables import read_tables
from fleetledger.workspace import materialize

SEVERITIES = ("Critical", "High", "Medium", "Low")


def list_critical_advisories(
    advisories: DataFrame, bulletins: DataFrame, network_elements: DataFrame
) -> DataFrame:
    """Return each pair of advisory row and critical bulletin row that the full report counts."""
    critical_bulletin_keys = critical_bulletins(bulletins).selectExpr(
        ADVISORY_ID, "arrival_no AS bulletin_arrival_no"
    )
    device_columns = ["name", "ip_address", "sw_version"]
    pairs = fan_out_join(
        filter_not_null(advisories, "ne_instance_id"),
        critical_bulletin_keys,
        [ADVISORY_ID],
        "inner",
        nulls_match=True,
    )
    devices = build_element_lookup(network_elements).select(
        *ELEMENT_KEY, *device_columns
    )
    return join_on(pairs, devices, ELEMENT_KEY).select(
        "arrival_no", "bulletin_arrival_no", *FINDING_KEY, *device_columns
    )


def rank_exposure(
    advisories: DataFrame,
    bulletins: DataFrame,
    network_elements: DataFrame,
    top_n: int = 10,
) -> DataFrame:
    """Return each customer's ``top_n`` elements, ranked by critical then total advisory count."""
    counts = (
        flag_matches(
            distinct_findings(advisories),
            critical_bulletins(bulletins),
            [ADVISORY_ID],
            "critical",
        )
        .groupBy(*ELEMENT_KEY)
        .agg(
            count_if("critical").alias("critical_count"),
            count("*").alias("advisory_count"),
        )
    )
    sort_order = [desc("critical_count"), desc("advisory_count"), "ne_instance_id"]
    top_elements = top_k(counts, ["customer_id"], sort_order, top_n, "exposure_rank")
    devices = build_element_lookup(network_elements).select(
        *ELEMENT_KEY, "name", "ip_address"
    )
    return join_on(top_elements, devices, ELEMENT_KEY).select(
        "customer_id",
        "exposure_rank",
        "ne_instance_id",
        "name",
        "ip_address",
        "critical_count",
        "advisory_count",
    )


def build_site_severity_matrix(
    advisories: DataFrame, bulletins: DataFrame, network_elements: DataFrame
) -> DataFrame:
    """Count elements, exposed elements and findings by severity for each customer and site."""
    severity_by_column = {
        f"{severity.lower()}_count": severity for severity in SEVERITIES
    }
    per_element = (
        join_on(
            distinct_findings(advisories),
            build_severity_lookup(bulletins),
            [ADVISORY_ID],
        )
        .fillna({"rating": ""})
        .groupBy(*ELEMENT_KEY)
        .agg(
            *[
                count_if(col("rating") == rating).alias(name)
                for name, rating in severity_by_column.items()
            ],
            count_if(~col("rating").isin(*SEVERITIES)).alias("other_count"),
        )
    )
    return (
        build_element_lookup(network_elements)
        .join(per_element, list(ELEMENT_KEY), "left")
        .groupBy("customer_id", site_name().alias("site"))
        .agg(
            count("*").alias("element_count"),
            count("other_count").alias("exposed_count"),
            *[
                expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in (*severity_by_column, "other_count")
            ],
        )
    )


def measure_advisory_reach(
    advisories: DataFrame, bulletins: DataFrame, hardware: DataFrame
) -> DataFrame:
    """Count the distinct customers, elements and hardware units affected by each advisory.

    Units in a single element are pre-aggregated per element and summed. That could double-count
    the rare units listed in multiple elements, so only those are joined to findings individually.
    """
    findings = materialize(
        filter_not_null(advisories, ADVISORY_ID).select(*FINDING_KEY).distinct()
    )
    unit_element_pairs = materialize(
        filter_not_null(hardware, "hw_instance_id", "ne_instance_id")
        .select(*UNIT_KEY, "ne_instance_id")
        .distinct()
    )
    units = unit_element_pairs.groupBy(*UNIT_KEY).agg(
        F.min("ne_instance_id").alias("ne_instance_id"), count("*").alias("elements")
    )
    single_element_unit_counts = count_by(
        units.filter("elements = 1"), ELEMENT_KEY, "settled_units"
    )
    multi_element_units = join_on(
        unit_element_pairs,
        units.filter("elements > 1").select(*UNIT_KEY),
        UNIT_KEY,
        "semi",
    )
    multi_element_unit_counts = (
        fan_out_join(findings, multi_element_units, ELEMENT_KEY, "inner")
        .groupBy(ADVISORY_ID)
        .agg(count_distinct(*UNIT_KEY).alias("moved_units"))
    )

    top_customer_expr = "min_by(customer_id, struct(-elements, customer_id)) FILTER (WHERE elements > 0)"
    per_advisory = (
        join_on(findings, single_element_unit_counts, ELEMENT_KEY)
        .groupBy(ADVISORY_ID, "customer_id")
        .agg(
            count("ne_instance_id").alias("elements"),
            F.sum("settled_units").alias("units"),
        )
        .groupBy(ADVISORY_ID)
        .agg(
            count("*").alias("customer_count"),
            F.sum("elements").alias("element_count"),
            F.sum("units").alias("settled_units"),
            expr(top_customer_expr).alias("top_customer_id"),
        )
    )
    return (
        per_advisory.join(multi_element_unit_counts, ADVISORY_ID, "left")
        .join(build_severity_lookup(bulletins), ADVISORY_ID, "left")
        .selectExpr(
            ADVISORY_ID,
            "rating",
            "customer_count",
            "element_count",
            "coalesce(settled_units, 0) + coalesce(moved_units, 0) AS unit_count",
            "top_customer_id",
        )
    )


def _read_with_bulletins(
    spark: SparkSession, data_dir: str, extra_table: str
) -> list[DataFrame]:
    return read_tables(spark, data_dir, "advisories", "advisory_bulletins", extra_table)


def critical_advisories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the findings included in the critical counts, with details of the affected device."""
    return list_critical_advisories(
        *_read_with_bulletins(spark, data_dir, "network_elements")
    )


def top_exposed_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's ten most exposed devices, to prioritize patching."""
    return rank_exposure(*_read_with_bulletins(spark, data_dir, "network_elements"))


def site_severity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tabulate findings by site and severity, to decide where to send engineers."""
    return build_site_severity_matrix(
        *_read_with_bulletins(spark, data_dir, "network_elements")
    )


def advisory_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers, devices and units affected by each advisory."""
    return measure_advisory_reach(*_read_with_bulletins(spark, data_dir, "hardware"))
