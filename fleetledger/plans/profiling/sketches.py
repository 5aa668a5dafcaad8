"""Approximate profiling that shuffles compact sketches instead of raw values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    least,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from fleetledger.operators.heavy_hitters import lossy_counts
from fleetledger.operators.joins import join_on
from fleetledger.operators.rows import count_by, filter_not_null, union_all
from fleetledger.plans.reports.lookups import build_element_lookup
from fleetledger.plans.security.findings import distinct_findings
from fleetledger.sources.catalog import ADVISORY_ID, CUSTOMER_FEEDS, ELEMENT_KEY, FEEDS
from fleetledger.sources.tables import Tables, read_feeds, read_tables
from fleetledger.workspace import materialize

# Standard error is 0.6% with 2**15 HyperLogLog registers and 0.8% with 2**14 theta sketch entries.
HLL_BITS = 15
THETA_BITS = 14

# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

IDENTIFYING_COLUMNS = (
    ("hardware", "serial_number"),
    ("coverage", "serial_number"),
    ("network_elements", "ip_address"),
    ("network_elements", "hostname"),
    ("advisories", ADVISORY_ID),
)


def _profile_feed(name: str, feed: DataFrame) -> DataFrame:
    # Hash values first because the HLL sketch ignores empty strings.
    profile_exprs = ", ".join(f"""struct(
            '{column}' AS column_name,
            count(*) AS row_count,
            count(*) - count({column}) AS null_count,
            hll_sketch_estimate(
                hll_sketch_agg(xxhash64({column}), {HLL_BITS}) FILTER (WHERE {column} IS NOT NULL)
            ) AS distinct_estimate
        )""" for column in ("customer_id", *FEEDS[name].columns))
    return feed.selectExpr(f"array({profile_exprs}) AS profiles").selectExpr(
        f"'{name}' AS feed", "inline(profiles)"
    )


def profile_columns(feeds: Tables) -> DataFrame:
    """Return row, null and approximate distinct counts per column, scanning each feed once."""
    return union_all(_profile_feed(name, feed) for name, feed in feeds.items())


def estimate_serial_overlap(hardware: DataFrame, coverage: DataFrame) -> DataFrame:
    """Estimate distinct serial counts in hardware, coverage and both, using theta sketches.

    Returns one row per customer, plus a row with a null customer for the union of their sketches.
    """
    serials = union_all(
        filter_not_null(feed, "serial_number").selectExpr(
            "customer_id", f"xxhash64(customer_id, serial_number) AS {name}"
        )
        for name, feed in {"hardware": hardware, "coverage": coverage}.items()
    )
    feed_names = ("hardware", "coverage")
    per_customer = materialize(
        serials.groupBy("customer_id").agg(
            *[theta_sketch_agg(name, THETA_BITS).alias(name) for name in feed_names]
        )
    )
    overall = per_customer.agg(
        *[theta_union_agg(name, THETA_BITS).alias(name) for name in feed_names]
    )
    return (
        union_all([per_customer, overall])
        .select(
            "customer_id",
            *[
                theta_sketch_estimate(name).alias(f"{name}_serials")
                for name in feed_names
            ],
            theta_sketch_estimate(theta_intersection(*feed_names)).alias(
                "shared_serials"
            ),
        )
        .withColumn(
            "shared_serials",
            least("shared_serials", "hardware_serials", "coverage_serials"),
        )
    )


def estimate_advisory_quantiles(
    network_elements: DataFrame, advisories: DataFrame
) -> DataFrame:
    """Estimate quantiles of the distinct advisory count per element, by software type."""
    advisory_counts = count_by(distinct_findings(advisories), ELEMENT_KEY, "load")
    quantiles = percentile_approx("load", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        build_element_lookup(network_elements)
        .join(advisory_counts, list(ELEMENT_KEY), "left")
        .fillna({"load": 0})
        .groupBy("sw_type")
        .agg(
            count("*").alias("element_count"),
            F.max("load").alias("max_load"),
            quantiles.alias("quantiles"),
        )
        .withColumns(
            {name: col("quantiles")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )


def find_frequent_values(
    feeds: Tables, min_support: float = 0.001, epsilon: float = 0.0001
) -> DataFrame:
    """Return values whose relative frequency in an identifying column exceeds ``min_support``.

    For a column with N values, counts are underestimated by at most ``epsilon`` * N. Values less
    than ``epsilon`` below the threshold may also be returned.
    """
    column_key = ["feed", "column_name"]
    summaries = union_all(
        lossy_counts(feeds[feed_name], column, epsilon).selectExpr(
            f"'{feed_name}' AS feed",
            f"'{column}' AS column_name",
            "value AS key_value",
            "occurrences",
        )
        for feed_name, column in IDENTIFYING_COLUMNS
    )
    counts = materialize(
        summaries.groupBy(*column_key, "key_value").agg(
            F.sum("occurrences").alias("count_estimate")
        )
    )
    totals = counts.filter("key_value IS NULL").selectExpr(
        *column_key, "count_estimate AS value_total"
    )
    return join_on(filter_not_null(counts, "key_value"), totals, column_key).filter(
        col("count_estimate") > (min_support - epsilon) * col("value_total")
    )


def approx_feed_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the customer feeds using inexpensive cardinality estimates."""
    return profile_columns(read_feeds(spark, data_dir, CUSTOMER_FEEDS))


def approx_serial_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the contract match rate of each customer before running a report."""
    return estimate_serial_overlap(
        *read_tables(spark, data_dir, "hardware", "coverage")
    )


def approx_advisory_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail advisory counts per device, by software type."""
    return estimate_advisory_quantiles(
        *read_tables(spark, data_dir, "network_elements", "advisories")
    )


def frequent_key_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect placeholder values and hot keys, which cause false matches or join fan-out in reports."""
    return find_frequent_values(
        read_feeds(spark, data_dir, {feed_name for feed_name, _ in IDENTIFYING_COLUMNS})
    )
