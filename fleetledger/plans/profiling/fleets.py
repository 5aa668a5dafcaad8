"""Similarity search and sampling over customers' installed hardware."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetledger.operators.sampling import stratified_sample
from fleetledger.operators.set_similarity import top_k_similar
from fleetledger.sources.tables import read_table


def find_peers(hardware: DataFrame, max_peers: int = 3) -> DataFrame:
    """Return each customer's top peers by Jaccard similarity of their base product sets."""
    top_peers = top_k_similar(
        hardware.filter("base_pid != ''"), "customer_id", "base_pid", max_peers
    )
    return top_peers.withColumnRenamed("peer", "peer_id")


def draw_audit_sample(
    hardware: DataFrame, one_in_n: int = 50, seed: int = 0
) -> DataFrame:
    """Sample 1 in ``one_in_n`` hardware rows per customer and product type, at least one each."""
    units = hardware.select(
        "arrival_no", "customer_id", "product_type", "serial_number"
    )
    return stratified_sample(
        units, ["customer_id", "product_type"], "arrival_no", one_in_n, seed
    )


def similar_customer_fleets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to three peers for each customer to benchmark against."""
    return find_peers(read_table(spark, data_dir, "hardware"))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible sample of units for physical audit."""
    return draw_audit_sample(read_table(spark, data_dir, "hardware"))
