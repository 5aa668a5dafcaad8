"""Bipartite graph of serials and element ids, linked when they appear in the same row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, expr

from fleetledger.functions.text import clean_serial
from fleetledger.operators.graph import connected_components, nearest_seeds
from fleetledger.operators.joins import join_on, flag_matches
from fleetledger.operators.rows import filter_not_null, union_all
from fleetledger.sources.catalog import CLEAN_SERIAL_KEY, ELEMENT_KEY
from fleetledger.sources.tables import read_tables
from fleetledger.workspace import materialize


def serial_element_pairs(hardware: DataFrame, coverage: DataFrame) -> DataFrame:
    """Return the distinct (element, normalized serial) pairs. The element id may be null."""
    pairs = union_all(
        feed.select(*ELEMENT_KEY, clean_serial().alias("serial"))
        for feed in (hardware, coverage)
    )
    return filter_not_null(pairs, "serial").distinct()


def cluster_elements(hardware: DataFrame, coverage: DataFrame) -> DataFrame:
    """Cluster elements connected by shared serials, and count each cluster's elements and serials.

    Each serial's elements are linked to its anchor, the lowest element id. This keeps the edge
    count linear in the number of links and excludes the vast majority of elements, which share no
    serial, from the graph.
    """
    links = materialize(
        filter_not_null(serial_element_pairs(hardware, coverage), "ne_instance_id")
    )
    anchors = links.groupBy(*CLEAN_SERIAL_KEY).agg(
        F.min("ne_instance_id").alias("anchor")
    )
    element_anchors = materialize(
        join_on(links, anchors, CLEAN_SERIAL_KEY)
        .groupBy(*ELEMENT_KEY, "anchor")
        .agg(expr("count_if(ne_instance_id = anchor) AS serials"))
    )
    edges = element_anchors.filter("ne_instance_id != anchor").selectExpr(
        "customer_id", "ne_instance_id AS source", "anchor AS target"
    )
    components = connected_components(edges, ["customer_id"]).toDF(
        *ELEMENT_KEY, "component"
    )
    elements = materialize(
        element_anchors.groupBy(*ELEMENT_KEY)
        .agg(F.sum("serials").alias("serials"))
        .join(components, list(ELEMENT_KEY), "left")
        .selectExpr(
            *ELEMENT_KEY, "coalesce(component, ne_instance_id) AS cluster_id", "serials"
        )
    )
    cluster_key = ["customer_id", "cluster_id"]
    cluster_sizes = elements.groupBy(*cluster_key).agg(
        count("*").alias("element_count"), F.sum("serials").alias("serial_count")
    )
    return join_on(elements.drop("serials"), cluster_sizes, cluster_key)


def find_nearest_elements(
    hardware: DataFrame, coverage: DataFrame, network_elements: DataFrame
) -> DataFrame:
    """Map each serial to the nearest element in ``network_elements``, or null if none is reachable.

    A shortest path only passes through unlisted elements. Direct links are therefore resolved in
    one aggregation, and the search runs on the small subgraph of links to unlisted elements.
    """
    pairs = materialize(
        flag_matches(
            serial_element_pairs(hardware, coverage),
            network_elements,
            ELEMENT_KEY,
            "listed",
        )
    )
    is_unlisted_link = expr("NOT listed AND ne_instance_id IS NOT NULL")
    serials = materialize(
        pairs.groupBy(*CLEAN_SERIAL_KEY).agg(
            expr("min(ne_instance_id) FILTER (WHERE listed) AS direct"),
            bool_or(is_unlisted_link).alias("leads_on"),
        )
    )
    # Normalized serials are uppercase, so the lowercase element prefix prevents node id collisions.
    edges = pairs.filter(is_unlisted_link).selectExpr(
        "customer_id",
        "serial AS source",
        "concat('element ', ne_instance_id) AS target",
    )
    seeds = serials.filter("direct IS NOT NULL AND leads_on").selectExpr(
        "customer_id", "serial AS node", "direct AS origin"
    )
    reachable = nearest_seeds(edges, seeds, ["customer_id"])
    return join_on(
        serials, reachable.withColumnRenamed("node", "serial"), CLEAN_SERIAL_KEY
    ).selectExpr(
        *CLEAN_SERIAL_KEY,
        "coalesce(direct, origin) AS ne_instance_id",
        "nvl2(direct, 1, distance + 1) AS link_count",
    )


def asset_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster element ids that are directly or transitively connected by shared serials."""
    return cluster_elements(*read_tables(spark, data_dir, "hardware", "coverage"))


def transitive_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each serial's nearest listed device, including matches the single-hop bridge misses."""
    feeds = read_tables(spark, data_dir, "hardware", "coverage", "network_elements")
    return find_nearest_elements(*feeds)
