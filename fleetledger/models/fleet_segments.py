"""Segment customers by their mix of device software."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    from_json,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from fleetledger.errors import ModelError
from fleetledger.models.common import Scored, report_metrics
from fleetledger.operators.joins import join_on
from fleetledger.operators.ranking import rank_by_range
from fleetledger.operators.rows import count_by, filter_not_null
from fleetledger.plans.reports.lookups import build_element_lookup
from fleetledger.sources.tables import read_table
from fleetledger.workspace import materialize, new_scratch_path, stage

MAX_STARTS = 20


def _cluster_profiles(profiles: DataFrame, segments: int) -> DataFrame:
    """Assign each distinct profile a ``segment`` by weighted k-means, with no empty segments.

    A run that ends with an empty cluster, which can happen with few profiles, is retried with
    random initialization.
    """
    num_clusters = min(segments, profiles.count())
    if num_clusters < 2:
        return materialize(profiles.withColumn("segment", lit(0)))
    for attempt in range(MAX_STARTS):
        model = KMeans(
            k=num_clusters,
            weightCol="customers",
            predictionCol="segment",
            initMode="random" if attempt else "k-means||",
            seed=attempt,
            maxIter=100,
            tol=1e-3,
        ).fit(profiles)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return materialize(model.transform(profiles))
    raise ModelError(f"k-means left a segment empty in each of {MAX_STARTS} starts")


def _sparse_vector(size: int, indices: str, values: str) -> Column:
    """Build a sparse vector without a Python UDF. SQL can only do so by parsing serialized data."""
    struct_sql = (
        f"struct(0 AS type, {size} AS size, {indices} AS indices, {values} AS values)"
    )
    vector_json = expr(f"to_json(struct({struct_sql} AS vector))")
    return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def _assign_customer_segments(shares: DataFrame, segments: int) -> DataFrame:
    types = stage(
        rank_by_range(
            shares.select("sw_type").distinct(), [], ["sw_type"], "type_no", 0
        )
    )
    customers = materialize(
        join_on(shares, types, ["sw_type"])
        .groupBy("customer_id")
        .agg(sort_array(collect_list(struct("type_no", "share"))).alias("profile"))
    )
    features = _sparse_vector(types.count(), "profile.type_no", "profile.share")
    profiles = count_by(customers, ["profile"], "customers").withColumn(
        "features", features
    )
    assignments = _cluster_profiles(materialize(profiles), segments).select(
        "profile", "segment"
    )
    return stage(join_on(customers, assignments, ["profile"]).drop("profile"))


def _centroid_distances(members: DataFrame, centroids: DataFrame) -> DataFrame:
    """Compute each customer's Euclidean distance to its centroid, summing absent types in bulk."""
    centroid_totals = centroids.groupBy("segment").agg(
        count("*").alias("types"), expr("sum(pow(mean_share, 2)) AS squares")
    )
    customer_totals = (
        join_on(members, centroids, ["segment", "sw_type"])
        .groupBy("customer_id", "element_count", "segment")
        .agg(
            count("*").alias("own_types"),
            expr("sum(pow(mean_share, 2)) AS own_squares"),
            expr("sum(pow(share - mean_share, 2)) AS apart"),
        )
    )
    absent_squares = "IF(own_types = types, 0, greatest(squares - own_squares, 0))"
    return join_on(customer_totals, centroid_totals, ["segment"]).selectExpr(
        "customer_id",
        "element_count",
        "segment",
        f"sqrt(apart + {absent_squares}) AS distance",
    )


def segment_customers(
    network_elements: DataFrame, model_dir: str, segments: int = 8
) -> Scored:
    """Cluster customers by the share of each software type among their elements.

    Customers are weighted equally, and identical profiles are clustered as one weighted point.
    Profiles are sparse, so any number of types is supported. Writes a ``segments`` table with each
    segment's ``customer_count`` and centroid, stored as the ``mean_share`` of each type it has.
    """
    elements = filter_not_null(build_element_lookup(network_elements), "sw_type")
    counts = count_by(elements, ["customer_id", "sw_type"], "elements")
    fleet_sizes = counts.groupBy("customer_id").agg(
        F.sum("elements").alias("element_count")
    )
    share = col("elements") / col("element_count")
    shares = stage(
        join_on(counts, fleet_sizes, ["customer_id"]).withColumn("share", share)
    )

    assignments = _assign_customer_segments(shares, segments)
    members = join_on(shares, assignments, ["customer_id"])
    sums = members.groupBy("segment", "sw_type").agg(F.sum("share").alias("shares"))
    join_on(
        sums, count_by(assignments, ["segment"], "customer_count"), ["segment"]
    ).selectExpr(
        "segment", "customer_count", "sw_type", "shares / customer_count AS mean_share"
    ).write.parquet(
        f"{model_dir}/segments"
    )

    centroids = network_elements.sparkSession.read.parquet(f"{model_dir}/segments")
    distances = materialize(_centroid_distances(members, centroids))
    metrics = distances.selectExpr(
        "count(*) AS customers", "avg(distance) AS mean_distance"
    )
    return report_metrics(distances, metrics, model_dir)


def customer_fleet_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into eight segments by their device software, to tailor service offers."""
    network_elements = read_table(spark, data_dir, "network_elements")
    return segment_customers(network_elements, new_scratch_path(spark, "model")).rows
