"""Row counts per feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    map_from_entries,
    struct,
    when,
)

from fleetledger.operators.rows import union_all
from fleetledger.sources.catalog import CUSTOMER_FEEDS, FEEDS
from fleetledger.sources.tables import Tables, read_feeds


def count_feed_rows(feeds: Tables) -> DataFrame:
    """Count rows per feed and customer, including zeros. A null customer marks the feed total."""
    rows = union_all(
        feed.selectExpr(
            f"'{name}' AS feed",
            "fetched_at",
            *([] if FEEDS[name].shared else ["customer_id"]),
        )
        for name, feed in feeds.items()
    )
    # Add a sentinel row so that the overall totals appear even if every feed is empty.
    sentinel_row = rows.sparkSession.range(1).selectExpr("'' AS feed")
    counts = (
        union_all([rows, sentinel_row])
        .groupBy("feed", "customer_id")
        .agg(
            count("*").alias("total"),
            F.min("fetched_at").alias("first"),
            F.max("fetched_at").alias("last"),
        )
        .withColumn(
            "customer_id", expr("explode(array_distinct(array(customer_id, NULL)))")
        )
        .groupBy("feed", "customer_id")
        .agg(
            expr(
                "struct(sum(total) AS total, min(first) AS first, max(last) AS last) AS tally"
            )
        )
    )
    expected_feeds = when(col("customer_id").isNull(), lit(list(FEEDS))).otherwise(
        lit(list(CUSTOMER_FEEDS))
    )
    return (
        counts.groupBy("customer_id")
        .agg(map_from_entries(collect_list(struct("feed", "tally"))).alias("by_feed"))
        .withColumn("feed", explode(expected_feeds))
        .selectExpr(
            "feed",
            "customer_id",
            "coalesce(by_feed[feed].total, 0) AS row_count",
            "by_feed[feed].first AS first_fetched_at",
            "by_feed[feed].last AS last_fetched_at",
        )
    )


def feed_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's landed rows, including customers with no rows in a feed."""
    return count_feed_rows(read_feeds(spark, data_dir))
