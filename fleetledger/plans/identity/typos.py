"""Fuzzy matching for contracts that fail to join to hardware because of a mistyped serial."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from fleetledger.functions.text import clean_serial
from fleetledger.operators.edit_distance import within_one_edit
from fleetledger.operators.joins import fan_out_join, join_on
from fleetledger.operators.rows import count_by, filter_not_null, union_all
from fleetledger.sources.catalog import RAW_SERIAL_KEY
from fleetledger.sources.tables import read_tables
from fleetledger.workspace import materialize


def _unmatched_serials(coverage: DataFrame, hardware: DataFrame) -> list[DataFrame]:
    """Return the serials exclusive to each feed, as ``<feed>_serial`` and ``<feed>_clean``."""
    tagged_serials = union_all(
        feed.select(*RAW_SERIAL_KEY, lit(feed is coverage).alias("covered"))
        for feed in (coverage, hardware)
    )
    exclusive_feed_expr = "CASE WHEN every(covered) THEN 'coverage' WHEN NOT any(covered) THEN 'hardware' END"
    serials = tagged_serials.groupBy(*RAW_SERIAL_KEY).agg(
        expr(exclusive_feed_expr).alias("feed")
    )
    unmatched = materialize(
        filter_not_null(serials.withColumn("clean", clean_serial()), "feed", "clean")
    )
    return [
        unmatched.filter(col("feed") == feed_name).selectExpr(
            "customer_id",
            f"serial_number AS {feed_name}_serial",
            f"clean AS {feed_name}_clean",
        )
        for feed_name in ("coverage", "hardware")
    ]


def fuzzy_match_serials(coverage: DataFrame, hardware: DataFrame) -> DataFrame:
    """Pair each customer's unmatched coverage and hardware serials within edit distance 1.

    Unmatched serials are identified by raw value, then compared after normalization.
    ``candidate_count`` is the number of candidate hardware serials for a coverage serial.
    """
    coverage_serials, hardware_serials = _unmatched_serials(coverage, hardware)
    near_matches = within_one_edit(
        coverage_serials,
        hardware_serials,
        ["customer_id"],
        "coverage_clean",
        "hardware_clean",
    )
    candidates = materialize(
        join_on(
            near_matches, hardware_serials, ["customer_id", "hardware_clean"], "inner"
        )
    )
    join_key = ["customer_id", "coverage_clean"]
    coverage_variants = join_on(
        coverage_serials,
        count_by(candidates, join_key, "candidate_count"),
        join_key,
        "inner",
    )
    return fan_out_join(candidates, coverage_variants, join_key, "inner").select(
        "customer_id",
        "coverage_serial",
        "hardware_serial",
        "edit_distance",
        "candidate_count",
    )


def fuzzy_serial_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate hardware for contracts left unmatched by a typo in the serial."""
    return fuzzy_match_serials(*read_tables(spark, data_dir, "coverage", "hardware"))
