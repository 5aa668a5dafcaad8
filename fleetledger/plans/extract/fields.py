"""Field profiling, required-field validation and schema drift detection for feed records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_sort,
    col,
    collect_list,
    collect_set,
    count_distinct,
    expr,
    get,
    inline,
    json_object_keys,
    lit,
    map_from_entries,
    posexplode_outer,
    size,
    split,
    struct,
    when,
)

from fleetledger.functions import page_json
from fleetledger.operators.joins import join_on
from fleetledger.operators.rows import keep_first
from fleetledger.operators.timelines import compare_consecutive, add_adjacent_runs
from fleetledger.sources.catalog import FEEDS, RUN_KEY, RUN_FEED_KEY, json_key
from fleetledger.sources.responses import get_successful_pages, parse_responses
from fleetledger.sources.tables import read_responses
from fleetledger.workspace import materialize

_DECLARED_KEYS = sorted(
    {json_key(column) for feed in FEEDS.values() for column in feed.columns}
)


def declared_keys_present() -> Column:
    """Return the JSON keys in a page's records that are declared by at least one feed."""
    return array_intersect(
        page_json.distinct_record_keys(), split(lit(" ".join(_DECLARED_KEYS)), " ")
    )


def summarize_run_feeds(responses: DataFrame, pages: DataFrame) -> DataFrame:
    """Return one row per run, with ``delivered`` mapping each feed to its record count and keys.

    ``pages`` holds the accepted pages of ``responses``, with :func:`declared_keys_present` as the
    ``keys`` column. Only declared feeds and keys are collected, which bounds the size of the map.
    """
    per_feed = (
        pages.select(
            *RUN_FEED_KEY,
            "record_count",
            posexplode_outer("keys").alias("place", "key"),
        )
        .groupBy(*RUN_FEED_KEY)
        .agg(
            expr(
                "sum(record_count) FILTER (WHERE coalesce(place, 0) = 0) AS record_count"
            ),
            collect_set("key").alias("keys"),
        )
    )
    entry = when(
        col("feed").isin(*FEEDS), struct("feed", struct("record_count", "keys"))
    )
    per_run = per_feed.groupBy(*RUN_KEY).agg(
        map_from_entries(collect_list(entry)).alias("delivered")
    )
    return responses.select(*RUN_KEY).distinct().join(per_run, list(RUN_KEY), "left")


def validate_feeds(responses: DataFrame) -> DataFrame:
    """Return the record count and missing required fields for each of the seven feeds, per run."""
    required_fields_sql = ", ".join(
        f"'{feed.name}', split('{' '.join(map(json_key, feed.required))}', ' ')"
        for feed in FEEDS.values()
    )
    feed_checks = (
        summarize_run_feeds(
            responses, get_successful_pages(responses, keys=declared_keys_present())
        )
        .selectExpr("*", f"explode(map({required_fields_sql})) AS (feed, required)")
        .withColumn("record_count", expr("coalesce(delivered[feed].record_count, 0)"))
        .withColumn("missing", expr("array_except(required, delivered[feed].keys)"))
    )
    status = (
        when(col("record_count") == 0, "empty")
        .when(size("missing") > 0, "missing_fields")
        .otherwise("ok")
    )
    return feed_checks.select(
        *RUN_FEED_KEY,
        "record_count",
        expr("IF(record_count = 0, '', array_join(missing, ',')) AS missing_fields"),
        status.alias("status"),
        expr(
            "array_contains(delivered['hardware'].keys, 'serialNumber') IS TRUE AS base_ok"
        ),
    )


def _page_field_counts(responses: DataFrame) -> DataFrame:
    """Return non-empty pages, each pre-aggregated to per-field counts before any shuffle."""
    pages = get_successful_pages(responses, tally=page_json.value_kind_counts())
    return materialize(
        pages.filter("record_count > 0").select(*RUN_FEED_KEY, "record_count", "tally")
    )


def _collect_json_types() -> Column:
    return array_join(array_sort(collect_set(page_json.json_type())), ",")


def profile_fields(responses: DataFrame) -> DataFrame:
    """Return present, null and empty counts and the JSON types for each feed's top-level fields."""
    pages = _page_field_counts(responses)
    feed_sizes = pages.groupBy("feed").agg(F.sum("record_count").alias("feed_records"))
    field_stats = (
        pages.select(*RUN_FEED_KEY, inline("tally"))
        .groupBy("feed", "field_name")
        .agg(
            F.sum("records").alias("present_count"),
            expr("sum(IF(kind = 'VOID', records, 0)) AS null_count"),
            expr("sum(IF(kind = 'EMPTY', records, 0)) AS empty_count"),
            count_distinct(*RUN_KEY).alias("run_count"),
            _collect_json_types().alias("json_types"),
        )
    )
    return join_on(field_stats, feed_sizes, ["feed"]).selectExpr(
        "feed",
        "field_name",
        "present_count",
        "null_count",
        "empty_count",
        "feed_records - present_count AS absent_count",
        "run_count",
        "json_types",
    )


def find_schema_drift(responses: DataFrame) -> DataFrame:
    """Return the fields added, removed or retyped since a feed's previous non-empty run."""
    pages = _page_field_counts(responses)
    runs = add_adjacent_runs(
        pages.select(*RUN_FEED_KEY).distinct(), ["customer_id", "feed"]
    )
    field_types = (
        pages.select(*RUN_FEED_KEY, inline("tally"))
        .groupBy(*RUN_FEED_KEY, "field_name")
        .agg(_collect_json_types().alias("types"))
    )
    compared = compare_consecutive(
        join_on(field_types, runs, RUN_FEED_KEY),
        ["customer_id", "feed", "field_name"],
        "types",
    )
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .when(expr("old != new AND old != '' AND new != ''"), "retyped")
    )
    return compared.select(
        "customer_id",
        "feed",
        "run_at",
        "field_name",
        "previous_run_at",
        change_type.alias("change_type"),
        col("old").alias("old_types"),
        col("new").alias("new_types"),
    ).filter("change_type IS NOT NULL")


def probe_first_records(responses: DataFrame) -> DataFrame:
    """Return the keys of the first record in the earliest page 1 response, per run and feed."""
    outcome = (
        when(expr("failure IS NOT NULL OR http_status != 200"), "error")
        .when(col("record_count") == 0, "no_data")
        .otherwise("ok")
    )
    first_keys = json_object_keys(get(page_json.record_texts(), 0))
    probes = parse_responses(responses.filter("page_no = 1")).select(
        *RUN_FEED_KEY,
        "response_id",
        "http_status",
        outcome.alias("outcome"),
        when(outcome == "ok", first_keys).alias("field_names"),
    )
    return keep_first(probes, RUN_FEED_KEY, ["response_id"]).drop("response_id")


def feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each run's feeds have records and the fields that the reports depend on."""
    return validate_feeds(read_responses(spark, data_dir))


def field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each feed's schema by profiling all of its records."""
    return profile_fields(read_responses(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fields that were added, removed or changed type between a customer's runs."""
    return find_schema_drift(read_responses(spark, data_dir))


def first_record_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first record's field names for each run and feed, or why there is no record."""
    return probe_first_records(read_responses(spark, data_dir))
