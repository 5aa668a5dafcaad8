"""Duplicate detection for keys, serials and IP addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, struct

from fleetledger.functions.text import clean_address, clean_serial
from fleetledger.operators.joins import join_on
from fleetledger.operators.rows import keep_first, filter_not_null, union_all
from fleetledger.sources.catalog import ELEMENT_KEY, FEEDS, UNIT_KEY
from fleetledger.sources.tables import Tables, read_feeds, read_table

# Feeds that the reports deduplicate by keeping the first row per key.
DEDUP_KEYS = {
    "network_elements": "ne_instance_id",
    "coverage": "serial_number",
    "eol_notices": "hw_instance_id",
}


def _discarded_values(name: str, feed: DataFrame, key: str) -> DataFrame:
    key_columns = ["customer_id", key]
    value_columns = [column for column in FEEDS[name].columns if column != key]
    retained_rows = (
        keep_first(filter_not_null(feed, key), key_columns, row_count=count("*"))
        .filter("row_count > 1")
        .select(*key_columns, struct("arrival_no", *value_columns).alias("kept"))
    )
    stack_args = ", ".join(
        f"'{column}', CAST(kept.{column} AS string), CAST({column} AS string)"
        for column in value_columns
    )
    return (
        join_on(feed, retained_rows, key_columns, "inner")
        .filter("arrival_no != kept.arrival_no")
        .selectExpr(
            "*",
            f"stack({len(value_columns)}, {stack_args}) AS (column_name, kept_value, discarded_value)",
        )
        .filter("NOT kept_value <=> discarded_value")
        .selectExpr(
            f"'{name}' AS feed",
            "arrival_no",
            "column_name",
            "customer_id",
            f"CAST({key} AS string) AS key_value",
            "kept.arrival_no AS kept_arrival_no",
            "kept_value",
            "discarded_value",
        )
    )


def find_discarded_values(feeds: Tables) -> DataFrame:
    """Return each column value of a discarded duplicate that differs from the retained row."""
    return union_all(
        _discarded_values(name, feeds[name], key) for name, key in DEDUP_KEYS.items()
    )


def find_shared_serials(hardware: DataFrame) -> DataFrame:
    """Return normalized serials shared by two or more units, across all customers."""
    units = filter_not_null(
        hardware.withColumn("serial", clean_serial()), "serial", "hw_instance_id"
    )
    # Prefilter with a cheap min/max so the four distinct counts run only on the few shared serials.
    shared_serials = (
        units.groupBy("serial")
        .agg(
            expr(
                " OR ".join(f"min({column}) < max({column})" for column in UNIT_KEY)
            ).alias("is_shared")
        )
        .filter("is_shared")
    )
    return (
        join_on(units, shared_serials, ["serial"], "semi")
        .groupBy("serial")
        .agg(
            count_distinct(*UNIT_KEY).alias("unit_count"),
            count_distinct("customer_id").alias("customer_count"),
            count_distinct("serial_number").alias("spelling_count"),
            expr("count(DISTINCT nullif(base_pid, '')) AS product_count"),
            F.min("arrival_no").alias("first_arrival_no"),
        )
    )


def find_address_conflicts(network_elements: DataFrame) -> DataFrame:
    """Return valid IP addresses reported by two or more elements of the same customer."""
    normalized = network_elements.withColumn("ip_address", clean_address())
    return (
        filter_not_null(normalized, "ne_instance_id", "ip_address")
        .groupBy("customer_id", "ip_address")
        .agg(
            count_distinct("ne_instance_id").alias("element_count"),
            F.min("ne_instance_id").alias("lowest_ne_instance_id"),
            F.max("ne_instance_id").alias("highest_ne_instance_id"),
            count_distinct("collector_id").alias("collector_count"),
        )
        .filter("element_count > 1")
    )


def build_golden_records(network_elements: DataFrame) -> DataFrame:
    """Return one record per element with the earliest non-blank value of each field.

    ``recovered_fields`` counts the fields that were blank in the first row and filled from later ones.
    """
    fields = [
        column
        for column in FEEDS["network_elements"].columns
        if column not in ELEMENT_KEY
    ]
    non_blank_filters = {
        field: f"FILTER (WHERE trim({field}) != '')" for field in fields
    }
    recovered_count_expr = " + ".join(
        f"IF(min(arrival_no) {non_blank_filters[field]} > min(arrival_no), 1, 0)"
        for field in fields
    )
    return (
        filter_not_null(network_elements, "ne_instance_id")
        .groupBy(*ELEMENT_KEY)
        .agg(
            *[
                expr(
                    f"min_by({field}, arrival_no) {non_blank_filters[field]} AS {field}"
                )
                for field in fields
            ],
            count("*").alias("row_count"),
            expr(recovered_count_expr).alias("recovered_fields"),
        )
    )


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the values lost when deduplicating to the first row per key."""
    return find_discarded_values(read_feeds(spark, data_dir, DEDUP_KEYS))


def duplicate_serials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find serials shared by multiple units, which make contract matches ambiguous."""
    return find_shared_serials(read_table(spark, data_dir, "hardware"))


def ip_address_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find management IP addresses reported by multiple devices of the same customer."""
    return find_address_conflicts(read_table(spark, data_dir, "network_elements"))


def element_golden_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each element's duplicate records field by field, filling blanks from later rows."""
    return build_golden_records(read_table(spark, data_dir, "network_elements"))
