"""Scan each run's feeds in page order, as a paginating client would, and number their records.

A scan starts at page 1. It stops before a missing, failed or empty page, or after a page whose
metadata marks it as the last. Records read up to that point are kept.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lag,
    monotonically_increasing_id,
    when,
)

from fleetledger.functions import page_json
from fleetledger.operators.joins import fits_broadcast
from fleetledger.operators.ranking import block_id, exclusive_cumsum
from fleetledger.operators.rows import keep_first
from fleetledger.plans.extract.ledger import process_new_responses
from fleetledger.plans.extract.progress import ENVELOPE_COLUMNS
from fleetledger.sinks.stored_table import VersionedTable
from fleetledger.sources.catalog import FEEDS, PAGE_KEY, RUN_FEED_KEY
from fleetledger.sources.responses import (
    get_successful_pages,
    parse_responses,
    build_raw_records,
    explode_records,
)
from fleetledger.sources.tables import read_responses
from fleetledger.workspace import new_scratch_path, stage

# Limit each window partition to 2**10 pages of a feed when numbering pages.
PAGE_BLOCK_BITS = 10
_ENVELOPE_ROW_BYTES = 256

# SQL predicates on the output of summarize_scan.
FULLY_READ = "stop_reason = 'last_page' AND pages_ignored = 0"
TRUNCATED = "stop_reason IN ('failed', 'missing')"


def cumsum_previous_pages(pages: DataFrame, **amounts: Column) -> DataFrame:
    """Add cumulative sums of ``amounts`` over the preceding pages of the same run and feed."""
    return exclusive_cumsum(
        pages,
        RUN_FEED_KEY,
        [block_id("page_no", PAGE_BLOCK_BITS)],
        ["page_no"],
        **amounts,
    )


def scan_envelopes(envelopes: DataFrame, tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Deduplicate responses to one per page and add each page's scan status.

    Each page uses its first successful response, or its first response if all failed.

    ``reached`` is whether the scan got as far as the page, ``kept`` whether its records are
    included, and ``stop_reason`` why the scan would stop there. ``records_before`` counts the
    preceding records. No iteration is needed: page n is reached if and only if n - 1 earlier pages
    each have a next page.
    """
    attempts = envelopes.withColumn("failed", col("failure").isNotNull()).drop(
        "failure"
    )
    deduplicated = keep_first(
        attempts, PAGE_KEY, ["failed", "response_id", *tie_breakers]
    )
    stop_reason = (
        when(col("failed"), "failed")
        .when(col("record_count") == 0, "empty_page")
        .when(col("page_no") >= col("total_pages"), "last_page")
    )
    has_next_page = expr("stop_reason IS NULL AND page_no >= 1")
    pages = cumsum_previous_pages(
        deduplicated.withColumn("stop_reason", stop_reason),
        pages_before=when(has_next_page, 1),
        records_before=when(has_next_page, col("record_count")),
    )
    return (
        pages.withColumn("reached", expr("page_no = pages_before + 1"))
        .withColumn("kept", expr("reached AND coalesce(record_count, 0) > 0"))
        .drop("pages_before")
    )


def scan_pages(responses: DataFrame, **body_columns: Column) -> DataFrame:
    """Return the pages from :func:`scan_envelopes` with ``body_columns`` parsed from their bodies.

    Bodies are parsed before any shuffle and staged once. Only the envelopes are shuffled to
    deduplicate and number the pages; the body columns are then added back in a single join.
    """
    parsed = parse_responses(responses).select(
        *ENVELOPE_COLUMNS,
        *[column.alias(name) for name, column in body_columns.items()],
    )
    if not body_columns:
        return scan_envelopes(stage(parsed))
    parsed = stage(parsed.withColumn("copy_no", monotonically_increasing_id()))
    scanned_pages = scan_envelopes(parsed.drop(*body_columns), ["copy_no"])
    if fits_broadcast(parsed, _ENVELOPE_ROW_BYTES):
        scanned_pages = broadcast(scanned_pages)
    return (
        parsed.select("copy_no", *body_columns)
        .join(scanned_pages, "copy_no")
        .drop("copy_no")
    )


def explode_kept_records(
    scanned_pages: DataFrame, records: str = "records"
) -> DataFrame:
    """Explode the kept pages from :func:`scan_pages` into records, numbered per run and feed."""
    return explode_records(scanned_pages.filter("kept"), records).selectExpr(
        *RUN_FEED_KEY,
        "records_before + record_pos AS record_no",
        "page_no",
        "fetched_at",
        "record.*",
    )


def parse_feeds(
    responses: DataFrame, columns: Mapping[str, Sequence[str]], **body_columns: Column
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Parse several feeds in one pass.

    Return the scanned pages and each feed's kept records, with ``columns`` as strings.
    """
    record_columns = {
        name: when(col("feed") == name, page_json.record_fields(fields))
        for name, fields in columns.items()
    }
    pages = scan_pages(
        responses.filter(col("feed").isin(*columns)), **body_columns, **record_columns
    )
    return pages, {
        name: explode_kept_records(pages.filter(col("feed") == name), name)
        for name in columns
    }


def scan_records(responses: DataFrame) -> DataFrame:
    """Return the kept records of every run and feed as JSON strings, with their join keys."""
    return explode_kept_records(
        scan_pages(responses, records=build_raw_records())
    ).drop("fetched_at")


def summarize_scan(scanned_pages: DataFrame) -> DataFrame:
    """Aggregate :func:`scan_pages` output to a stop reason, stop page and counts per run and feed."""
    return scanned_pages.groupBy(*RUN_FEED_KEY).agg(
        expr(
            "coalesce(max(stop_reason) FILTER (WHERE reached), 'missing') AS stop_reason"
        ),
        expr("CAST(count_if(reached AND stop_reason IS NULL) + 1 AS int) AS stop_page"),
        expr("count_if(kept) AS pages_kept"),
        expr("coalesce(sum(record_count) FILTER (WHERE kept), 0) AS records_kept"),
        expr("count_if(NOT reached AND NOT failed AND page_no >= 1) AS pages_ignored"),
    )


def find_volume_anomalies(responses: DataFrame, tolerance: float = 0.2) -> DataFrame:
    """Return feeds whose kept record count changed by over ``tolerance`` relative to the prior run."""
    run_window = Window.partitionBy("customer_id", "feed").orderBy("run_at")
    return (
        summarize_scan(scan_pages(responses))
        .select(
            *RUN_FEED_KEY,
            "stop_reason",
            "records_kept",
            lag("run_at").over(run_window).alias("previous_run_at"),
            lag("records_kept").over(run_window).alias("previous_records"),
        )
        .filter(
            f"abs(records_kept - previous_records) > {tolerance} * previous_records"
        )
    )


def save_records(
    responses: DataFrame, output_dir: str, feeds: Sequence[str] = tuple(FEEDS)
) -> DataFrame:
    """Write the kept records of ``feeds`` to ``records``, partitioned by feed, and return them.

    A rerun rescans a run's feed only if it has new responses, and then overwrites its records.
    """
    table = VersionedTable(
        responses.sparkSession,
        f"{output_dir}/records",
        key=RUN_FEED_KEY,
        partition_by=["feed"],
    )
    feed_responses = responses.filter(col("feed").isin(*feeds))
    process_new_responses(
        feed_responses,
        output_dir,
        RUN_FEED_KEY,
        lambda batch: table.write(scan_records(batch), replacing=batch),
    )
    return table.read()


def paged_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every run's feeds from the saved responses into a table of numbered records."""
    return save_records(
        read_responses(spark, data_dir), new_scratch_path(spark, "scan")
    )


def page_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of every successful page, even after a gap, without persisting them."""
    pages = get_successful_pages(
        read_responses(spark, data_dir), records=page_json.record_texts()
    )
    return explode_records(pages).select(*PAGE_KEY, "record_pos", "record")


def extract_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stop reason for each run and feed, to expose silently truncated extracts."""
    return summarize_scan(scan_pages(read_responses(spark, data_dir)))


def extract_volume_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag feeds with sharp volume changes, since a feed can end normally and still be wrong."""
    return find_volume_anomalies(read_responses(spark, data_dir))
