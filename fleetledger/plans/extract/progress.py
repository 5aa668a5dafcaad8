"""Track the outcome of each request and the pages an extract is still missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, max_by, sequence

from fleetledger.operators.joins import join_on
from fleetledger.sinks.stored_table import VersionedTable
from fleetledger.sources.catalog import PAGE_KEY, RUN_FEED_KEY
from fleetledger.sources.responses import parse_responses
from fleetledger.sources.tables import read_responses
from fleetledger.workspace import materialize, new_scratch_path

ENVELOPE_COLUMNS = (
    "response_id",
    *PAGE_KEY,
    "fetched_at",
    "http_status",
    "failure",
    "record_count",
    "total_pages",
)
PAGES_PER_RANGE = 10_000


def read_envelopes(responses: DataFrame) -> DataFrame:
    """Select each response's outcome and counts, without deduplicating. Supports streaming."""
    return parse_responses(responses).select(*ENVELOPE_COLUMNS)


def classify_responses(responses: DataFrame) -> DataFrame:
    """Return one row per response with its outcome, its counts and a last-page flag."""
    return (
        read_envelopes(responses)
        .distinct()
        .selectExpr(
            "response_id",
            *PAGE_KEY,
            "coalesce(failure, IF(record_count = 0, 'empty', 'ok')) AS outcome",
            "record_count",
            "total_pages",
            "record_count = 0 OR page_no >= total_pages AS is_last",
        )
    )


def _summarize_page_attempts(envelopes: DataFrame) -> DataFrame:
    attempts = (
        envelopes.distinct()
        .groupBy(*PAGE_KEY)
        .agg(
            count("*").alias("attempts"),
            count("failure").alias("failures"),
            F.max("total_pages").alias("total_pages"),
            expr("min(fetched_at) FILTER (WHERE failure IS NULL) AS received_at"),
            max_by("http_status", "response_id").alias("last_status"),
            max_by("fetched_at", "response_id").alias("last_fetched_at"),
            max_by("failure", "response_id").alias("last_failure"),
        )
    )
    return materialize(attempts)


def _expected_page_counts(attempts: DataFrame) -> DataFrame:
    """Return the highest page count a successful response reported per run and feed (minimum 1)."""
    return attempts.groupBy(*RUN_FEED_KEY).agg(
        expr("greatest(max(total_pages), 1) AS pages_due")
    )


def track_progress(envelopes: DataFrame) -> DataFrame:
    """Count the expected pages received per run and feed, with the completion time if complete."""
    attempts = _summarize_page_attempts(envelopes)
    return (
        join_on(attempts, _expected_page_counts(attempts), RUN_FEED_KEY)
        .withColumn(
            "received_at",
            expr("IF(page_no BETWEEN 1 AND pages_due, received_at, NULL)"),
        )
        .groupBy(*RUN_FEED_KEY, "pages_due")
        .agg(
            count("received_at").alias("pages_in"),
            F.sum("failures").alias("failed_responses"),
            expr("count(received_at) = pages_due AS all_in"),
            expr(
                "IF(count(received_at) = pages_due, max(received_at), NULL) AS ready_at"
            ),
        )
    )


def list_missing_pages(envelopes: DataFrame) -> DataFrame:
    """Return the expected pages that have no successful response, with their latest failure."""
    attempts = _summarize_page_attempts(envelopes)
    range_starts = sequence(lit(1), col("pages_due"), lit(PAGES_PER_RANGE))
    range_end = expr(
        f"first_page + least(pages_due - first_page, {PAGES_PER_RANGE - 1})"
    )
    expected_pages = (
        _expected_page_counts(attempts)
        .withColumn("first_page", explode(range_starts))
        .repartition(*RUN_FEED_KEY, "first_page")
        .withColumn("page_no", explode(sequence("first_page", range_end)))
    )
    return (
        expected_pages.join(attempts, list(PAGE_KEY), "left")
        .filter("received_at IS NULL")
        .selectExpr(
            *PAGE_KEY,
            "pages_due",
            "coalesce(attempts, 0) AS attempts",
            "last_status",
            "last_fetched_at",
            "coalesce(last_failure, 'never_requested') AS reason",
        )
    )


def save_resume_plan(responses: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the ``requests`` table with the pages that still need to be requested."""
    table = VersionedTable(responses.sparkSession, f"{output_dir}/requests")
    table.replace(list_missing_pages(read_envelopes(responses)))
    return table.read()


def page_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every saved response and return its pagination metadata."""
    return classify_responses(read_responses(spark, data_dir))


def extract_resume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages missing from interrupted extracts, so they can resume without refetching."""
    return save_resume_plan(
        read_responses(spark, data_dir), new_scratch_path(spark, "resume-plan")
    )
