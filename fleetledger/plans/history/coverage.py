"""Maintain a current coverage table with the rows from each customer's latest valid extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, bool_or, col, expr

from fleetledger.functions import page_json
from fleetledger.operators.joins import anti_join, join_on, semi_join
from fleetledger.operators.rows import fingerprint, filter_not_null, union_all
from fleetledger.plans.extract.scan import cumsum_previous_pages
from fleetledger.plans.history.snapshots import is_complete
from fleetledger.sinks.stored_table import VersionedTable
from fleetledger.sources.catalog import RUN_KEY
from fleetledger.sources.responses import get_feed_pages, explode_records
from fleetledger.sources.tables import read_responses, read_table
from fleetledger.workspace import materialize, new_scratch_path

FIELDS = ("serial_number", "contract_number", "coverage_end_date", "coverage_status")


def _baseline_rows(coverage: DataFrame) -> DataFrame:
    null_source_run = "CAST(NULL AS timestamp_ntz) AS source_run_at"
    return coverage.selectExpr(
        "customer_id",
        "arrival_no AS line_no",
        null_source_run,
        *FIELDS,
        "bigint(NULL) AS fingerprint",
    )


def _validate_extracts(responses: DataFrame, pages: DataFrame) -> DataFrame:
    """Return every run that requested coverage, with its rejection ``reason`` (null if valid)."""
    checks = pages.groupBy(*RUN_KEY).agg(
        is_complete().alias("complete"),
        bool_or("has_serials").alias("has_serials"),
        fingerprint("response_id").alias("fingerprint"),
    )
    reason = "IF(complete, IF(has_serials, NULL, 'no_serials'), 'incomplete')"
    coverage_runs = responses.filter("feed = 'coverage'").select(*RUN_KEY).distinct()
    return materialize(
        coverage_runs.join(checks, list(RUN_KEY), "left").selectExpr(
            *RUN_KEY, f"{reason} AS reason", "fingerprint"
        )
    )


def _changed_customers(extracts: DataFrame, current_coverage: DataFrame) -> DataFrame:
    """Return the customers whose rows must be replaced, with the run to apply (null if none).

    The currently applied run remains a candidate with its stored fingerprint, unless ``extracts``
    contains a newer validation result for it.
    """
    applied_runs = (
        filter_not_null(current_coverage, "source_run_at")
        .selectExpr("customer_id", "source_run_at AS run_at", "fingerprint")
        .distinct()
    )
    latest_valid = (
        union_all([extracts, anti_join(applied_runs, extracts, RUN_KEY)])
        .groupBy("customer_id")
        .agg(
            expr(
                "max(struct(run_at, fingerprint)) FILTER (WHERE reason IS NULL) AS best"
            )
        )
    )
    current = applied_runs.selectExpr(
        "customer_id", "struct(run_at, fingerprint) AS current"
    )
    changed = latest_valid.join(current, "customer_id", "left").filter(
        "NOT best <=> current"
    )
    return materialize(changed.select("customer_id", "best.*"))


def _replacement_rows(
    coverage: DataFrame, pages: DataFrame, changed_customers: DataFrame
) -> DataFrame:
    selected_pages = join_on(pages, changed_customers, RUN_KEY, "inner")
    records = explode_records(
        cumsum_previous_pages(selected_pages, lines_before=col("record_count"))
    )
    extracted_rows = records.selectExpr(
        "customer_id",
        "lines_before + record_pos AS line_no",
        "run_at AS source_run_at",
        "record.*",
        "fingerprint",
    )
    fallback_rows = semi_join(
        coverage, changed_customers.filter("run_at IS NULL"), ["customer_id"]
    )
    return extracted_rows.unionByName(_baseline_rows(fallback_rows))


def refresh_coverage(
    coverage: DataFrame, responses: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite the rows of refreshed customers in ``current_coverage`` and return the table.

    The first call initializes the table from the landed rows. An extract that is incomplete or has
    no serial numbers is not applied and is listed in ``refused_extracts``. All replacements happen
    in one atomic write, so no customer is ever left with a mix of old and new rows.

    Each run in ``responses`` must include all of its responses received so far. If a late-arriving
    response changes the currently applied extract, that extract is reapplied. If it invalidates the
    extract, the customer falls back to their latest valid extract in ``responses``, or to their
    landed rows if there is none.
    """
    spark = coverage.sparkSession
    table = VersionedTable(spark, f"{output_dir}/current_coverage", key=["customer_id"])
    if not table.exists():
        table.replace(_baseline_rows(coverage))

    has_serials = array_contains(page_json.distinct_record_keys(), "serialNumber")
    pages = materialize(
        get_feed_pages(responses, "coverage", FIELDS, has_serials=has_serials)
    )
    extracts = _validate_extracts(responses, pages)
    rejected_extracts = extracts.filter("reason IS NOT NULL").drop("fingerprint")
    VersionedTable(spark, f"{output_dir}/refused_extracts").replace(rejected_extracts)
    changed_customers = _changed_customers(extracts, table.read())
    if not changed_customers.isEmpty():
        table.write(
            _replacement_rows(coverage, pages, changed_customers),
            replacing=changed_customers,
        )
    return table.read().drop("fingerprint")


def coverage_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each customer's landed coverage with their latest complete extract."""
    coverage = read_table(spark, data_dir, "coverage")
    return refresh_coverage(
        coverage, read_responses(spark, data_dir), new_scratch_path(spark, "refresh")
    )
