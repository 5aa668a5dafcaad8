"""Build reports directly from saved responses: one snapshot per run, all runs in one job.

Each run's report uses the records kept by the page scan and that run's own bulletins.
All values, including ids, are compared as strings.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, expr, format_string, lit

from fleetledger.concurrency import run_concurrently
from fleetledger.folders import list_partition_numbers, publishing
from fleetledger.operators.joins import anti_join, join_on, semi_join
from fleetledger.operators.rows import fingerprint, keep_first, union_all
from fleetledger.plans.extract.fields import declared_keys_present, summarize_run_feeds
from fleetledger.plans.extract.scan import (
    TRUNCATED,
    parse_feeds,
    summarize_scan,
    scan_pages,
)
from fleetledger.plans.reports.bridged import BRIDGED_REPORT
from fleetledger.plans.reports.definition import ReportDefinition
from fleetledger.plans.reports.export import write_report_files
from fleetledger.plans.reports.full import FULL_REPORT
from fleetledger.plans.reports.run_flags import (
    apply_flags,
    format_flags,
    flag_runs,
    lookup_fields,
)
from fleetledger.plans.reports.template import apply_template
from fleetledger.sources.catalog import FEEDS, RUN_KEY
from fleetledger.sources.tables import Tables, empty_table, read_responses
from fleetledger.workspace import materialize, new_scratch_path, stage

log = logging.getLogger(__name__)

# Format as yyyyMMdd_HHmmss via a string cast, since date_format would apply the session time zone.
_RUN_STAMP_EXPR = "translate(left(CAST(run_at AS string), 19), ' -:', '_')"
_SNAPSHOT_KEY = ("customer_id", "stamp")
_MANIFEST_SCHEMA = (
    "customer_id bigint, stamp string, responses_print bigint, row_count bigint, "
    "rows_print bigint, held_in int"
)


@dataclass(frozen=True)
class RunOptions:
    """Options for handling null keys, overlapping fields and truncated feeds in a run.

    ``strict_keys`` disables null-safe joins. ``merge_overlaps`` coalesces a field present in both
    hardware and a lookup, preferring the lookup's value, instead of leaving it blank.
    ``refuse_truncated`` rejects a run in which a feed ended on a failed or missing page, instead
    of building the report from the preceding pages.
    """

    strict_keys: bool = False
    merge_overlaps: bool = False
    refuse_truncated: bool = False


DEFAULT_OPTIONS = RunOptions()


@dataclass(frozen=True)
class RunReports:
    """Report rows and flags for accepted runs, per-feed scan summaries, and rejection reasons."""

    rows: DataFrame
    flags: DataFrame
    feeds: DataFrame
    rejected: DataFrame


def _parse_report_feeds(
    responses: DataFrame, report: ReportDefinition
) -> tuple[DataFrame, Tables]:
    """Parse the report's pages once, and return the scanned pages and each feed's kept records.

    Lookup fields that also appear on hardware records are renamed to ``own_<column>``.
    """
    lookup_columns = list(lookup_fields(report))
    columns = {name: list(FEEDS[name].columns) for name in report.feeds}
    columns["hardware"] += lookup_columns
    scanned_pages, records = parse_feeds(
        responses, columns, keys=declared_keys_present()
    )
    feeds = {
        name: df.selectExpr(*RUN_KEY, "record_no AS arrival_no", *columns[name])
        for name, df in records.items()
    }
    feeds["hardware"] = feeds["hardware"].withColumnsRenamed(
        {column: f"own_{column}" for column in lookup_columns}
    )
    return scanned_pages, feeds


def _split_accepted_runs(
    runs: DataFrame, scan_summary: DataFrame, options: RunOptions
) -> tuple[DataFrame, DataFrame]:
    """Split runs into accepted and rejected, the latter with the failing ``feed`` and ``field``."""
    accepted = runs.filter("size(missing) = 0")
    rejected = runs.selectExpr(*RUN_KEY, "explode(missing) AS missing").selectExpr(
        *RUN_KEY,
        "split_part(missing, '.', 1) AS feed",
        "split_part(missing, '.', 2) AS field",
    )
    if not options.refuse_truncated:
        return accepted, rejected
    truncated = scan_summary.filter(TRUNCATED).select(*RUN_KEY, "feed")
    return stage(anti_join(accepted, truncated, RUN_KEY)), union_all(
        [rejected, truncated]
    )


def build_run_reports(
    responses: DataFrame,
    report: ReportDefinition = FULL_REPORT,
    options: RunOptions = DEFAULT_OPTIONS,
) -> RunReports:
    """Build a report for every run from the records kept by the page scan.

    A run missing a field required by a join is rejected without affecting the other runs.
    """
    scanned_pages, feeds = _parse_report_feeds(responses, report)
    runs = stage(
        flag_runs(
            summarize_run_feeds(responses, scanned_pages.filter("kept")), feeds, report
        )
    )
    scan_summary = summarize_scan(scanned_pages)
    accepted, rejected = _split_accepted_runs(runs, scan_summary, options)
    joined = join_on(
        report.join(feeds, not options.strict_keys), accepted, RUN_KEY, "inner"
    )
    rows = apply_template(
        apply_flags(joined, report, options.merge_overlaps),
        report.sources,
        keep=[
            *RUN_KEY,
            "arrival_no AS record_no",
            *report.tie_breakers,
            f"{_RUN_STAMP_EXPR} AS stamp",
        ],
    )
    return RunReports(materialize(rows), accepted, scan_summary, rejected)


def explain_runs(
    responses: DataFrame, report: ReportDefinition = FULL_REPORT
) -> DataFrame:
    """Return what each run's report would omit and why, without building the report.

    Only the records' field names are kept, unless one of the lookups depends on their values.
    """
    if any(lookup.derived_rows for lookup in report.lookups):
        scanned_pages, feeds = _parse_report_feeds(responses, report)
    else:
        scanned_pages = scan_pages(responses, keys=declared_keys_present())
        feeds = {}
    runs = flag_runs(
        summarize_run_feeds(responses, scanned_pages.filter("kept")), feeds, report
    )
    return format_flags(runs, report)


def _read_latest_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Return the latest manifest entry for each run across all exports."""
    manifest_paths = [
        f"{root}/export={number}/runs"
        for number in list_partition_numbers(spark, root, "export")
    ]
    if not manifest_paths:
        return empty_table(spark, _MANIFEST_SCHEMA)
    entries = spark.read.schema(f"{_MANIFEST_SCHEMA}, export int").parquet(
        *manifest_paths
    )
    entries_with_age = entries.withColumn("age", -col("export"))
    return keep_first(entries_with_age, _SNAPSHOT_KEY, ["age"]).drop("age", "export")


def _build_manifest_entries(
    pending_runs: DataFrame, rows: DataFrame, manifest: DataFrame, export_number: int
) -> DataFrame:
    """Build each run's manifest entry, pointing ``held_in`` at this export if its rows changed."""
    row_stats = rows.groupBy(*_SNAPSHOT_KEY).agg(
        count("*").alias("row_count"), fingerprint(*rows.columns).alias("rows_print")
    )
    content_key = [*_SNAPSHOT_KEY, "rows_print"]
    return (
        pending_runs.join(row_stats, list(_SNAPSHOT_KEY), "left")
        .join(manifest.select(*content_key, "held_in"), content_key, "left")
        .withColumn(
            "held_in",
            expr(f"nvl2(row_count, coalesce(held_in, {export_number}), NULL)"),
        )
        .withColumn("export", lit(export_number))
    )


def _write_export(
    run_reports: RunReports, entries: DataFrame, report: ReportDefinition, path: str
) -> dict[str, int]:
    """Write the snapshots and their three metadata tables, and return counts for logging."""
    feed_metrics = Observation()
    rejection_metrics = Observation()
    tables = {
        "runs": entries,
        "feeds": run_reports.feeds.observe(
            feed_metrics, expr(f"count_if({TRUNCATED}) AS truncated_feeds")
        ),
        "rejected": run_reports.rejected.observe(
            rejection_metrics, expr("count(*) AS rejections")
        ),
    }
    write_tasks = {
        name: partial(df.write.parquet, f"{path}/{name}") for name, df in tables.items()
    }
    write_tasks["snapshots"] = partial(
        write_report_files,
        run_reports.rows,
        f"{path}/snapshots",
        folders=_SNAPSHOT_KEY,
        order_by=["stamp", "run_at", "record_no", *report.tie_breakers],
    )
    results = run_concurrently(run_reports.rows.sparkSession, write_tasks)
    return {
        "report_rows": results["snapshots"],
        **feed_metrics.get,
        **rejection_metrics.get,
    }


def export_run_reports(
    responses: DataFrame,
    output_dir: str,
    report: ReportDefinition = FULL_REPORT,
    options: RunOptions = DEFAULT_OPTIONS,
) -> RunReports:
    """Write a snapshot for every run without an up-to-date one, and return what was written.

    ``responses`` must include all responses received so far for each run it contains. A run is
    rebuilt when its responses change, and if its rows then differ, the new snapshot supersedes the
    old one. Use :func:`find_snapshot` to locate the current snapshot.

    Each call atomically publishes one directory, ``<output_dir>/<label>/export=<n>``, so a restart
    never duplicates a snapshot. The directory contains:

    * ``snapshots/customer_id=<id>/stamp=<yyyyMMdd_HHmmss>``: CSV files, in hardware arrival order;
    * ``runs``: the manifest of built runs, with row counts and the export storing each snapshot;
    * ``feeds``: the record count and stop reason for each run and feed;
    * ``rejected``: the rejected runs, each with the failing feed and field.
    """
    spark = responses.sparkSession
    root = f"{output_dir}/{report.label}"
    export_number = max(list_partition_numbers(spark, root, "export"), default=0) + 1
    manifest = _read_latest_manifest(spark, root)
    responses = responses.withColumn("stamp", expr(_RUN_STAMP_EXPR))
    pending_runs = (
        responses.select(*_SNAPSHOT_KEY, "response_id")
        .distinct()
        .groupBy(*_SNAPSHOT_KEY)
        .agg(fingerprint("response_id").alias("responses_print"))
    )
    if export_number > 1:
        pending_runs = stage(
            anti_join(
                pending_runs,
                manifest.filter("held_in IS NOT NULL"),
                pending_runs.columns,
            )
        )
        responses = semi_join(responses, pending_runs, _SNAPSHOT_KEY)

    run_reports = build_run_reports(responses, report, options)
    entries = _build_manifest_entries(
        pending_runs, run_reports.rows, manifest, export_number
    )
    if export_number > 1:
        entries = stage(entries)
        changed_runs = entries.filter("held_in = export")
        run_reports = replace(
            run_reports, rows=semi_join(run_reports.rows, changed_runs, _SNAPSHOT_KEY)
        )

    path = f"{root}/export={export_number}"
    with publishing(spark, path) as staging_path:
        counts = _write_export(run_reports, entries, report, staging_path)
    log.info("wrote %s: %s", path, counts)
    return run_reports


def list_current_snapshots(
    spark: SparkSession, output_dir: str, label: str
) -> DataFrame:
    """List ``customer_id``, ``stamp``, ``row_count`` and ``folder`` of each run's snapshot."""
    root = f"{output_dir}/{label}"
    snapshot_path = format_string(
        "%s/export=%d/snapshots/customer_id=%d/stamp=%s",
        lit(root),
        "held_in",
        *_SNAPSHOT_KEY,
    )
    exported_runs = _read_latest_manifest(spark, root).filter("held_in IS NOT NULL")
    return exported_runs.select(
        *_SNAPSHOT_KEY, "row_count", snapshot_path.alias("folder")
    )


def find_snapshot(
    spark: SparkSession, output_dir: str, label: str, customer_id: int, stamp: str
) -> str | None:
    """Return the directory of a run's current CSV snapshot, or ``None`` if it has none."""
    run_filter = (col("customer_id") == customer_id) & (col("stamp") == stamp)
    snapshot = (
        list_current_snapshots(spark, output_dir, label).filter(run_filter).first()
    )
    return snapshot and snapshot.folder


def asset_report_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full report of every run in the saved responses."""
    return export_run_reports(
        read_responses(spark, data_dir), new_scratch_path(spark, "reports")
    ).rows


def bridged_report_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the bridged report of every run in the saved responses."""
    responses = read_responses(spark, data_dir)
    return export_run_reports(
        responses, new_scratch_path(spark, "reports"), BRIDGED_REPORT
    ).rows


def optional_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain blanks in each run's full report: skipped feeds, overlapping and missing fields."""
    return explain_runs(read_responses(spark, data_dir))
