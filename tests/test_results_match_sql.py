"""Test that every job with an exact result matches its reference SQL query."""

import pytest

from fleetledger.analyses import ANALYSES
from fleetledger.plans.extract import landing, progress, scan
from fleetledger.plans.extract import sql as extract_sql
from fleetledger.plans.history import coverage, elements, hardware
from fleetledger.plans.history import sql as history_sql
from fleetledger.plans.identity import sql as identity_sql
from fleetledger.plans.profiling import sql as profiling_sql
from fleetledger.plans.quality import sql as quality_sql
from fleetledger.plans.reports import export, from_pages, steps
from fleetledger.plans.reports import sql as reports_sql
from fleetledger.plans.security import sql as security_sql
from fleetledger.plans.support import sql as support_sql
from fleetledger.sources.catalog import SCHEMAS
from fleetledger.streaming import advisories, assets, pages
from fleetledger.streaming import sql as streaming_sql
from tests.building import write_tables
from tests.comparing import assert_matches_sql, assert_same_rows, run_sql

WRITING_JOBS = (
    export.asset_report,
    export.asset_report_strict_keys,
    export.bridged_asset_report,
    export.csv_roundtrip,
    steps.snapshot_export,
    from_pages.asset_report_from_pages,
    from_pages.bridged_report_from_pages,
    scan.paged_scan,
    progress.extract_resume_plan,
    landing.records_to_tables,
    hardware.hardware_upsert,
    coverage.coverage_refresh,
    elements.element_history,
    advisories.stream_advisory_summary,
    assets.stream_asset_report,
    assets.stream_id_bridge,
    assets.stream_hardware_coverage_match,
    pages.stream_page_ingest,
    pages.stream_extract_progress,
    pages.stream_api_health,
)
JOBS = ANALYSES | {job.__name__: job for job in WRITING_JOBS}

SQL_BY_JOB = {
    constant_name.removesuffix("_SQL").lower(): query
    for module in (
        extract_sql,
        reports_sql,
        quality_sql,
        security_sql,
        support_sql,
        history_sql,
        identity_sql,
        profiling_sql,
        streaming_sql,
    )
    for constant_name, query in vars(module).items()
    if constant_name.endswith("_SQL")
}
JOBS_WITH_SQL = [name for name in JOBS if name in SQL_BY_JOB]
CORE_JOBS = {
    "asset_report",
    "bridged_asset_report",
    "asset_report_from_pages",
    "feed_row_counts",
}
JOBS_REQUIRING_HARDWARE = {
    "asset_report",
    "asset_report_strict_keys",
    "bridged_asset_report",
    "snapshot_export",
}


def mark_exhaustive_unless_core(name):
    return pytest.param(name, marks=[] if name in CORE_JOBS else pytest.mark.exhaustive)


def test_only_approximate_and_sampling_jobs_lack_reference_sql():
    assert JOBS.keys() - SQL_BY_JOB.keys() == {
        "approx_advisory_quantiles",
        "approx_feed_cardinality",
        "approx_serial_overlap",
        "audit_sample",
        "frequent_key_values",
        "similar_customer_fleets",
    }


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_case_data(spark, awkward_dir, name):
    expected = run_sql(awkward_dir, SQL_BY_JOB[name])
    assert expected.num_rows > 0
    assert_same_rows(JOBS[name](spark, awkward_dir).toArrow(), expected)


@pytest.mark.parametrize(
    "name", [mark_exhaustive_unless_core(name) for name in JOBS_WITH_SQL]
)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(JOBS[name](spark, sample_dir), sample_dir, SQL_BY_JOB[name])


@pytest.mark.parametrize(
    "name",
    [
        mark_exhaustive_unless_core(name)
        for name in JOBS_WITH_SQL
        if name not in JOBS_REQUIRING_HARDWARE
    ],
)
def test_matches_sql_on_empty_tables(spark, tmp_path, name):
    data_dir = write_tables(tmp_path, dict.fromkeys(SCHEMAS, ()))
    assert_matches_sql(JOBS[name](spark, data_dir), data_dir, SQL_BY_JOB[name])
