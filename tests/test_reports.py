"""Test the full and bridged reports and their CSV snapshots on a small, hand-checkable dataset."""

import csv
import json
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fleetledger.errors import EmptyFeedError, MissingFieldError, OutputExistsError
from fleetledger.plans.reports.bridged import BRIDGED_REPORT
from fleetledger.plans.reports.export import export_report, load_feeds, read_snapshot
from fleetledger.plans.reports.from_pages import (
    RunOptions,
    build_run_reports,
    export_run_reports,
    find_snapshot,
)
from fleetledger.plans.reports.full import FULL_REPORT
from fleetledger.plans.reports.lookups import advisory_summary
from fleetledger.plans.reports.steps import join_severity
from fleetledger.plans.reports.template import COLUMN_HEADERS
from fleetledger.sources.catalog import json_key
from tests.building import (
    FEBRUARY,
    JANUARY,
    MARCH,
    make_arrow_table,
    make_page,
    make_responses_df,
    make_rows,
    write_tables,
)
from tests.comparing import collect_sorted_tuples
from tests.stopping import stopped_before

RUN_TIME = datetime(2026, 1, 2, 3, 4, 5)

INPUT_TABLES = {
    "hardware": make_rows(
        "hw_instance_id ne_instance_id serial_number product_id base_pid",
        (1, 10, "S1", "P1", "B1"),
        (2, 10, "S2", None, "B2"),
        (3, 20, "S3", "P3", "B3"),
        (4, 30, "S4", "P4", None),
        (5, None, "S5", "P5", "B5"),
        (6, 60, None, "P6", "B6"),
    ),
    "network_elements": make_rows(
        "ne_instance_id hostname sys_name",
        (10, "core-1", "sys-10"),
        (10, "core-dup", "sys-dup"),
        (20, "", "sys-20"),
        (30, None, "sys-30"),
        (40, "edge-40", "sys-40"),
        (50, " ", "sys-50"),
        (None, "ghost", "sys-x"),
    ),
    "coverage": make_rows(
        "serial_number ne_instance_id contract_number",
        ("S1", 10, "C1"),
        ("S1", 40, "C2"),
        ("S3", 30, "C3"),
        ("S5", 50, "C5"),
        (None, None, "C9"),
    ),
    "advisories": make_rows(
        "ne_instance_id security_advisory_instance_id",
        (10, 100),
        (10, 101),
        (20, 102),
        (20, 999),
        (None, 100),
    ),
    "advisory_bulletins": make_rows(
        "security_advisory_instance_id security_impact_rating",
        (100, "Critical"),
        (101, "High"),
        (101, "High"),
        (102, "critical"),
    ),
    "eol_notices": make_rows(
        "hw_instance_id hw_eol_instance_id",
        (1, 500),
        (1, 501),
        (3, 999),
        (3, 500),
        (4, 501),
    ),
    "eol_bulletins": make_rows(
        "hw_eol_instance_id last_date_of_support eo_sw_maintenance_releases_date",
        (500, "2030-01-31", "2028-01-31"),
        (501, "2031-06-30", None),
        (501, "2039-12-31", "2038-12-31"),
    ),
}

CHECKED_COLUMNS = (
    "serial_number",
    "name",
    "product_id",
    "contract_number",
    "advisories",
    "critical_security_advisories",
    "last_date_of_support",
    "end_of_software_maintenance",
)
EXPECTED_FULL_ROWS = [
    ("", "", "P6", "C9", "", "", "", ""),
    ("S1", "core-1", "P1", "C1", "3", "1", "2030-01-31", "2028-01-31"),
    ("S2", "core-1", "", "", "3", "1", "", ""),
    ("S3", "sys-20", "P3", "C3", "2", "0", "", ""),
    ("S4", "sys-30", "P4", "", "", "", "2031-06-30", ""),
    ("S5", "ghost", "P5", "C5", "", "", "", ""),
]
EXPECTED_BRIDGED_ROWS = [
    ("", "", "B6", "C9", "", "", "", ""),
    ("S1", "core-1", "B1", "C1", "", "", "", ""),
    ("S1", "edge-40", "B1", "C1", "", "", "", ""),
    ("S2", "", "B2", "", "", "", "", ""),
    ("S3", "sys-20", "B3", "C3", "", "", "", ""),
    ("S4", "sys-30", "", "", "", "", "", ""),
    ("S5", " ", "B5", "C5", "", "", "", ""),
]

parametrize_reports = pytest.mark.parametrize(
    ("report", "expected"),
    [(FULL_REPORT, EXPECTED_FULL_ROWS), (BRIDGED_REPORT, EXPECTED_BRIDGED_ROWS)],
    ids=["full", "bridged"],
)


def build(
    spark,
    directory,
    tables=INPUT_TABLES,
    without=(),
    report=FULL_REPORT,
    nulls_match=True,
):
    feeds, _ = load_feeds(spark, write_tables(directory, tables, without), report)
    return report.build(feeds, nulls_match)


def read_csv_rows(directory, *extra_headers):
    """Read a directory's CSV files in filename order, checking each for the 26 report headers."""
    rows = []
    for file in sorted(Path(directory).glob("*.csv")):
        with file.open(newline="", encoding="utf-8") as csv_file:
            reader = csv.DictReader(csv_file)
            assert (
                reader.fieldnames == [*COLUMN_HEADERS.values(), *extra_headers]
                and len(COLUMN_HEADERS) == 26
            )
            rows += reader
    return rows


@parametrize_reports
def test_builds_report_from_landed_feeds(spark, tmp_path, report, expected):
    assert (
        collect_sorted_tuples(build(spark, tmp_path, report=report), *CHECKED_COLUMNS)
        == expected
    )


@parametrize_reports
def test_builds_same_report_from_paginated_responses(spark, report, expected):
    pages = [
        make_page(
            feed,
            [{json_key(column): value for column, value in row.items()}],
            page_no,
            len(rows),
        )
        for feed, rows in INPUT_TABLES.items()
        for page_no, row in enumerate(rows, 1)
    ]
    assert (
        collect_sorted_tuples(
            build_run_reports(make_responses_df(spark, *reversed(pages)), report).rows,
            *CHECKED_COLUMNS,
        )
        == expected
    )


def test_strict_keys_drop_only_values_matched_on_null_keys(spark, tmp_path):
    expected = [
        tuple("" if cell in ("ghost", "C9") else cell for cell in row)
        for row in EXPECTED_FULL_ROWS
    ]
    assert (
        collect_sorted_tuples(
            build(spark, tmp_path, nulls_match=False), *CHECKED_COLUMNS
        )
        == expected
    )


@parametrize_reports
def test_missing_and_empty_lookup_tables_are_skipped(spark, tmp_path, report, expected):
    (tmp_path / "network_elements.parquet").mkdir()
    report_df = build(
        spark,
        tmp_path,
        {"hardware": INPUT_TABLES["hardware"], "coverage": []},
        report=report,
    )
    assert collect_sorted_tuples(report_df, *CHECKED_COLUMNS) == sorted(
        {(row[0], "", row[2], "", "", "", "", "") for row in expected}
    )


@pytest.mark.parametrize(
    ("tables", "without"),
    [
        ({"advisory_bulletins": []}, []),
        ({}, ["advisories.security_advisory_instance_id"]),
    ],
    ids=["no_bulletins", "no_advisory_ids"],
)
def test_advisory_counts_are_blank_if_severity_is_unavailable(
    spark, tmp_path, tables, without
):
    report_df = build(spark, tmp_path, INPUT_TABLES | tables, without)
    assert set(
        collect_sorted_tuples(report_df, "advisories", "critical_security_advisories")
    ) == {("", "")}


def test_product_id_falls_back_to_base_pid_only_if_column_is_missing(spark, tmp_path):
    report_df = build(spark, tmp_path, without=["hardware.product_id"])
    assert [
        product_id
        for _, product_id in collect_sorted_tuples(
            report_df, "arrival_no", "product_id"
        )
    ] == ["B1", "B2", "B3", "", "B5", "B6"]


@pytest.mark.parametrize("narrow_file", ["a", "z"])
def test_schemas_are_merged_across_files(spark, tmp_path, narrow_file):
    for name, rows in INPUT_TABLES.items():
        table_dir = tmp_path / f"{name}.parquet"
        table_dir.mkdir()
        pq.write_table(make_arrow_table(name, rows), table_dir / "m.parquet")
        if name in ("hardware", "coverage", "advisories"):
            narrow_table = make_arrow_table(
                name, [{"arrival_no": 99, "customer_id": 2}]
            ).select([0, 1])
            pq.write_table(narrow_table, table_dir / f"{narrow_file}.parquet")
    feeds, _ = load_feeds(spark, str(tmp_path), FULL_REPORT)
    assert (
        collect_sorted_tuples(
            FULL_REPORT.build(feeds).filter("customer_id = 1"), *CHECKED_COLUMNS
        )
        == EXPECTED_FULL_ROWS
    )


def test_join_severity_row_count_matches_advisory_summary_total(spark, awkward_dir):
    total = sum(
        row.advisory_count for row in advisory_summary(spark, awkward_dir).collect()
    )
    assert join_severity(spark, awkward_dir).count() == total


@pytest.mark.parametrize(
    ("tables", "without", "error", "message"),
    [
        ({"hardware": []}, [], EmptyFeedError, "hardware has no rows"),
        (
            {},
            ["hardware.serial_number"],
            MissingFieldError,
            "hardware lacks the field serial_number",
        ),
        (
            {},
            ["coverage.serial_number"],
            MissingFieldError,
            "coverage lacks the field serial_number",
        ),
        (
            {},
            ["network_elements.ne_instance_id"],
            MissingFieldError,
            "network_elements lacks",
        ),
    ],
)
def test_export_fails_on_invalid_feeds_without_writing_output(
    spark, tmp_path, tables, without, error, message
):
    with pytest.raises(error, match=message):
        export_report(
            spark,
            write_tables(tmp_path / "in", INPUT_TABLES | tables, without),
            f"{tmp_path}/out",
            RUN_TIME,
        )
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("per_customer", [False, True])
def test_snapshot_preserves_hardware_order_across_files(
    spark, tmp_path, settings, per_customer
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    settings({"spark.sql.shuffle.partitions": "8"})
    hardware_keys = [
        (1 + (arrival_no % 10 == 0), arrival_no)
        for arrival_no in sorted(range(1, 301), key=str)
    ]
    hardware = make_rows(
        "customer_id arrival_no serial_number",
        *[(c, n, str(n)) for c, n in hardware_keys],
    )
    data_dir = write_tables(tmp_path / "in", {"hardware": hardware})
    snapshot = export_report(
        spark,
        data_dir,
        f"{tmp_path}/out",
        RUN_TIME,
        BRIDGED_REPORT,
        per_customer=per_customer,
    )

    snapshot_dir = tmp_path / "out/20260102_030405_bridged_asset_report"
    assert (
        snapshot.path == str(snapshot_dir)
        and len(list(snapshot_dir.rglob("*.csv"))) > 4
    )
    if per_customer:
        rows = [
            (c, row)
            for c in (1, 2)
            for row in read_csv_rows(snapshot_dir / f"customer_id={c}")
        ]
    else:
        rows = [
            (int(row["Customer ID"]), row)
            for row in read_csv_rows(snapshot_dir, "Customer ID")
        ]
    assert [(customer, int(row["Serial Number"])) for customer, row in rows] == sorted(
        hardware_keys
    )
    loaded_df = read_snapshot(spark, snapshot.path)
    assert collect_sorted_tuples(loaded_df) == collect_sorted_tuples(
        snapshot.rows, *COLUMN_HEADERS, "customer_id"
    )


def test_snapshots_record_row_counts_and_are_never_overwritten(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", INPUT_TABLES)
    first_snapshot = export_report(spark, data_dir, f"{tmp_path}/out", RUN_TIME)
    expected_counts = {name: len(rows) for name, rows in INPUT_TABLES.items()} | {
        "asset_report": 6
    }
    assert (
        first_snapshot.row_counts
        == json.loads(Path(first_snapshot.path, "_row_counts.json").read_text())
        == expected_counts
    )

    original_contents = {
        file: file.read_bytes() for file in Path(first_snapshot.path).rglob("*.csv")
    }
    with pytest.raises(OutputExistsError):
        export_report(spark, data_dir, f"{tmp_path}/out", RUN_TIME)
    export_report(spark, data_dir, f"{tmp_path}/out", JANUARY, strict_keys=True)
    assert {
        file: file.read_bytes() for file in Path(first_snapshot.path).rglob("*.csv")
    } == original_contents


@pytest.mark.parametrize(
    ("merge_overlaps", "addresses"),
    [(False, ["", ""]), (True, ["192.0.2.9", "192.0.2.2"])],
)
def test_resolves_overlapping_hardware_and_element_fields(
    spark, merge_overlaps, addresses
):
    hardware = make_rows(
        "serialNumber neInstanceId ipAddress swVersion",
        ("S1", 1, "192.0.2.1", "1.0"),
        ("S2", 2, "192.0.2.2", "2.0"),
    )
    element = {"neInstanceId": "1", "ipAddress": "192.0.2.9"}
    responses_df = make_responses_df(
        spark, make_page("hardware", hardware), make_page("network_elements", [element])
    )
    report_df = build_run_reports(
        responses_df, BRIDGED_REPORT, RunOptions(merge_overlaps=merge_overlaps)
    ).rows
    assert collect_sorted_tuples(report_df, "software_release", "ip_address") == list(
        zip(["1.0", "2.0"], addresses)
    )


def test_truncated_runs_can_be_rejected(spark):
    complete_run_page = make_page("hardware", [{"serialNumber": "S1"}])
    truncated_run_page = make_page(
        "hardware", [{"serialNumber": "S2"}], pages=2, run_at=MARCH
    )
    options = RunOptions(refuse_truncated=True)
    result = build_run_reports(
        make_responses_df(spark, complete_run_page, truncated_run_page), options=options
    )
    assert collect_sorted_tuples(result.rows, "serial_number") == [("S1",)]
    assert collect_sorted_tuples(result.rejected) == [(1, MARCH, "hardware", None)]


def test_run_snapshots_are_exported_exactly_once_and_invalid_runs_are_recorded(
    spark, tmp_path
):
    initial_pages = [
        make_page(
            "hardware", [{"serialNumber": "S2"}, {"serialNumber": "S1"}], pages=2
        ),
        make_page("hardware", [], page_no=2, http_status=503),
        make_page("hardware", [{"serialNumber": "S3"}], run_at=FEBRUARY),
        make_page("coverage", [{"contractNumber": 7}], run_at=FEBRUARY),
    ]
    new_page = make_page("hardware", [{"serialNumber": "S4"}], run_at=MARCH)

    def export(*pages):
        export_run_reports(
            make_responses_df(spark, *pages), str(tmp_path), BRIDGED_REPORT
        )

    def read_serial_numbers(timestamp):
        snapshot_dir = find_snapshot(
            spark, str(tmp_path), BRIDGED_REPORT.label, 1, timestamp
        )
        return snapshot_dir and [
            row["Serial Number"]
            for row in read_csv_rows(snapshot_dir.removeprefix("file:"))
        ]

    with stopped_before("export=1", "fleetledger.plans.reports.from_pages"):
        export(*initial_pages)
    assert read_serial_numbers("20260101_083015") is None
    export(*initial_pages)
    export(*initial_pages, new_page)

    assert [read_serial_numbers(f"20260{month}01_083015") for month in (1, 2, 3)] == [
        ["S2", "S1"],
        None,
        ["S4"],
    ]
    assert len(list(tmp_path.glob("*/export=*/snapshots/*/stamp=*"))) == 2
    first_export_dir = f"{tmp_path}/bridged_asset_report/export=1"
    assert collect_sorted_tuples(
        spark.read.parquet(f"{first_export_dir}/rejected")
    ) == [(1, FEBRUARY, "coverage", "serial_number")]
    failed_df = spark.read.parquet(f"{first_export_dir}/feeds").filter(
        "stop_reason = 'failed'"
    )
    assert collect_sorted_tuples(failed_df, "run_at", "feed", "records_kept") == [
        (JANUARY, "hardware", 2)
    ]
