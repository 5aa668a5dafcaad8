"""Tests for scanning, landing and resuming paginated extracts."""

import json

from fleetledger.plans.extract.landing import land_records
from fleetledger.plans.extract.progress import PAGES_PER_RANGE, save_resume_plan
from fleetledger.plans.extract.scan import (
    PAGE_BLOCK_BITS,
    save_records,
    scan_records,
    summarize_scan,
    scan_pages,
)
from fleetledger.sources.catalog import FEEDS
from tests.building import make_page, make_responses_df
from tests.comparing import collect_sorted_tuples
from tests.stopping import stopped_before


def make_hardware_page(page_no, total_pages, **columns):
    return make_page(
        "hardware", [{"serialNumber": f"S{page_no}"}], page_no, total_pages, **columns
    )


def test_scan_summary_reports_each_stop_reason(spark):
    cases = {
        ("last_page", 2, 2, 1): [
            make_hardware_page(1, 3),
            make_hardware_page(2, 2),
            make_hardware_page(3, 3),
        ],
        ("last_page", 1, 1, 1): [
            make_hardware_page(1, 1, body='{"data": [{}]}'),
            make_hardware_page(2, 2),
        ],
        ("last_page", 1, 1, 0): [
            make_hardware_page(1, 1, http_status=429),
            make_hardware_page(1, 0),
        ],
        ("empty_page", 2, 1, 1): [
            make_hardware_page(1, 3),
            make_page("hardware", [], 2, 3),
            make_hardware_page(3, 3),
        ],
        ("failed", 2, 1, 1): [
            make_hardware_page(1, 3),
            make_hardware_page(2, 3, http_status=None),
            make_hardware_page(3, 3),
        ],
        ("missing", 2, 1, 1): [make_hardware_page(1, 3), make_hardware_page(3, 3)],
        ("missing", 1, 0, 1): [make_hardware_page(2, 2)],
    }
    pages = [
        page | {"customer_id": customer_id}
        for customer_id, feed_pages in enumerate(cases.values())
        for page in feed_pages
    ]
    summary_df = summarize_scan(scan_pages(make_responses_df(spark, *pages)))
    actual = collect_sorted_tuples(
        summary_df,
        "customer_id",
        "stop_reason",
        "stop_page",
        "records_kept",
        "pages_ignored",
    )
    assert [row[1:] for row in actual] == list(cases)


def test_record_numbers_are_contiguous_across_page_blocks(spark):
    missing_page_no = 2 * 2**PAGE_BLOCK_BITS + 7
    responses_df = make_responses_df(
        spark,
        *[
            make_hardware_page(page_no, 9_999)
            for page_no in range(2 * missing_page_no, 0, -1)
            if page_no != missing_page_no
        ],
    )
    assert collect_sorted_tuples(
        scan_records(responses_df), "record_no", "serial_number"
    ) == [(n, f"S{n}") for n in range(1, missing_page_no)]


def test_records_are_saved_exactly_once_across_failures_and_late_pages(spark, tmp_path):
    pages = [
        make_hardware_page(1, 3),
        make_hardware_page(3, 3),
        make_page("coverage", [{"serialNumber": "C"}]),
        make_page("advisories", [{}]),
    ]

    def save_and_collect_serials(*extra_pages):
        records_df = save_records(
            make_responses_df(spark, *pages, *extra_pages),
            str(tmp_path),
            ["hardware", "coverage"],
        )
        return [
            serial
            for _, _, serial in collect_sorted_tuples(
                records_df, "feed", "record_no", "serial_number"
            )
        ]

    with stopped_before("processed_responses"):
        save_and_collect_serials()
    assert save_and_collect_serials() == ["C", "S1"]
    existing_files = set(tmp_path.rglob("*.parquet"))
    assert (
        save_and_collect_serials() == ["C", "S1"]
        and set(tmp_path.rglob("*.parquet")) == existing_files
    )
    assert save_and_collect_serials(make_hardware_page(2, 3)) == ["C", "S1", "S2", "S3"]
    assert not any(
        "feed=coverage" in file.parts
        for file in set(tmp_path.rglob("*.parquet")) - existing_files
    )


def test_landing_casts_types_quarantines_bad_records_and_is_idempotent(spark, tmp_path):
    invalid_record = {
        "hwInstanceId": "pending",
        "neInstanceId": "7",
        "serialNumber": 123,
    }
    responses_df = make_responses_df(
        spark,
        make_page(
            "hardware",
            [{"hwInstanceId": 1, "serialNumber": ""}, invalid_record],
            page_no=5,
        ),
        # A synthetic error page, delivered twice.
        make_page("coverage", [], body="<html>down</html>", response_id=9),
        make_page("coverage", [], body="<html>down</html>", response_id=9),
    )
    with stopped_before("quarantine"):
        land_records(responses_df, str(tmp_path))
    land_records(responses_df, str(tmp_path))
    existing_files = set(tmp_path.rglob("*.parquet"))
    tables = land_records(responses_df, str(tmp_path))

    assert set(tmp_path.rglob("*.parquet")) == existing_files
    columns = (
        "record_pos",
        "hw_instance_id",
        "ne_instance_id",
        "serial_number",
        "bad_id",
    )
    assert collect_sorted_tuples(tables["hardware"], *columns) == [
        (1, 1, None, "", False),
        (2, None, 7, "123", True),
    ]
    bad_body_row, bad_id_row = collect_sorted_tuples(
        tables["quarantine"], "reason", "response_id", "raw_text"
    )
    assert bad_body_row == ("bad_body", 9, "<html>down</html>")
    assert (bad_id_row[0], json.loads(bad_id_row[2])) == ("bad_id", invalid_record)
    for name, feed in FEEDS.items():
        assert set(feed.columns) < set(tables[name].columns)
    assert (
        tables["eol_notices"].isEmpty()
        and ("hw_instance_id", "bigint") in tables["eol_notices"].dtypes
    )


def test_new_resume_plan_overwrites_previous_plan(spark, tmp_path):
    total_pages = 2 * PAGES_PER_RANGE + 1
    plan_df = save_resume_plan(
        make_responses_df(
            spark,
            make_hardware_page(1, total_pages),
            make_hardware_page(2, 1, http_status=500),
        ),
        str(tmp_path),
    )
    assert collect_sorted_tuples(plan_df, "page_no", "reason") == [
        (2, "http_error")
    ] + [(page_no, "never_requested") for page_no in range(3, total_pages + 1)]
    assert save_resume_plan(
        make_responses_df(spark, make_hardware_page(1, 1)), str(tmp_path)
    ).isEmpty()
