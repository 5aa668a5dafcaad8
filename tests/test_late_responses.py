"""Tests that incremental runs over late-arriving responses match a single full run."""

import pytest

from fleetledger.plans.extract.landing import land_records
from fleetledger.plans.extract.scan import save_records
from fleetledger.plans.extract.sql import PAGED_SCAN_SQL, RECORDS_TO_TABLES_SQL
from fleetledger.plans.history.coverage import refresh_coverage
from fleetledger.plans.history.elements import update_element_history
from fleetledger.plans.history.sql import COVERAGE_REFRESH_SQL, ELEMENT_HISTORY_SQL
from fleetledger.plans.reports.bridged import BRIDGED_REPORT
from fleetledger.plans.reports.from_pages import (
    list_current_snapshots,
    export_run_reports,
)
from fleetledger.plans.reports.full import FULL_REPORT
from fleetledger.plans.reports.sql import (
    ASSET_REPORT_FROM_PAGES_SQL,
    BRIDGED_REPORT_FROM_PAGES_SQL,
)
from fleetledger.plans.reports.template import COLUMN_HEADERS
from fleetledger.sources.catalog import RESPONSES_TABLE
from fleetledger.sources.tables import read_responses, read_table
from tests.awkward_data import generate_edge_case_tables
from tests.building import FEBRUARY, JANUARY, MARCH, make_page, write_tables
from tests.comparing import assert_matches_sql, fetch_sql_rows, collect_sorted_tuples
from tests.test_reports import read_csv_rows


def make_runs_with_late_responses():
    """Yield pages for complete runs, plus late responses with lower IDs that change or empty them."""
    late_records_by_run = {
        (20, JANUARY): [],
        (21, JANUARY): [{"serialNumber": "late", "neInstanceId": 2}],
        (22, JANUARY): None,
        (22, FEBRUARY): [],
        (23, JANUARY): None,
        (23, FEBRUARY): [],
        (23, MARCH): None,
    }
    for run_no, ((customer_id, run_at), late_records) in enumerate(
        late_records_by_run.items(), 1
    ):
        run_key = {"customer_id": customer_id, "run_at": run_at}
        record = {
            "serialNumber": "S",
            "neInstanceId": 1,
            "hostname": f"h{run_at.month % 2}",
        }
        for feed_index, feed in enumerate(("hardware", "network_elements", "coverage")):
            response_id = 100_000 * run_no + feed_index
            yield make_page(
                feed,
                [record | {"hwInstanceId": "pending"}],
                response_id=response_id,
                **run_key,
            )
            if late_records is not None:
                yield make_page(feed, late_records, response_id=-response_id, **run_key)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    tables = generate_edge_case_tables(seed=2)
    tables[RESPONSES_TABLE] += make_runs_with_late_responses()
    tables["coverage"].append(
        {"arrival_no": 10**7, "customer_id": 20, "serial_number": "landed"}
    )
    return write_tables(tmp_path_factory.mktemp("late"), tables)


@pytest.fixture
def deliveries(spark, data_dir):
    """Return three cumulative batches of responses, split by hash across run and page boundaries."""
    responses_df = read_responses(spark, data_dir)
    filter_template = "customer_id >= 20 OR pmod(hash(response_id), 10) < {}"
    return [
        *(
            responses_df.filter("response_id >= 0").filter(filter_template.format(n))
            for n in (5, 8)
        ),
        responses_df,
    ]


def test_scanned_records_match_sql(deliveries, data_dir, tmp_path):
    for responses_df in deliveries:
        records_df = save_records(responses_df, str(tmp_path))
    assert_matches_sql(records_df, data_dir, PAGED_SCAN_SQL)


def test_landed_tables_and_quarantine_match_full_rebuild(
    deliveries, data_dir, tmp_path
):
    for responses_df in deliveries:
        tables = land_records(responses_df, f"{tmp_path}/updated")
    assert_matches_sql(
        tables["hardware"].drop("response_id"), data_dir, RECORDS_TO_TABLES_SQL
    )
    rebuilt_tables = land_records(deliveries[-1], f"{tmp_path}/rebuilt")
    assert collect_sorted_tuples(tables["quarantine"]) == collect_sorted_tuples(
        rebuilt_tables["quarantine"]
    )


def test_refreshed_coverage_matches_sql(spark, deliveries, data_dir, tmp_path):
    for responses_df in deliveries:
        coverage_df = refresh_coverage(
            read_table(spark, data_dir, "coverage"), responses_df, str(tmp_path)
        )
    assert_matches_sql(coverage_df, data_dir, COVERAGE_REFRESH_SQL)


def test_element_history_matches_sql(deliveries, data_dir, tmp_path):
    for responses_df in deliveries:
        history_df = update_element_history(responses_df, str(tmp_path))
    assert_matches_sql(history_df, data_dir, ELEMENT_HISTORY_SQL)


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (FULL_REPORT, ASSET_REPORT_FROM_PAGES_SQL),
        (BRIDGED_REPORT, BRIDGED_REPORT_FROM_PAGES_SQL),
    ],
    ids=["full", "bridged"],
)
def test_run_snapshots_match_sql(
    spark, deliveries, data_dir, tmp_path, report, statement
):
    for responses_df in deliveries[1:]:
        export_run_reports(responses_df, str(tmp_path), report)
    snapshots = collect_sorted_tuples(
        list_current_snapshots(spark, str(tmp_path), report.label)
    )
    order_by = ", ".join(["customer_id", "stamp", "record_no", *report.tie_breakers])
    assert [
        (customer_id, run_timestamp, *row.values())
        for customer_id, run_timestamp, _, snapshot_dir in snapshots
        for row in read_csv_rows(snapshot_dir)
    ] == fetch_sql_rows(
        data_dir,
        f"SELECT customer_id, stamp, {', '.join(COLUMN_HEADERS)} FROM ({statement}) ORDER BY {order_by}",
    )
    assert {snapshot_dir.split("/")[-4] for *_, snapshot_dir in snapshots} == {
        "export=1",
        "export=2",
    }
