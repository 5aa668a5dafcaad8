"""Tests that versioned tables converge regardless of run order, reruns and failures."""

import pytest

from fleetledger.plans.history import sql
from fleetledger.plans.history.coverage import refresh_coverage
from fleetledger.plans.history.elements import update_element_history
from fleetledger.plans.history.hardware import upsert_hardware
from fleetledger.sinks.stored_table import VersionedTable
from fleetledger.sources.tables import read_responses, read_tables
from tests.building import (
    APRIL,
    FEBRUARY,
    JANUARY,
    MARCH,
    make_page,
    make_responses_df,
    make_rows,
    table,
)
from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted_tuples
from tests.stopping import stopped_before


@pytest.mark.parametrize(
    ("job", "landed", "last_write", "statement"),
    [
        (upsert_hardware, ["hardware"], "current_hardware", sql.HARDWARE_UPSERT_SQL),
        (refresh_coverage, ["coverage"], "current_coverage", sql.COVERAGE_REFRESH_SQL),
        (update_element_history, [], "applied_snapshots", sql.ELEMENT_HISTORY_SQL),
    ],
    ids=["hardware", "coverage", "elements"],
)
def test_out_of_order_updates_match_full_rebuild(
    spark, awkward_dir, tmp_path, job, landed, last_write, statement
):
    def run_for_months(months):
        responses_df = read_responses(spark, awkward_dir).filter(
            f"month(run_at) IN ({months})"
        )
        return job(
            *read_tables(spark, awkward_dir, *landed), responses_df, str(tmp_path)
        )

    run_for_months("2, 3, 5")
    with stopped_before(last_write):
        run_for_months("6, 9, 10, 11, 12")
    run_for_months("6, 9, 10, 11, 12")
    run_for_months("1, 4, 5, 7, 8")
    assert_matches_sql(run_for_months("3, 12"), awkward_dir, statement)


def test_failed_upsert_preserves_last_committed_version(spark, tmp_path):
    hardware_df = table(
        spark,
        "hardware",
        make_rows("hw_instance_id serial_number", (1, "A"), (2, "B"), (3, "C")),
    )
    responses_df = make_responses_df(
        spark,
        make_page(
            "hardware",
            make_rows("hwInstanceId serialNumber", (1, "A"), ("2", "X"), (4, "D")),
        ),
    )
    target_table = VersionedTable(spark, f"{tmp_path}/current_hardware")
    with stopped_before("changes"):
        upsert_hardware(hardware_df, responses_df, str(tmp_path))
    assert collect_sorted_tuples(target_table.read(), "serial_number") == [
        ("A",),
        ("B",),
        ("C",),
    ]
    merged_df = upsert_hardware(hardware_df, responses_df, str(tmp_path))
    assert collect_sorted_tuples(
        merged_df, "hw_instance_id", "serial_number", "outcome"
    ) == [
        (1, "A", "unchanged"),
        (2, "X", "updated"),
        (3, "C", "not_seen"),
        (4, "D", "inserted"),
    ]


def test_invalid_coverage_extracts_are_rejected_and_recorded(spark, tmp_path):
    coverage_df = table(
        spark,
        "coverage",
        make_rows("customer_id serial_number", (1, "old"), (1, "old"), (2, "kept")),
    )
    responses_df = make_responses_df(
        spark,
        make_page("coverage", [{"serialNumber": "new"}]),
        make_page(
            "coverage", [{"serialNumber": "cut short"}], pages=2, run_at=FEBRUARY
        ),
        make_page("coverage", [{"contractNumber": 7}], run_at=MARCH),
        make_page("coverage", [], http_status=500, customer_id=2),
    )
    refreshed_df = refresh_coverage(coverage_df, responses_df, str(tmp_path))
    assert collect_sorted_tuples(refreshed_df, "customer_id", "serial_number") == [
        (1, "new"),
        (2, "kept"),
    ]
    assert collect_sorted_tuples(
        VersionedTable(spark, f"{tmp_path}/refused_extracts").read()
    ) == [
        (1, FEBRUARY, "incomplete"),
        (1, MARCH, "no_serials"),
        (2, JANUARY, "incomplete"),
    ]


def test_incremental_snapshot_writes_only_changed_elements(spark, tmp_path):
    def make_snapshot(run_at, *elements):
        return make_page(
            "network_elements",
            make_rows("neInstanceId hostname", *elements),
            run_at=run_at,
        )

    earlier_snapshots = [
        make_snapshot(JANUARY, (1, "same"), (2, "old"), (3, "back")),
        make_snapshot(FEBRUARY, (1, "same"), (2, "old")),
    ]
    latest_snapshot = make_snapshot(APRIL, (1, "same"), (2, "new"), (3, "back"))
    update_element_history(
        make_responses_df(spark, *earlier_snapshots), f"{tmp_path}/updated"
    )
    history_df = update_element_history(
        make_responses_df(spark, latest_snapshot), f"{tmp_path}/updated"
    )

    columns = ("ne_instance_id", "version_no", "hostname", "valid_from", "valid_to")
    assert collect_sorted_tuples(history_df, *columns) == [
        (1, 1, "same", JANUARY, None),
        (2, 1, "old", JANUARY, APRIL),
        (2, 2, "new", APRIL, None),
        (3, 1, "back", JANUARY, FEBRUARY),
        (3, 2, "back", APRIL, None),
    ]
    changes_df = VersionedTable(
        spark, f"{tmp_path}/updated/element_history"
    ).read_changes(2)
    assert set(collect_sorted_tuples(changes_df, "ne_instance_id")) == {(2,), (3,)}
    rebuilt_df = update_element_history(
        make_responses_df(spark, *earlier_snapshots, latest_snapshot),
        f"{tmp_path}/rebuilt",
    )
    assert_same_rows(history_df.toArrow(), rebuilt_df.toArrow())
