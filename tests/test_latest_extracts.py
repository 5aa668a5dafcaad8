"""Tests for landing each customer's latest complete run as an input directory for reports."""

from fleetledger.plans.extract.latest import land_extracts, land_latest_extracts
from fleetledger.plans.extract.sql import LATEST_COMPLETE_RECORDS_SQL
from fleetledger.plans.reports.export import asset_report
from fleetledger.sources.catalog import FEEDS
from fleetledger.sources.tables import read_table, table_path
from tests.building import (
    FEBRUARY,
    JANUARY,
    MARCH,
    make_page,
    make_responses_df,
    make_rows,
)
from tests.comparing import assert_matches_sql, collect_sorted_tuples
from tests.stopping import stopped_before


def run(customer_id, run_at, **records_by_feed):
    """Build one page per feed for an extract run. Feeds with no records get an empty page."""
    return [
        make_page(
            feed, records_by_feed.get(feed, []), customer_id=customer_id, run_at=run_at
        )
        for feed in FEEDS
    ]


def make_hardware_records(*serials):
    return [
        {"serialNumber": serial, "neInstanceId": "7", "hwInstanceId": "x"}
        for serial in serials
    ]


def make_rating_records(*bulletins):
    return make_rows("securityAdvisoryInstanceId securityImpactRating", *bulletins)


def test_asset_report_runs_on_landed_directory(spark, tmp_path):
    findings = [{"neInstanceId": 7, "securityAdvisoryInstanceId": 1}]
    older_bulletins = make_rating_records((1, "Low"), (2, "Low"), (None, "Low"))
    newer_bulletins = make_rating_records((1, "Critical"), ("x", ""))
    responses_df = make_responses_df(
        spark,
        *run(
            1,
            JANUARY,
            hardware=make_hardware_records("B", "A"),
            advisories=findings,
            advisory_bulletins=older_bulletins,
        ),
        *run(1, MARCH, hardware=make_hardware_records("cut short"))[:-1],
        *run(2, JANUARY, hardware=make_hardware_records("superseded")),
        *run(
            2,
            FEBRUARY,
            hardware=make_hardware_records("C"),
            advisory_bulletins=newer_bulletins,
        ),
        *run(
            3,
            FEBRUARY,
            hardware=make_hardware_records("D"),
            advisory_bulletins=make_rating_records((1, "High")),
        ),
        *run(4, JANUARY, hardware=[{"productId": "no serial"}]),
    )
    with stopped_before("landing=1", "fleetledger.plans.extract.latest"):
        land_extracts(responses_df, str(tmp_path))
    assert not list(tmp_path.glob("landing=*"))
    data_dir = land_extracts(responses_df, str(tmp_path)).data_dir

    def read_landed_table(name):
        return spark.read.parquet(table_path(data_dir, name))

    columns = (
        "arrival_no",
        "customer_id",
        "serial_number",
        "critical_security_advisories",
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(asset_report(spark, data_dir), *columns)
    ] == [(1, "B", "1"), (1, "A", "1"), (2, "C", ""), (3, "D", "")]
    assert all(
        read_landed_table(name).dtypes == read_table(spark, data_dir, name).dtypes
        for name in FEEDS
    )
    assert collect_sorted_tuples(
        read_landed_table("advisory_bulletins").drop("arrival_no", "fetched_at")
    ) == [(None, ""), (1, "Critical"), (2, "Low")]
    assert collect_sorted_tuples(read_landed_table("refused_runs")) == [
        (1, MARCH, ["eol_bulletins"], True),
        (4, JANUARY, [], False),
    ]
    assert collect_sorted_tuples(read_landed_table("unlanded_customers")) == [(4,)]


def test_landed_records_match_sql(spark, sample_dir):
    records_df = land_latest_extracts(spark, sample_dir).cache()
    assert_matches_sql(
        records_df.drop("arrival_no"), sample_dir, LATEST_COMPLETE_RECORDS_SQL
    )
    arrival_keys = collect_sorted_tuples(records_df, "feed", "arrival_no")
    assert len(set(arrival_keys)) == len(arrival_keys) > 0
