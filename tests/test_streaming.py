"""Tests for streaming jobs, including exactly-once output after a mid-batch failure and restart."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from fleetledger.cli import STREAMS
from fleetledger.sinks.stored_table import VersionedTable
from fleetledger.sources.sql import PAGES_CTE
from fleetledger.sources.tables import read_feeds, read_tables
from fleetledger.streaming import sql
from fleetledger.streaming.assets import _build_report_index_specs, match_contracts
from fleetledger.streaming.inputs import (
    replay_table,
    replay_tables,
    read_parquet_stream,
)
from fleetledger.streaming.runner import (
    STATE_SETTINGS,
    IndexSpec,
    BucketedJournal,
    deduplicate_stream,
    run_micro_batches,
    write_stream_to_table,
)
from tests.building import FETCHED_AT, make_arrow_table, make_rows
from tests.comparing import (
    assert_matches_sql,
    get_executed_plan_nodes,
    fetch_sql_rows,
    collect_sorted_tuples,
)
from tests.stopping import stopped_before


def run_with_restart(spark, data_dir, output_dir, job_name, stop_at):
    job, streaming_tables, static_tables = STREAMS[job_name]
    inputs = [
        *replay_tables(spark, data_dir, streaming_tables).values(),
        *read_tables(spark, data_dir, *static_tables),
    ]
    with stopped_before(f"{stop_at}/changes/version=2"):
        job(*inputs, output_dir=str(output_dir))
    return job(*inputs, output_dir=str(output_dir))


@pytest.mark.parametrize(
    ("name", "statement"),
    [
        ("asset-report", sql.STREAM_ASSET_REPORT_SQL),
        ("id-bridge", sql.STREAM_ID_BRIDGE_SQL),
        ("contract-matches", sql.STREAM_HARDWARE_COVERAGE_MATCH_SQL),
        ("advisory-counts", sql.STREAM_ADVISORY_SUMMARY_SQL),
        ("extract-progress", sql.STREAM_EXTRACT_PROGRESS_SQL),
        ("api-health", sql.STREAM_API_HEALTH_SQL),
    ],
    ids=lambda value: value if value in STREAMS else "sql",
)
def test_recovers_from_failure_before_batch_commit(
    spark, awkward_dir, tmp_path, name, statement
):
    result_df = run_with_restart(
        spark, awkward_dir, tmp_path, name, stop_at=name.replace("-", "_")
    )
    assert_matches_sql(result_df, awkward_dir, statement)


def test_recovers_from_failure_between_records_and_quarantine_writes(
    spark, awkward_dir, tmp_path
):
    records_df = run_with_restart(
        spark, awkward_dir, tmp_path, "page-records", stop_at="quarantine"
    )
    assert_matches_sql(records_df, awkward_dir, sql.STREAM_PAGE_INGEST_SQL)
    quarantine_df = VersionedTable(spark, f"{tmp_path}/quarantine").read()
    invalid_responses_sql = (
        f"WITH {PAGES_CTE} SELECT response_id, body FROM responses WHERE NOT good"
    )
    assert_matches_sql(
        quarantine_df.select("response_id", "body"), awkward_dir, invalid_responses_sql
    )
    assert set(collect_sorted_tuples(quarantine_df, "reason")) == {
        ("timeout",),
        ("http_error",),
        ("bad_body",),
    }


def test_restart_after_batch_commit_does_not_duplicate_alerts(
    spark, awkward_dir, tmp_path, monkeypatch
):
    job, _, static_tables = STREAMS["critical-alerts"]
    inputs = [
        replay_table(spark, awkward_dir, "advisories"),
        *read_tables(spark, awkward_dir, *static_tables),
    ]
    original_write = VersionedTable.write

    def write_then_fail(table, rows, version):
        if original_write(table, rows, version) and version == 2:
            raise OSError("stopped on purpose")
        return True

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(VersionedTable, "write", write_then_fail)
        job(*inputs, str(tmp_path))
    alerts_df = job(*inputs, str(tmp_path))

    assert_matches_sql(
        alerts_df.drop("trigger_arrival_no"), awkward_dir, sql.ALERTED_FINDINGS_SQL
    )
    trigger_rows = collect_sorted_tuples(
        alerts_df, "trigger_arrival_no", *alerts_df.columns[:3]
    )
    assert set(trigger_rows) <= set(
        fetch_sql_rows(awkward_dir, "SELECT * EXCLUDE (fetched_at) FROM advisories")
    )


def test_late_contract_line_retracts_unmatched_row(spark, tmp_path):
    def write_input_file(table_name, file_stem, rows):
        (tmp_path / table_name).mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(table_name, rows),
            tmp_path / table_name / f"{file_stem}.parquet",
        )

    def collect_matches():
        streams = [
            read_parquet_stream(spark, f"{tmp_path}/{name}", name, 1)
            for name in ("hardware", "coverage")
        ]
        return collect_sorted_tuples(
            match_contracts(*streams, f"{tmp_path}/out"),
            "arrival_no",
            "coverage_arrival_no",
        )

    write_input_file(
        "hardware", "first", [{"serial_number": "S1"}, {"serial_number": "S2"}]
    )
    write_input_file("coverage", "first", [])
    assert collect_matches() == [(1, None), (2, None)]

    window_end = FETCHED_AT + timedelta(hours=1)
    after_window_end = window_end + timedelta(microseconds=1)
    write_input_file(
        "coverage",
        "second",
        make_rows(
            "serial_number fetched_at", (" s1", window_end), ("S2", after_window_end)
        ),
    )
    assert collect_matches() == [(1, 1), (2, None)]


def test_replay_table_splits_all_rows_across_micro_batches(
    spark, awkward_dir, tmp_path
):
    batch_sizes = []
    stream_df = replay_table(spark, awkward_dir, "advisories", batches=4)
    run_micro_batches(
        stream_df,
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
        str(tmp_path),
    )
    assert batch_sizes == [100] * 4


def test_uses_rocksdb_state_store_without_changing_session_conf(
    spark, awkward_dir, tmp_path
):
    stream_df = deduplicate_stream(
        replay_table(spark, awkward_dir, "advisories"), ["customer_id"]
    )
    assert (
        write_stream_to_table(stream_df, VersionedTable(spark, str(tmp_path))).count()
        == 3
    )
    assert (
        "RocksDBStateStoreProvider" in (tmp_path / "checkpoint/offsets/0").read_text()
    )
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)
    assert [state_dir.name for state_dir in tmp_path.glob("checkpoint/state/*")] == [
        "0"
    ]


def test_bytes_per_batch_limits_micro_batch_size(spark, awkward_dir, tmp_path):
    advisories_df = spark.read.parquet(f"{awkward_dir}/advisories.parquet")
    advisories_df.repartition(5).write.parquet(f"{tmp_path}/advisories.parquet")
    batch_sizes = []
    stream_df = replay_table(
        spark, str(tmp_path), "advisories", batches=1, bytes_per_batch=1
    )
    run_micro_batches(
        stream_df,
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
        f"{tmp_path}/checkpoint",
    )
    assert batch_sizes == [80] * 5


def test_report_journal_stores_each_description_once(spark, awkward_dir, tmp_path):
    feeds = read_feeds(spark, awkward_dir)
    BucketedJournal(
        spark, str(tmp_path), _build_report_index_specs(feeds["advisory_bulletins"])
    ).file(feeds, 1)
    journal_df = VersionedTable(spark, str(tmp_path)).read()
    has_description = "product_description IS NOT NULL"
    assert (
        journal_df.filter(has_description).count()
        == feeds["hardware"].filter(has_description).count()
        > 0
    )
    assert "item_description" not in journal_df.columns


def test_large_batch_shuffles_only_journal_rows_for_matching_customers(
    spark, tmp_path, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1"})
    journal = BucketedJournal(
        spark, str(tmp_path), {"lines": IndexSpec("lines", ["customer_id", "key"])}
    )
    for version, start_id in ((1, 0), (2, 19_990)):
        batch_df = spark.range(start_id, start_id + 20_000).selectExpr(
            "id AS customer_id", "id AS key"
        )
        journal.file({"lines": batch_df.selectExpr("*", "'text' AS content")}, version)
    history_df = journal.earlier("lines", journal.new("lines"))
    shuffle_record_counts = [
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in get_executed_plan_nodes(history_df, "Exchange")
        if "content" in list(node.schema().fieldNames())
    ]
    assert shuffle_record_counts == [history_df.count()] == [10]
