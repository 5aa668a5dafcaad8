"""Tests that the CLI dispatches to jobs and maps their errors to an exit code."""

import json
from datetime import datetime

import pytest

from fleetledger.cli import main
from fleetledger.plans.extract.scan import page_unnest
from tests.building import write_tables
from tests.comparing import collect_sorted_tuples


@pytest.mark.parametrize(
    ("command", "written"),
    [
        (
            "report --bridged --strict-keys --per-customer --run-time 2026-01-02T03:04:05",
            "20260102_030405_bridged_*/*/*.csv",
        ),
        ("run-reports --merge-overlaps", "asset_report/export=1/snapshots/*/*/*.csv"),
        ("scan --feeds coverage", "records/changes/version=1/feed=coverage/*.parquet"),
        ("land", "landing=1/eol_bulletins.parquet/*.parquet"),
        ("inventory", "*.csv"),
        ("update resume-plan", "requests/full/version=1/*.parquet"),
        ("analyze uncovered_assets", "*.parquet"),
        ("stream id-bridge", "id_bridge/changes/version=1/*.parquet"),
        ("train fleet-segments", "scores/*.parquet"),
    ],
    ids=lambda value: value.split()[0],
)
def test_command_writes_output(spark, awkward_dir, tmp_path, command, written):
    assert (
        main([*command.split(), "--input", awkward_dir, "--output", f"{tmp_path}/out"])
        == 0
    )
    assert list(tmp_path.glob(f"out/{written}"))


def test_stream_reads_from_directory_source(spark, awkward_dir, tmp_path):
    spark.read.parquet(f"{awkward_dir}/api_pages.parquet").write.parquet(
        f"{tmp_path}/api_pages.parquet/wave=1"
    )
    assert (
        main(
            [
                "stream",
                "api-health",
                "--input",
                str(tmp_path),
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out/api_health/changes").count() > 0


def test_download_requests_pages_for_each_listed_customer(spark, tmp_path, monkeypatch):
    class FakeServiceClient:
        def __init__(self, settings):
            self.base_url = settings.base_url

        def get_page(self, request):
            return 200, json.dumps({"data": [{"askedAt": self.base_url}]})

    monkeypatch.setattr("fleetledger.cli.ServiceClient", FakeServiceClient)
    spark.range(2).selectExpr("int(id) AS customer_id").write.parquet(
        f"{tmp_path}/customers"
    )
    command = (
        f"download --customers {tmp_path}/customers --output {tmp_path} --feeds coverage"
        " --base-url https://a.invalid --token-url https://b.invalid --run-time 2026-01-02T03:04:05"
    )
    assert main(command.split()) == 0
    run_at = datetime(2026, 1, 2, 3, 4, 5)
    record = '{"askedAt":"https://a.invalid"}'
    assert collect_sorted_tuples(page_unnest(spark, str(tmp_path))) == [
        (customer_id, run_at, "coverage", 1, 1, record) for customer_id in (0, 1)
    ]


def test_application_error_returns_exit_code_one(spark, tmp_path, caplog):
    data_dir = write_tables(tmp_path / "in", {"hardware": []})
    assert main(["report", "--input", data_dir, "--output", f"{tmp_path}/out"]) == 1
    assert "EmptyFeedError: feed hardware has no rows" in caplog.text
