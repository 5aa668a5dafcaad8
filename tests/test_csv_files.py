"""Tests that partitioned CSV writes avoid Hadoop subprocesses and match Spark's native output."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter

from fleetledger.plans.reports.export import write_report_files
from fleetledger.plans.reports.template import COLUMN_HEADERS
from fleetledger.sinks.csv_files import write_csv, write_sorted_csv

# Synthetic cell values that exercise quoting and escaping.
EDGE_CASE_CELLS = [
    None,
    "",
    " padded ",
    'a "quote"',
    "a,b",
    "two\nlines",
    "cr\r\nlf",
    "#1",
    "ñ\\",
    "../%:=/",
]


def read_file_contents(root):
    files = sorted(root.rglob("*.csv"))
    return [(file.parent.relative_to(root), file.read_bytes()) for file in files]


def test_partition_paths_and_bytes_match_native_writer(spark, tmp_path):
    rows = [
        (n % 2 or None, a, b, a, n, b)
        for n, a in enumerate(EDGE_CASE_CELLS)
        for b in EDGE_CASE_CELLS
    ]
    schema = "id long, label string, `A, b` string, `c.d` string, n long, last string"
    df = spark.createDataFrame(rows, schema).coalesce(1)
    df = df.sortWithinPartitions("id", "label", "last")
    write_csv(df, str(tmp_path / "plain"), ["id", "label"])
    write_sorted_csv(df, str(tmp_path / "sorted %41"), ["id", "label"])
    assert (
        read_file_contents(tmp_path / "sorted %41")
        == read_file_contents(tmp_path / "plain")
        != []
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_sorted_csv(df, str(tmp_path / "plain"), ["id", "label"])


def test_customer_partitions_are_written_without_native_csv_writer(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(DataFrameWriter, "csv")
    column_exprs = [f"string(id) AS {column}" for column in COLUMN_HEADERS]
    df = spark.range(60).selectExpr("id % 20 AS customer_id", "id", *column_exprs)
    assert write_report_files(df, str(tmp_path / "out"), ["customer_id"], ["id"]) == 60
    for customer_id in range(20):
        files = sorted((tmp_path / f"out/customer_id={customer_id}").iterdir())
        lines = [line for file in files for line in file.read_text().splitlines()[1:]]
        assert lines == [
            ",".join([f"{n}"] * len(COLUMN_HEADERS)) for n in range(customer_id, 60, 20)
        ]
