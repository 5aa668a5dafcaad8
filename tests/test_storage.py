"""Tests for versioned tables, atomic publishing, CSV I/O and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from fleetledger.errors import ConfigurationError, OutputExistsError, TableReadError
from fleetledger.folders import publishing, write_json
from fleetledger.sinks.csv_files import read_csv, write_csv
from fleetledger.sinks.stored_table import VersionedTable
from fleetledger.workspace import (
    materialize,
    new_scratch_path,
    get_shared_root,
    stage,
    temporary_stages,
)
from tests.comparing import collect_sorted_tuples


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "key long, value string")


def test_upsert_replaces_all_rows_with_matching_key(spark, pairs, tmp_path):
    table = VersionedTable(spark, str(tmp_path), key=["key"], compact_every=3)
    table.replace(pairs((1, "a"), (1, "b"), (2, "c"), (None, "d"), (5, "z")))
    table.write(pairs((1, "e"), (3, "f")))
    table.write(pairs((3, "g"), (3, "h"), (None, "i")))
    snapshot_df = table.read()
    table.write(pairs((2, "j")))
    table.write(pairs((4, "k")))

    assert collect_sorted_tuples(snapshot_df) == [
        (None, "i"),
        (1, "e"),
        (2, "c"),
        (3, "g"),
        (3, "h"),
        (5, "z"),
    ]
    assert collect_sorted_tuples(table.read()) == [
        (None, "i"),
        (1, "e"),
        (2, "j"),
        (3, "g"),
        (3, "h"),
        (4, "k"),
        (5, "z"),
    ]
    scanned_dirs = {
        "/".join(Path(file).parts[-3:-1]) for file in table.read().inputFiles()
    }
    assert scanned_dirs == {"full/version=4", "changes/version=5"}


def test_write_deletes_replaced_keys_without_new_rows(spark, pairs, tmp_path):
    table = VersionedTable(spark, str(tmp_path), key=["key"], compact_every=3)
    table.replace(pairs((1, "a"), (2, "b"), (None, "c"), (4, "d")))
    table.write(pairs((2, "e"), (3, "f")))
    table.write(pairs((3, "g")), replacing=pairs((1, ""), (2, ""), (3, ""), (None, "")))
    assert collect_sorted_tuples(table.read()) == [(3, "g"), (4, "d")]
    table.write(pairs((1, "h")))
    assert collect_sorted_tuples(table.read()) == [(1, "h"), (3, "g"), (4, "d")]


def test_temporary_stages_cleans_up_only_data_staged_in_context(spark):
    retained_df = stage(spark.range(3))
    with temporary_stages(spark):
        (temp_file,) = stage(spark.range(0, 3, 1, 1)).inputFiles()
    assert (
        not Path(temp_file.removeprefix("file:")).parent.exists()
        and retained_df.count() == 3
    )


def test_small_upsert_does_not_compact_large_table(spark, pairs, tmp_path):
    table = VersionedTable(spark, str(tmp_path), key=["key"], compact_every=1)
    table.replace(
        spark.range(10_000).selectExpr("id AS key", "md5(string(id)) AS value")
    )
    table.write(pairs((1, "a")))
    assert [version_dir.name for version_dir in tmp_path.glob("full/*")] == [
        "version=1"
    ]


def test_write_is_idempotent_per_version(spark, pairs, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    assert [table.write(pairs((1, "a")), version) for version in (1, 1, 2)] == [
        True,
        False,
        True,
    ]
    assert collect_sorted_tuples(table.read()) == [(1, "a"), (1, "a")]


def test_failed_write_preserves_last_committed_version(spark, pairs, tmp_path):
    table = VersionedTable(spark, str(tmp_path), key=["key"])
    table.replace(pairs((1, "a")))
    with pytest.raises(Exception, match="lost"):
        table.write(
            spark.range(8).selectExpr(
                "id AS key", "IF(id = 7, raise_error('lost'), 'b') AS value"
            )
        )
    assert (table.version(), collect_sorted_tuples(table.read())) == (1, [(1, "a")])


def test_empty_partitioned_table_preserves_schema(spark, pairs, tmp_path):
    table = VersionedTable(spark, str(tmp_path), partition_by=["key"])
    with pytest.raises(TableReadError):
        table.read()
    table.write(pairs())
    assert (table.read().dtypes, table.read().count()) == (
        [("key", "bigint"), ("value", "string")],
        0,
    )


def test_concurrent_publish_rejects_second_commit(spark, tmp_path):
    target_dir = tmp_path / "result"
    with pytest.raises(OutputExistsError), publishing(
        spark, str(target_dir)
    ) as slow_staging_dir:
        write_json(spark, f"{slow_staging_dir}/slow.json", 1)
        with publishing(spark, str(target_dir)) as fast_staging_dir:
            write_json(spark, f"{fast_staging_dir}/fast.json", 2)
    assert [file.name for file in target_dir.rglob("*.json")] == ["fast.json"]


def test_csv_round_trip_uses_minimal_quoting(spark, pairs, tmp_path):
    values = [
        "plain",
        " padded ",
        "a,b",
        'say "hi"',
        "back\\slash\\",
        "two\r\nlines",
        "ñ予",
        " ",
        "N/A",
        "",
        None,
    ]
    df = pairs(*enumerate(values)).coalesce(1)
    write_csv(df, f"{tmp_path}/out")

    (csv_file,) = tmp_path.glob("out/*.csv")
    assert csv_file.read_bytes().decode() == (
        'key,value\n0,plain\n1, padded \n2,"a,b"\n3,"say ""hi"""\n4,back\\slash\\\n'
        '5,"two\r\nlines"\n6,ñ予\n7, \n8,N/A\n9,\n10,\n'
    )
    assert collect_sorted_tuples(read_csv(spark, f"{tmp_path}/out", df.schema)) == [
        (key, value or None) for key, value in enumerate(values)
    ]
    with pytest.raises(AnalysisException):
        write_csv(df, f"{tmp_path}/out")


def test_read_csv_packs_small_files_into_few_partitions(spark, tmp_path, settings):
    settings({"spark.sql.files.openCostInBytes": "4m"})
    for key in range(700):
        (tmp_path / f"key={key}").mkdir()
        (tmp_path / f"key={key}/part.csv").write_text(f"value\n{key}\n")
    df = read_csv(spark, str(tmp_path), "value string, key long")
    assert collect_sorted_tuples(df, "key", "value") == [
        (key, str(key)) for key in range(700)
    ]
    assert df.rdd.getNumPartitions() <= 4 * spark.sparkContext.defaultParallelism
    assert (
        spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism", None)
        is None
    )


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    materialize(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert new_scratch_path(spark, "test").startswith(checkpoint_dir)


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_shared_root(cluster_session)
