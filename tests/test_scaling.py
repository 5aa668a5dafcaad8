"""Test the physical plan properties that determine whether a job scales on a cluster."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id
from fleetledger.operators.joins import (
    BROADCAST_BYTES,
    broadcast_if_small,
    fan_out_join,
)
from fleetledger.operators.ranking import block_id, rank_by_range, rank_by_block, top_k
from fleetledger.plans.extract import scan
from fleetledger.plans.reports.bridged import BRIDGED_REPORT
from fleetledger.plans.reports.from_pages import explain_runs
from fleetledger.plans.reports.full import FULL_REPORT
from fleetledger.plans.security.exposure import top_exposed_elements
from fleetledger.sources.responses import get_feed_pages
from fleetledger.sources.tables import read_feeds, read_responses
from fleetledger.streaming.runner import IndexSpec, BucketedJournal
from fleetledger.workspace import stage
from tests.comparing import get_executed_plan_nodes, executed_plan


@pytest.fixture
def as_if_large(settings):
    """Simulate cluster-scale planning: disable auto-broadcast and lower the AQE skew thresholds."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )


def largest_task_share(df):
    partition_sizes = Counter(
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize(
    ("report", "hardware_joins"),
    [(FULL_REPORT, 3), (BRIDGED_REPORT, 2)],
    ids=["full", "bridged"],
)
def test_every_hardware_join_splits_skewed_partitions(
    spark, sample_dir, as_if_large, report, hardware_joins
):
    feeds = read_feeds(spark, sample_dir)
    hot_key_values = {
        "customer_id": "1",
        "hw_instance_id": "NULL",
        "ne_instance_id": "NULL",
        "serial_number": "'N/A'",
    }
    feeds["hardware"] = (
        feeds["hardware"]
        .repartition(16)
        .withColumns(
            {
                key: expr(f"IF(arrival_no % 3 = 0, {value}, {key})")
                for key, value in hot_key_values.items()
            }
        )
    )
    plan = executed_plan(report.build(feeds))
    assert plan.count("SortMergeJoin(skew=true)") >= hardware_joins
    assert not re.search("Python|Cartesian|NestedLoop|Window", plan)


def test_join_key_skewed_on_both_sides_is_salted(spark, as_if_large):
    left_df, right_df = (
        spark.range(600).selectExpr("id DIV 600 AS key", f"id AS {side}")
        for side in ("a", "b")
    )
    assert (
        largest_task_share(
            fan_out_join(left_df, right_df, ["key"], partners_per_salt=10)
        )
        < 0.15
    )


def test_rank_by_block_distributes_single_group_across_partitions(spark, as_if_large):
    df = spark.range(20_000).withColumn("customer_id", lit(1))
    assert (
        largest_task_share(
            rank_by_block(df, ["customer_id"], [block_id("id", 7)], ["id"], "rank")
        )
        < 0.15
    )


def test_rank_by_range_distributes_sparse_keys_with_few_partial_sums(
    spark, as_if_large
):
    df = spark.range(20_000).selectExpr("1 AS customer_id", "id << 40 AS arrival_no")
    ranked_df = rank_by_range(df, ["customer_id"], ["arrival_no"], "rank")
    assert ranked_df.filter("rank = (arrival_no >> 40) + 1").count() == 20_000
    assert largest_task_share(ranked_df) < 0.2
    assert len(ranked_df.inputFiles()) == 32


def test_broadcasts_only_below_size_threshold(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1"})
    df, lookup_df = spark.range(100), spark.range(10)
    assert "Broadcast" in executed_plan(df.join(broadcast_if_small(lookup_df), "id"))
    oversized_df = broadcast_if_small(lookup_df, BROADCAST_BYTES // 9)
    assert "Broadcast" not in executed_plan(df.join(oversized_df, "id"))


def test_top_k_applies_partial_limit_before_shuffle(spark):
    df = spark.range(1_000).withColumn("customer_id", col("id") % 2)
    assert re.search(
        r"WindowGroupLimit .*Partial",
        executed_plan(top_k(df, ["customer_id"], ["id"], 3, "rank")),
    )


@pytest.fixture
def staged(monkeypatch):
    """Capture the DataFrames staged while scanning pages."""
    staged_dfs = []
    monkeypatch.setattr(scan, "stage", lambda df: staged_dfs.append(df) or stage(df))
    return staged_dfs


def test_scan_parses_bodies_once_and_shuffles_records_once(
    spark, sample_dir, as_if_large, staged
):
    records_df = scan.scan_records(read_responses(spark, sample_dir))
    (parse_plan,) = map(executed_plan, staged)
    assert parse_plan.count("FileScan") == parse_plan.count("parseJson") == 1
    assert "Exchange" not in parse_plan
    shuffled_columns = [
        node.schema().fieldNames()
        for node in get_executed_plan_nodes(records_df, "Exchange")
    ]
    assert sum("records" in list(columns) for columns in shuffled_columns) == 1


def test_explain_runs_does_not_stage_record_values(spark, sample_dir, staged):
    explain_runs(read_responses(spark, sample_dir))
    assert [name for df in staged for name, dtype in df.dtypes if "array" in dtype] == [
        "keys"
    ]


def test_small_batch_reads_only_matching_buckets_of_large_journal(spark, tmp_path):
    journal = BucketedJournal(
        spark, str(tmp_path), {"lines": IndexSpec("lines", ["customer_id", "key"])}
    )
    for version in (1, 2, 3):
        batch_df = spark.range(200_000 if version < 3 else 1)
        journal.file(
            {"lines": batch_df.selectExpr("id % 5000 AS customer_id", "id AS key")},
            version,
        )
    previous_df = journal.earlier("lines", journal.new("lines"))
    scan_nodes = get_executed_plan_nodes(previous_df, "Scan parquet")
    assert previous_df.count() == 2
    assert (
        2
        <= sum(node.metrics().apply("numOutputRows").value() for node in scan_nodes)
        < 20_000
    )


def test_feed_and_status_filters_are_pushed_down(spark, sample_dir, as_if_large):
    plan = executed_plan(
        get_feed_pages(read_responses(spark, sample_dir), "coverage", ["serial_number"])
    )
    (pushed_filters,) = re.findall(r"PushedFilters: \[(.*?)\]", plan)
    assert (
        "EqualTo(feed,coverage)" in pushed_filters
        and "LessThan(http_status,400)" in pushed_filters
    )


def test_deduplication_preserves_column_pruning(spark, sample_dir, as_if_large):
    read_schemas = " ".join(
        re.findall(
            r"ReadSchema: (.*)", executed_plan(top_exposed_elements(spark, sample_dir))
        )
    )
    assert (
        "hostname" in read_schemas
        and "sys_location" not in read_schemas
        and "fetched_at" not in read_schemas
    )
