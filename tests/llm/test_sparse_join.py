"""Test that sparse joins above the broadcast limit shuffle only candidates and match plain joins."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from fleetledger.llm import sparse_join as module
from fleetledger.llm.sparse_join import sparse_join, split_by_bloom_filter
from fleetledger.operators import joins
from fleetledger.workspace import stage
from tests.comparing import get_executed_plan_nodes, collect_sorted_tuples
from tests.llm.corpus import text


@pytest.fixture(autouse=True)
def beyond_the_limit(settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": "0"})
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)


@pytest.mark.parametrize("how", ["inner", "left", "anti"])
@pytest.mark.parametrize("keys", [[], [None, -3, 0, 7, 7, 2**40]], ids=["empty", "odd"])
def test_matches_plain_join_with_mixed_key_types(spark, how, keys):
    left_df = spark.createDataFrame(
        [(n, f"{n}") for n in [None, 7, *range(-5, 9)]], "k int, a string"
    )
    right_df = stage(spark.createDataFrame([*enumerate(keys)], "b int, k long"))
    joined_df = sparse_join(left_df, right_df, "k", 16, how)
    expected_df = left_df.join(right_df, "k", how)
    assert joined_df.dtypes == expected_df.dtypes
    assert Counter(joined_df.collect()) == Counter(expected_df.collect())


def test_shuffles_few_unmatched_rows(spark):
    left_df = spark.range(100_000).withColumn("text", col("id").cast("string"))
    joined_df = sparse_join(
        left_df, stage(spark.range(0, 100_000, 10)), "id", 8, "left"
    )
    (shuffle,) = [
        node
        for node in get_executed_plan_nodes(joined_df, "Exchange")
        if "text" in node.schema().toDDL()
    ]
    assert 10_000 <= shuffle.metrics().apply("shuffleRecordsWritten").value() < 11_000


def test_overloaded_bloom_filter_loses_no_rows(spark, monkeypatch):
    monkeypatch.setattr(module, "MAX_BITMAPS", 1)
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(60_000), spark.range(0, 60_000, 2), "id"
    )
    assert candidates_df.filter("id % 2 = 0").count() == 30_000
    assert 0 < unmatched_df.count() == 60_000 - candidates_df.count()
