"""Test that sharding minimizes the largest shard, co-locates identical texts and numbers rows."""

import random
import re
import zlib
from bisect import bisect_right
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from fleetledger.llm.queries import shard_manifest
from fleetledger.llm.sharding import (
    assign_shards,
    find_minimax_boundaries,
    write_shards,
)
from tests.comparing import executed_plan, fetch_sql_rows, collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, text


def compute_optimal_max_shard_size(sizes, num_shards):
    """Return the max shard size of the optimal contiguous partition, using dynamic programming."""
    best_max_sizes = prefix_sums = np.cumsum([0, *sizes])
    for _ in range(num_shards - 1):
        best_max_sizes = np.array(
            [
                np.maximum(best_max_sizes, end - prefix_sums)[: n + 1].min()
                for n, end in enumerate(prefix_sums)
            ]
        )
    return best_max_sizes[-1]


def assert_slots_are_contiguous(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == [*range(len(slots))] for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize(("place_bits", "shards"), [(63, 16), (63, 1), (20, 5), (9, 7)])
def test_boundaries_minimize_max_shard_size(spark, place_bits, shards):
    rng = random.Random(shards)
    group_sizes = Counter()
    shard_sizes = Counter()
    rows = [
        (
            rng.randrange(-(2**place_bits), 2**place_bits),
            int(10 * rng.paretovariate(1.5)),
        )
        for _ in range(1_500)
    ]
    sizes_df = spark.createDataFrame(rows, "place long, size long").coalesce(2).cache()
    boundaries = find_minimax_boundaries(sizes_df, shards, ranges_per_cut=16)
    for sort_key, size in sorted(rows):
        group_sizes[sort_key] += size
        shard_sizes[bisect_right(boundaries, sort_key)] += size
    assert len(shard_sizes) == shards
    assert max(shard_sizes.values()) == compute_optimal_max_shard_size(
        group_sizes.values(), shards
    )


def test_skewed_group_stays_in_one_shard_and_no_shard_is_empty(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = [text(0 if n % 2 else n, 20) for n in range(1_200)]
    rows = assign_shards(documents(spark, texts)).collect()
    assert_slots_are_contiguous(rows)
    (skewed_shard,) = {row.shard for row in rows if row.doc_id % 2}
    row_counts = Counter(row.shard for row in rows)
    assert row_counts[skewed_shard] == 601 and sorted(row_counts) == [*range(16)]


def test_handles_edge_case_rows_and_fewer_groups_than_shards(spark):
    rows = [(None, "same"), *enumerate(EDGE_CASE_TEXTS), (8, "same"), (8, "same")]
    manifest_df = assign_shards(documents(spark, rows))
    encoded_texts = [(content or "").encode() for _, content in rows]
    assert collect_sorted_tuples(manifest_df, "doc_id", "size", "text_crc32") == [
        (doc_id, len(content) + 1, zlib.crc32(content))
        for (doc_id, _), content in zip(rows, encoded_texts)
    ]
    assert_slots_are_contiguous(manifest_df.collect())
    groups = set(collect_sorted_tuples(manifest_df, "shard", "text_crc32"))
    assert sorted(shard for shard, _ in groups) == [*range(len({*encoded_texts}))]


def test_handles_empty_table(spark):
    assert assign_shards(documents(spark, [])).collect() == []


def test_written_shards_match_manifest(spark, tmp_path, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    corpus_df = documents(spark, [text(n % 150, 10) for n in range(200)])
    write_shards(corpus_df, f"{tmp_path}/shards", shards=4)
    written_rows = [
        (int(file.parent.name.removeprefix("shard=")), doc_id)
        for file in sorted(tmp_path.glob("shards/*/*.parquet"))
        for doc_id in pq.ParquetFile(file).read()["doc_id"].to_pylist()
    ]
    manifest_rows = collect_sorted_tuples(
        assign_shards(corpus_df, shards=4), "shard", "slot", "doc_id"
    )
    assert written_rows == [(shard, doc_id) for shard, _, doc_id in manifest_rows]


def test_shards_sample_data_evenly_without_python_udfs(spark, large_sample_dir):
    manifest_df = shard_manifest(spark, large_sample_dir)
    assert not re.search("Python|Arrow|Pandas", executed_plan(manifest_df))
    assert_slots_are_contiguous(manifest_df.collect())
    ((total_size,),) = fetch_sql_rows(
        large_sample_dir, "SELECT sum(strlen(text) + 1)::BIGINT FROM documents"
    )
    shard_sizes = [
        size
        for _, size in collect_sorted_tuples(manifest_df.groupBy("shard").sum("size"))
    ]
    assert (
        sum(shard_sizes) == total_size
        and shard_sizes == [pytest.approx(total_size / 16, rel=0.1)] * 16
    )
