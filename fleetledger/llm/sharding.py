"""Split a corpus into shards, minimizing the largest shard, using only DataFrame operations.

Identical texts form a group that is never split. Groups are ordered by a hash of their text, the
``place`` key, and each shard is a contiguous key range. A binary search finds the minimum capacity
at which greedily filled shards hold all the data.

The search never collects all groups. It runs on a histogram of key ranges and initially assumes
that a range of several groups can be split anywhere, which gives a lower bound. Spark then refines
the ranges around the shard boundaries. Once all boundaries fall between groups, the bound is the
exact optimum.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, crc32, expr, length, lit, struct, xxhash64

from fleetledger.folders import publishing
from fleetledger.operators.ranking import rank_by_range
from fleetledger.workspace import stage

SHARDS = 16
RANGES_PER_CUT = 1024
_BITS_PER_PASS = 8


class _KeyRange(NamedTuple):
    """A histogram bucket of groups whose keys differ only in their lowest ``free_bits`` bits."""

    first: int
    last: int
    free_bits: int
    size: int
    rows: int

    @property
    def divisible(self) -> bool:
        return self.first != self.last


def _text_bytes() -> Column:
    return coalesce("text", lit("")).cast("binary")


def _with_size_and_hashes(documents: DataFrame) -> DataFrame:
    return documents.select(
        "doc_id",
        (length(_text_bytes()).cast("long") + 1).alias("size"),
        crc32(_text_bytes()).alias("text_crc32"),
        xxhash64(_text_bytes()).alias("place"),
    )


def _aggregate_ranges(df: DataFrame, free_bits: Column) -> list[_KeyRange]:
    range_stats = (
        df.withColumn("free_bits", free_bits)
        .filter("free_bits IS NOT NULL")
        .groupBy("free_bits", expr("place >> free_bits"))
        .agg(
            expr(
                "struct(min(place), max(place), free_bits, sum(size), count(*)) AS summary"
            )
        )
    )
    return [_KeyRange(*row) for row in range_stats.select("summary.*").collect()]


def _split_ranges(df: DataFrame, ranges: set[_KeyRange]) -> list[_KeyRange]:
    """Split each range into at most 256 subranges."""
    when_clauses = []
    for bits in {r.free_bits for r in ranges}:
        prefixes = [str(r.first >> bits) for r in ranges if r.free_bits == bits]
        when_clauses.append(
            f"WHEN (place >> {bits}) IN ({','.join(prefixes)}) THEN {bits}"
        )
    return _aggregate_ranges(
        df, expr(f"CASE {' '.join(when_clauses)} END") - _BITS_PER_PASS
    )


class _RangeHistogram:
    """Sorted key ranges, with the cumulative byte offset of each range edge in ``borders``."""

    def __init__(self, ranges: Sequence[_KeyRange], shards: int):
        self.ranges, self.shards = sorted(ranges), shards
        self.borders = [0, *accumulate(r.size for r in self.ranges)]
        self.total = self.borders[-1]

    def fill(self, capacity: int) -> list[int]:
        """Fill the shards greedily and return the end offset of each, in bytes."""
        offset, ends = 0, []
        for _ in range(self.shards):
            offset = min(offset + capacity, self.total)
            idx = bisect_right(self.borders, offset) - 1
            if offset < self.total and not self.ranges[idx].divisible:
                offset = self.borders[idx]
            ends.append(offset)
        return ends

    def least_capacity(self) -> int:
        """Binary-search for the minimum capacity at which a greedy fill holds all the data."""
        return bisect_left(
            range(self.total), self.total, key=lambda size: self.fill(size)[-1]
        )

    def in_doubt(self, capacity: int, budget: int) -> set[_KeyRange]:
        """Return the ranges to refine: those split by a shard boundary, and their neighbours.

        Neighbours are added until they amount to about ``budget`` subranges per boundary.
        """
        to_refine = set()
        for end in set(self.fill(capacity)).difference(self.borders):
            idx = bisect_right(self.borders, end) - 1
            for scan_indices in (range(idx, -1, -1), range(idx + 1, len(self.ranges))):
                num_subranges = 0
                for key_range in (self.ranges[i] for i in scan_indices):
                    if num_subranges >= budget / 2:
                        break
                    num_subranges += min(key_range.rows, 2**_BITS_PER_PASS)
                    if key_range.divisible:
                        to_refine.add(key_range)
        return to_refine

    def even_cuts(self, capacity: int) -> list[int]:
        """Return the start key of each shard after the first, balancing bytes within ``capacity``.

        Greedy boundaries would leave all the slack in the last shards, which would end up empty if
        the data is skewed by one huge group.
        """
        min_indices = [len(self.ranges)]
        for _ in range(self.shards - 1):
            min_indices.append(
                bisect_left(self.borders, self.borders[min_indices[-1]] - capacity)
            )
        idx, boundaries = 0, []
        for shards_left in range(self.shards - 1, 0, -1):
            offset = self.borders[idx]
            target = offset + (self.total - offset) / (shards_left + 1)
            upper = bisect_left(self.borders, target)
            nearest = min(
                upper, max(upper - 1, 0), key=lambda i: abs(self.borders[i] - target)
            )
            max_fitting = bisect_right(self.borders, offset + capacity) - 1
            max_nonempty = len(self.ranges) - shards_left
            idx = max(
                min(nearest, max_fitting, max_nonempty),
                min_indices[shards_left],
                idx + 1,
            )
            if idx >= len(self.ranges):
                break
            boundaries.append(self.ranges[idx].first)
        return boundaries


def find_minimax_boundaries(
    df: DataFrame, shards: int, ranges_per_cut: int = RANGES_PER_CUT
) -> list[int]:
    """Return the start key of each shard after the first.

    ``df`` must have a 64-bit ``place`` key and a positive ``size``, and is scanned once per pass.
    Each pass collects about ``ranges_per_cut`` aggregates per boundary, regardless of row count.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    hist = _RangeHistogram(_aggregate_ranges(df, lit(64 - _BITS_PER_PASS)), shards)
    while to_refine := hist.in_doubt(capacity := hist.least_capacity(), ranges_per_cut):
        hist = _RangeHistogram(
            [*set(hist.ranges) - to_refine, *_split_ranges(df, to_refine)], shards
        )
    return hist.even_cuts(capacity)


def _shard_sql(boundaries: Sequence[int], first_shard: int = 0) -> str:
    """Build a SQL expression that maps ``place`` to its shard by binary search."""
    if not boundaries:
        return str(first_shard)
    mid = len(boundaries) // 2
    left_sql = _shard_sql(boundaries[:mid], first_shard)
    right_sql = _shard_sql(boundaries[mid + 1 :], first_shard + mid + 1)
    return f"if(place < {boundaries[mid]}, {left_sql}, {right_sql})"


def assign_shards(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for each row.

    A document's size is its UTF-8 length plus one byte for a separator. ``slot`` is the zero-based
    row number within a shard, ordered by text hash and then id; a huge group of duplicates is
    numbered across many tasks. The text column is never shuffled.

    Null text is treated as empty, and a text larger than an even share raises the capacity.
    Duplicate rows and rows with a null id each get their own slot, with null ids first. If there
    are fewer groups than shards, the last shards are empty. Other columns are ignored, and empty
    input gives an empty result.
    """
    hashed = stage(_with_size_and_hashes(documents))
    sharded = hashed.withColumn(
        "shard", expr(_shard_sql(find_minimax_boundaries(hashed, shards)))
    )
    return rank_by_range(sharded, ["shard"], ["place", "doc_id"], "slot", start=0).drop(
        "place"
    )


def write_shards(documents: DataFrame, output_path: str, shards: int = SHARDS) -> None:
    """Write rows to new ``<output_path>/shard=<n>`` partitions, matching :func:`assign_shards`.

    Reading a shard's files in name order yields its rows in slot order. An existing ``shard``
    column is replaced.
    """
    boundaries = find_minimax_boundaries(
        stage(_with_size_and_hashes(documents)), shards
    )
    keyed = documents.drop("shard").select(
        struct("*").alias("document"), "doc_id", xxhash64(_text_bytes()).alias("place")
    )
    ordered = (
        keyed.repartitionByRange("place", "doc_id")
        .withColumn("shard", expr(_shard_sql(boundaries)))
        .sortWithinPartitions("shard", "place", "doc_id")
    )
    with publishing(documents.sparkSession, output_path) as staging_path:
        ordered.select("document.*", "shard").write.partitionBy("shard").parquet(
            staging_path
        )
