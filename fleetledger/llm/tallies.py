"""Count hashes, of which a text has about one for each word, without making a row of each.

A *tally* is a record with a hash as ``key``, a ``count``, and the ``least`` of some number seen
with it; further fields go with that least. Tallies are shuffled as one array for each *bucket*, a
range of keys. Their sender, a *lot* of rows, adds them up first, so a hot key costs one for a lot.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from fleetledger.llm.arrays import parent_indices, run_starts
from fleetledger.llm.batches import (
    Columns,
    binary_array,
    flatten_binary,
    map_batches,
    iter_sorted_groups,
)
from fleetledger.operators.rows import union_all

COUNT_DTYPE = np.dtype([("key", "<u8"), ("count", "<i8"), ("least", "<i8")])
PACKED_COUNTS_SCHEMA = "bucket long, lot long, tallies binary"


def estimate_partition_count(rows: DataFrame, size: str, share: int) -> int:
    """How many shares of up to ``share`` the rows fill, if each is as large as the SQL ``size``."""
    return 1 + int(rows.agg(F.sum(expr(size))).first()[0] or 0) // share


def _aggregate_by_key(tallies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a total for each key in rising order, and the number of each tally's total."""
    order = np.argsort(tallies["key"])
    ordered = tallies.take(order)
    heads = run_starts(ordered["key"])
    group = parent_indices(np.append(heads, len(order)))
    lowest = np.flatnonzero(
        ordered["least"] == np.minimum.reduceat(ordered["least"], heads)[group]
    )
    totals = ordered.take(lowest[run_starts(group[lowest])])
    totals["count"] = np.add.reduceat(ordered["count"], heads)
    numbers = np.empty_like(group)
    numbers[order] = group
    return totals, numbers


def pack_counts(
    buckets: int, lot: int = -1, dtype: np.dtype = COUNT_DTYPE, **fields
) -> Columns:
    """Add up the tallies with these ``fields``, and return them as ``PACKED`` rows."""
    tallies = np.empty(len(fields["key"]), dtype)
    for name in dtype.names:
        tallies[name] = fields[name]
    totals, _ = _aggregate_by_key(tallies)
    bucket = ((totals["key"] >> 32) * buckets >> 32).view(np.int64)
    heads = run_starts(bucket)
    packed = binary_array(totals, np.append(heads, len(totals)))
    return bucket[heads], np.full(len(heads), lot), packed


def _map_groups(
    rows: DataFrame,
    key: str,
    work: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for group in iter_sorted_groups(batches, [key]):
            yield from work(group)

    return map_batches(rows.repartition(key).sortWithinPartitions(key), run, schema)


def map_bucket_totals(
    packed: DataFrame,
    dtype: np.dtype,
    work: Callable[[np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to the totals of each bucket."""

    def run(bucket: pa.RecordBatch) -> Iterator[Columns]:
        yield work(
            _aggregate_by_key(flatten_binary(bucket["tallies"])[0].view(dtype))[0]
        )

    return _map_groups(packed, "bucket", run, schema)


def _emit_lot_totals(bucket: pa.RecordBatch, min_count: int) -> Iterator[Columns]:
    content, offsets = flatten_binary(bucket["tallies"])
    totals, numbers = _aggregate_by_key(content.view(COUNT_DTYPE))
    kept = np.flatnonzero(totals["count"][numbers] >= min_count)
    offsets = kept.searchsorted(offsets // COUNT_DTYPE.itemsize)
    filled = np.diff(offsets) > 0
    answers = binary_array(totals.take(numbers[kept]), offsets)
    yield bucket["lot"].filter(filled), answers.filter(filled)


def totals_by_lot(packed: DataFrame, min_count: int) -> DataFrame:
    """Give each ``lot`` the ``totals``, over all lots, of its keys that reach ``min_count``."""
    answering = partial(_emit_lot_totals, min_count=min_count)
    return _map_groups(packed, "bucket", answering, "lot long, totals binary").filter(
        "lot >= 0"
    )


def map_lots(
    rows: DataFrame,
    totals: DataFrame,
    work: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to the rows of each ``lot`` that has totals, and to these in order of key."""

    def run(lot: pa.RecordBatch) -> Iterator[Columns]:
        own = lot.filter(lot["totals"].is_null())
        answers = lot["totals"].drop_null()
        if len(own) and len(answers):
            known = flatten_binary(answers)[0].view(COUNT_DTYPE)
            yield from work(own, known.take(np.argsort(known["key"])))

    return _map_groups(union_all([rows, totals]), "lot", run, schema)
