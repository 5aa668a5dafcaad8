"""Join wide rows, such as documents, with a table that matches only some of them.

The table is broadcast if it is small enough. Otherwise a Bloom filter of its keys is broadcast, so
that wide rows that cannot match skip the shuffle. This is a blocked Bloom filter (Putze, Sanders
and Singler, WEA 2007): each key sets a few bits in a single bitmap, so the filter can be built with
a plain aggregation and probed with a plain join.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    explode,
    get,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    substring,
    transform,
    xxhash64,
)

from fleetledger.operators.joins import is_broadcast_enabled, fits_broadcast
from fleetledger.operators.rows import union_all
from fleetledger.workspace import stage

# Caps the filter at 48 MB, for a false positive rate of 2% at 40 million keys and 50% at
# 200 million. A false positive only shuffles an extra row and never changes the result.
MAX_BITMAPS = 12_288

_BITMAP_BITS = 32_768
_BITS_PER_KEY = 16
_PROBES = 3


def _bitmap_index(key: Column, num_bitmaps: int) -> Column:
    return pmod(xxhash64(key), lit(num_bitmaps))


def _bit_positions(key: Column) -> list[Column]:
    hashes = [xxhash64(lit(probe), key) for probe in range(_PROBES)]
    return [pmod(hash_col, lit(_BITMAP_BITS)).cast("int") for hash_col in hashes]


def _bitmap_to_longs(bitmap_col: str) -> Column:
    """Convert a binary bitmap to an array of longs.

    Spark reads array elements in place, but would copy a binary value for every row.
    """
    return transform(
        sequence(lit(1), lit(_BITMAP_BITS // 8), lit(8)),
        lambda byte_pos: conv(F.hex(substring(bitmap_col, byte_pos, 8)), 16, -10).cast(
            "long"
        ),
    )


def _is_bit_set(bit: Column) -> Column:
    # The longs are big-endian: the first of the eight bytes holds the most significant bits.
    return getbit(get("_bitmap", shiftright(bit, 6)), (bit % 64).bitwiseXOR(56)) == 1


def split_by_bloom_filter(
    rows: DataFrame, other: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without a shuffle, into those that may match ``other`` and those that cannot."""
    num_keys = other.agg(approx_count_distinct(xxhash64(key))).first()[0]
    num_bitmaps = min(
        MAX_BITMAPS, max(1, math.ceil(num_keys * _BITS_PER_KEY / _BITMAP_BITS))
    )
    bloom_filter = stage(
        other.select(key, _bitmap_index(col(key), num_bitmaps).alias("_bitmap_no"))
        .distinct()
        # Repartition first, or every task would shuffle a partial copy of every bitmap.
        .repartition("_bitmap_no")
        .withColumn("bit", explode(array(_bit_positions(col(key)))))
        .groupBy("_bitmap_no")
        .agg(bitmap_construct_agg("bit").alias("_bitmap"))
        .withColumn("_bitmap", _bitmap_to_longs("_bitmap"))
    )
    # Cast to the other side's key type, since equal numbers of different types hash differently.
    probe_key = col(key).try_cast(other.schema[key].dataType)
    indexed = rows.withColumn("_bitmap_no", _bitmap_index(probe_key, num_bitmaps))
    probed = indexed.join(broadcast(bloom_filter), "_bitmap_no", "left")
    may_match = reduce(
        and_, map(_is_bit_set, _bit_positions(probe_key)), probe_key.isNotNull()
    ).eqNullSafe(True)
    return tuple(
        probed.filter(cond).drop(*bloom_filter.columns)
        for cond in (may_match, ~may_match)
    )


def sparse_join(
    rows: DataFrame,
    other: DataFrame,
    key: str,
    row_bytes: Column | int,
    how: str = "inner",
) -> DataFrame:
    """Run an ``inner``, ``left`` or ``anti`` join with a staged table of ``row_bytes`` per row.

    Null keys never match. Above the broadcast threshold, a left or anti join scans ``rows`` twice.
    """
    if fits_broadcast(other, row_bytes):
        return rows.join(broadcast(other), key, how)
    if not is_broadcast_enabled(rows.sparkSession):
        return rows.join(other, key, how)
    candidates, unmatched = split_by_bloom_filter(rows, other, key)
    joined = candidates.join(other, key, how)
    return joined if how == "inner" else union_all([joined, unmatched])
