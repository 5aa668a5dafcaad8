"""Skew-resistant joins that split hot keys across tasks.

A side is broadcast only if Spark or :func:`fits_broadcast` finds it to be under a size limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from fleetledger.operators.rows import count_by, filter_not_null
from fleetledger.workspace import stage

MATCHES_PER_SALT = 256
BROADCAST_BYTES = 64 * 2**20


def is_broadcast_enabled(spark: SparkSession) -> bool:
    """Return whether automatic broadcast joins are enabled for the session."""
    return not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")


def fits_broadcast(rows: DataFrame, row_bytes: Column | int) -> bool:
    """Return whether a staged table, at ``row_bytes`` per row, is within the broadcast limit.

    Spark's own threshold is low because it ignores the other side of the join. When that side is
    wide, avoiding its shuffle justifies a larger broadcast, unless the session disables broadcasts.
    """
    if not is_broadcast_enabled(rows.sparkSession):
        return False
    return (rows.agg(F.sum(lit(row_bytes))).first()[0] or 0) <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame, row_bytes: Column | int = 64) -> DataFrame:
    """Add a broadcast hint to a staged table if it fits. Otherwise its joins shuffle both sides."""
    return broadcast(rows) if fits_broadcast(rows, row_bytes) else rows


def force_shuffle_join(rows: DataFrame) -> DataFrame:
    """Force a sort-merge join for the next join of ``rows``, regardless of Spark's size estimate.

    Spark estimates from compressed file sizes and ignores exploded rows, so a broadcast could
    collect a hundred times the estimated size on the driver. The hint survives projections,
    filters and aggregations, but not a union.
    """
    return rows.hint("merge")


def join_on(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join on the shared columns ``keys``. Null keys do not match unless ``nulls_match`` is set.

    Adaptive query execution (AQE) splits a skewed key of ``rows`` only if both sides come directly
    from a shuffle. With plain equality, a side just aggregated by the same keys skips its shuffle,
    leaving the entire hot key in one task. Null-safe equality hashes keys differently, so it is
    used in both modes to force a shuffle of the aggregated side and enable the skew split.
    For the same reason, neither side should itself be a ``join_on`` on the same keys.
    """
    if not nulls_match:
        other = filter_not_null(other, *keys)
    aliases = {key: f"_other_{key}" for key in keys}
    condition = " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    joined = rows.join(other.withColumnsRenamed(aliases), expr(condition), how)
    return joined.drop(*aliases.values())


def semi_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Keep the rows whose join key exists in ``other``."""
    return join_on(rows, other.select(*keys).distinct(), keys, "semi", nulls_match)


def anti_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Keep the rows whose join key does not exist in ``other``."""
    return join_on(rows, other.select(*keys).distinct(), keys, "anti", nulls_match)


def flag_matches(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    name: str,
    nulls_match: bool = False,
) -> DataFrame:
    """Add a boolean column ``name`` indicating whether the row's join key exists in ``other``."""
    match_flags = other.select(*keys).distinct().withColumn(name, lit(True))
    flagged = join_on(rows, match_flags, keys, "left", nulls_match)
    return flagged.withColumn(name, col(name).isNotNull())


def fan_out_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
    partners_per_salt: int = MATCHES_PER_SALT,
) -> DataFrame:
    """Run a left or inner :func:`join_on` for many-to-many keys, salting the hot ones.

    A many-to-many key can produce huge output from a small input, which AQE cannot anticipate.
    Keys with more than ``partners_per_salt`` rows in ``other`` are therefore salted: those rows are
    hashed into buckets of about that size, and the matching ``rows`` are replicated per bucket.
    """
    other = stage(other if nulls_match else filter_not_null(other, *keys))
    hot_keys = (
        count_by(other, keys, "_partners")
        .filter(col("_partners") > partners_per_salt)
        .select(*keys, ceil(col("_partners") / partners_per_salt).alias("_salts"))
    )
    if hot_keys.isEmpty():
        if nulls_match:
            return join_on(rows, other, keys, how, nulls_match)
        # A staged side is always shuffled, and plain equality does not reuse the partitioning
        # of a preceding join_on on the same keys, so AQE can split skew in both joins.
        joined = rows.join(other, list(keys), how)
        return joined.selectExpr(
            *[f"`{column}`" for column in dict.fromkeys(rows.columns + other.columns)]
        )

    hot_keys = stage(hot_keys)
    num_salts = coalesce("_salts", lit(1))
    salted_other = (
        join_on(other, hot_keys, keys, "left", nulls_match)
        .withColumns(
            {"_salt": pmod(xxhash64(*other.columns), num_salts), "_met": lit(True)}
        )
        .drop("_salts")
    )
    replicated_rows = join_on(rows, hot_keys, keys, "left", nulls_match).withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    # Force a shuffle: a broadcast join would leave all replicas of a row in the same task.
    joined = join_on(
        replicated_rows, salted_other.hint("merge"), [*keys, "_salt"], how, nulls_match
    )
    return joined.filter("_met OR _salts IS NULL").drop("_salts", "_salt", "_met")
