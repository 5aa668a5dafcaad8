"""Deterministic stratified sampling with exact sample sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, least, lit, pmod, xxhash64

from fleetledger.operators.joins import join_on
from fleetledger.operators.ranking import rank_by_range
from fleetledger.operators.rows import count_by


def stratified_sample(
    rows: DataFrame, strata: Sequence[str], id_col: str, one_in: int, seed: int
) -> DataFrame:
    """Sample ``ceil(size / one_in)`` rows per stratum, adding ``stratum_rows`` and ``weight``.

    Each stratum is ordered by the unique integer ``id_col``, rotated by a random offset and split
    into intervals of ``one_in`` rows. One random row is sampled from each interval. The rotation
    gives every row the same inclusion probability, and the intervals spread the sample over the
    whole stratum. Randomness comes from hashing ``seed``, so the result does not depend on storage
    order or retries.
    """
    ranked = rank_by_range(rows, strata, [id_col], "_place", start=0)
    with_sizes = join_on(
        ranked, count_by(rows, strata, "stratum_rows"), strata, nulls_match=True
    )

    size = col("stratum_rows")
    position = (col("_place") + pmod(xxhash64(lit(seed), *strata), size)) % size
    interval_start = position - position % one_in
    interval_length = least(lit(one_in), size - interval_start)
    sampled_position = interval_start + pmod(
        xxhash64(lit(seed), *strata, interval_start), interval_length
    )
    return (
        with_sizes.filter(position == sampled_position)
        .drop("_place")
        .withColumn("weight", size / ceil(size / one_in))
    )
