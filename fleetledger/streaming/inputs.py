"""Read Parquet tables as streaming file sources."""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetledger.concurrency import run_concurrently
from fleetledger.folders import size_in_bytes
from fleetledger.sources.catalog import SCHEMAS
from fleetledger.sources.tables import read_table, table_path
from fleetledger.workspace import new_scratch_path

BYTES_PER_BATCH = 16 * 2**30


def read_parquet_stream(
    spark: SparkSession, path: str, name: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files that land in a directory, using the schema declared for ``name``.

    Each micro-batch reads as many files as fit in ``bytes_per_batch``, and at least one.
    """
    return (
        spark.readStream.schema(SCHEMAS[name])
        # The default maxFileAge would skip files more than a week older than the newest one.
        .options(
            maxBytesPerTrigger=bytes_per_batch,
            recursiveFileLookup=True,
            maxFileAge="36500d",
        ).parquet(path)
    )


def replay_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    batches: int = 3,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream a landed table for a backfill, in about ``batches`` micro-batches, or more if large.

    The table is read in place unless it has too few files. In that case it is first split into
    smaller files in the shared scratch directory, preserving its rows and their order.
    """
    path = table_path(data_dir, name)
    df = read_table(spark, data_dir, name)
    if len(df.inputFiles()) < batches:
        path = new_scratch_path(spark, f"replay-{name}")
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / batches)).parquet(
            path
        )
    target_batch_bytes = math.ceil(size_in_bytes(spark, path) / batches)
    return read_parquet_stream(
        spark, path, name, min(target_batch_bytes, bytes_per_batch)
    )


def replay_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Apply :func:`replay_table` to several tables concurrently."""
    return run_concurrently(
        spark, {name: partial(replay_table, spark, data_dir, name) for name in names}
    )
