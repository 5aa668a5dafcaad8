"""Write a stream to versioned tables with exactly-once semantics.

Batch n writes version n of each table, and a table skips versions it already has. Writes are
therefore idempotent: after a restart, the batch that Spark replays from its checkpoint completes
any unfinished writes without creating duplicates. The checkpoint is stored alongside the tables
because neither is valid without the other.

No job sets a watermark, so late rows are always processed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from fleetledger.operators.joins import BROADCAST_BYTES, is_broadcast_enabled, semi_join
from fleetledger.operators.rows import union_all
from fleetledger.shipping import ship_package
from fleetledger.sinks.stored_table import VersionedTable
from fleetledger.sources.tables import Tables
from fleetledger.workspace import is_local, stage, temporary_stages

# State is never evicted, so it must be stored on disk rather than on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Journal rows are hashed into buckets, with each customer salted across a few adjacent buckets.
BUCKETS = 4096
BUCKETS_PER_CUSTOMER = 8
_BROADCAST_BYTES_PER_CUSTOMER = 32


@contextmanager
def _use_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings while a stream starts."""
    settings = dict(STATE_SETTINGS)
    if is_local(spark):
        # Each shuffle partition has a state store; the default of 200 would overload one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _deduplicate_batches(
    batches: Iterator[pa.RecordBatch], key: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = pa.table(batch.select(key)).append_column(
            "row", pa.array(range(len(batch)))
        )
        first_rows = keys.group_by(key, use_threads=False).aggregate([("row", "min")])
        yield batch.take(first_rows["row_min"].combine_chunks())


def deduplicate_stream(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the first row for each key and drop duplicates, however late they arrive.

    Requires one shuffle and one state entry per key. Unlike an aggregation, ``dropDuplicates``
    has no map-side combine, so each Arrow batch is deduplicated first to reduce shuffle volume.
    """
    ship_package(stream.sparkSession)
    batch_deduped_df = stream.mapInArrow(
        partial(_deduplicate_batches, key=list(key)), stream.schema
    )
    return batch_deduped_df.dropDuplicates(list(key))


def run_micro_batches(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    interval: str | None = None,
) -> None:
    """Call ``process_batch`` with each micro-batch's new or changed rows and version number.

    With an ``interval`` such as ``"1 minute"``, the stream runs until it is stopped. Otherwise,
    it terminates after processing all available files.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_stages(batch_df.sparkSession):
            process_batch(batch_df, batch_id + 1)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _use_state_defaults(stream.sparkSession):
        query = (
            stream.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .foreachBatch(process_with_cleanup)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def write_stream_to_table(
    stream: DataFrame, table: VersionedTable, interval: str | None = None
) -> DataFrame:
    """Write each micro-batch to a table and return the table's contents."""

    def write_batch(batch_df: DataFrame, version: int) -> None:
        if not table.write(batch_df, version):
            # This version is already written, but the batch must be evaluated to commit its state.
            batch_df.write.format("noop").mode("append").save()

    run_micro_batches(stream, write_batch, f"{table.path}/checkpoint", interval)
    return table.read()


def _compute_bucket(key: Sequence[str]) -> Column:
    """Compute the salted bucket for a key whose first column is the customer."""
    customer_col, *other_cols = key
    salt = pmod(F.hash(*other_cols), lit(BUCKETS_PER_CUSTOMER))
    return (pmod(F.hash(customer_col), lit(BUCKETS)) + salt) % BUCKETS


@dataclass(frozen=True)
class IndexSpec:
    """A journal index: its source stream, lookup key and per-batch reduction."""

    stream: str
    key: Sequence[str]
    reduce: Callable[[DataFrame], DataFrame] = lambda df: df


class BucketedJournal:
    """A log of reduced micro-batches, clustered by bucket so lookups skip irrelevant data."""

    def __init__(
        self, spark: SparkSession, path: str, index_specs: Mapping[str, IndexSpec]
    ):
        self._table = VersionedTable(
            spark, path, partition_by=["filing"], cluster_by=["bucket"]
        )
        self._filings = index_specs
        self._columns: dict[str, list[str]] = {}
        self._current: DataFrame | None = None
        self._earlier: DataFrame | None = None

    def file(self, batch: Tables, version: int) -> None:
        """Append a batch of DataFrames, keyed by stream name, and make it the current batch."""
        reduced_dfs = {
            name: spec.reduce(batch[spec.stream])
            for name, spec in self._filings.items()
        }
        self._columns = {name: df.columns for name, df in reduced_dfs.items()}
        entries_df = union_all(
            df.withColumns(
                {
                    "filing": lit(name),
                    "bucket": _compute_bucket(self._filings[name].key),
                }
            )
            for name, df in reduced_dfs.items()
        )
        self._table.write(entries_df, version)
        self._current = self._table.read_changes(version)
        self._earlier = self._table.read(version - 1) if version > 1 else None

    def _filed_as(self, name: str, df: DataFrame) -> DataFrame:
        return df.filter(col("filing") == name).selectExpr(*self._columns[name])

    def new(self, name: str) -> DataFrame:
        """Return the current batch's rows in the index ``name``."""
        return self._filed_as(name, self._current)

    def earlier(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Return rows from earlier batches whose keys are in ``keys_df``. Matching is null-safe.

        A large batch touches every bucket. If its customer list is small enough to broadcast,
        rows for other customers are filtered out before the shuffle.
        """
        key = self._filings[name].key
        customer_hash = xxhash64(key[0])
        bucket_customers_df = keys_df.select(
            _compute_bucket(key).alias("bucket"), customer_hash.alias("_customer")
        ).distinct()
        bucket_counts = (
            {}
            if self._earlier is None
            else dict(bucket_customers_df.groupBy("bucket").count().collect())
        )
        if not bucket_counts:
            return self.new(name).limit(0)
        candidates_df = self._earlier.filter(
            f"bucket IN ({','.join(map(str, bucket_counts))})"
        )
        fits_broadcast = (
            sum(bucket_counts.values()) * _BROADCAST_BYTES_PER_CUSTOMER
            <= BROADCAST_BYTES
        )
        if fits_broadcast and is_broadcast_enabled(keys_df.sparkSession):
            customers_df = broadcast(
                keys_df.select(customer_hash.alias("_customer")).distinct()
            )
            candidates_df = candidates_df.join(
                customers_df, customer_hash == col("_customer"), "semi"
            )
        return semi_join(
            self._filed_as(name, candidates_df), keys_df, key, nulls_match=True
        )


def maintain_table_incrementally(
    streams: Tables,
    index_specs: Mapping[str, IndexSpec],
    recompute: Callable[[BucketedJournal], DataFrame],
    table: VersionedTable,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally maintain and return a table whose rows can be invalidated by later data.

    Spark's stream-stream joins cannot retract a row or split a hot key, so each batch is reduced
    into a journal instead. ``recompute`` looks up the journal entries relevant to the batch and
    returns the rows to upsert for the affected keys.
    """
    journal = BucketedJournal(table.spark, f"{table.path}/journal", index_specs)
    tagged_df = union_all(
        stream.withColumn("stream", lit(name)) for name, stream in streams.items()
    )

    def upsert_batch(batch_df: DataFrame, version: int) -> None:
        if len(index_specs) > 1:
            batch_df = stage(batch_df)
        dfs_by_stream = {
            name: batch_df.filter(col("stream") == name).selectExpr(*stream.columns)
            for name, stream in streams.items()
        }
        journal.file(dfs_by_stream, version)
        table.write(recompute(journal), version)

    run_micro_batches(tagged_df, upsert_batch, f"{table.path}/checkpoint", interval)
    return table.read()
