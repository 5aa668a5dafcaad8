"""A versioned Parquet table with atomic writes, so readers never see partial data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from fleetledger.errors import TableReadError
from fleetledger.folders import (
    list_partition_numbers,
    publishing,
    read_json,
    size_in_bytes,
    write_json,
)
from fleetledger.operators.joins import join_on
from fleetledger.operators.rows import union_all

# Flags a tombstone: a key-only row that supersedes all earlier rows with that key.
_REPLACED_COLUMN = "_replaced"
_CLUSTERED_PAGE_ROWS = 2_000


def _get_live_rows(df: DataFrame) -> DataFrame:
    return df.filter(col(_REPLACED_COLUMN).isNull()).drop("version", _REPLACED_COLUMN)


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table of versioned directories, each committed atomically by a single writer.

    ``full/version=N`` holds a full snapshot and ``changes/version=N`` the delta of one write, so
    write cost scales with the size of the change. With a ``key``, written rows replace all earlier
    rows with the same key; without one they are appended. Files are sorted by ``cluster_by``, so
    filters on those columns can skip most Parquet pages.

    Every ``compact_every`` deltas, the table is compacted into a new snapshot if the deltas total
    at least half the size of the last one, which bounds write amplification. Nothing is deleted:
    versions older than the latest snapshot can be left to a retention policy.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    cluster_by: Sequence[str] = ()
    compact_every: int = 50

    def version(self) -> int:
        """Return the latest version number, or 0 if the table has never been written."""
        return max([0, *self._versions("full"), *self._versions("changes")])

    def exists(self) -> bool:
        """Return whether the table has at least one committed version."""
        return self.version() > 0

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._publish(rows, "full", self.version() + 1)

    def write(
        self,
        rows: DataFrame,
        version: int | None = None,
        replacing: DataFrame | None = None,
    ) -> bool:
        """Upsert or append ``rows``, and return whether a new version was committed.

        Existing rows for the keys in ``replacing`` are deleted even if ``rows`` lacks those keys.
        Writers that may retry, such as a restarted stream, pass ``version`` to make the write
        idempotent: it is skipped if the table has already reached that version.
        """
        latest_version = self.version()
        version = version or latest_version + 1
        if version <= latest_version:
            return False
        if replacing is not None and latest_version:
            tombstones = (
                replacing.select(*self.key)
                .distinct()
                .withColumn(_REPLACED_COLUMN, lit(True))
            )
            rows = union_all([rows, tombstones])
        self._publish(rows, "changes", version)
        if self._is_worth_compacting(version):
            self._publish(self.read(), "full", version)
        return True

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (default: latest), isolated from later writes."""
        snapshot_version, delta_versions = self._parts(version or self.version())
        if not snapshot_version and not delta_versions:
            raise TableReadError(self.path, "nothing has been written there")
        snapshot = (
            _get_live_rows(self._scan("full", [snapshot_version]))
            if snapshot_version
            else None
        )
        if not delta_versions:
            return snapshot

        deltas = self._scan("changes", delta_versions)
        if self.key:
            latest_per_key = deltas.groupBy(*self.key).agg(
                F.max("version").alias("version")
            )
            if len(delta_versions) > 1:
                # Rows in the latest delta cannot have been superseded, so they skip the shuffle.
                is_latest = col("version") == delta_versions[-1]
                join_keys = [*self.key, "version"]
                retained = join_on(
                    deltas.filter(~is_latest),
                    latest_per_key,
                    join_keys,
                    "semi",
                    nulls_match=True,
                )
                deltas = retained.unionByName(deltas.filter(is_latest))
            if snapshot is not None:
                snapshot = join_on(
                    snapshot, latest_per_key, self.key, "anti", nulls_match=True
                )
        deltas = _get_live_rows(deltas)
        return deltas if snapshot is None else snapshot.unionByName(deltas)

    def read_changes(self, version: int) -> DataFrame:
        """Return the rows committed by a single :meth:`write`."""
        return _get_live_rows(self._scan("changes", [version]))

    def _versions(self, kind: str) -> list[int]:
        return list_partition_numbers(self.spark, f"{self.path}/{kind}", "version")

    def _parts(self, version: int) -> tuple[int, list[int]]:
        """Return the base snapshot version (0 if none) and the later deltas up to ``version``."""
        snapshot_version = max(
            (v for v in self._versions("full") if v <= version), default=0
        )
        return snapshot_version, [
            v for v in self._versions("changes") if snapshot_version < v <= version
        ]

    def _folder(self, kind: str, version: int) -> str:
        return f"{self.path}/{kind}/version={version}"

    def _is_worth_compacting(self, version: int) -> bool:
        snapshot_version, delta_versions = self._parts(version)
        if len(delta_versions) % self.compact_every:
            return False
        delta_bytes = sum(
            size_in_bytes(self.spark, self._folder("changes", v))
            for v in delta_versions
        )
        return not snapshot_version or 2 * delta_bytes >= size_in_bytes(
            self.spark, self._folder("full", snapshot_version)
        )

    def _publish(self, rows: DataFrame, kind: str, version: int) -> None:
        options = {}
        if self.cluster_by:
            rows = rows.sortWithinPartitions(*self.partition_by, *self.cluster_by)
            options["parquet.page.row.count.limit"] = _CLUSTERED_PAGE_ROWS
        with publishing(self.spark, self._folder(kind, version)) as staging_path:
            rows.write.options(**options).partitionBy(*self.partition_by).parquet(
                staging_path
            )
            write_json(
                self.spark,
                f"{staging_path}/_schema.json",
                rows.drop(_REPLACED_COLUMN).schema.jsonValue(),
            )

    def _scan(self, kind: str, versions: Sequence[int]) -> DataFrame:
        paths = [self._folder(kind, version) for version in versions]
        schema = StructType.fromJson(read_json(self.spark, f"{paths[-1]}/_schema.json"))
        schema.add(_REPLACED_COLUMN, "boolean").add("version", "long")
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.path}/{kind}"
        )
        return reader.parquet(*paths).selectExpr(
            *[f"`{name}`" for name in schema.names]
        )
