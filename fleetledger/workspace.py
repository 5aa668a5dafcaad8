"""Persist intermediate results to shared storage so they survive executor loss.

All data is written under the shared directory configured in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from fleetledger.errors import ConfigurationError
from fleetledger.folders import resolve_path

_staged_paths: ContextVar[list[str]] = ContextVar("staged")


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared directory. Only local sessions may fall back to a temporary one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local(spark):
            raise ConfigurationError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="fleetledger-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and truncate the lineage. Use for results that are read repeatedly."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write to a Parquet staging table.

    This enables column pruning and gives Spark accurate size statistics for join planning: a
    small result is broadcast, which avoids shuffling the other side. The table is deleted when
    the application ends or the enclosing :func:`temporary_stages` block exits.
    """
    path = new_scratch_path(rows.sparkSession, "stage")
    rows.write.parquet(path)
    file_system, hadoop_path = resolve_path(rows.sparkSession, path)
    file_system.deleteOnExit(hadoop_path)
    _staged_paths.get([]).append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_stage(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`stage`, but delete this table, and only this one, when the block exits."""
    outer_paths = _staged_paths.get([])
    with temporary_stages(rows.sparkSession):
        staged_df = stage(rows)
        _staged_paths.set(outer_paths)
        yield staged_df


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all tables created by :func:`stage` within the block."""
    paths = []
    token = _staged_paths.set(paths)
    try:
        yield
    finally:
        _staged_paths.reset(token)
        for path in paths:
            file_system, hadoop_path = resolve_path(spark, path)
            file_system.cancelDeleteOnExit(hadoop_path)
            file_system.delete(hadoop_path, True)
