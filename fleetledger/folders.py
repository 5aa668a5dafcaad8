"""Helpers for directories and small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

from fleetledger.errors import OutputExistsError


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted."""
    fs, hadoop_path = resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def list_partition_numbers(spark: SparkSession, directory: str, name: str) -> list[int]:
    """Return the values of a directory's ``<name>=<number>`` partitions in ascending order."""
    return sorted(
        int(path.rpartition("=")[2])
        for path in glob_paths(spark, f"{directory}/{name}=*")
    )


def size_in_bytes(spark: SparkSession, directory: str) -> int:
    """Return the total size of a directory's contents."""
    fs, hadoop_path = resolve_path(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small JSON file, failing if it already exists."""
    write_bytes(spark, path, json.dumps(value, indent=2).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


@contextmanager
def publishing(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a staging directory to write to, then rename it to ``target``, which must not exist.

    Readers never see partial output, provided the file system supports atomic renames. An
    interrupted job leaves behind a ``_draft-*`` directory, which Spark's readers ignore.
    """
    if exists(spark, target):
        raise OutputExistsError(f"{target} already exists")
    fs, target_path = resolve_path(spark, target)
    staging_name = f"_draft-{uuid.uuid4().hex}"
    staging_dir = f"{target_path.getParent().toString()}/{staging_name}"
    yield staging_dir
    renamed = not exists(spark, target) and fs.rename(
        resolve_path(spark, staging_dir)[1], target_path
    )
    # If a concurrent job has just created the target, the rename moves the staging dir inside it.
    if not renamed or exists(spark, f"{target}/{staging_name}"):
        raise OutputExistsError(f"{target} was written by another job in the meantime")
