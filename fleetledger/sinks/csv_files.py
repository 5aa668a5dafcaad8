"""Read and write report CSVs: UTF-8, a header row, minimal quoting and empty cells for blanks."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, struct, to_csv
from pyspark.sql.types import StructType

from fleetledger.folders import exists, resolve_path
from fleetledger.shipping import ship_package

# By default, Spark escapes quotes with a backslash, trims whitespace and writes '' as "".
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Stop Hadoop from writing a hidden checksum file next to every report on a mounted file system.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_TASKS_PER_CORE = 4

# Match Spark's Hive-style partition directory naming.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"


def _format_partition_dir(column: str, value: str | None) -> str:
    escape = partial(
        _PARTITION_ESCAPE_PATTERN.sub, lambda match: f"%{ord(match[0]):02X}"
    )
    return f"{escape(column)}={escape(value) if value else _DEFAULT_PARTITION_NAME}"


def _write_partition_files(
    batches: Iterator[pa.RecordBatch], root: str, columns: Sequence[str], header: bytes
) -> Iterator[pa.RecordBatch]:
    """Write one file per group of consecutive rows with the same partition values.

    A retried task atomically replaces each of its own files.
    """
    task_context = TaskContext.get()
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for file_index, (partition_values, partition_rows) in enumerate(
        groupby(rows, itemgetter(slice(-1)))
    ):
        partition_dir = os.path.join(
            root, *map(_format_partition_dir, columns, partition_values)
        )
        os.makedirs(partition_dir, exist_ok=True)
        temp_path = f"{partition_dir}/.attempt-{task_context.taskAttemptId()}"
        with open(temp_path, "wb") as file:
            file.write(header)
            file.writelines(map(itemgetter(-1), partition_rows))
        os.replace(
            temp_path,
            f"{partition_dir}/part-{task_context.partitionId():05d}-{file_index:09d}.csv",
        )
    yield from ()


def _write_to_mounted_fs(df: DataFrame, root: str, partition_by: Sequence[str]) -> None:
    spark = df.sparkSession
    data_columns = [column for column in df.columns if column not in partition_by]
    options = {name: str(value) for name, value in _CSV_OPTIONS.items()}

    def to_csv_line(values: list[Column]) -> Column:
        return concat(to_csv(struct(values), options), lit("\n")).cast("binary")

    header = bytes(
        spark.range(1, numPartitions=1)
        .select(to_csv_line([*map(lit, data_columns)]))
        .first()[0]
    )
    csv_lines = df.select(
        *[df[f"`{column}`"].cast("string") for column in partition_by],
        to_csv_line([df[f"`{column}`"] for column in data_columns]).alias("_line"),
    )
    ship_package(spark)
    write_files = partial(
        _write_partition_files, root=root, columns=partition_by, header=header
    )
    csv_lines.mapInArrow(write_files, "nothing int").write.format("noop").mode(
        "append"
    ).save()
    os.makedirs(root, exist_ok=True)
    Path(root, "_SUCCESS").touch()


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as CSV to a new directory, partitioned by the ``partition_by`` columns."""
    writer = df.write.mode("errorifexists").options(
        **_CSV_OPTIONS, **_NO_CHECKSUM_OPTIONS
    )
    writer.partitionBy(*partition_by).csv(path)


def write_sorted_csv(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Like :func:`write_csv`, for rows sorted by ``partition_by`` and a staging directory ``path``.

    On a mounted file system, Hadoop may spawn a process to set permissions on every file and
    directory, which takes far longer than writing a small report. In that case, tasks bypass Hadoop
    and write the Spark-formatted CSV lines directly.
    """
    spark = df.sparkSession
    uri = resolve_path(spark, path)[1].toUri()
    if not partition_by or uri.getScheme() != "file" or exists(spark, path):
        write_csv(df, path, partition_by)
    else:
        _write_to_mounted_fs(df, uri.getPath(), partition_by)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read :func:`write_csv` output. Empty cells become null, and malformed rows raise an error.

    By default, Spark launches one task to list each subdirectory and one to read every 32 files,
    however small they are. Both are capped at a few tasks per core instead.
    """
    max_tasks = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    with ExitStack() as stack:
        if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
            spark.conf.set(_LISTING_PARALLELISM_KEY, max_tasks)
            stack.callback(spark.conf.unset, _LISTING_PARALLELISM_KEY)
        return reader.csv(path).coalesce(max_tasks)
