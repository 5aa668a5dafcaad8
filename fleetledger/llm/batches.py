"""Run NumPy and Arrow code over each partition in size-bounded blocks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetledger.llm.arrays import lengths_to_offsets, run_starts
from fleetledger.shipping import ship_package

Columns = Sequence[np.ndarray | pa.Array | list]

# Small enough that the arrays derived from a block of text fit in the CPU cache.
BLOCK_BYTES = 2**19
_MAX_RESULT_BYTES = 2**20
_MAX_RESULT_PARTS = 256
# A task holds several off-heap copies of a batch, each up to 64 MB by default, and the executor
# retains much of that memory afterwards.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def _release_worker_memory() -> None:
    """Return unused allocator memory to the OS, since Python workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    # malloc_trim is only available in glibc.
    with suppress(AttributeError, OSError, TypeError):
        ctypes.CDLL(None).malloc_trim(0)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like ``mapInArrow``, but ``func`` yields plain columns. Small outputs are concatenated."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered, buffered_bytes = [], 0
        for columns in func(batches):
            buffered.append(pa.record_batch(list(columns), schema=arrow_schema))
            buffered_bytes += buffered[-1].nbytes
            if (
                buffered_bytes >= _MAX_RESULT_BYTES
                or len(buffered) == _MAX_RESULT_PARTS
            ):
                yield pa.concat_batches(buffered)
                buffered, buffered_bytes = [], 0
        if buffered:
            yield pa.concat_batches(buffered)
        _release_worker_memory()

    ship_package(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def slices_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split a sequence into slices that exceed ``limit`` by less than their last element's size."""
    starts = run_starts(lengths_to_offsets(sizes)[:-1] // limit).tolist()
    return [slice(*bounds) for bounds in pairwise([*starts, len(sizes)])]


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into blocks with about ``block_bytes`` bytes of ``text``."""
    for batch in batches:
        for row_slice in slices_by_size(
            pc.binary_length(batch["text"]).to_numpy(), block_bytes
        ):
            yield batch[row_slice]


def sanitized_text() -> Column:
    """Return ``text`` with nulls mapped to empty strings and invalid UTF-8 bytes replaced."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each block of rows. The ``text`` column must not contain nulls."""
    return map_batches(
        df, lambda batches: map(func, iter_text_blocks(batches, block_bytes)), schema
    )


def _iter_key_runs(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple]:
    for batch in batches:
        key_columns = [batch[key].to_numpy() for key in keys]
        for start, end in pairwise([*run_starts(*key_columns).tolist(), len(batch)]):
            yield [column[start] for column in key_columns], batch[start:end]


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group of rows sorted by integer ``keys``. Callers bound group size."""
    for _, runs in groupby(_iter_key_runs(batches, keys), itemgetter(0)):
        yield pa.concat_batches([batch for _, batch in runs])


def iter_complete_group_batches(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Like :func:`iter_sorted_groups`, but yield all groups that a batch completes together."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = run_starts(*(combined[key].to_numpy() for key in keys))[-1]
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """View a string or binary array without nulls as its bytes and their offsets."""
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(values) + 1, 4 * values.offset)
    content = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return content, offsets.astype(np.int64) - offsets[0]


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View a flat numeric array and its offsets as an Arrow binary array."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """View a flat array and its offsets as an Arrow list array."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """View a numeric list array without nulls as a flat array and its offsets."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]
