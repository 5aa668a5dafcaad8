"""Single-pass heavy hitter detection that filters out rare values before the shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fleetledger.shipping import ship_package

ROWS_PER_CHUNK = 500_000


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.ChunkedArray]:
    arrays, row_count = [], 0
    for batch in batches:
        arrays.append(batch.column(0))
        row_count += batch.num_rows
        if row_count >= min_rows:
            yield pa.chunked_array(arrays)
            arrays, row_count = [], 0
    if row_count:
        yield pa.chunked_array(arrays)


def lossy_counts(
    rows: DataFrame, column: str, max_error: float, rows_per_chunk: int = ROWS_PER_CHUNK
) -> DataFrame:
    """Summarize a column's N non-null values as ``value`` (cast to string) and ``occurrences``.

    Each chunk emits only values whose relative frequency in the chunk exceeds ``max_error``, so
    the sum per value undercounts by at most ``max_error`` * N. Rows with a null ``value`` hold the
    chunk sizes, which sum to N.
    """

    def count_frequent_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, rows_per_chunk):
            counts = pc.value_counts(chunk)
            frequent = counts.filter(
                pc.greater(counts.field("counts"), max_error * len(chunk))
            )
            values = [*frequent.field("values").cast(pa.string()).to_pylist(), None]
            occurrences = [*frequent.field("counts").to_pylist(), len(chunk)]
            yield pa.record_batch(
                {"value": pa.array(values, pa.string()), "occurrences": occurrences}
            )

    ship_package(rows.sparkSession)
    values = rows.select(column).filter(col(column).isNotNull())
    return values.mapInArrow(count_frequent_values, "value string, occurrences bigint")
