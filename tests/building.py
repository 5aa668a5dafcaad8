"""Test data builders for small feed tables and saved API responses."""

import json
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fleetledger.sources.catalog import RESPONSES_TABLE, SCHEMAS

FETCHED_AT = datetime(2025, 12, 1, 12)
JANUARY, FEBRUARY, MARCH, APRIL = (
    datetime(2026, month, 1, 8, 30, 15) for month in range(1, 5)
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_rows(columns, *values):
    """Convert each tuple to a dict keyed by the space-separated names in ``columns``."""
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def make_arrow_table(name, rows):
    """Build an Arrow table, defaulting to sequential IDs, customer 1 and ``FETCHED_AT``."""
    fields = [field.split() for field in SCHEMAS[name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    id_column = "response_id" if name == RESPONSES_TABLE else "arrival_no"
    defaults = {"customer_id": 1, "fetched_at": FETCHED_AT}
    return pa.Table.from_pylist(
        [{id_column: n, **defaults, **row} for n, row in enumerate(rows, 1)], schema
    )


def table(spark, name, rows):
    """Create a DataFrame with the declared schema of the table ``name``."""
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_tables(data_dir, tables, without=()):
    """Write tables to ``data_dir`` as Parquet, omitting each ``table.column`` in ``without``."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        arrow_table = make_arrow_table(name, rows)
        selected_columns = [
            column
            for column in arrow_table.column_names
            if f"{name}.{column}" not in without
        ]
        pq.write_table(
            arrow_table.select(selected_columns), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def make_page(feed, records, page_no=1, pages=1, **columns):
    """Build a saved response row containing ``records``; ``columns`` overrides column values."""
    body = json.dumps(
        {"data": records, "pagination": {"page": page_no, "pages": pages, "rows": 100}}
    )
    return {
        "run_at": JANUARY,
        "feed": feed,
        "page_no": page_no,
        "http_status": 200,
        "body": body,
    } | columns


def make_responses_df(spark, *pages):
    """Create a DataFrame of saved responses from the given pages."""
    return table(spark, RESPONSES_TABLE, pages)
