"""Parse saved API responses into pages and records.

A response is *successful* if its status is below 400 and its body is a single JSON object. Bodies
are parsed before any shuffle, so only the fields a job needs are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    posexplode,
    struct,
    when,
    zip_with,
)

from fleetledger.functions import page_json
from fleetledger.functions.text import parse_id
from fleetledger.operators.rows import keep_first
from fleetledger.sources.catalog import PAGE_KEY, is_id_column

RECORD_ORDER = ("page_no", "record_pos")
_ALLOW_DUPLICATE_KEYS = "spark.sql.variant.allowDuplicateKeys"
_JOIN_KEY_COLUMNS = ("hw_instance_id", "ne_instance_id", "serial_number")


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add the parsed ``document`` and its envelope metadata. Also supports streaming DataFrames.

    ``failure`` is ``timeout``, ``http_error``, ``bad_body``, or null on success. Only successful
    responses have a ``record_count`` and ``total_pages``.

    Duplicate keys are valid JSON, but Spark only accepts them through a session config that is
    read at execution time. This function therefore enables that config if it is unset.
    """
    conf = responses.sparkSession.conf
    if conf.get(_ALLOW_DUPLICATE_KEYS, None) is None:
        conf.set(_ALLOW_DUPLICATE_KEYS, "true")
    document = when(col("http_status") < 400, page_json.parse_document())
    failure = (
        when(col("http_status").isNull(), "timeout")
        .when(col("http_status") >= 400, "http_error")
        .when(~page_json.is_single_json_object(), "bad_body")
    )
    is_successful = col("failure").isNull()
    return (
        # The explode stops the optimizer from inlining the parse into every downstream filter.
        responses.withColumn("document", explode(array(document)))
        .withColumn("failure", failure)
        .withColumns(
            {
                "record_count": when(is_successful, page_json.record_count()),
                "total_pages": when(is_successful, page_json.declared_page_count()),
            }
        )
    )


def get_successful_pages(responses: DataFrame, **body_columns: Column) -> DataFrame:
    """Return the first successful response for each page that has one.

    ``body_columns`` maps output column names to :mod:`fleetledger.functions.page_json`
    expressions to extract from the body.
    """
    # Use one struct so that consumers of different fields share a single parse and shuffle.
    response = struct(
        "response_id",
        "record_count",
        "total_pages",
        *[expr.alias(name) for name, expr in body_columns.items()],
    )
    successful = parse_responses(responses.filter("http_status < 400")).filter(
        "failure IS NULL"
    )
    attempts = successful.select(*PAGE_KEY, "response_id", response.alias("response"))
    return keep_first(attempts, PAGE_KEY, ["response_id"]).select(
        *PAGE_KEY, "response.*"
    )


def get_feed_pages(
    responses: DataFrame, feed: str, columns: Sequence[str], **body_columns: Column
) -> DataFrame:
    """Return one feed's successful pages, with ``columns`` extracted as strings in ``records``."""
    feed_responses = responses.filter(col("feed") == feed)
    return get_successful_pages(
        feed_responses, records=page_json.record_fields(columns), **body_columns
    )


def explode_records(pages: DataFrame, records_column: str = "records") -> DataFrame:
    """Explode pages into one row per ``record``, with its 1-based position in ``record_pos``."""
    exploded = pages.select(
        "*", posexplode(records_column).alias("record_pos", "record")
    )
    return exploded.drop(records_column).withColumn("record_pos", col("record_pos") + 1)


def build_typed_columns(columns: Sequence[str]) -> dict[str, Column]:
    """Map feed columns to their typed values in ``record``. Non-integer ids become null."""
    raw_values = {column: col(f"record.{column}") for column in columns}
    return {
        column: parse_id(value) if is_id_column(column) else value
        for column, value in raw_values.items()
    }


def explode_typed_records(pages: DataFrame) -> DataFrame:
    """Flatten the result of :func:`get_feed_pages` into columns of their declared types."""
    columns = pages.schema["records"].dataType.elementType.names
    return (
        explode_records(pages).withColumns(build_typed_columns(columns)).drop("record")
    )


def build_raw_records() -> Column:
    """Build an array with one struct per record: its three join keys as strings, and its JSON."""
    return zip_with(
        page_json.record_fields(_JOIN_KEY_COLUMNS),
        page_json.record_texts(),
        lambda fields, record_json: fields.withField("record", record_json),
    )
