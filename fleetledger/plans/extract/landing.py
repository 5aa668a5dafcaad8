"""Load semi-structured JSON records into seven typed tables and quarantine invalid data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    transform,
    when,
)

from fleetledger.concurrency import run_concurrently
from fleetledger.functions import page_json
from fleetledger.functions.text import parse_id
from fleetledger.operators.rows import keep_first, union_all
from fleetledger.plans.extract.ledger import process_new_responses
from fleetledger.sinks.stored_table import VersionedTable
from fleetledger.sources.catalog import FEEDS, PAGE_KEY, RUN_KEY, Feed, is_id_column
from fleetledger.sources.responses import (
    parse_responses,
    build_typed_columns,
    explode_records,
)
from fleetledger.sources.tables import read_responses
from fleetledger.workspace import new_scratch_path, stage

QUARANTINE = "quarantine"


def landed_table(spark: SparkSession, output_dir: str, name: str) -> VersionedTable:
    """Return a feed table or the ``quarantine`` table written by :func:`land_records`."""
    key = PAGE_KEY if name == QUARANTINE else (*RUN_KEY, "page_no")
    return VersionedTable(spark, f"{output_dir}/{name}", key)


def _has_invalid_id(feed: Feed, record: Column) -> Column:
    raw_ids = [record[column] for column in feed.columns if is_id_column(column)]
    return greatest(
        lit(False),
        *[raw_id.isNotNull() & parse_id(raw_id).isNull() for raw_id in raw_ids],
    )


def _parse_responses(responses: DataFrame) -> DataFrame:
    """Parse responses once into a staged table with one array column of records per feed.

    Raw text is retained only for failed responses and for pages with an invalid ID.
    """
    is_successful = col("failure").isNull()
    record_columns = {
        name: when(
            is_successful & (col("feed") == name), page_json.record_fields(feed.columns)
        )
        for name, feed in FEEDS.items()
    }
    invalid_id_flags = [
        transform(name, partial(_has_invalid_id, feed)) for name, feed in FEEDS.items()
    ]
    parsed = (
        parse_responses(responses)
        .withColumns(record_columns)
        .withColumn("bad_ids", coalesce(*invalid_id_flags))
        .withColumn(
            "texts", when(array_contains("bad_ids", True), page_json.record_texts())
        )
        .withColumn("body", when(~is_successful, col("body")))
    )
    return stage(parsed.drop("document"))


def _first_successful_responses(parsed: DataFrame, *columns: str) -> DataFrame:
    successful = parsed.filter("failure IS NULL").select(
        *PAGE_KEY, "response_id", *columns
    )
    return keep_first(successful, PAGE_KEY, ["response_id"])


def _build_typed_table(parsed: DataFrame, feed: Feed) -> DataFrame:
    pages = _first_successful_responses(
        parsed.filter(col("feed") == feed.name), feed.name, "bad_ids"
    )
    return (
        explode_records(pages, feed.name)
        .withColumns(build_typed_columns(feed.columns))
        .withColumn("bad_id", expr("element_at(bad_ids, record_pos)"))
        .select(
            *RUN_KEY, "page_no", "record_pos", *feed.columns, "bad_id", "response_id"
        )
    )


def _build_quarantine(parsed: DataFrame) -> DataFrame:
    failed_responses = (
        parsed.filter("failure IS NOT NULL")
        .selectExpr("response_id", *PAGE_KEY, "failure AS reason", "body AS raw_text")
        .distinct()
    )
    invalid_id_records = (
        explode_records(
            _first_successful_responses(parsed, "texts", "bad_ids"), "texts"
        )
        .filter("element_at(bad_ids, record_pos)")
        .selectExpr(
            "response_id",
            *PAGE_KEY,
            "'bad_id' AS reason",
            "record AS raw_text",
            "record_pos",
        )
    )
    return union_all([failed_responses, invalid_id_records])


def land_records(responses: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Write one typed table per feed and a ``quarantine`` table, and return them by name.

    Every page with a successful response is loaded, regardless of pagination gaps. A non-integer
    ID becomes null and sets ``bad_id``. Such records are also copied to the quarantine table, along
    with every failed response, including the raw text and the reason. A rerun only rewrites pages
    with new responses.
    """
    spark = responses.sparkSession
    tables = {
        name: landed_table(spark, output_dir, name) for name in (*FEEDS, QUARANTINE)
    }

    def write_batch(new_responses: DataFrame) -> None:
        parsed = _parse_responses(new_responses)
        outputs = {
            name: _build_typed_table(parsed, feed) for name, feed in FEEDS.items()
        }
        outputs[QUARANTINE] = _build_quarantine(parsed)
        pages_by_feed = {name: parsed.filter(col("feed") == name) for name in FEEDS}
        write_tasks = {
            name: partial(
                tables[name].write, df, replacing=pages_by_feed.get(name, parsed)
            )
            for name, df in outputs.items()
        }
        run_concurrently(spark, write_tasks)

    process_new_responses(responses, output_dir, PAGE_KEY, write_batch)
    return {name: table.read() for name, table in tables.items()}


def records_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all feeds from the saved responses into typed tables and return the hardware table."""
    tables = land_records(
        read_responses(spark, data_dir), new_scratch_path(spark, "landing")
    )
    return tables["hardware"].drop("response_id")
