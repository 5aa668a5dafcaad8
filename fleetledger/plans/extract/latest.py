"""Build the seven feed tables used by all reports and analyses from the saved responses."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    expr,
    lit,
    max_by,
    when,
)

from fleetledger.concurrency import run_concurrently
from fleetledger.folders import list_partition_numbers, publishing
from fleetledger.functions import page_json
from fleetledger.functions.text import parse_id
from fleetledger.operators.joins import anti_join, join_on
from fleetledger.operators.ranking import exclusive_cumsum_by_range
from fleetledger.operators.rows import union_all
from fleetledger.plans.extract.scan import FULLY_READ, parse_feeds, summarize_scan
from fleetledger.sources.catalog import FEEDS, RUN_KEY, Feed, is_id_column
from fleetledger.sources.tables import read_responses, table_path
from fleetledger.workspace import new_scratch_path, stage

log = logging.getLogger(__name__)

_IS_FEED_COMPLETE = f"{FULLY_READ} OR stop_reason = 'empty_page' AND stop_page = 1 AND pages_ignored = 0"
_FIELDS = tuple(
    dict.fromkeys(column for feed in FEEDS.values() for column in feed.columns)
)


@dataclass(frozen=True)
class LandingResult:
    """The output data directory and its records, each tagged with its source run."""

    data_dir: str
    records: DataFrame


def _validate_runs(
    responses: DataFrame, scanned_pages: DataFrame, scan_summary: DataFrame
) -> DataFrame:
    """Return every run with its ``failed_feeds``, ``has_serials`` and number of ``records``."""
    run_stats = scan_summary.groupBy(*RUN_KEY).agg(
        expr(f"collect_set(feed) FILTER (WHERE {_IS_FEED_COMPLETE}) AS whole"),
        F.sum("records_kept").alias("records"),
    )
    runs_with_serials = (
        scanned_pages.filter("kept AND has_serials")
        .select(*RUN_KEY, "has_serials")
        .distinct()
    )
    runs = responses.select(*RUN_KEY).distinct().join(run_stats, list(RUN_KEY), "left")
    return runs.join(runs_with_serials, list(RUN_KEY), "left").select(
        *RUN_KEY,
        array_except(lit(list(FEEDS)), coalesce("whole", array())).alias(
            "failed_feeds"
        ),
        col("has_serials").isNotNull().alias("has_serials"),
        "records",
    )


def _latest_runs(complete_runs: DataFrame) -> DataFrame:
    """Return each customer's latest run with its record offset.

    The offset, ``arrivals_before``, is the total record count of all preceding customers.
    """
    latest_runs = complete_runs.groupBy("customer_id").agg(
        F.max("run_at").alias("run_at"), max_by("records", "run_at").alias("records")
    )
    offsets = exclusive_cumsum_by_range(
        latest_runs, [], ["customer_id"], arrivals_before=col("records")
    )
    return offsets.drop("records")


def _typed_records(records: DataFrame, feed: Feed, latest_runs: DataFrame) -> DataFrame:
    """Return a feed's records from the latest runs, with parsed IDs.

    For a shared feed, keep only the records from the most recent run that contains each ID.
    """
    id_columns = {
        column: parse_id(col(column)) for column in feed.columns if is_id_column(column)
    }
    arrival_no = col("arrivals_before") + col("record_no")
    typed = join_on(records, latest_runs, RUN_KEY, "inner").withColumns(
        {**id_columns, "arrival_no": arrival_no}
    )
    if not feed.shared:
        return typed
    with_recency = typed.withColumn(
        "recency", expr("struct(run_at, ~customer_id AS lowest_first)")
    )
    latest_per_id = with_recency.groupBy(*id_columns).agg(
        F.max("recency").alias("recency")
    )
    return join_on(
        with_recency, latest_per_id, [*id_columns, "recency"], "semi", nulls_match=True
    )


def land_extracts(responses: DataFrame, output_dir: str) -> LandingResult:
    """Write each customer's latest complete run to the directory ``<output_dir>/landing=<n>``.

    A run is complete if its hardware feed has serial numbers and each of the seven feeds was either
    read to its last page or empty from the start. Bulletins are shared across customers, so each ID
    keeps only the records from the latest run that contains it, with ties going to the lowest
    customer ID. Non-integer IDs become null.

    The directory is published atomically and is always rebuilt from all of ``responses``. In
    addition to the seven feed tables, it contains three audit tables:

    * ``feed_endings``: the record count and stop reason for each run and feed;
    * ``refused_runs``: the incomplete runs, with their failed feeds;
    * ``unlanded_customers``: the customers with no complete run.
    """
    spark = responses.sparkSession
    has_serials = when(
        col("feed") == "hardware",
        array_contains(page_json.distinct_record_keys(), "serialNumber"),
    )
    columns = {name: feed.columns for name, feed in FEEDS.items()}
    scanned_pages, records = parse_feeds(responses, columns, has_serials=has_serials)
    scan_summary = stage(summarize_scan(scanned_pages))
    runs = stage(_validate_runs(responses, scanned_pages, scan_summary))
    is_complete = expr("has_serials AND size(failed_feeds) = 0")
    latest_runs = stage(_latest_runs(runs.filter(is_complete)))

    typed_records = {
        name: _typed_records(records[name], feed, latest_runs)
        for name, feed in FEEDS.items()
    }
    tables = {
        name: typed_records[name].select(*feed.table_columns)
        for name, feed in FEEDS.items()
    } | {
        "feed_endings": scan_summary,
        "refused_runs": runs.filter(~is_complete).drop("records"),
        "unlanded_customers": anti_join(
            runs.select("customer_id").distinct(), latest_runs, RUN_KEY[:1]
        ),
    }
    data_dir = f"{output_dir}/landing={max(list_partition_numbers(spark, output_dir, 'landing'), default=0) + 1}"
    with publishing(spark, data_dir) as staging_dir:
        write_tasks = {
            name: partial(df.write.parquet, table_path(staging_dir, name))
            for name, df in tables.items()
        }
        run_concurrently(spark, write_tasks)
    rejected_count = tables["refused_runs"].count()
    log.info(
        "landed %d customers in %s, and refused %d runs",
        latest_runs.count(),
        data_dir,
        rejected_count,
    )

    lineage_columns = ("feed", "customer_id", "record_no", "run_at", "arrival_no")
    return LandingResult(
        data_dir,
        union_all(typed_records.values()).select(
            *lineage_columns, *_FIELDS, "fetched_at"
        ),
    )


def land_latest_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each customer's latest complete run into feed tables and return their records."""
    return land_extracts(
        read_responses(spark, data_dir), new_scratch_path(spark, "landed")
    ).records
