"""Command-line interface with one subcommand per job. See ``python -m fleetledger --help``."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetledger.analyses import ANALYSES
from fleetledger.errors import FleetLedgerError
from fleetledger.folders import publishing
from fleetledger.models.asset_linkage import link_assets
from fleetledger.models.coverage_lapse import score_lapses
from fleetledger.models.fleet_segments import segment_customers
from fleetledger.models.likely_advisories import predict_advisories
from fleetledger.models.product_family import impute_families
from fleetledger.plans.extract.download import download_feeds
from fleetledger.plans.extract.landing import land_records
from fleetledger.plans.extract.latest import land_extracts
from fleetledger.plans.extract.progress import save_resume_plan
from fleetledger.plans.extract.scan import save_records
from fleetledger.plans.history.coverage import refresh_coverage
from fleetledger.plans.history.elements import update_element_history
from fleetledger.plans.history.hardware import upsert_hardware
from fleetledger.plans.reports.bridged import BRIDGED_REPORT
from fleetledger.plans.reports.export import export_inventory, export_report
from fleetledger.plans.reports.from_pages import RunOptions, export_run_reports
from fleetledger.plans.reports.full import FULL_REPORT
from fleetledger.session import build_session
from fleetledger.sources.catalog import (
    CUSTOMER_FEEDS,
    FEEDS,
    RESPONSES_TABLE,
    SHARED_FEEDS,
)
from fleetledger.sources.database import (
    DatabaseSettings,
    count_sql_rows,
    read_sql_table,
)
from fleetledger.sources.service import ServiceClient, ServiceSettings, fetch_pages
from fleetledger.sources.tables import (
    read_responses,
    read_table,
    read_tables,
    table_path,
)
from fleetledger.streaming.advisories import (
    maintain_advisory_counts,
    raise_critical_alerts,
)
from fleetledger.streaming.assets import (
    maintain_asset_report,
    maintain_id_bridge,
    match_contracts,
)
from fleetledger.streaming.inputs import BYTES_PER_BATCH, read_parquet_stream
from fleetledger.streaming.pages import (
    ingest_pages,
    maintain_api_health,
    maintain_progress,
)

log = logging.getLogger(__name__)

# Table update jobs and model training jobs, as name -> (function, input tables).
UPDATES = {
    "landed-tables": (land_records, [RESPONSES_TABLE]),
    "resume-plan": (save_resume_plan, [RESPONSES_TABLE]),
    "hardware": (upsert_hardware, ["hardware", RESPONSES_TABLE]),
    "coverage": (refresh_coverage, ["coverage", RESPONSES_TABLE]),
    "element-history": (update_element_history, [RESPONSES_TABLE]),
}
MODELS = {
    "product-families": (impute_families, ["hardware"]),
    "coverage-lapses": (score_lapses, ["hardware", "coverage"]),
    "fleet-segments": (segment_customers, ["network_elements"]),
    "likely-advisories": (predict_advisories, ["network_elements", "advisories"]),
    "asset-links": (link_assets, ["hardware", "network_elements", "coverage"]),
}


def _run_download(spark: SparkSession, args: Namespace) -> None:
    """Fetch customer feeds from the paginated API and save the responses."""
    runs_df = spark.read.parquet(args.customers).selectExpr(
        "bigint(customer_id) AS customer_id",
        f"TIMESTAMP_NTZ '{args.run_time}' AS run_at",
    )
    client_factory = partial(
        ServiceClient, ServiceSettings(args.base_url, args.token_url)
    )
    fetch = partial(fetch_pages, connect=client_factory, connections=args.connections)
    download_feeds(
        runs_df,
        fetch,
        args.output,
        args.feeds,
        args.attempts,
        allow_incomplete=args.allow_incomplete,
    )
    if args.land_to:
        land_extracts(read_responses(spark, args.output), args.land_to)


def _run_land(spark: SparkSession, args: Namespace) -> None:
    """Write each customer's latest complete run as feed tables and print their directory."""
    print(land_extracts(read_responses(spark, args.input), args.output).data_dir)


def _scan(spark: SparkSession, args: Namespace) -> None:
    """Extract each run's records from the saved responses and write them in order."""
    save_records(read_responses(spark, args.input), args.output, args.feeds)


def _run_report(spark: SparkSession, args: Namespace) -> None:
    """Export a report of the landed feeds as a timestamped CSV snapshot."""
    export_report(
        spark,
        args.input,
        args.output,
        args.run_time,
        args.report,
        args.strict_keys,
        args.per_customer,
    )


def _run_pending_reports(spark: SparkSession, args: Namespace) -> None:
    """Export a CSV snapshot for each run in the saved responses that lacks a current one."""
    options = RunOptions(args.strict_keys, args.merge_overlaps, args.refuse_truncated)
    export_run_reports(
        read_responses(spark, args.input), args.output, args.report, options
    )


def _run_inventory(spark: SparkSession, args: Namespace) -> None:
    """Export the hardware inventory as CSV."""
    with publishing(spark, args.output) as staging_dir:
        export_inventory(read_table(spark, args.input, "hardware"), staging_dir)


def _run_update(spark: SparkSession, args: Namespace) -> None:
    """Update stored tables from the saved responses."""
    job, tables = UPDATES[args.name]
    job(*read_tables(spark, args.input, *tables), args.output)


def _run_analyze(spark: SparkSession, args: Namespace) -> None:
    """Run an audit or analysis and save its result as Parquet."""
    with publishing(spark, args.output) as staging_dir:
        ANALYSES[args.name](spark, args.input).write.parquet(staging_dir)


def _run_train(spark: SparkSession, args: Namespace) -> None:
    """Fit a model and save it with its metrics and scored rows."""
    job, tables = MODELS[args.name]
    with publishing(spark, args.output) as staging_dir:
        result = job(*read_tables(spark, args.input, *tables), staging_dir)
        result.rows.write.parquet(f"{staging_dir}/scores")


def _stream_asset_report(*tables: DataFrame, **settings) -> DataFrame:
    feeds = dict(zip((*CUSTOMER_FEEDS, *SHARED_FEEDS), tables))
    return maintain_asset_report(feeds, **settings)


# Streaming jobs, as name -> (function, streaming input tables, static input tables).
STREAMS = {
    "asset-report": (_stream_asset_report, CUSTOMER_FEEDS, SHARED_FEEDS),
    "id-bridge": (maintain_id_bridge, ["hardware", "coverage"], []),
    "contract-matches": (match_contracts, ["hardware", "coverage"], []),
    "advisory-counts": (
        maintain_advisory_counts,
        ["advisories"],
        ["advisory_bulletins"],
    ),
    "critical-alerts": (
        raise_critical_alerts,
        ["advisories"],
        ["advisory_bulletins", "network_elements"],
    ),
    "page-records": (ingest_pages, [RESPONSES_TABLE], []),
    "extract-progress": (maintain_progress, [RESPONSES_TABLE], []),
    "api-health": (maintain_api_health, [RESPONSES_TABLE], []),
}


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table as new files land in the input table directories."""
    job, streaming_tables, static_tables = STREAMS[args.name]
    streams = [
        read_parquet_stream(
            spark, table_path(args.input, name), name, args.bytes_per_batch
        )
        for name in streaming_tables
    ]
    job(
        *streams,
        *read_tables(spark, args.input, *static_tables),
        output_dir=args.output,
        interval=args.interval,
    )


def _run_sql_copy(spark: SparkSession, args: Namespace) -> None:
    """Copy a table from the database at FLEETLEDGER_DB_URL to Parquet."""
    settings = DatabaseSettings.from_environment()
    with publishing(spark, args.output) as staging_dir:
        read_sql_table(
            spark, settings, args.table, args.split_column, staging_dir, args.parts
        )


def _run_sql_count(spark: SparkSession, args: Namespace) -> None:
    """Check read access to tables in the database at FLEETLEDGER_DB_URL and count their rows."""
    counts_df = count_sql_rows(spark, DatabaseSettings.from_environment(), args.tables)
    counts_df.show(len(args.tables), truncate=False)


# Subcommands, as name -> (handler, space-separated option names).
COMMANDS = {
    "download": (
        _run_download,
        "customers output base-url token-url run-time feeds connections attempts allow-incomplete"
        " land-to",
    ),
    "land": (_run_land, "input output"),
    "scan": (_scan, "input output feeds"),
    "report": (_run_report, "input output run-time bridged strict-keys per-customer"),
    "run-reports": (
        _run_pending_reports,
        "input output bridged strict-keys merge-overlaps refuse-truncated",
    ),
    "inventory": (_run_inventory, "input output"),
    "update": (_run_update, "input output"),
    "analyze": (_run_analyze, "input output"),
    "train": (_run_train, "input output"),
    "stream": (_run_stream, "input output interval bytes-per-batch"),
    "sql-copy": (_run_sql_copy, "table output split-column parts"),
    "sql-count": (_run_sql_count, "tables"),
}
NAMED_JOBS = {
    "update": UPDATES,
    "analyze": ANALYSES,
    "train": MODELS,
    "stream": STREAMS,
}

OPTIONS = {
    "input": {"required": True, "help": "the data folder"},
    "output": {"required": True, "help": "the folder to write to"},
    "run-time": {
        "type": datetime.fromisoformat,
        "help": "in ISO format; now by default",
    },
    "feeds": {"nargs": "+", "choices": FEEDS, "default": list(FEEDS)},
    "customers": {
        "required": True,
        "help": "a Parquet table with a customer_id column",
    },
    "base-url": {"required": True, "help": "what the feeds' endpoints are appended to"},
    "token-url": {"required": True, "help": "where credentials are traded for a token"},
    "connections": {"type": int, "default": 8, "help": "how many requests run at once"},
    "attempts": {
        "type": int,
        "default": 3,
        "help": "how often this call asks for a failing page",
    },
    "allow-incomplete": {
        "action": "store_true",
        "help": "only warn of feeds that were cut short",
    },
    "land-to": {
        "help": "a folder in which to land the latest complete runs afterwards"
    },
    "bridged": {
        "dest": "report",
        "action": "store_const",
        "const": BRIDGED_REPORT,
        "default": FULL_REPORT,
        "help": "the bridged report instead of the full one",
    },
    "strict-keys": {"action": "store_true", "help": "let null keys match nothing"},
    "per-customer": {
        "action": "store_true",
        "help": "write a folder for each customer",
    },
    "merge-overlaps": {
        "action": "store_true",
        "help": "fill fields that two feeds carry",
    },
    "refuse-truncated": {
        "action": "store_true",
        "help": "reject runs that were cut short",
    },
    "interval": {
        "help": "such as '1 minute'; without it the job ends once it has caught up"
    },
    "bytes-per-batch": {
        "type": int,
        "default": BYTES_PER_BATCH,
        "help": "of each input table",
    },
    "table": {"required": True},
    "tables": {"required": True, "nargs": "+"},
    "split-column": {
        "required": True,
        "help": "a number or date to divide the read by",
    },
    "parts": {"type": int, "default": 8, "help": "how many connections read at once"},
}


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand sets ``run`` to its handler."""
    parser = ArgumentParser(
        prog="fleetledger", description="Reconcile network-asset inventories."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        if name in NAMED_JOBS:
            jobs = NAMED_JOBS[name]
            subparser.add_argument(
                "name", choices=jobs, metavar="name", help=", ".join(jobs)
            )
        for option in options.split():
            subparser.add_argument(f"--{option}", **OPTIONS[option])
        subparser.set_defaults(
            run=handler, run_time=datetime.now().replace(microsecond=0)
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fleetledger").setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except FleetLedgerError as error:
        log.error("%s: %s", type(error).__name__, error)
        return 1
    return 0
