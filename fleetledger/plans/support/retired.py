"""Active contracts that still cover retired hardware."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from fleetledger.functions.text import clean_serial, parse_id
from fleetledger.operators.joins import join_on, semi_join
from fleetledger.operators.rows import count_by, keep_first, filter_not_null, union_all
from fleetledger.plans.extract.scan import FULLY_READ, parse_feeds, summarize_scan
from fleetledger.plans.support.coverage import clean_coverage, is_active_on
from fleetledger.sources.catalog import (
    CLEAN_SERIAL_KEY,
    RUN_KEY,
    RUN_FEED_KEY,
    UNIT_KEY,
)
from fleetledger.sources.tables import read_responses
from fleetledger.workspace import stage

_FEED_COLUMNS = {
    "hardware": ("hw_instance_id", "serial_number"),
    "coverage": (
        "serial_number",
        "contract_number",
        "coverage_end_date",
        "coverage_status",
    ),
}


def _get_latest_complete_runs(
    scan: DataFrame, *feeds_with_serials: DataFrame
) -> DataFrame:
    """Return each customer's latest run where both feeds were fully read and contain a serial."""
    non_empty_feeds = union_all(
        records.select(*RUN_FEED_KEY) for records in feeds_with_serials
    )
    complete_feeds = semi_join(
        summarize_scan(scan).filter(FULLY_READ), non_empty_feeds, RUN_FEED_KEY
    )
    return (
        count_by(complete_feeds, RUN_KEY, "feeds")
        .filter(col("feeds") == len(feeds_with_serials))
        .groupBy("customer_id")
        .agg(F.max("run_at").alias("run_at"))
    )


def _find_retired_serials(
    serial_history: DataFrame, current_runs: DataFrame
) -> DataFrame:
    """Return the last record of each serial present in an earlier run but not the current one."""
    last_seen = F.max(struct("seen_at", -col("record_no"), "hw_instance_id"))
    return (
        join_on(
            serial_history.withColumnRenamed("run_at", "seen_at"),
            current_runs,
            ["customer_id"],
            "inner",
        )
        .filter("seen_at <= run_at")
        .groupBy(*CLEAN_SERIAL_KEY, "run_at")
        .agg(last_seen.alias("last"))
        .filter("last.seen_at < run_at")
        .selectExpr(
            *CLEAN_SERIAL_KEY,
            "run_at",
            "last.seen_at AS last_seen_at",
            "last.hw_instance_id",
        )
    )


def find_retired_contracts(responses: DataFrame) -> DataFrame:
    """Return the active contracts in each customer's current run that cover retired serials.

    ``end_date`` is the latest end date among the contract's lines for the serial. If the unit that
    last had the serial still exists, ``replacement_serial`` is its current serial.
    """
    scan, feeds = parse_feeds(responses, _FEED_COLUMNS)
    units = feeds["hardware"].withColumns(
        {"serial": clean_serial(), "hw_instance_id": parse_id(col("hw_instance_id"))}
    )
    serial_history = filter_not_null(units, "serial")
    contract_lines = clean_coverage(feeds["coverage"])
    current_runs = stage(
        _get_latest_complete_runs(scan, serial_history, contract_lines)
    )

    active_contracts = (
        semi_join(
            filter_not_null(contract_lines, "contract_number"), current_runs, RUN_KEY
        )
        .filter(is_active_on(col("run_at").cast("date")))
        .groupBy(*CLEAN_SERIAL_KEY, "contract_number")
        .agg(F.max("end_date").alias("end_date"))
    )
    retired = join_on(
        active_contracts,
        _find_retired_serials(serial_history, current_runs),
        CLEAN_SERIAL_KEY,
        "inner",
    )
    current_units = keep_first(
        semi_join(units, current_runs, RUN_KEY), UNIT_KEY, ["record_no"]
    )
    return join_on(
        retired,
        current_units.selectExpr(*UNIT_KEY, "serial AS replacement_serial"),
        UNIT_KEY,
    ).select(
        *CLEAN_SERIAL_KEY,
        "contract_number",
        "run_at",
        "last_seen_at",
        "end_date",
        "replacement_serial",
    )


def retired_serial_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contracts for removed or replaced hardware, so they can be cancelled or transferred."""
    return find_retired_contracts(read_responses(spark, data_dir))
