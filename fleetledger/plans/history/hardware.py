"""Current-state hardware table, upserted from later extracts. Units are never deleted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fleetledger.operators.rows import keep_first, filter_not_null
from fleetledger.sinks.stored_table import VersionedTable
from fleetledger.sources.catalog import UNIT_KEY
from fleetledger.sources.responses import get_feed_pages, explode_typed_records
from fleetledger.sources.tables import read_responses, read_table
from fleetledger.workspace import new_scratch_path

FIELDS = (
    "ne_instance_id",
    "serial_number",
    "product_id",
    "product_family",
    "product_type",
)
_STATE = f"struct({', '.join(FIELDS)})"

# A unit's highest-precedence record is used: latest run first, then earliest position in that run.
_PRECEDENCE = (
    "struct(run_at, array(-bigint(page_no), ~response_id, -record_pos) AS earliness)"
)
_PRECEDENCE_TYPE = "struct<run_at: timestamp_ntz, earliness: array<bigint>>"


def _baseline_rows(hardware: DataFrame) -> DataFrame:
    return keep_first(filter_not_null(hardware, "hw_instance_id"), UNIT_KEY).selectExpr(
        *UNIT_KEY,
        *FIELDS,
        "'not_seen' AS outcome",
        f"{_STATE} AS original",
        f"CAST(NULL AS {_PRECEDENCE_TYPE}) AS precedence",
    )


def _rows_to_upsert(responses: DataFrame, stored: DataFrame) -> DataFrame:
    """Return a row for each unit that is new or has a higher-precedence record than the stored one."""
    records = explode_typed_records(
        get_feed_pages(responses, "hardware", ["hw_instance_id", *FIELDS])
    )
    latest_records = (
        filter_not_null(records, "hw_instance_id")
        .groupBy(*UNIT_KEY)
        .agg(
            expr(f"max_by({_STATE}, {_PRECEDENCE}) AS state"),
            expr(f"max({_PRECEDENCE}) AS new_precedence"),
        )
    )
    return (
        latest_records.join(
            stored.select(*UNIT_KEY, "original", "precedence"), list(UNIT_KEY), "left"
        )
        .filter("precedence IS NULL OR new_precedence > precedence")
        .selectExpr(
            *UNIT_KEY,
            "state.*",
            "nvl2(original, IF(original = state, 'unchanged', 'updated'), 'inserted') AS outcome",
            "original",
            "new_precedence AS precedence",
        )
    )


def upsert_hardware(
    hardware: DataFrame, responses: DataFrame, output_dir: str
) -> DataFrame:
    """Upsert the extracts in ``responses`` into the ``current_hardware`` table and return it.

    The first call initializes the table from each unit's first landed row, and ``outcome`` is
    always relative to that baseline. Each row stores the precedence of its source record, so
    replaying a run is idempotent and an older run never overwrites a newer one.
    """
    table = VersionedTable(
        hardware.sparkSession, f"{output_dir}/current_hardware", key=UNIT_KEY
    )
    if not table.exists():
        table.replace(_baseline_rows(hardware))
    table.write(_rows_to_upsert(responses, table.read()))
    return table.read().selectExpr(
        *UNIT_KEY, *FIELDS, "precedence.run_at AS last_run_at", "outcome"
    )


def hardware_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the landed hardware up to date with all later extracts."""
    hardware = read_table(spark, data_dir, "hardware")
    return upsert_hardware(
        hardware, read_responses(spark, data_dir), new_scratch_path(spark, "upsert")
    )
