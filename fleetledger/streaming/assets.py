"""Incrementally maintain the full report, the id bridge and contract matches from feed streams."""

from __future__ import annotations

from dataclasses import replace
from functools import partial
from itertools import chain
from operator import methodcaller

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.functions.text import clean_serial
from fleetledger.operators.joins import anti_join, fan_out_join
from fleetledger.operators.rows import keep_first, filter_not_null, union_all
from fleetledger.plans.reports.full import (
    ADVISORY_COUNTS_LOOKUP,
    FULL_REPORT,
    LOOKUP_KEYS,
    join_all_feeds,
)
from fleetledger.plans.reports.lookups import build_bridge, count_advisories
from fleetledger.sinks.stored_table import VersionedTable
from fleetledger.sources.catalog import (
    CLEAN_SERIAL_KEY,
    CUSTOMER_FEEDS,
    ELEMENT_KEY,
    RAW_SERIAL_KEY,
    SHARED_FEEDS,
)
from fleetledger.sources.tables import Tables, read_feeds
from fleetledger.streaming.inputs import replay_tables
from fleetledger.streaming.runner import (
    IndexSpec,
    BucketedJournal,
    maintain_table_incrementally,
    write_stream_to_table,
)
from fleetledger.workspace import new_scratch_path, stage

# Hardware rows are stored once, with a secondary index for each lookup join key.
_HARDWARE_ROW_KEY = ("customer_id", "arrival_no")
_HARDWARE_INDEXES = {key: f"hardware_by_{key[-1]}" for key in LOOKUP_KEYS.values()}
_EPOCH_HOUR_EXPR = "unix_date(date(fetched_at)) * 24L + hour(fetched_at)"
_TIME_BUCKET_KEY = (*CLEAN_SERIAL_KEY, "slot")


def _select_report_columns(hardware: DataFrame) -> DataFrame:
    required_columns = {
        *_HARDWARE_ROW_KEY,
        *chain(*_HARDWARE_INDEXES),
        *FULL_REPORT.sources.values(),
    }
    return hardware.select(
        [column for column in hardware.columns if column in required_columns]
    )


def _build_report_index_specs(advisory_bulletins: DataFrame) -> dict[str, IndexSpec]:
    """Build index specs for each batch's hardware, first row per lookup key and advisory counts."""
    index_specs = {
        "hardware": IndexSpec("hardware", _HARDWARE_ROW_KEY, _select_report_columns)
    }
    for key, name in _HARDWARE_INDEXES.items():
        index_specs[name] = IndexSpec(
            "hardware", key, methodcaller("select", *key, "arrival_no")
        )
    for name, key in LOOKUP_KEYS.items():
        index_specs[name] = IndexSpec(name, key, partial(keep_first, keys=key))
    count_fn = partial(count_advisories, bulletins=advisory_bulletins)
    return index_specs | {"advisories": IndexSpec("advisories", ELEMENT_KEY, count_fn)}


def _recompute_affected_report_rows(
    journal: BucketedJournal, eol_bulletins: DataFrame
) -> DataFrame:
    """Build report rows for new hardware and for existing hardware matching a new lookup row."""
    affected_keys = []
    for key, index_name in _HARDWARE_INDEXES.items():
        new_lookups = [
            journal.new(name)
            for name, lookup_key in LOOKUP_KEYS.items()
            if lookup_key == key
        ]
        affected_keys.append(
            journal.earlier(index_name, union_all(new_lookups)).select(
                *_HARDWARE_ROW_KEY
            )
        )
    existing_hardware = journal.earlier("hardware", stage(union_all(affected_keys)))
    hardware = stage(journal.new("hardware").unionByName(existing_hardware).distinct())

    feeds = {
        name: journal.new(name).unionByName(journal.earlier(name, hardware))
        for name in LOOKUP_KEYS
    }
    sum_exprs = [
        F.sum(column).alias(column) for column in ADVISORY_COUNTS_LOOKUP.columns
    ]
    counts = feeds.pop("advisories").groupBy(*ELEMENT_KEY).agg(*sum_exprs)
    report = replace(FULL_REPORT, join=partial(join_all_feeds, counts=counts))
    return report.build({"hardware": hardware, "eol_bulletins": eol_bulletins, **feeds})


def maintain_asset_report(
    feeds: Tables, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Upsert affected rows into ``asset_report`` after each micro-batch, and return that table.

    The five customer feeds are streams, and the two bulletin feeds are static. After every batch
    the table equals the full report over all rows received so far, regardless of arrival order.
    """
    spark = feeds["hardware"].sparkSession
    return maintain_table_incrementally(
        {name: feeds[name] for name in CUSTOMER_FEEDS},
        _build_report_index_specs(feeds["advisory_bulletins"]),
        partial(_recompute_affected_report_rows, eol_bulletins=feeds["eol_bulletins"]),
        VersionedTable(spark, f"{output_dir}/asset_report", key=["arrival_no"]),
        interval,
    )


def maintain_id_bridge(
    hardware: DataFrame,
    coverage: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Upsert each element's preferred serial from the two streams into the ``id_bridge`` table."""
    table = VersionedTable(
        hardware.sparkSession, f"{output_dir}/id_bridge", key=ELEMENT_KEY
    )
    return write_stream_to_table(
        build_bridge(hardware, coverage).drop("pair_count"), table, interval
    )


def _bucket_hardware_by_time(hardware: DataFrame) -> DataFrame:
    """Assign each hardware unit to the two-hour bucket containing its ``fetched_at``."""
    return hardware.withColumn("serial", clean_serial()).selectExpr(
        *CLEAN_SERIAL_KEY,
        f"shiftright({_EPOCH_HOUR_EXPR}, 1) AS slot",
        "arrival_no",
        "serial_number",
        "fetched_at",
    )


def _bucket_coverage_by_time(coverage: DataFrame) -> DataFrame:
    """Assign each contract line to both two-hour buckets within an hour of its ``fetched_at``.

    This limits the range join to lines close in time to a unit, however often its serial was
    fetched.
    """
    bucket_exprs = (
        f"shiftright({_EPOCH_HOUR_EXPR} - 1, 1), shiftright({_EPOCH_HOUR_EXPR} + 1, 1)"
    )
    return filter_not_null(
        coverage.withColumn("serial", clean_serial()), "serial"
    ).selectExpr(
        *CLEAN_SERIAL_KEY,
        f"explode(array({bucket_exprs})) AS slot",
        "arrival_no AS coverage_arrival_no",
        "fetched_at AS coverage_fetched_at",
        "contract_number",
        "coverage_status",
    )


def _recompute_affected_matches(journal: BucketedJournal) -> DataFrame:
    """Match new units, and rematch existing units that share a bucket with a new contract line."""
    new_lines = journal.new("lines")
    units = stage(journal.new("units").unionByName(journal.earlier("units", new_lines)))
    lines = new_lines.unionByName(journal.earlier("lines", units))
    within_an_hour = "abs(coverage_fetched_at - fetched_at) <= INTERVAL 1 HOUR"
    matches = stage(
        fan_out_join(units, lines, _TIME_BUCKET_KEY, "inner").filter(within_an_hour)
    )
    return union_all([matches, anti_join(units, matches, ["arrival_no"])]).select(
        "arrival_no",
        "coverage_arrival_no",
        *RAW_SERIAL_KEY,
        "contract_number",
        "coverage_status",
    )


def match_contracts(
    hardware: DataFrame,
    coverage: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Left join each unit to its contract lines fetched within an hour of it.

    Results are upserted into the ``contract_matches`` table, which is returned. An unmatched unit
    gets one row with null coverage columns, which is replaced if a matching line arrives late.
    """
    table = VersionedTable(
        hardware.sparkSession, f"{output_dir}/contract_matches", ["arrival_no"]
    )
    streams = {"hardware": hardware, "coverage": coverage}
    index_specs = {
        "units": IndexSpec("hardware", _TIME_BUCKET_KEY, _bucket_hardware_by_time),
        "lines": IndexSpec("coverage", _TIME_BUCKET_KEY, _bucket_coverage_by_time),
    }
    return maintain_table_incrementally(
        streams, index_specs, _recompute_affected_matches, table, interval
    )


def stream_asset_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the five customer feeds to build the full report incrementally."""
    streams = replay_tables(spark, data_dir, CUSTOMER_FEEDS)
    bulletins = read_feeds(spark, data_dir, SHARED_FEEDS)
    return maintain_asset_report(streams | bulletins, new_scratch_path(spark, "stream"))


def stream_id_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay hardware and coverage, updating the id bridge as higher-priority rows arrive."""
    streams = replay_tables(spark, data_dir, ["hardware", "coverage"])
    return maintain_id_bridge(*streams.values(), new_scratch_path(spark, "stream"))


def stream_hardware_coverage_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay hardware and coverage, matching units to contract lines fetched within an hour."""
    streams = replay_tables(spark, data_dir, ["hardware", "coverage"])
    return match_contracts(*streams.values(), new_scratch_path(spark, "stream"))
