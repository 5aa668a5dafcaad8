"""SCD Type 2 history of each device's hostname, IP address and software version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when

from fleetledger.operators.joins import anti_join, fan_out_join, join_on, semi_join
from fleetledger.operators.rows import (
    count_by,
    fingerprint,
    keep_first,
    filter_not_null,
    union_all,
)
from fleetledger.operators.timelines import add_adjacent_runs, merge_periods
from fleetledger.plans.history.snapshots import is_complete
from fleetledger.sinks.stored_table import VersionedTable
from fleetledger.sources.catalog import ELEMENT_KEY, RUN_KEY
from fleetledger.sources.responses import (
    RECORD_ORDER,
    get_feed_pages,
    explode_typed_records,
)
from fleetledger.sources.tables import read_responses
from fleetledger.workspace import materialize, new_scratch_path

STATE = ("hostname", "ip_address", "sw_version")
_SNAPSHOT_PERIOD_COLUMNS = (
    *ELEMENT_KEY,
    "run_at AS valid_from",
    "next_run_at AS valid_to",
    *STATE,
)


def _fingerprint_runs(pages: DataFrame) -> DataFrame:
    """Return each run with a ``fingerprint`` of its selected responses, or null if incomplete."""
    snapshot_fingerprint = when(is_complete(), fingerprint("response_id"))
    return pages.groupBy(*RUN_KEY).agg(snapshot_fingerprint.alias("fingerprint"))


def _changed_runs(runs: DataFrame, applied_runs: DataFrame) -> DataFrame:
    """Return runs that became complete, became incomplete, or now use different responses."""
    previous = applied_runs.withColumnRenamed("fingerprint", "applied")
    return (
        runs.join(previous, list(RUN_KEY), "left")
        .filter("NOT fingerprint <=> applied")
        .drop("applied")
    )


def _build_timeline(changed_runs: DataFrame, applied_runs: DataFrame) -> DataFrame:
    """Build the snapshot timeline of customers with changed runs, flagging those runs ``is_new``."""
    unchanged_runs = anti_join(
        semi_join(applied_runs, changed_runs, ["customer_id"]), changed_runs, RUN_KEY
    )
    runs = changed_runs.withColumn("is_new", lit(True)).unionByName(
        unchanged_runs.withColumn("is_new", lit(False))
    )
    return materialize(
        add_adjacent_runs(filter_not_null(runs, "fingerprint"), ["customer_id"])
    )


def _observed_periods(pages: DataFrame, timeline: DataFrame) -> DataFrame:
    """Return each element's state in each new snapshot, valid until the next snapshot."""
    records = explode_typed_records(
        join_on(pages, timeline.filter("is_new"), RUN_KEY, "inner")
    )
    states = keep_first(
        filter_not_null(records, "ne_instance_id"),
        [*RUN_KEY, "ne_instance_id"],
        RECORD_ORDER,
    )
    return states.selectExpr(*_SNAPSHOT_PERIOD_COLUMNS)


def _trim_stored_periods(
    stored: DataFrame, cutoffs: DataFrame, timeline: DataFrame
) -> DataFrame:
    """Remove the intervals covered by changed runs from their customers' stored periods.

    Periods that reach the earliest changed run end at the first snapshot at or after it. If that
    run arrived late, previously applied snapshots follow it, and each one's interval is restored
    from the stored period that covered it.
    """
    since_cutoff = join_on(timeline, cutoffs, ["customer_id"]).filter("run_at >= since")
    resume_times = since_cutoff.groupBy("customer_id").agg(
        F.min("run_at").alias("resumed")
    )
    valid_to_expr = "IF(valid_to < since, valid_to, resumed) AS valid_to"
    truncated_periods = (
        join_on(
            stored, cutoffs.join(resume_times, "customer_id", "left"), ["customer_id"]
        )
        .filter("valid_from < since")
        .selectExpr(*ELEMENT_KEY, "valid_from", valid_to_expr, *STATE)
    )
    later_applied_runs = since_cutoff.filter("NOT is_new").select(
        *RUN_KEY, "next_run_at"
    )
    restored_periods = (
        fan_out_join(stored, later_applied_runs, ["customer_id"], "inner")
        .filter("run_at >= valid_from AND (valid_to IS NULL OR run_at < valid_to)")
        .selectExpr(*_SNAPSHOT_PERIOD_COLUMNS)
    )
    return union_all([truncated_periods, restored_periods])


def _upsert_history(
    history: VersionedTable,
    pages: DataFrame,
    changed_runs: DataFrame,
    applied_runs: DataFrame,
) -> None:
    """Rewrite the full history of each element affected by the changed runs."""
    timeline = _build_timeline(changed_runs, applied_runs)
    stored = history.read()
    cutoffs = changed_runs.groupBy("customer_id").agg(F.min("run_at").alias("since"))
    periods = _observed_periods(pages, timeline).unionByName(
        _trim_stored_periods(stored, cutoffs, timeline)
    )
    merged = materialize(merge_periods(periods, ELEMENT_KEY, STATE))
    old_and_new = merged.unionByName(semi_join(stored, cutoffs, ["customer_id"]))
    changed_rows = materialize(
        count_by(old_and_new, merged.columns, "sides").filter("sides = 1")
    )
    history.write(semi_join(merged, changed_rows, ELEMENT_KEY), replacing=changed_rows)


def update_element_history(responses: DataFrame, output_dir: str) -> DataFrame:
    """Apply the snapshots in ``responses`` to the ``element_history`` table and return it.

    Each row covers consecutive snapshots in which an element had the same state; absence from a
    snapshot also closes the period. Runs may arrive out of order or be replayed, but must include
    all their responses so far. A late response may change or invalidate a snapshot. The result
    always matches a full rebuild, but only changed elements are written.
    """
    spark = responses.sparkSession
    history = VersionedTable(spark, f"{output_dir}/element_history", key=ELEMENT_KEY)
    applied_table = VersionedTable(
        spark, f"{output_dir}/applied_snapshots", key=RUN_KEY
    )

    pages = materialize(
        get_feed_pages(responses, "network_elements", ["ne_instance_id", *STATE])
    )
    changed_runs = _fingerprint_runs(pages)
    if not applied_table.exists():
        periods = _observed_periods(
            pages, _build_timeline(changed_runs, changed_runs.limit(0))
        )
        history.replace(merge_periods(periods, ELEMENT_KEY, STATE))
    else:
        # A version mismatch means the last update was interrupted, so every run is reapplied.
        if applied_table.version() == history.version():
            changed_runs = materialize(
                _changed_runs(changed_runs, applied_table.read())
            )
        if changed_runs.isEmpty():
            return history.read()
        _upsert_history(history, pages, changed_runs, applied_table.read())
    applied_table.write(changed_runs, history.version())
    return history.read()


def element_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the device history from all complete extracts."""
    return update_element_history(
        read_responses(spark, data_dir), new_scratch_path(spark, "history")
    )
