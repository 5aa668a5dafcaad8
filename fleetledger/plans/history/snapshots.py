"""Snapshots are runs that delivered a complete feed, so a missing record implies real absence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from fleetledger.operators.joins import join_on
from fleetledger.operators.timelines import add_adjacent_runs
from fleetledger.sources.catalog import RUN_KEY
from fleetledger.sources.responses import get_feed_pages, explode_typed_records
from fleetledger.workspace import materialize


def is_complete() -> Column:
    """Return an aggregate check that valid pages are exactly 1..max(total_pages), none empty."""
    return expr(
        "min(page_no) = 1 AND max(page_no) = count(*) AND max(total_pages) = count(*)"
        " AND min(record_count) > 0"
    )


def complete_runs(pages: DataFrame) -> DataFrame:
    """Return the runs that have a complete set of valid ``pages`` for a single feed."""
    return (
        pages.groupBy(*RUN_KEY)
        .agg(is_complete().alias("complete"))
        .filter("complete")
        .select(*RUN_KEY)
    )


def snapshot_records(
    responses: DataFrame, feed: str, columns: Sequence[str]
) -> DataFrame:
    """Return a feed's snapshot records with the previous and next snapshot timestamps."""
    pages = materialize(get_feed_pages(responses, feed, columns))
    snapshots = add_adjacent_runs(complete_runs(pages), ["customer_id"])
    return explode_typed_records(join_on(pages, snapshots, RUN_KEY, "inner"))
