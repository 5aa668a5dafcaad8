"""Merge the IP address and software version fields shared by hardware and element records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetledger.operators.joins import join_on
from fleetledger.operators.rows import keep_first
from fleetledger.sources.catalog import RUN_KEY
from fleetledger.sources.responses import (
    RECORD_ORDER,
    get_feed_pages,
    explode_typed_records,
)
from fleetledger.sources.tables import read_responses

# Maps each overlapping field to the column that records the source of its value.
_SOURCE_COLUMNS = {"ip_address": "ip_source", "sw_version": "sw_source"}


def merge_overlapping_fields(responses: DataFrame) -> DataFrame:
    """Coalesce element and hardware values per hardware record, in that order; flag conflicts."""
    columns = ["ne_instance_id", *_SOURCE_COLUMNS]
    element_key = [*RUN_KEY, "ne_instance_id"]
    hardware = explode_typed_records(get_feed_pages(responses, "hardware", columns))
    elements = keep_first(
        explode_typed_records(get_feed_pages(responses, "network_elements", columns)),
        element_key,
        RECORD_ORDER,
    ).selectExpr(
        *element_key, *[f"{field} AS element_{field}" for field in _SOURCE_COLUMNS]
    )

    merge_exprs = []
    for field, source_column in _SOURCE_COLUMNS.items():
        merge_exprs += [
            f"coalesce(element_{field}, {field}) AS {field}",
            f"nvl2(element_{field}, 'element', nvl2({field}, 'hardware', 'none')) AS {source_column}",
        ]
    conflict_expr = " OR ".join(
        f"element_{field} != {field}" for field in _SOURCE_COLUMNS
    )
    return join_on(hardware, elements, element_key).selectExpr(
        *RUN_KEY,
        *RECORD_ORDER,
        *merge_exprs,
        f"({conflict_expr}) IS TRUE AS has_conflict",
    )


def overlapping_field_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged IP address and software version, which the reports blank on overlap."""
    return merge_overlapping_fields(read_responses(spark, data_dir))
