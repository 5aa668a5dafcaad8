"""Software release lag: how many releases each device is behind the latest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.functions.text import version_sort_key
from fleetledger.operators.joins import join_on
from fleetledger.operators.ranking import block_id, rank_by_block
from fleetledger.plans.reports.lookups import build_element_lookup
from fleetledger.sources.catalog import ELEMENT_KEY
from fleetledger.sources.tables import read_table
from fleetledger.workspace import materialize, stage

SOFTWARE_KEY = ("sw_type", "sw_version")


def versioned_elements(network_elements: DataFrame) -> DataFrame:
    """Return the elements with a non-null software type and a version containing a digit."""
    return (
        build_element_lookup(network_elements)
        .filter("sw_type IS NOT NULL AND sw_version RLIKE '[0-9]'")
        .select(*ELEMENT_KEY, *SOFTWARE_KEY)
    )


def _rank_versions(elements: DataFrame) -> DataFrame:
    """Return each distinct version string with the number of newer releases of its software type."""
    versions = (
        elements.select(*SOFTWARE_KEY)
        .distinct()
        .withColumn("release", version_sort_key())
    )
    releases = rank_by_block(
        versions.select("sw_type", "release").distinct(),
        group=["sw_type"],
        blocks=[F.slice("release", 1, 2)],
        order_by=["release"],
        name="releases_behind",
        start=0,
        descending=True,
    )
    return stage(join_on(versions, releases, ["sw_type", "release"]).drop("release"))


def measure_release_lag(network_elements: DataFrame) -> DataFrame:
    """Count the newer releases of each element's software, globally and within its customer.

    Only distinct releases are ranked; the ranks are then joined back to the elements.
    """
    elements = materialize(versioned_elements(network_elements))
    ranked = join_on(elements, _rank_versions(elements), SOFTWARE_KEY)
    customer_release_key = ["customer_id", "sw_type", "releases_behind"]
    customer_ranks = rank_by_block(
        materialize(ranked.select(*customer_release_key).distinct()),
        group=["customer_id", "sw_type"],
        blocks=[block_id("releases_behind")],
        order_by=["releases_behind"],
        name="own_releases_behind",
        start=0,
    )
    return join_on(ranked, customer_ranks, customer_release_key)


def software_release_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many releases each device is behind the latest observed release."""
    return measure_release_lag(read_table(spark, data_dir, "network_elements"))
