"""Patch campaign planning: prioritize advisories and identify fixes to bundle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetledger.operators.itemsets import greedy_cover, mine_pair_rules
from fleetledger.plans.security.findings import critical_findings, distinct_findings
from fleetledger.sources.catalog import ADVISORY_ID, ELEMENT_KEY
from fleetledger.sources.tables import read_table, read_tables


def select_patch_campaigns(
    advisories: DataFrame, bulletins: DataFrame, max_campaigns: int = 20
) -> DataFrame:
    """Greedily select critical advisories, each covering the most elements not yet covered."""
    selected_advisories = greedy_cover(
        critical_findings(advisories, bulletins),
        ELEMENT_KEY,
        ADVISORY_ID,
        max_campaigns,
    )
    return selected_advisories.withColumnRenamed("pick_no", "round_no")


def mine_advisory_rules(
    advisories: DataFrame,
    min_count: int = 2,
    min_support: float = 0.002,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Return pairwise advisory association rules meeting the count, support and confidence minimums."""
    findings = distinct_findings(advisories)
    rules = mine_pair_rules(
        findings, ELEMENT_KEY, ADVISORY_ID, min_count, min_support, min_confidence
    )
    return rules.withColumnsRenamed(
        {"antecedent": "antecedent_id", "consequent": "consequent_id"}
    )


def patch_campaign_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to 20 patch campaigns that greedily maximize coverage of exposed devices."""
    return select_patch_campaigns(
        *read_tables(spark, data_dir, "advisories", "advisory_bulletins")
    )


def advisory_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find advisories that co-occur on devices, so that their fixes can be bundled."""
    return mine_advisory_rules(read_table(spark, data_dir, "advisories"))
