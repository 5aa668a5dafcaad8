"""Security findings: advisories detected on each network element, and their severity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fleetledger.operators.joins import semi_join
from fleetledger.operators.rows import keep_first, filter_not_null
from fleetledger.plans.reports.lookups import CRITICAL
from fleetledger.sources.catalog import ADVISORY_ID, ELEMENT_KEY

FINDING_KEY = (*ELEMENT_KEY, ADVISORY_ID)


def distinct_findings(advisories: DataFrame) -> DataFrame:
    """Return distinct (element, advisory) pairs, dropping rows where either ID is null."""
    return (
        filter_not_null(advisories, "ne_instance_id", ADVISORY_ID)
        .select(*FINDING_KEY)
        .distinct()
    )


def critical_bulletins(bulletins: DataFrame) -> DataFrame:
    """Return the bulletin rows rated ``Critical``. The match is case- and whitespace-sensitive."""
    return bulletins.filter(col("security_impact_rating") == CRITICAL)


def critical_findings(advisories: DataFrame, bulletins: DataFrame) -> DataFrame:
    """Return the distinct findings whose advisory is rated critical in any bulletin row."""
    return distinct_findings(
        semi_join(advisories, critical_bulletins(bulletins), [ADVISORY_ID])
    )


def build_severity_lookup(bulletins: DataFrame) -> DataFrame:
    """Return each advisory's ``rating`` according to its first bulletin."""
    return keep_first(bulletins, [ADVISORY_ID]).selectExpr(
        ADVISORY_ID, "security_impact_rating AS rating"
    )
