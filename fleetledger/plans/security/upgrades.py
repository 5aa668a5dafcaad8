"""Upgrade recommendations: the nearest newer release without a device's critical advisories.

Releases running on scanned devices are numbered in ascending order per software type. Each advisory
has a bitmap of affected releases, split into fixed-width words. The bitwise OR over a device's
advisories marks the releases to exclude, and the first unset bit above its current release is the
upgrade target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from fleetledger.functions.text import version_sort_key
from fleetledger.operators.joins import anti_join, join_on, semi_join
from fleetledger.operators.ranking import rank_by_range
from fleetledger.operators.rows import count_by, filter_not_null, union_all
from fleetledger.plans.security.findings import critical_findings
from fleetledger.plans.security.releases import SOFTWARE_KEY, versioned_elements
from fleetledger.sources.catalog import ADVISORY_ID, ELEMENT_KEY
from fleetledger.sources.tables import read_tables
from fleetledger.workspace import stage

# Use 62 of a signed long's 63 value bits so that adding 1 to an all-ones word cannot overflow.
_WORD_BITS = 62
_RELEASE_KEY = ("sw_type", "release_no")


def _first_unaffected_releases(
    findings: DataFrame, affected_releases: DataFrame
) -> DataFrame:
    """Return each element's next higher ``release_no`` that has none of its advisories.

    Most elements resolve within the bitmap word of their current release. For the rest, each
    iteration scans twice as many words as the previous one. All bits past the last release are
    unset, so the search always terminates.
    """
    release_bit = f"shiftleft(1L, int(release_no % {_WORD_BITS}))"
    word_index = f"release_no DIV {_WORD_BITS}"
    bitmaps = affected_releases.groupBy(
        "sw_type", ADVISORY_ID, expr(f"{word_index} AS word")
    ).agg(expr(f"bit_or({release_bit}) AS bits"))
    current_or_older_mask = f"IF(word = {word_index}, 2 * {release_bit} - 1, 0)"
    results, num_words = [], 1
    while True:
        words_to_scan = f"explode(sequence({word_index} + {num_words - 1}, {word_index} + {2 * num_words - 2}))"
        finding_words = findings.withColumn("word", expr(words_to_scan))
        first_unset_bits = (
            join_on(finding_words, bitmaps, ["sw_type", ADVISORY_ID, "word"])
            .groupBy(*ELEMENT_KEY, "word")
            .agg(
                expr(f"bit_or(coalesce(bits, 0) | {current_or_older_mask}) AS blocked")
            )
            .withColumn("gap", expr("bit_count(blocked & ~(blocked + 1))"))
            .filter(col("gap") < _WORD_BITS)
        )
        nearest_release = expr(f"min(word * {_WORD_BITS} + gap) AS release_no")
        results.append(
            stage(first_unset_bits.groupBy(*ELEMENT_KEY).agg(nearest_release))
        )
        findings = stage(anti_join(findings, results[-1], ELEMENT_KEY))
        num_words = 2 * num_words
        if findings.isEmpty():
            return union_all(results)


def recommend_upgrades(
    network_elements: DataFrame, advisories: DataFrame, bulletins: DataFrame
) -> DataFrame:
    """Return each element with critical findings and its recommended upgrade release.

    An element counts as scanned if it has any finding. The target is the lowest newer release of
    the same software type whose scanned elements, across all customers, have none of the element's
    critical advisories. ``evidence_count`` is the number of those scanned elements, and
    ``target_critical_count`` is the number of other critical advisories found on them. The target
    columns are null if no such release exists.
    """
    valid_advisories = filter_not_null(advisories, ADVISORY_ID)
    scanned = semi_join(
        versioned_elements(network_elements), valid_advisories, ELEMENT_KEY
    )
    element_releases = stage(scanned.withColumn("release", version_sort_key()))
    releases = element_releases.groupBy("sw_type", "release").agg(
        F.min("sw_version").alias("target_version"), count("*").alias("evidence_count")
    )
    releases = stage(
        rank_by_range(releases, ["sw_type"], ["release"], "release_no", start=0)
    )

    ranked_elements = join_on(
        element_releases,
        releases.select(*_RELEASE_KEY, "release"),
        ["sw_type", "release"],
    )
    critical = critical_findings(advisories, bulletins)
    findings = stage(
        join_on(critical, ranked_elements.drop("release"), ELEMENT_KEY, "inner")
    )
    affected_releases = stage(findings.select(*_RELEASE_KEY, ADVISORY_ID).distinct())

    release_stats = join_on(
        releases,
        count_by(affected_releases, _RELEASE_KEY, "target_critical_count"),
        _RELEASE_KEY,
    )
    exposed = count_by(findings, [*ELEMENT_KEY, *SOFTWARE_KEY], "critical_count")
    element_targets = exposed.join(
        _first_unaffected_releases(findings, affected_releases), list(ELEMENT_KEY)
    )
    recommendations = join_on(
        element_targets,
        release_stats.fillna({"target_critical_count": 0}),
        _RELEASE_KEY,
    )
    return recommendations.drop("release", "release_no")


def upgrade_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the nearest newer release that resolves each device's critical findings."""
    feeds = read_tables(
        spark, data_dir, "network_elements", "advisories", "advisory_bulletins"
    )
    return recommend_upgrades(*feeds)
