"""Fleet health trends across each customer's report runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_set,
    count,
    count_if,
    inline,
    lag,
    lit,
    struct,
)

from fleetledger.functions.text import is_active, parse_date
from fleetledger.plans.extract.scan import FULLY_READ
from fleetledger.plans.reports.from_pages import build_run_reports
from fleetledger.sources.catalog import RUN_KEY
from fleetledger.sources.tables import read_responses

# Feeds each measure requires in addition to hardware. The lookup feed must be listed first.
MEASURES = {
    "covered": ("coverage",),
    "critical": ("advisories", "advisory_bulletins"),
    "unsupported": ("eol_notices", "eol_bulletins"),
}


def _measure_conditions() -> dict[str, Column]:
    return {
        "covered": is_active(),
        "critical": col("critical_security_advisories").try_cast("bigint") > 0,
        "unsupported": parse_date("last_date_of_support") < col("run_at").cast("date"),
    }


def compute_fleet_health_trend(responses: DataFrame) -> DataFrame:
    """Return each run's share of units under contract, with critical advisories and out of support.

    A failed feed would look like a sudden change, so a measure is emitted only if the run's report
    used its lookup and all required feeds were fully read. Each row also includes the customer's
    previous value of the measure.
    """
    reports = build_run_reports(responses)
    counts = reports.rows.groupBy(*RUN_KEY).agg(
        count("*").alias("unit_count"),
        *[
            count_if(condition).alias(measure)
            for measure, condition in _measure_conditions().items()
        ],
    )
    fully_read_feeds = reports.feeds.filter(FULLY_READ)
    feeds_by_run = fully_read_feeds.groupBy(*RUN_KEY).agg(
        collect_set("feed").alias("whole")
    )
    measure_structs = [
        struct(
            lit(measure).alias("measure"),
            col(measure).alias("hit_count"),
            col(f"uses_{feeds[0]}").alias("used"),
            array_except(lit(["hardware", *feeds]), "whole").alias("cut_short"),
        )
        for measure, feeds in MEASURES.items()
    ]
    trend_window = Window.partitionBy("customer_id", "measure").orderBy("run_at")
    return (
        counts.join(feeds_by_run, list(RUN_KEY))
        .join(reports.flags, list(RUN_KEY))
        .select(*RUN_KEY, "unit_count", inline(array(measure_structs)))
        .filter("used AND size(cut_short) = 0")
        .select(*RUN_KEY, "measure", "unit_count", "hit_count")
        .withColumn("hit_share", col("hit_count") / col("unit_count"))
        .withColumn("previous_run_at", lag("run_at").over(trend_window))
        .withColumn("previous_share", lag("hit_share").over(trend_window))
    )


def fleet_health_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track coverage, critical advisories and end of support across each customer's reports."""
    return compute_fleet_health_trend(read_responses(spark, data_dir))
