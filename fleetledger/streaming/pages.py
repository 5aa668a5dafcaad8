"""Streaming jobs that derive records, extract progress and API health from saved responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when, window

from fleetledger.plans.extract.progress import read_envelopes, track_progress
from fleetledger.sinks.stored_table import VersionedTable
from fleetledger.sources.catalog import PAGE_KEY, RESPONSES_TABLE, RUN_FEED_KEY
from fleetledger.sources.responses import (
    parse_responses,
    build_raw_records,
    explode_records,
)
from fleetledger.streaming.inputs import replay_table
from fleetledger.streaming.runner import (
    IndexSpec,
    BucketedJournal,
    deduplicate_stream,
    maintain_table_incrementally,
    run_micro_batches,
    write_stream_to_table,
)
from fleetledger.workspace import materialize, new_scratch_path


def ingest_pages(
    responses: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Append each successful response's records to ``page_records``, and return that table.

    The table is partitioned by feed. Failed responses are appended to ``quarantine`` with the
    failure reason. Both tables receive each response's rows exactly once.
    """
    spark = responses.sparkSession
    records_table = VersionedTable(
        spark, f"{output_dir}/page_records", partition_by=["feed"]
    )
    quarantine_table = VersionedTable(spark, f"{output_dir}/quarantine")

    def process_batch(batch: DataFrame, version: int) -> None:
        is_successful = col("failure").isNull()
        parsed = materialize(
            parse_responses(batch)
            .withColumn("records", when(is_successful, build_raw_records()))
            .withColumn("body", when(~is_successful, col("body")))
            .drop("document")
        )
        records = explode_records(parsed).select(
            "response_id", "record_pos", *PAGE_KEY, "record.*"
        )
        failed = parsed.filter(~is_successful).selectExpr(
            *batch.columns, "failure AS reason"
        )
        records_table.write(records, version)
        quarantine_table.write(failed, version)

    unique_responses = deduplicate_stream(responses, ["response_id"])
    run_micro_batches(
        unique_responses, process_batch, f"{records_table.path}/checkpoint", interval
    )
    return records_table.read()


def maintain_progress(
    responses: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Maintain and return ``extract_progress``: expected pages received per run and feed."""

    def recompute_affected_feeds(journal: BucketedJournal) -> DataFrame:
        new_envelopes = journal.new(RESPONSES_TABLE)
        return track_progress(
            new_envelopes.unionByName(journal.earlier(RESPONSES_TABLE, new_envelopes))
        )

    return maintain_table_incrementally(
        {RESPONSES_TABLE: read_envelopes(responses)},
        {
            RESPONSES_TABLE: IndexSpec(
                RESPONSES_TABLE, RUN_FEED_KEY, lambda envelopes: envelopes.distinct()
            )
        },
        recompute_affected_feeds,
        VersionedTable(
            responses.sparkSession, f"{output_dir}/extract_progress", key=RUN_FEED_KEY
        ),
        interval,
    )


def maintain_api_health(
    responses: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Maintain and return ``api_health``: response outcomes aggregated by feed and hour."""
    hourly_metrics = (
        deduplicate_stream(read_envelopes(responses), ["response_id"])
        .withColumn("hour", window("fetched_at", "1 hour"))
        .groupBy("feed", col("hour.start").alias("hour_start"))
        .agg(
            expr("count(*) AS response_count"),
            expr("count_if(failure = 'timeout') AS timeouts"),
            expr("count_if(http_status = 429) AS throttled"),
            expr(
                "count_if(failure = 'http_error' AND http_status != 429) AS http_errors"
            ),
            expr("count_if(failure = 'bad_body') AS bad_bodies"),
            expr("count_if(failure IS NULL) AS good_count"),
            expr("coalesce(sum(record_count), 0) AS record_count"),
            expr("count(failure) / count(*) AS failure_share"),
        )
    )
    table = VersionedTable(
        responses.sparkSession, f"{output_dir}/api_health", ["feed", "hour_start"]
    )
    return write_stream_to_table(hourly_metrics, table, interval)


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the saved responses, ingesting records exactly once despite duplicate delivery."""
    return ingest_pages(
        replay_table(spark, data_dir, RESPONSES_TABLE),
        new_scratch_path(spark, "stream"),
    )


def stream_extract_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the saved responses to track when all pages of each feed had been received."""
    return maintain_progress(
        replay_table(spark, data_dir, RESPONSES_TABLE),
        new_scratch_path(spark, "stream"),
    )


def stream_api_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the saved responses to compute hourly throttling, error and record counts."""
    return maintain_api_health(
        replay_table(spark, data_dir, RESPONSES_TABLE),
        new_scratch_path(spark, "stream"),
    )
