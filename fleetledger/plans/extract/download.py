"""Download customer feeds from the paginated API in batches (waves) and save every response."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
)

from fleetledger.errors import IncompleteDownloadError
from fleetledger.folders import list_partition_numbers, publishing
from fleetledger.operators.joins import anti_join, join_on, semi_join
from fleetledger.operators.rows import count_by
from fleetledger.plans.extract.progress import ENVELOPE_COLUMNS, list_missing_pages
from fleetledger.plans.extract.scan import TRUNCATED, summarize_scan, scan_envelopes
from fleetledger.sinks.stored_table import VersionedTable
from fleetledger.sources.catalog import (
    FEEDS,
    PAGE_KEY,
    RESPONSE_SCHEMA,
    RESPONSES_TABLE,
    RUN_KEY,
    RUN_FEED_KEY,
)
from fleetledger.sources.responses import parse_responses
from fleetledger.sources.service import RATE_LIMIT_KEY
from fleetledger.sources.tables import empty_table, table_path
from fleetledger.workspace import materialize, stage

log = logging.getLogger(__name__)

# Bad Request, Forbidden and Not Found: a retry would return the same response.
NON_RETRYABLE_STATUSES = (400, 403, 404)

# The high bits of a response ID hold the wave number, so a later attempt always has a higher ID.
_WAVE_SHIFT = 46

# Envelope fields are stored alongside the body, so planning a wave does not read any bodies.
_SAVED_SCHEMA = (
    f"{RESPONSE_SCHEMA}, failure string, record_count bigint, total_pages int, "
    "pause double, not_before double"
)

# Each feed is throttled to one page per second, so this limits a wave to about 15 minutes.
_FEED_PAGES_PER_WAVE = 1_000

_SLOT_BITS = 24


def wave_slot() -> Column:
    """Return the hash slot of a customer's feed. Each wave covers a contiguous range of slots."""
    return pmod(xxhash64(*RATE_LIMIT_KEY), lit(2**_SLOT_BITS))


def _read_saved_responses(spark: SparkSession, path: str) -> DataFrame:
    if not list_partition_numbers(spark, path, "wave"):
        return empty_table(spark, _SAVED_SCHEMA)
    return spark.read.schema(_SAVED_SCHEMA).parquet(path).drop("wave")


def plan_requests(run_feeds: DataFrame, saved_responses: DataFrame) -> DataFrame:
    """Return the pending pages for ``run_feeds``, with their number of ``attempts`` so far.

    Pages after a known empty page are skipped. Each request carries the rate limit state from the
    latest response for that customer and feed.
    """
    envelopes = semi_join(
        saved_responses.select(*ENVELOPE_COLUMNS), run_feeds, RUN_FEED_KEY
    )
    first_empty_pages = (
        envelopes.filter("record_count = 0")
        .groupBy(*RUN_FEED_KEY)
        .agg(F.min("page_no").alias("end"))
    )
    missing_pages = join_on(
        list_missing_pages(envelopes), first_empty_pages, RUN_FEED_KEY
    ).filter("end IS NULL OR page_no < end")
    initial_requests = anti_join(run_feeds, saved_responses, RUN_FEED_KEY).selectExpr(
        "*", "1 AS page_no", "0L AS attempts"
    )
    rate_limits = saved_responses.groupBy(*RATE_LIMIT_KEY).agg(
        max_by("pause", "response_id").alias("pause"),
        F.max("not_before").alias("not_before"),
    )
    return join_on(
        missing_pages.select(*PAGE_KEY, "attempts").unionByName(initial_requests),
        rate_limits,
        RATE_LIMIT_KEY,
    )


def _next_requests(
    pending: DataFrame, responses: DataFrame, max_attempts: int
) -> DataFrame:
    """Select each feed's next pages, excluding those with a non-retryable status or no attempts left."""
    abandoned = (
        responses.groupBy(*PAGE_KEY)
        .agg(
            count("*").alias("tries"),
            bool_or(col("http_status").isin(*NON_RETRYABLE_STATUSES)).alias("final"),
        )
        .filter(col("final") | (col("tries") >= max_attempts))
    )
    eligible = anti_join(pending, abandoned, PAGE_KEY)
    first_pages = eligible.groupBy(*RUN_FEED_KEY).agg(F.min("page_no").alias("front"))
    within_page_limit = col("page_no") - col("front") < _FEED_PAGES_PER_WAVE
    return (
        join_on(eligible, first_pages, RUN_FEED_KEY)
        .filter(within_page_limit)
        .drop("front")
    )


def _next_wave_number(spark: SparkSession, path: str) -> int:
    return max(list_partition_numbers(spark, path, "wave"), default=0) + 1


def _save_wave(raw_responses: DataFrame, path: str) -> None:
    spark = raw_responses.sparkSession
    wave = _next_wave_number(spark, path)
    response_id = (wave << _WAVE_SHIFT) + monotonically_increasing_id()
    responses = parse_responses(
        raw_responses.select(response_id.alias("response_id"), "*")
    )
    with publishing(spark, f"{path}/wave={wave}") as temp_path:
        responses.drop("document").write.parquet(temp_path)
    log.info("saved wave %d of responses in %s", wave, path)


def _write_download_summary(
    saved_responses: DataFrame, run_feeds: DataFrame, path: str, allow_incomplete: bool
) -> None:
    """Write and log each feed's results. Raise if any is truncated, unless ``allow_incomplete``."""
    scan_summary = summarize_scan(
        scan_envelopes(semi_join(saved_responses, run_feeds, RUN_FEED_KEY))
    )
    pending_counts = count_by(
        plan_requests(run_feeds, saved_responses), RUN_FEED_KEY, "pages_due"
    )
    table = VersionedTable(saved_responses.sparkSession, path)
    table.replace(
        scan_summary.join(pending_counts, list(RUN_FEED_KEY), "left").fillna(
            {"pages_due": 0}
        )
    )

    totals = (
        table.read()
        .groupBy("feed")
        .agg(F.sum("records_kept"), count_if(expr(TRUNCATED)), F.sum("pages_due"))
    )
    failures = []
    for feed, record_count, failed_runs, pages_due in sorted(totals.collect()):
        log.info("feed %s: %d records", feed, record_count)
        if failed_runs:
            failures.append(
                f"{feed} failed in {failed_runs} runs with {pages_due} pages due"
            )
    if failures:
        message = f"{'; '.join(failures)}. They are listed in {path}"
        if not allow_incomplete:
            raise IncompleteDownloadError(message)
        log.warning(message)


def download_feeds(
    runs: DataFrame,
    fetch: Callable[[DataFrame], DataFrame],
    output_dir: str,
    feeds: Sequence[str] = tuple(FEEDS),
    max_attempts: int = 3,
    pages_per_wave: int = 100_000,
    allow_incomplete: bool = False,
) -> DataFrame:
    """Fetch the feeds of each ``customer_id`` and ``run_at``, and return all saved responses.

    ``fetch`` maps requests to responses; see :func:`fleetledger.sources.service.fetch_pages`.
    Page 1 of every feed is requested first to get the page count, followed by the remaining pages
    and retries. Responses are appended to the ``api_pages`` table in ``output_dir`` in waves of
    about ``pages_per_wave``, so an interruption or executor failure loses at most one wave.

    Each call requests a page up to ``max_attempts`` times, and the next call retries any pages
    still pending. The ``download_report`` table holds the record count, stop reason and pending
    page count for each run and feed. If a feed is truncated, the call raises
    :class:`IncompleteDownloadError` unless ``allow_incomplete`` is set.
    """
    spark = runs.sparkSession
    path = table_path(output_dir, RESPONSES_TABLE)
    run_feeds = stage(
        runs.select(*RUN_KEY).distinct().withColumn("feed", explode(lit(list(feeds))))
    )
    is_current_call = (
        col("response_id") >= _next_wave_number(spark, path) << _WAVE_SHIFT
    )
    active_feeds = run_feeds
    while True:
        saved_responses = _read_saved_responses(spark, path)
        pending = materialize(plan_requests(active_feeds, saved_responses))
        requests = materialize(
            _next_requests(
                pending, saved_responses.filter(is_current_call), max_attempts
            )
        )
        num_waves = math.ceil(requests.count() / pages_per_wave)
        if not num_waves:
            _write_download_summary(
                saved_responses,
                run_feeds,
                f"{output_dir}/download_report",
                allow_incomplete,
            )
            return saved_responses
        for wave in range(num_waves):
            in_wave = shiftright(wave_slot() * num_waves, _SLOT_BITS) == wave
            _save_wave(fetch(requests.filter(in_wave)), path)
        active_feeds = requests.select(*RUN_FEED_KEY).distinct()
