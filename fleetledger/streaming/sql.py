"""DuckDB reference queries that the tests compare with each streaming job's final output."""

from fleetledger.functions.sql import (
    DEVICE_NAME,
    ELEMENTS,
    FINDINGS,
    IS_CRITICAL,
    NORMALIZED_SERIAL,
)
from fleetledger.plans.reports.sql import (
    ADVISORY_SUMMARY_SQL,
    ASSET_REPORT_SQL,
    ID_BRIDGE_SQL,
)
from fleetledger.sources.sql import JOIN_KEY_FIELDS, PAGES_CTE

STREAM_ASSET_REPORT_SQL = ASSET_REPORT_SQL

STREAM_ID_BRIDGE_SQL = f"SELECT * EXCLUDE (pair_count) FROM ({ID_BRIDGE_SQL})"

STREAM_ADVISORY_SUMMARY_SQL = f"""
SELECT * FROM ({ADVISORY_SUMMARY_SQL})
JOIN (SELECT customer_id, ne_instance_id, max(fetched_at) AS last_fetched_at FROM advisories
    GROUP BY ALL)
    USING (customer_id, ne_instance_id)
"""

# All alert columns except the triggering row, which depends on arrival order.
ALERTED_FINDINGS_SQL = f"""
SELECT customer_id, ne_instance_id, security_advisory_instance_id, {DEVICE_NAME} AS name, ip_address
FROM {FINDINGS} LEFT JOIN {ELEMENTS} USING (customer_id, ne_instance_id) WHERE {IS_CRITICAL}
"""

STREAM_HARDWARE_COVERAGE_MATCH_SQL = f"""
SELECT h.arrival_no, c.arrival_no AS coverage_arrival_no, h.customer_id, h.serial_number,
    contract_number, coverage_status
FROM (SELECT *, {NORMALIZED_SERIAL} AS serial FROM hardware) h
LEFT JOIN (SELECT *, {NORMALIZED_SERIAL} AS serial FROM coverage) c
    ON h.customer_id = c.customer_id AND h.serial = c.serial
    AND c.fetched_at BETWEEN h.fetched_at - INTERVAL 1 HOUR AND h.fetched_at + INTERVAL 1 HOUR
"""

STREAM_PAGE_INGEST_SQL = f"""
WITH {PAGES_CTE}
SELECT response_id, record_pos, customer_id, run_at, feed, page_no, {JOIN_KEY_FIELDS},
    record::VARCHAR AS record
FROM (SELECT * EXCLUDE (body, items), generate_subscripts(items, 1)::INTEGER AS record_pos,
    unnest(items) AS record FROM responses WHERE good)
"""

STREAM_EXTRACT_PROGRESS_SQL = f"""
WITH {PAGES_CTE},
attempts AS (
    SELECT customer_id, run_at, feed, page_no, count(*) FILTER (NOT good) AS failures,
        min(fetched_at) FILTER (good) AS received_at,
        greatest(1, max(max(total_pages) FILTER (good))
            OVER (PARTITION BY customer_id, run_at, feed))
            AS pages_due
    FROM responses GROUP BY customer_id, run_at, feed, page_no)
SELECT customer_id, run_at, feed, pages_due,
    count(received_at) FILTER (page_no BETWEEN 1 AND pages_due) AS pages_in,
    sum(failures)::BIGINT AS failed_responses, pages_in = pages_due AS all_in,
    CASE WHEN all_in THEN max(received_at) FILTER (page_no BETWEEN 1 AND pages_due) END AS ready_at
FROM attempts GROUP BY customer_id, run_at, feed, pages_due
"""

STREAM_API_HEALTH_SQL = f"""
WITH {PAGES_CTE}
SELECT feed, date_trunc('hour', fetched_at) AS hour_start, count(*) AS response_count,
    count(*) FILTER (http_status IS NULL) AS timeouts,
    count(*) FILTER (http_status = 429) AS throttled,
    count(*) FILTER (http_status >= 400 AND http_status != 429) AS http_errors,
    count(*) FILTER (http_status < 400 AND NOT good) AS bad_bodies,
    count(*) FILTER (good) AS good_count, coalesce(sum(len(items)), 0)::BIGINT AS record_count,
    count(*) FILTER (NOT good) / count(*) AS failure_share
FROM responses GROUP BY ALL
"""
