"""DuckDB SQL for pages and records, used by the reference queries the jobs are tested against."""

# CTEs that deduplicate and parse the responses, then select the records a pagination scan keeps.
PAGES_CTE = """
checked AS (
    SELECT DISTINCT *,
        CASE WHEN http_status < 400 AND json_valid(body) THEN
            CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END
        END AS doc
    FROM api_pages),
responses AS (
    SELECT * EXCLUDE (doc), doc IS NOT NULL AS good,
        list_filter(json_extract(doc, '$.data[*]'),
            lambda item: json_type(item) = 'OBJECT') AS items,
        coalesce(CASE WHEN json_type(doc, '$.pagination.pages') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc ->> '$.pagination.pages' AS INTEGER) END, 1) AS total_pages
    FROM checked),
good_pages AS (
    SELECT * FROM responses WHERE good
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, run_at, feed, page_no ORDER BY response_id) = 1),
records AS (
    SELECT customer_id, run_at, feed, page_no,
        generate_subscripts(items, 1)::INTEGER AS record_pos, unnest(items) AS record
    FROM good_pages),
snapshots AS (
    SELECT customer_id, run_at, feed,
        lag(run_at) OVER in_time AS previous_run_at,
        lead(run_at) OVER in_time AS next_run_at,
        row_number() OVER in_time AS snapshot_no
    FROM good_pages GROUP BY customer_id, run_at, feed
    HAVING list_sort(list(page_no)) = generate_series(1, max(total_pages)) AND min(len(items)) > 0
    WINDOW in_time AS (PARTITION BY customer_id, feed ORDER BY run_at)),
possible_stops AS (
    SELECT customer_id, run_at, feed, page_no, CASE
        WHEN good IS NULL THEN CASE WHEN asked THEN 'failed' ELSE 'missing' END
        WHEN len(items) = 0 THEN 'empty_page'
        WHEN page_no >= total_pages THEN 'last_page' END AS reason
    FROM (
        SELECT customer_id, run_at, feed,
            unnest(generate_series(1, greatest(max(page_no), 0) + 1))::INTEGER AS page_no
        FROM api_pages GROUP BY customer_id, run_at, feed)
    LEFT JOIN (SELECT DISTINCT customer_id, run_at, feed, page_no, true AS asked FROM api_pages)
        USING (customer_id, run_at, feed, page_no)
    LEFT JOIN good_pages USING (customer_id, run_at, feed, page_no)),
stops AS (
    SELECT customer_id, run_at, feed, arg_min(reason, page_no) AS stop_reason,
        min(page_no) AS stop_page
    FROM possible_stops WHERE reason IS NOT NULL GROUP BY ALL),
kept AS (
    SELECT customer_id, run_at, feed, page_no, record,
        row_number() OVER (
            PARTITION BY customer_id, run_at, feed ORDER BY page_no, record_pos) AS record_no
    FROM records JOIN stops USING (customer_id, run_at, feed)
    WHERE page_no BETWEEN 1 AND stop_page - 1
        OR (page_no = stop_page AND stop_reason = 'last_page'))
"""

JOIN_KEY_FIELDS = """record ->> 'hwInstanceId' AS hw_instance_id,
    record ->> 'neInstanceId' AS ne_instance_id, record ->> 'serialNumber' AS serial_number"""


def extract_id(key: str) -> str:
    """Return SQL that parses ``key`` in ``record`` as an integer, quoted or not, or else null."""
    return f"TRY_CAST(regexp_extract(record ->> '{key}', '^-?[0-9]+$') AS BIGINT)"
