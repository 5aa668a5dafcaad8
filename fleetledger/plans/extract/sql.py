"""What the extract jobs compute, stated plainly in DuckDB SQL. The tests compare the two."""

from fleetledger.sources.catalog import FEEDS, is_id_column, json_key
from fleetledger.sources.sql import JOIN_KEY_FIELDS, PAGES_CTE, extract_id

PAGED_SCAN_SQL = f"""
WITH {PAGES_CTE}
SELECT customer_id, run_at, feed, record_no, page_no, {JOIN_KEY_FIELDS}, record::VARCHAR AS record
FROM kept
"""

PAGE_UNNEST_SQL = f"""
WITH {PAGES_CTE}
SELECT customer_id, run_at, feed, page_no, record_pos, record::VARCHAR AS record FROM records
"""

EXTRACT_SUMMARY_SQL = f"""
WITH {PAGES_CTE}
SELECT customer_id, run_at, feed, stop_reason, stop_page,
    coalesce(pages_kept, 0) AS pages_kept, coalesce(records_kept, 0) AS records_kept,
    (SELECT count(*) FROM good_pages p
     WHERE p.customer_id = s.customer_id AND p.run_at = s.run_at AND p.feed = s.feed
        AND p.page_no > s.stop_page) AS pages_ignored
FROM stops s
LEFT JOIN (
    SELECT customer_id, run_at, feed, count(DISTINCT page_no) AS pages_kept,
        count(*) AS records_kept
    FROM kept GROUP BY ALL) USING (customer_id, run_at, feed)
"""

EXTRACT_VOLUME_ANOMALIES_SQL = f"""
WITH summary AS ({EXTRACT_SUMMARY_SQL})
SELECT n.customer_id, n.run_at, n.feed, n.stop_reason, n.records_kept,
    p.run_at AS previous_run_at, p.records_kept AS previous_records
FROM summary n
ASOF JOIN summary p ON n.customer_id = p.customer_id AND n.feed = p.feed AND n.run_at > p.run_at
WHERE 5 * abs(n.records_kept - p.records_kept) > p.records_kept
"""

PAGE_METADATA_SQL = f"""
WITH {PAGES_CTE}
SELECT response_id, customer_id, run_at, feed, page_no,
    CASE WHEN http_status IS NULL THEN 'timeout' WHEN http_status >= 400 THEN 'http_error'
        WHEN NOT good THEN 'bad_body' WHEN len(items) = 0 THEN 'empty' ELSE 'ok' END AS outcome,
    len(items) AS record_count,
    CASE WHEN good THEN total_pages END AS total_pages,
    CASE WHEN good THEN len(items) = 0 OR page_no >= total_pages END AS is_last
FROM responses
"""

EXTRACT_RESUME_PLAN_SQL = f"""
WITH {PAGES_CTE},
feeds AS (
    SELECT customer_id, run_at, feed, greatest(max(total_pages) FILTER (good), 1) AS pages_due
    FROM responses GROUP BY ALL),
due AS (SELECT *, unnest(generate_series(1, pages_due))::INTEGER AS page_no FROM feeds)
SELECT customer_id, run_at, feed, page_no, pages_due, count(response_id) AS attempts,
    arg_max_null(http_status, response_id) AS last_status,
    arg_max_null(fetched_at, response_id) AS last_fetched_at,
    CASE WHEN attempts = 0 THEN 'never_requested' WHEN last_status IS NULL THEN 'timeout'
        WHEN last_status >= 400 THEN 'http_error' ELSE 'bad_body' END AS reason
FROM due LEFT JOIN responses USING (customer_id, run_at, feed, page_no)
GROUP BY customer_id, run_at, feed, page_no, pages_due HAVING count(*) FILTER (good) = 0
"""

RECORDS_TO_TABLES_SQL = f"""
WITH {PAGES_CTE}
SELECT customer_id, run_at, page_no, record_pos,
    {extract_id("hwInstanceId")} AS hw_instance_id, {extract_id("neInstanceId")} AS ne_instance_id,
    record ->> 'serialNumber' AS serial_number, record ->> 'productId' AS product_id,
    record ->> 'basePid' AS base_pid, record ->> 'productDescription' AS product_description,
    record ->> 'itemDescription' AS item_description, record ->> 'productFamily' AS product_family,
    record ->> 'productType' AS product_type, record ->> 'ldosDate' AS ldos_date,
    record ->> 'eosmDate' AS eosm_date,
    (hw_instance_id IS NULL AND (record ->> 'hwInstanceId') IS NOT NULL)
        OR (ne_instance_id IS NULL AND (record ->> 'neInstanceId') IS NOT NULL) AS bad_id
FROM records WHERE feed = 'hardware'
"""

_FIELDS_CTE = """
fields AS (
    SELECT customer_id, run_at, feed, field_name,
        json_extract_string(record, '/' || field_name) AS text,
        CASE json_type(record, '/' || field_name)
            WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN 'string' WHEN 'ARRAY' THEN 'array'
            WHEN 'OBJECT' THEN 'object' WHEN 'BOOLEAN' THEN 'boolean' ELSE 'number' END AS kind
    FROM (SELECT *, unnest(json_keys(record)) AS field_name FROM records))
"""
_JSON_TYPES_AGG = "coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind), '')"

FEED_VALIDATION_SQL = f"""
WITH {PAGES_CTE},
required(feed, wanted) AS (VALUES
    ('hardware', ['hwInstanceId', 'neInstanceId', 'serialNumber']),
    ('network_elements', ['neInstanceId']),
    ('coverage', ['serialNumber']),
    ('advisories', ['neInstanceId', 'securityAdvisoryInstanceId']),
    ('advisory_bulletins', ['securityAdvisoryInstanceId', 'securityImpactRating']),
    ('eol_notices', ['hwEolInstanceId', 'hwInstanceId']),
    ('eol_bulletins', ['eoSwMaintenanceReleasesDate', 'hwEolInstanceId', 'lastDateOfSupport'])),
delivered AS (
    SELECT customer_id, run_at, feed, count(*) AS total,
        list_distinct(flatten(list(json_keys(record)))) AS present
    FROM records GROUP BY ALL)
SELECT customer_id, run_at, feed, coalesce(total, 0) AS record_count,
    coalesce(array_to_string(
        list_filter(wanted, lambda name: NOT list_contains(present, name)), ','),
            '') AS missing_fields,
    CASE WHEN total IS NULL THEN 'empty' WHEN missing_fields = '' THEN 'ok'
        ELSE 'missing_fields' END AS status,
    coalesce(bool_or(feed = 'hardware' AND list_contains(present, 'serialNumber'))
        OVER (PARTITION BY customer_id, run_at), false) AS base_ok
FROM (SELECT DISTINCT customer_id, run_at, required.* FROM api_pages, required)
LEFT JOIN delivered USING (customer_id, run_at, feed)
"""

FIELD_PROFILE_SQL = f"""
WITH {PAGES_CTE}, {_FIELDS_CTE}
SELECT feed, field_name, count(*) AS present_count, count(*) FILTER (kind IS NULL) AS null_count,
    count(*) FILTER (text = '') AS empty_count, any_value(total) - count(*) AS absent_count,
    count(DISTINCT (customer_id, run_at)) AS run_count, {_JSON_TYPES_AGG} AS json_types
FROM fields JOIN (SELECT feed, count(*) AS total FROM records GROUP BY feed) USING (feed)
GROUP BY feed, field_name
"""

SCHEMA_DRIFT_SQL = f"""
WITH {PAGES_CTE}, {_FIELDS_CTE},
typed AS (
    SELECT customer_id, feed, run_at, field_name, {_JSON_TYPES_AGG} AS kinds FROM fields GROUP BY ALL),
steps AS (
    SELECT *, lag(run_at) OVER (PARTITION BY customer_id, feed ORDER BY run_at) AS previous_run_at
    FROM (SELECT DISTINCT customer_id, feed, run_at FROM records)
    QUALIFY previous_run_at IS NOT NULL),
earlier AS (
    SELECT s.*, field_name, kinds AS old_types FROM steps s JOIN typed t
    ON s.customer_id = t.customer_id AND s.feed = t.feed AND s.previous_run_at = t.run_at),
later AS (
    SELECT steps.*, field_name, kinds AS new_types
    FROM steps JOIN typed USING (customer_id, feed, run_at))
SELECT customer_id, feed, run_at, field_name, previous_run_at,
    CASE WHEN old_types IS NULL THEN 'added' WHEN new_types IS NULL THEN 'removed'
        ELSE 'retyped' END AS change_type, old_types, new_types
FROM earlier FULL JOIN later USING (customer_id, feed, run_at, previous_run_at, field_name)
WHERE coalesce(old_types != new_types AND '' NOT IN (old_types, new_types), true)
    OR old_types IS NULL OR new_types IS NULL
"""

FIRST_RECORD_KEYS_SQL = f"""
WITH {PAGES_CTE}
SELECT customer_id, run_at, feed, http_status,
    CASE WHEN NOT good OR http_status != 200 THEN 'error' WHEN len(items) = 0 THEN 'no_data'
        ELSE 'ok' END AS outcome,
    CASE WHEN outcome = 'ok' THEN json_keys(items[1]) END AS field_names
FROM responses WHERE page_no = 1
QUALIFY row_number() OVER (PARTITION BY customer_id, run_at, feed ORDER BY response_id) = 1
"""

PAGE_OVERLAP_DUPLICATES_SQL = f"""
WITH {PAGES_CTE},
contents AS (
    SELECT customer_id, run_at, feed, page_no, record_pos,
        list_sort(list(node.fullkey || ' ' || node.type || coalesce(node.atom::VARCHAR, '')))
            AS content
    FROM records, json_tree(record) AS node GROUP BY ALL),
marked AS (
    SELECT *, EXISTS (
        SELECT 1 FROM contents e
        WHERE e.customer_id = c.customer_id AND e.run_at = c.run_at AND e.feed = c.feed
            AND e.page_no = c.page_no - 1 AND e.content = c.content) AS repeated
    FROM contents c)
SELECT customer_id, run_at, feed, page_no, count(*) AS record_count,
    count(*) FILTER (repeated) AS repeated_count,
    min(record_pos) FILTER (repeated) AS first_repeated_pos
FROM marked GROUP BY ALL HAVING repeated_count > 0
"""


def _landed_field_sql(column: str) -> str:
    feeds = [name for name, feed in FEEDS.items() if column in feed.columns]
    value = (
        extract_id(json_key(column))
        if is_id_column(column)
        else f"record ->> '{json_key(column)}'"
    )
    return f"CASE WHEN feed IN {feeds} THEN {value} END AS {column}"


_LANDED_FIELDS = dict.fromkeys(
    column for feed in FEEDS.values() for column in feed.columns
)

# Without arrival_no, whose values are not fixed.
LATEST_COMPLETE_RECORDS_SQL = f"""
WITH {PAGES_CTE},
complete AS (
    SELECT customer_id, run_at FROM ({EXTRACT_SUMMARY_SQL})
    WHERE feed IN {list(FEEDS)} AND pages_ignored = 0
        AND (stop_reason = 'last_page' OR (stop_reason, stop_page) = ('empty_page', 1))
    GROUP BY ALL HAVING count(*) = 7
    INTERSECT
    SELECT customer_id, run_at FROM kept
    WHERE feed = 'hardware' AND list_contains(json_keys(record), 'serialNumber')),
latest AS (SELECT customer_id, max(run_at) AS run_at FROM complete GROUP BY ALL)
SELECT feed, customer_id, record_no, run_at, {", ".join(map(_landed_field_sql, _LANDED_FIELDS))},
    fetched_at
FROM kept JOIN latest USING (customer_id, run_at)
JOIN good_pages USING (customer_id, run_at, feed, page_no)
QUALIFY feed NOT LIKE '%bulletins' OR 1 = rank() OVER (
    PARTITION BY feed, security_advisory_instance_id, hw_eol_instance_id
    ORDER BY run_at DESC, customer_id)
"""

FULLY_READ_FEEDS = f"""(
    SELECT customer_id, run_at, feed FROM ({EXTRACT_SUMMARY_SQL})
    WHERE stop_reason = 'last_page' AND pages_ignored = 0)"""
