"""What the history jobs compute, stated plainly in DuckDB SQL. The tests compare the two."""

from fleetledger.functions.sql import IS_ACTIVE, parse_date_sql, first_row_per_key_sql
from fleetledger.plans.extract.sql import FULLY_READ_FEEDS
from fleetledger.plans.reports.sql import (
    ASSET_REPORT_FROM_PAGES_SQL,
    OPTIONAL_ENRICHMENT_SQL,
)
from fleetledger.sources.sql import PAGES_CTE, extract_id

_UNIT_RECORDS_CTE = f"""
unit_records AS (
    SELECT *, {extract_id("hwInstanceId")} AS hw_instance_id, {extract_id("neInstanceId")} AS ne_instance_id,
        record ->> 'serialNumber' AS serial_number, record ->> 'productId' AS product_id,
        record ->> 'productFamily' AS product_family, record ->> 'productType' AS product_type
    FROM records WHERE feed = 'hardware' AND hw_instance_id IS NOT NULL)
"""
_STATE = "struct_pack(ne_instance_id, serial_number, product_id, product_family, product_type)"

HARDWARE_UPSERT_SQL = f"""
WITH {PAGES_CTE}, {_UNIT_RECORDS_CTE},
starting AS (
    SELECT customer_id, hw_instance_id, {_STATE} AS earlier
    FROM {first_row_per_key_sql("hardware WHERE hw_instance_id IS NOT NULL", "customer_id, hw_instance_id")}),
winners AS (
    SELECT customer_id, hw_instance_id, run_at, {_STATE} AS later
    FROM unit_records QUALIFY row_number() OVER (
        PARTITION BY customer_id, hw_instance_id ORDER BY run_at DESC, page_no, record_pos) = 1)
SELECT customer_id, hw_instance_id, unnest(coalesce(later, earlier)), run_at AS last_run_at,
    CASE WHEN later IS NULL THEN 'not_seen' WHEN earlier IS NULL THEN 'inserted'
        WHEN earlier IS DISTINCT FROM later THEN 'updated' ELSE 'unchanged' END AS outcome
FROM starting FULL JOIN winners USING (customer_id, hw_instance_id)
"""

SNAPSHOT_DIFF_SQL = f"""
WITH {PAGES_CTE}, {_UNIT_RECORDS_CTE},
units AS (
    FROM {first_row_per_key_sql("unit_records", "customer_id, run_at, hw_instance_id", "page_no, record_pos")}
    JOIN snapshots USING (customer_id, run_at, feed)),
earlier AS (
    SELECT * REPLACE (run_at AS previous_run_at, next_run_at AS run_at)
    FROM units WHERE next_run_at IS NOT NULL),
later AS (FROM units WHERE previous_run_at IS NOT NULL)
SELECT customer_id, run_at, hw_instance_id, previous_run_at,
    CASE WHEN o.feed IS NULL THEN 'added' WHEN n.feed IS NULL THEN 'removed'
        ELSE 'changed' END AS change_type,
    o.serial_number AS old_serial_number, n.serial_number AS new_serial_number,
    o.product_id AS old_product_id, n.product_id AS new_product_id,
    o.ne_instance_id AS old_ne_instance_id, n.ne_instance_id AS new_ne_instance_id
FROM earlier o FULL JOIN later n USING (customer_id, run_at, previous_run_at, hw_instance_id)
WHERE (o.feed, o.serial_number, o.product_id, o.ne_instance_id)
    IS DISTINCT FROM (n.feed, n.serial_number, n.product_id, n.ne_instance_id)
"""

COVERAGE_REFRESH_SQL = f"""
WITH {PAGES_CTE},
replacements AS (
    SELECT customer_id, feed, max(run_at) AS run_at
    FROM records JOIN snapshots USING (customer_id, run_at, feed)
    WHERE feed = 'coverage' AND list_contains(json_keys(record), 'serialNumber') GROUP BY ALL)
SELECT customer_id,
    row_number() OVER (PARTITION BY customer_id ORDER BY page_no, record_pos) AS line_no,
    run_at AS source_run_at, record ->> 'serialNumber' AS serial_number,
    record ->> 'contractNumber' AS contract_number,
    record ->> 'coverageEndDate' AS coverage_end_date,
    record ->> 'coverageStatus' AS coverage_status
FROM records JOIN replacements USING (customer_id, run_at, feed)
UNION ALL
SELECT customer_id, arrival_no, NULL, serial_number, contract_number, coverage_end_date,
    coverage_status
FROM coverage WHERE customer_id NOT IN (SELECT customer_id FROM replacements)
"""

_ELEMENT_STATES_CTE = f"""
states AS (
    SELECT *, {extract_id("neInstanceId")} AS ne_instance_id, record ->> 'hostname' AS hostname,
        record ->> 'ipAddress' AS ip_address, record ->> 'swType' AS sw_type,
        record ->> 'swVersion' AS sw_version
    FROM records JOIN snapshots USING (customer_id, run_at, feed)
    WHERE feed = 'network_elements' AND ne_instance_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, run_at, ne_instance_id ORDER BY page_no, record_pos) = 1)
"""

SOFTWARE_UPGRADE_PATHS_SQL = f"""
WITH {PAGES_CTE}, {_ELEMENT_STATES_CTE},
numbered AS (
    SELECT *, regexp_extract_all(sw_version, '[0-9]+')::HUGEINT[] AS numbers
    FROM states WHERE len(numbers) > 0)
SELECT sw_type, o.sw_version AS from_version, n.sw_version AS to_version, count(*) AS move_count,
    count(DISTINCT customer_id) AS customer_count, n.numbers > o.numbers AS is_upgrade
FROM numbered o JOIN numbered n USING (customer_id, ne_instance_id, sw_type)
WHERE n.snapshot_no = o.snapshot_no + 1 AND n.numbers != o.numbers GROUP BY ALL
"""

ELEMENT_HISTORY_SQL = f"""
WITH {PAGES_CTE}, {_ELEMENT_STATES_CTE},
stretches AS (
    SELECT *, snapshot_no - row_number() OVER (
        PARTITION BY customer_id, ne_instance_id, hostname, ip_address, sw_version ORDER BY run_at
    ) AS stretch
    FROM states)
SELECT customer_id, ne_instance_id, min(run_at) AS valid_from,
    arg_max_null(next_run_at, run_at) AS valid_to,
    (row_number() OVER (PARTITION BY customer_id, ne_instance_id ORDER BY min(run_at)))::INTEGER
        AS version_no,
    hostname, ip_address, sw_version
FROM stretches GROUP BY customer_id, ne_instance_id, hostname, ip_address, sw_version, stretch
"""

ADVISORY_REMEDIATION_TIMES_SQL = f"""
WITH {PAGES_CTE},
sightings AS (
    SELECT DISTINCT customer_id, run_at, next_run_at, snapshot_no,
        {extract_id("neInstanceId")} AS element,
        {extract_id("securityAdvisoryInstanceId")} AS advisory
    FROM records JOIN snapshots USING (customer_id, run_at, feed)
    WHERE feed = 'advisories' AND element IS NOT NULL AND advisory IS NOT NULL),
spells AS (
    SELECT customer_id, advisory, min(run_at) AS opened,
        arg_max_null(next_run_at, run_at) AS closed,
        row_number() OVER (PARTITION BY customer_id, element, advisory ORDER BY stretch) AS spell_no
    FROM (SELECT *, snapshot_no - row_number() OVER (
        PARTITION BY customer_id, element, advisory ORDER BY run_at) AS stretch FROM sightings)
    GROUP BY customer_id, element, advisory, stretch)
SELECT customer_id, advisory AS security_advisory_instance_id,
    count(*) - count(closed) AS open_count, count(closed) AS closed_count,
    count(*) FILTER (spell_no > 1) AS reopened_count,
    avg(epoch(closed) - epoch(opened)) / 86400 AS mean_days_to_close
FROM spells GROUP BY ALL
"""

FLEET_HEALTH_TREND_SQL = f"""
WITH measures(measure, lookup, needed) AS (VALUES
    ('covered', 'coverage', ['hardware', 'coverage']),
    ('critical', 'advisories', ['hardware', 'advisories', 'advisory_bulletins']),
    ('unsupported', 'eol_notices', ['hardware', 'eol_notices', 'eol_bulletins'])),
whole AS (SELECT customer_id, run_at, list(feed) AS feeds FROM {FULLY_READ_FEEDS} GROUP BY ALL),
shares AS (
    SELECT customer_id, run_at, measure, count(*) AS unit_count,
        count(*) FILTER (CASE measure
            WHEN 'covered' THEN {IS_ACTIVE}
            WHEN 'critical' THEN critical_security_advisories NOT IN ('', '0')
            ELSE {parse_date_sql("last_date_of_support")} < run_at::DATE END) AS hit_count,
        hit_count / unit_count AS hit_share
    FROM ({ASSET_REPORT_FROM_PAGES_SQL})
    JOIN ({OPTIONAL_ENRICHMENT_SQL}) USING (customer_id, run_at)
    JOIN whole USING (customer_id, run_at)
    JOIN measures ON list_has_all(feeds, needed) AND lookup NOT IN split(skipped_feeds, ',')
    GROUP BY customer_id, run_at, measure)
SELECT *, lag(run_at) OVER in_time AS previous_run_at, lag(hit_share) OVER in_time AS previous_share
FROM shares WINDOW in_time AS (PARTITION BY customer_id, measure ORDER BY run_at)
"""
