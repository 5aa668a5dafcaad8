"""What the support jobs compute, stated plainly in DuckDB SQL. The tests compare the two."""

from fleetledger.functions.sql import (
    FINDINGS,
    IS_ACTIVE,
    IS_CRITICAL,
    NORMALIZED_SERIAL,
    UNIT_BULLETINS,
    parse_date_sql,
    first_row_per_key_sql,
)
from fleetledger.plans.extract.sql import FULLY_READ_FEEDS
from fleetledger.sources.sql import PAGES_CTE, extract_id

_CLEAN_COVERAGE_CTE = f"""
lines AS (
    SELECT *, {NORMALIZED_SERIAL} AS serial, {parse_date_sql("coverage_end_date")} AS end_date, {IS_ACTIVE} AS active
    FROM coverage),
units AS (SELECT *, {NORMALIZED_SERIAL} AS serial FROM hardware)
"""

UNCOVERED_ASSETS_SQL = f"""
WITH {_CLEAN_COVERAGE_CTE}
SELECT u.arrival_no, customer_id, u.serial_number, product_id,
    CASE WHEN count(u.serial) = 0 THEN 'no_serial' WHEN count(l.arrival_no) = 0 THEN 'no_contract'
        ELSE 'not_in_force' END AS reason,
    max(end_date) AS last_end_date
FROM units u LEFT JOIN lines l USING (customer_id, serial)
GROUP BY ALL HAVING count(*) FILTER (active AND coalesce(end_date >= DATE '2026-01-01', true)) = 0
"""

COVERAGE_ROLLUP_SQL = f"""
WITH {_CLEAN_COVERAGE_CTE},
marked AS (
    SELECT customer_id, coalesce(product_family, '') AS product_family,
        coalesce(product_type, '') AS product_type,
        EXISTS (FROM lines l WHERE l.customer_id = u.customer_id AND l.serial = u.serial AND active)
            AS covered
    FROM units u)
SELECT (3 - grouping(customer_id) - grouping(product_family) - grouping(product_type))::INTEGER
    AS depth,
    customer_id, product_family, product_type, count(*) AS unit_count,
    count(*) FILTER (covered) AS covered_count, covered_count / unit_count AS covered_share
FROM marked GROUP BY ROLLUP (customer_id, product_family, product_type) HAVING count(*) > 0
"""

CONTRACT_RENEWAL_CALENDAR_SQL = f"""
WITH {_CLEAN_COVERAGE_CTE},
due AS (
    SELECT *, date_trunc('month', end_date)::DATE AS end_month,
        EXISTS (FROM lines l WHERE l.customer_id = d.customer_id AND l.serial = d.serial
            AND l.end_date > last_day(d.end_date)) AS renewed
    FROM lines d WHERE serial IS NOT NULL AND contract_number IS NOT NULL AND year(end_date) = 2026)
SELECT customer_id, contract_number, end_month, count(DISTINCT serial) AS serial_count,
    count(DISTINCT serial) FILTER (renewed) AS renewed_count,
    serial_count - renewed_count AS open_count, min(end_date) AS first_end_date
FROM due GROUP BY customer_id, contract_number, end_month
"""

SUPERSEDED_CONTRACTS_SQL = f"""
WITH {_CLEAN_COVERAGE_CTE}
SELECT customer_id, serial_number,
    s.contract_number AS shown_contract, s.coverage_status AS shown_status,
    s.end_date AS shown_end_date,
    b.contract_number AS best_contract, b.coverage_status AS best_status,
    b.end_date AS best_end_date
FROM {first_row_per_key_sql("lines", "customer_id, serial_number")} s
JOIN {first_row_per_key_sql("lines", "customer_id, serial_number", "end_date DESC NULLS LAST, arrival_no")} b
    USING (customer_id, serial_number)
WHERE s.arrival_no != b.arrival_no
"""

COVERAGE_BEYOND_SUPPORT_SQL = f"""
WITH {_CLEAN_COVERAGE_CTE},
excesses AS (
    SELECT customer_id, contract_number, serial, max(end_date - {parse_date_sql("ldos_date")}) AS excess
    FROM lines JOIN {first_row_per_key_sql("units", "customer_id, serial")} USING (customer_id, serial)
    WHERE active AND contract_number IS NOT NULL AND end_date != DATE '9999-12-31' GROUP BY ALL)
SELECT customer_id, contract_number, count(*) AS serial_count, sum(excess)::BIGINT AS excess_days,
    max(excess)::INTEGER AS max_excess_days
FROM excesses WHERE excess > 0 GROUP BY ALL
"""

_DEDUPLICATED_UNITS = first_row_per_key_sql(
    "hardware WHERE hw_instance_id IS NOT NULL", "customer_id, hw_instance_id"
)
_UNITS_WITH_SUPPORT_END = f"""
    SELECT *, coalesce({parse_date_sql("last_date_of_support")}, {parse_date_sql("ldos_date")}) AS ends
    FROM {_DEDUPLICATED_UNITS} LEFT JOIN {UNIT_BULLETINS} USING (customer_id, hw_instance_id)"""

DEVICE_SUPPORT_ENDS_SQL = f"""
SELECT customer_id, ne_instance_id, ends AS support_end, hw_instance_id, product_id,
    count(*) OVER device AS dated_units, max(ends) OVER device AS last_support_end
FROM ({_UNITS_WITH_SUPPORT_END}) WHERE ne_instance_id IS NOT NULL AND ends IS NOT NULL
WINDOW device AS (PARTITION BY customer_id, ne_instance_id)
QUALIFY row_number() OVER (device ORDER BY ends, hw_instance_id) = 1
"""

END_OF_SUPPORT_FORECAST_SQL = f"""
WITH units AS ({_UNITS_WITH_SUPPORT_END}),
quarters AS (
    SELECT *, unnest(range(DATE '2026-01-01', DATE '2031-01-01', INTERVAL 3 MONTH))::DATE
        AS quarter_start
    FROM units)
SELECT customer_id, quarter_start,
    count(*) FILTER (date_trunc('quarter', ends) = quarter_start) AS ending_units,
    count(*) FILTER (ends < quarter_start + INTERVAL 3 MONTH) AS unsupported_units,
    unsupported_units / count(*) AS unsupported_share
FROM quarters GROUP BY customer_id, quarter_start
"""

ASSET_RISK_REGISTER_SQL = f"""
WITH risks AS (
    SELECT arrival_no, customer_id, serial_number,
        (SELECT count(*) FROM {FINDINGS} f WHERE f.customer_id = h.customer_id
            AND f.ne_instance_id = h.ne_instance_id AND {IS_CRITICAL}) AS critical_count,
        NOT EXISTS (FROM coverage c WHERE c.customer_id = h.customer_id
            AND c.serial_number = h.serial_number AND {IS_ACTIVE}) AS no_contract,
        coalesce({parse_date_sql("last_date_of_support")} < DATE '2026-01-01', false) AS past_support
    FROM hardware h LEFT JOIN {UNIT_BULLETINS} USING (customer_id, hw_instance_id)),
counted AS (
    SELECT *, (critical_count > 0)::INTEGER + no_contract::INTEGER + past_support::INTEGER
        AS risk_count
    FROM risks)
SELECT *, row_number() OVER (
    PARTITION BY customer_id ORDER BY risk_count DESC, critical_count DESC, arrival_no) AS risk_rank
FROM counted WHERE risk_count >= 2
"""

RETIRED_SERIAL_CONTRACTS_SQL = f"""
WITH {PAGES_CTE},
seen AS (
    SELECT customer_id, run_at, feed, record_no, {extract_id("hwInstanceId")} AS unit,
        record ->> 'serialNumber' AS serial_number, {NORMALIZED_SERIAL} AS serial,
        record ->> 'contractNumber' AS contract_number,
        record ->> 'coverageStatus' AS coverage_status,
        {parse_date_sql("(record ->> 'coverageEndDate')")} AS end_date
    FROM kept WHERE feed IN ('hardware', 'coverage')),
sound AS (
    SELECT customer_id, run_at
    FROM seen SEMI JOIN {FULLY_READ_FEEDS} USING (customer_id, run_at, feed)
    WHERE serial IS NOT NULL GROUP BY ALL HAVING count(DISTINCT feed) = 2),
latest AS (SELECT customer_id, max(run_at) AS run_at FROM sound GROUP BY ALL),
present AS (FROM seen SEMI JOIN latest USING (customer_id, run_at)),
retired AS (
    SELECT s.customer_id, serial, s.run_at AS last_seen_at, unit
    FROM seen s ANTI JOIN (FROM present WHERE feed = 'hardware') USING (customer_id, serial)
    JOIN latest l ON s.customer_id = l.customer_id AND s.run_at < l.run_at
    WHERE feed = 'hardware'
    QUALIFY row_number() OVER (
        PARTITION BY s.customer_id, serial ORDER BY s.run_at DESC, record_no) = 1),
successors AS (
    SELECT customer_id, unit, arg_min_null(serial, record_no) AS replacement_serial
    FROM present WHERE feed = 'hardware' GROUP BY ALL),
contracts AS (
    SELECT customer_id, serial, contract_number, run_at, max(end_date) AS end_date FROM present
    WHERE feed = 'coverage' AND contract_number IS NOT NULL AND {IS_ACTIVE}
        AND (end_date IS NULL OR end_date >= run_at::DATE)
    GROUP BY ALL)
SELECT customer_id, serial, contract_number, run_at, last_seen_at, end_date, replacement_serial
FROM contracts JOIN retired USING (customer_id, serial)
LEFT JOIN successors USING (customer_id, unit)
"""
