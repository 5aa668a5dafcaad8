"""What the audits compute, stated plainly in DuckDB SQL. The tests compare the two."""

from fleetledger.functions.sql import (
    NORMALIZED_SERIAL,
    UNIT_BULLETINS,
    parse_date_sql,
    first_row_per_key_sql,
)
from fleetledger.plans.reports.sql import (
    ASSET_REPORT_SQL,
    ASSET_REPORT_STRICT_KEYS_SQL,
    JOIN_BRIDGE_SQL,
)


def _orphans_sql(source: str, target: str, key: str) -> str:
    same_customer = (
        "true" if target.endswith("bulletins") else "t.customer_id = s.customer_id"
    )
    return f"""
    SELECT '{source}' AS source_feed, '{target}' AS target_feed, arrival_no, customer_id,
        {key}::VARCHAR AS key_value, if({key} IS NULL, 'null_key', 'no_match') AS reason
    FROM {source} s
        WHERE NOT EXISTS (FROM {target} t WHERE {same_customer} AND t.{key} = s.{key})"""


ORPHAN_RECORDS_SQL = " UNION ALL ".join(
    [
        _orphans_sql("hardware", "network_elements", "ne_instance_id"),
        _orphans_sql("network_elements", "hardware", "ne_instance_id"),
        _orphans_sql("advisories", "hardware", "ne_instance_id"),
        _orphans_sql("coverage", "hardware", "serial_number"),
        _orphans_sql("eol_notices", "hardware", "hw_instance_id"),
        _orphans_sql(
            "advisories", "advisory_bulletins", "security_advisory_instance_id"
        ),
        _orphans_sql("eol_notices", "eol_bulletins", "hw_eol_instance_id"),
    ]
)

BRIDGE_CONFLICTS_SQL = """
SELECT customer_id, c.ne_instance_id, serial_number,
    CASE WHEN count(h.ne_instance_id) > 0 THEN 'moved' WHEN count(h.arrival_no) > 0 THEN 'unplaced'
        ELSE 'unknown_serial' END AS kind,
    arg_min(h.ne_instance_id, h.arrival_no) AS hardware_ne_instance_id,
    count(DISTINCT c.arrival_no) AS line_count
FROM coverage c LEFT JOIN hardware h USING (customer_id, serial_number)
WHERE c.ne_instance_id IS NOT NULL AND serial_number IS NOT NULL
GROUP BY ALL HAVING count(*) FILTER (h.ne_instance_id = c.ne_instance_id) = 0
"""

REPORT_DISAGREEMENTS_SQL = f"""
WITH reached AS (
    SELECT arrival_no, customer_id, serial_number, direct,
        coalesce(list(bridged_ne_instance_id) FILTER (bridged_ne_instance_id IS NOT NULL),
            []) AS bridged
    FROM hardware
    LEFT JOIN (SELECT DISTINCT customer_id, ne_instance_id, ne_instance_id AS direct
        FROM network_elements)
        USING (customer_id, ne_instance_id)
    LEFT JOIN ({JOIN_BRIDGE_SQL}) USING (customer_id, serial_number)
    GROUP BY ALL)
SELECT arrival_no, customer_id, serial_number, direct AS direct_ne_instance_id,
    len(bridged) AS bridged_count, list_min(bridged) AS lowest_bridged_id,
    CASE WHEN len(bridged) = 0 THEN 'direct_only' WHEN direct IS NULL THEN 'bridge_only'
        WHEN list_contains(bridged, direct) THEN 'extra_elements' ELSE 'different' END AS kind
FROM reached WHERE bridged != if(direct IS NULL, [], [direct])
"""


def _discarded_values_sql(feed: str, key: str, columns: str) -> str:
    return " UNION ALL ".join(f"""
        SELECT '{feed}' AS feed, d.arrival_no, '{column}' AS column_name, customer_id,
            {key}::VARCHAR AS key_value, k.arrival_no AS kept_arrival_no,
            k.{column}::VARCHAR AS kept_value, d.{column}::VARCHAR AS discarded_value
        FROM {feed} d JOIN {first_row_per_key_sql(feed, f"customer_id, {key}")} k USING (customer_id, {key})
        WHERE d.{column} IS DISTINCT FROM k.{column}""" for column in columns.split())


_ELEMENT_FIELDS = (
    "ip_address hostname sys_name sw_type sw_version collector_id sys_location"
)
_COVERAGE_FIELDS = """ne_instance_id contract_number coverage_end_date coverage_status
    service_level service_program"""

DUPLICATE_KEY_CONFLICTS_SQL = " UNION ALL ".join(
    [
        _discarded_values_sql("network_elements", "ne_instance_id", _ELEMENT_FIELDS),
        _discarded_values_sql("coverage", "serial_number", _COVERAGE_FIELDS),
        _discarded_values_sql("eol_notices", "hw_instance_id", "hw_eol_instance_id"),
    ]
)

DUPLICATE_SERIALS_SQL = f"""
SELECT {NORMALIZED_SERIAL} AS serial, count(DISTINCT (customer_id, hw_instance_id)) AS unit_count,
    count(DISTINCT customer_id) AS customer_count, count(DISTINCT serial_number) AS spelling_count,
    count(DISTINCT nullif(base_pid, '')) AS product_count, min(arrival_no) AS first_arrival_no
FROM hardware WHERE serial IS NOT NULL AND hw_instance_id IS NOT NULL
GROUP BY serial HAVING unit_count > 1
"""

IP_ADDRESS_CONFLICTS_SQL = """
SELECT customer_id, ip_address, count(DISTINCT ne_instance_id) AS element_count,
    min(ne_instance_id) AS lowest_ne_instance_id, max(ne_instance_id) AS highest_ne_instance_id,
    count(DISTINCT collector_id) AS collector_count
FROM (SELECT * REPLACE (lower(trim(ip_address, ' ')) AS ip_address) FROM network_elements)
WHERE ne_instance_id IS NOT NULL AND (contains(ip_address, ':') OR (
    regexp_full_match(ip_address, '[0-9]{1,3}([.][0-9]{1,3}){3}') AND ip_address != '0.0.0.0'
    AND list_max(TRY_CAST(string_split(ip_address, '.') AS INTEGER[])) <= 255))
GROUP BY ALL HAVING element_count > 1
"""

_FIRST_NON_BLANK_VALUES = ", ".join(
    f"arg_min({field}, arrival_no) FILTER (trim({field}, ' ') != '') AS {field}"
    for field in _ELEMENT_FIELDS.split()
)
_RECOVERED_FIELD_COUNT = " + ".join(
    f"(g.{field} IS NOT NULL AND g.{field} IS DISTINCT FROM f.{field})::INTEGER"
    for field in _ELEMENT_FIELDS.split()
)

ELEMENT_GOLDEN_RECORD_SQL = f"""
SELECT g.*, {_RECOVERED_FIELD_COUNT} AS recovered_fields
FROM (SELECT customer_id, ne_instance_id, {_FIRST_NON_BLANK_VALUES}, count(*) AS row_count
    FROM network_elements GROUP BY customer_id, ne_instance_id) g
JOIN {first_row_per_key_sql("network_elements", "customer_id, ne_instance_id")} f
    USING (customer_id, ne_instance_id)
"""


def _unpivot_sql(report: str) -> str:
    return f"""(UNPIVOT ({report}) ON COLUMNS(* EXCLUDE (arrival_no, customer_id))
    INTO NAME column_name VALUE cell)"""


REPORT_COMPLETENESS_SQL = f"""
SELECT customer_id, column_name, count(*) AS row_count, count(nullif(cell, '')) AS filled_count,
    count(DISTINCT nullif(cell, '')) AS distinct_count, filled_count / row_count AS filled_share
FROM {_unpivot_sql(ASSET_REPORT_SQL)}
GROUP BY customer_id, column_name
"""

NULL_KEY_EFFECTS_SQL = f"""
SELECT arrival_no, customer_id, column_name, a.cell AS shown_value, b.cell AS strict_value
FROM {_unpivot_sql(ASSET_REPORT_SQL)} a
JOIN {_unpivot_sql(ASSET_REPORT_STRICT_KEYS_SQL)} b USING (arrival_no, customer_id, column_name)
WHERE a.cell != b.cell
"""

ADVISORY_COUNT_INFLATION_SQL = """
WITH weighed AS (
    SELECT *,
        greatest(1, (SELECT count(*) FROM advisory_bulletins b
            WHERE b.security_advisory_instance_id
                IS NOT DISTINCT FROM a.security_advisory_instance_id)
        ) AS weight,
        (SELECT count(*) FROM hardware h
            WHERE h.customer_id = a.customer_id AND h.ne_instance_id = a.ne_instance_id) AS units
    FROM advisories a WHERE ne_instance_id IS NOT NULL)
SELECT customer_id,
    count(DISTINCT (ne_instance_id, security_advisory_instance_id))
        FILTER (security_advisory_instance_id IS NOT NULL) AS distinct_findings,
    count(*) AS feed_rows, sum(weight)::BIGINT AS joined_rows,
    sum(weight * units)::BIGINT AS report_sum,
    report_sum / nullif(distinct_findings, 0) AS inflation
FROM weighed GROUP BY customer_id
"""

LIFECYCLE_DATE_MISMATCHES_SQL = f"""
WITH units AS (FROM hardware LEFT JOIN {UNIT_BULLETINS} USING (customer_id, hw_instance_id)),
compared AS (
    SELECT arrival_no, 'support' AS milestone, customer_id, hw_instance_id,
        {parse_date_sql("ldos_date")} AS hardware_date, {parse_date_sql("last_date_of_support")} AS bulletin_date
    FROM units
    UNION ALL
    SELECT arrival_no, 'maintenance', customer_id, hw_instance_id,
        {parse_date_sql("eosm_date")}, {parse_date_sql("eo_sw_maintenance_releases_date")}
    FROM units)
SELECT *, (bulletin_date - hardware_date)::INTEGER AS days_apart
FROM compared WHERE hardware_date IS DISTINCT FROM bulletin_date
"""
