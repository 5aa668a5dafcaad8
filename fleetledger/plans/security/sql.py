"""What the security jobs compute, stated plainly in DuckDB SQL. The tests compare the two."""

from fleetledger.functions.sql import (
    DEVICE_NAME,
    ELEMENTS,
    FINDINGS,
    IS_CRITICAL,
    first_row_per_key_sql,
)

_FIRST_BULLETINS = first_row_per_key_sql(
    "advisory_bulletins", "security_advisory_instance_id"
)

CRITICAL_ADVISORIES_SQL = f"""
SELECT a.arrival_no, b.arrival_no AS bulletin_arrival_no, customer_id, ne_instance_id,
    a.security_advisory_instance_id, {DEVICE_NAME} AS name, ip_address, sw_version
FROM advisories a
JOIN advisory_bulletins b
    ON a.security_advisory_instance_id IS NOT DISTINCT FROM b.security_advisory_instance_id
LEFT JOIN {ELEMENTS} USING (customer_id, ne_instance_id)
WHERE security_impact_rating = 'Critical' AND ne_instance_id IS NOT NULL
"""

TOP_EXPOSED_ELEMENTS_SQL = f"""
WITH counts AS (
    SELECT customer_id, ne_instance_id, count(*) FILTER ({IS_CRITICAL}) AS critical_count,
        count(*) AS advisory_count
    FROM {FINDINGS} GROUP BY customer_id, ne_instance_id)
SELECT customer_id,
    (row_number() OVER (PARTITION BY customer_id
        ORDER BY critical_count DESC, advisory_count DESC, ne_instance_id))::INTEGER
            AS exposure_rank,
    ne_instance_id, {DEVICE_NAME} AS name, ip_address, critical_count, advisory_count
FROM counts LEFT JOIN {ELEMENTS} USING (customer_id, ne_instance_id)
QUALIFY exposure_rank <= 10
"""

SITE_SEVERITY_MATRIX_SQL = rf"""
SELECT customer_id,
    lower(trim(regexp_replace(coalesce(sys_location, ''), '[ \t\r\n]+', ' ', 'g'), ' ')) AS site,
    count(DISTINCT ne_instance_id) AS element_count,
    count(DISTINCT ne_instance_id) FILTER (security_advisory_instance_id IS NOT NULL)
        AS exposed_count,
    count(*) FILTER (security_impact_rating = 'Critical') AS critical_count,
    count(*) FILTER (security_impact_rating = 'High') AS high_count,
    count(*) FILTER (security_impact_rating = 'Medium') AS medium_count,
    count(*) FILTER (security_impact_rating = 'Low') AS low_count,
    count(security_advisory_instance_id) - critical_count - high_count - medium_count - low_count
        AS other_count
FROM {ELEMENTS}
LEFT JOIN {FINDINGS} USING (customer_id, ne_instance_id)
LEFT JOIN {_FIRST_BULLETINS} USING (security_advisory_instance_id)
GROUP BY customer_id, site
"""

ADVISORY_REACH_SQL = f"""
WITH per_customer AS (
    SELECT security_advisory_instance_id, customer_id, count(DISTINCT ne_instance_id) AS elements,
        count(DISTINCT hw_instance_id) AS units
    FROM advisories LEFT JOIN hardware USING (customer_id, ne_instance_id)
    WHERE security_advisory_instance_id IS NOT NULL GROUP BY ALL)
SELECT security_advisory_instance_id, security_impact_rating AS rating, count(*) AS customer_count,
    sum(elements)::BIGINT AS element_count, sum(units)::BIGINT AS unit_count,
    first(customer_id ORDER BY elements DESC, customer_id) FILTER (elements > 0) AS top_customer_id
FROM per_customer LEFT JOIN {_FIRST_BULLETINS} USING (security_advisory_instance_id) GROUP BY ALL
"""

SOFTWARE_RELEASE_LAG_SQL = f"""
SELECT customer_id, ne_instance_id, sw_type, sw_version,
    dense_rank() OVER (PARTITION BY sw_type ORDER BY numbers DESC) - 1 AS releases_behind,
    dense_rank() OVER (PARTITION BY customer_id,
        sw_type ORDER BY numbers DESC) - 1 AS own_releases_behind
FROM (SELECT *, regexp_extract_all(sw_version, '[0-9]+')::HUGEINT[] AS numbers FROM {ELEMENTS})
WHERE sw_type IS NOT NULL AND len(numbers) > 0
"""

PATCH_CAMPAIGN_COVER_SQL = f"""
WITH RECURSIVE exposed AS (
    SELECT list(security_advisory_instance_id) AS ids FROM {FINDINGS} WHERE {IS_CRITICAL}
    GROUP BY customer_id, ne_instance_id),
campaigns(picks, newly_reached, total_reached) AS (
    SELECT []::BIGINT[], 0::BIGINT, 0::BIGINT
    UNION ALL
    SELECT * FROM (
        SELECT list_append(picks, id), count(*), total_reached + count(*)
        FROM (SELECT picks, total_reached, unnest(ids) AS id
            FROM campaigns JOIN exposed ON NOT list_has_any(ids, picks) WHERE len(picks) < 20)
        GROUP BY picks, total_reached, id ORDER BY count(*) DESC, id LIMIT 1))
SELECT len(picks)::INTEGER AS round_no, picks[-1] AS security_advisory_instance_id, newly_reached,
    total_reached, total_reached / (SELECT count(*) FROM exposed) AS reached_share
FROM campaigns WHERE len(picks) > 0
"""

ADVISORY_ASSOCIATION_RULES_SQL = f"""
WITH members AS (
    SELECT customer_id, ne_instance_id, security_advisory_instance_id AS id,
        count(*) OVER (PARTITION BY security_advisory_instance_id) AS baskets,
        count(DISTINCT (customer_id, ne_instance_id)) OVER () AS total
    FROM {FINDINGS})
SELECT a.id AS antecedent_id, c.id AS consequent_id, count(*) AS pair_count,
    pair_count / a.total AS support, pair_count / a.baskets AS confidence,
    confidence / (c.baskets / a.total) AS lift
FROM members a JOIN members c USING (customer_id, ne_instance_id) WHERE a.id != c.id
GROUP BY a.id, c.id, a.total, a.baskets, c.baskets
HAVING pair_count >= 2 AND support >= 0.002 AND confidence >= 0.5
"""

UPGRADE_TARGETS_SQL = f"""
WITH scanned AS (
    SELECT customer_id, ne_instance_id, sw_type, sw_version, releases_behind,
        coalesce(list(security_advisory_instance_id) FILTER (is_critical), []) AS critical
    FROM ({SOFTWARE_RELEASE_LAG_SQL})
    JOIN (SELECT *, {IS_CRITICAL} AS is_critical FROM {FINDINGS})
        USING (customer_id, ne_instance_id)
    GROUP BY ALL),
releases AS (
    SELECT sw_type, releases_behind, min(sw_version) AS target_version, count(*) AS evidence_count,
        list_distinct(flatten(list(critical))) AS found
    FROM scanned GROUP BY ALL)
SELECT customer_id, ne_instance_id, s.sw_type, sw_version, len(critical) AS critical_count,
    target_version, evidence_count, len(found) AS target_critical_count
FROM scanned s LEFT JOIN releases r ON s.sw_type = r.sw_type
    AND r.releases_behind < s.releases_behind AND NOT list_has_any(found, critical)
WHERE len(critical) > 0
QUALIFY row_number() OVER (
    PARTITION BY customer_id, ne_instance_id ORDER BY r.releases_behind DESC) = 1
"""
