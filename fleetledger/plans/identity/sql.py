"""What the identity jobs compute, stated plainly in DuckDB SQL. The tests compare the two."""

from fleetledger.functions.sql import NORMALIZED_SERIAL

_LINKS_CTE = f"""
sightings AS (
    SELECT DISTINCT customer_id, {NORMALIZED_SERIAL} AS serial, ne_instance_id
    FROM (FROM hardware UNION ALL BY NAME FROM coverage) WHERE serial IS NOT NULL),
links AS (FROM sightings WHERE ne_instance_id IS NOT NULL),
neighbours AS (
    SELECT DISTINCT customer_id, a.ne_instance_id, b.ne_instance_id AS neighbour
    FROM links a JOIN links b USING (customer_id, serial))
"""

ASSET_IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE {_LINKS_CTE},
reachable(customer_id, origin, ne_instance_id) AS (
    SELECT customer_id, ne_instance_id, ne_instance_id FROM links
    UNION
    SELECT customer_id, origin, neighbour FROM reachable JOIN neighbours
        USING (customer_id, ne_instance_id)),
labelled AS (SELECT customer_id, ne_instance_id, min(origin) AS cluster_id FROM reachable
    GROUP BY ALL)
SELECT customer_id, ne_instance_id, cluster_id, element_count, serial_count
FROM labelled JOIN (
    SELECT customer_id, cluster_id, count(DISTINCT ne_instance_id) AS element_count,
        count(DISTINCT serial) AS serial_count
    FROM labelled JOIN links USING (customer_id, ne_instance_id) GROUP BY ALL
) USING (customer_id, cluster_id)
"""

TRANSITIVE_BRIDGE_SQL = f"""
WITH RECURSIVE {_LINKS_CTE},
nearest(customer_id, ne_instance_id, origin, links) USING KEY (customer_id, ne_instance_id) AS (
    SELECT DISTINCT customer_id, ne_instance_id, ne_instance_id, 1
    FROM network_elements WHERE ne_instance_id IS NOT NULL
    UNION ALL
    SELECT n.customer_id, neighbour, min(origin), min(links) + 2
    FROM nearest JOIN neighbours n USING (customer_id, ne_instance_id)
    ANTI JOIN recurring.nearest seen
        ON seen.customer_id = n.customer_id AND seen.ne_instance_id = n.neighbour
    GROUP BY ALL)
SELECT customer_id, serial, first(origin ORDER BY links NULLS LAST, origin) AS ne_instance_id,
    min(links) AS link_count
FROM sightings LEFT JOIN nearest USING (customer_id, ne_instance_id) GROUP BY customer_id, serial
"""


def _unmatched_serials_sql(feed: str, other: str) -> str:
    return f"""(
    SELECT DISTINCT customer_id, serial_number, {NORMALIZED_SERIAL} AS serial
    FROM {feed} ANTI JOIN {other} USING (customer_id, serial_number))"""


FUZZY_SERIAL_MATCHES_SQL = f"""
SELECT customer_id, c.serial_number AS coverage_serial, h.serial_number AS hardware_serial,
    levenshtein(c.serial, h.serial)::INTEGER AS edit_distance,
    count(*) OVER (PARTITION BY customer_id, c.serial_number) AS candidate_count
FROM {_unmatched_serials_sql("coverage", "hardware")} c JOIN {_unmatched_serials_sql("hardware", "coverage")} h
    USING (customer_id)
WHERE levenshtein(c.serial, h.serial) <= 1
"""
