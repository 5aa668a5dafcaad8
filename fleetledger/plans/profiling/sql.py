"""The exact profile, stated plainly in DuckDB SQL. The tests compare the two."""

_ALL_FEED_ROWS = " UNION ALL BY NAME ".join(
    f"SELECT '{feed}' AS feed, * FROM {feed}"
    for feed in """hardware network_elements coverage advisories advisory_bulletins eol_notices
        eol_bulletins""".split()
)
_CUSTOMER_FEEDS = (
    "['hardware', 'network_elements', 'coverage', 'advisories', 'eol_notices']"
)
_COUNT_AGGREGATES = """count(arrival_no) AS row_count, min(fetched_at) AS first_fetched_at,
    max(fetched_at) AS last_fetched_at"""

FEED_ROW_COUNTS_SQL = f"""
WITH landed AS ({_ALL_FEED_ROWS})
SELECT feed, customer_id, {_COUNT_AGGREGATES}
FROM (SELECT DISTINCT customer_id, unnest({_CUSTOMER_FEEDS}) AS feed FROM landed
    WHERE customer_id IS NOT NULL)
LEFT JOIN landed USING (feed, customer_id) GROUP BY ALL
UNION ALL
SELECT feed, NULL, {_COUNT_AGGREGATES}
FROM (SELECT unnest({_CUSTOMER_FEEDS} || ['advisory_bulletins', 'eol_bulletins']) AS feed)
LEFT JOIN landed USING (feed) GROUP BY feed
"""
