"""DuckDB SQL equivalents of the text functions, for the reference queries used to test jobs."""

NORMALIZED_SERIAL = (
    "nullif(nullif(nullif(upper(trim(serial_number, ' ')), ''), 'N/A'), 'UNKNOWN')"
)
IS_ACTIVE = "coalesce(upper(trim(coverage_status, ' ')) = 'ACTIVE', false)"
DEVICE_NAME = "coalesce(nullif(hostname, ''), sys_name)"


def parse_date_sql(column: str) -> str:
    """Return SQL that parses a column's first ten characters as a date, or null if invalid."""
    return (
        f"CASE WHEN regexp_matches({column}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
        f" THEN TRY_CAST(left({column}, 10) AS DATE) END"
    )


def first_row_per_key_sql(table: str, key: str, order_by: str = "arrival_no") -> str:
    """Return a subquery that deduplicates ``table``, keeping the first row per key."""
    row_number = f"row_number() OVER (PARTITION BY {key} ORDER BY {order_by})"
    return f"(SELECT * FROM {table} QUALIFY {row_number} = 1)"


ELEMENTS = first_row_per_key_sql(
    "network_elements WHERE ne_instance_id IS NOT NULL", "customer_id, ne_instance_id"
)

FINDINGS = """(
    SELECT DISTINCT customer_id, ne_instance_id, security_advisory_instance_id FROM advisories
    WHERE ne_instance_id IS NOT NULL AND security_advisory_instance_id IS NOT NULL)"""

IS_CRITICAL = """security_advisory_instance_id IN (
    SELECT security_advisory_instance_id FROM advisory_bulletins
    WHERE security_impact_rating = 'Critical')"""

UNIT_BULLETINS = f"""(
    SELECT customer_id, hw_instance_id, last_date_of_support, eo_sw_maintenance_releases_date
    FROM {first_row_per_key_sql("eol_notices", "customer_id, hw_instance_id")}
    JOIN {first_row_per_key_sql("eol_bulletins", "hw_eol_instance_id")} USING (hw_eol_instance_id))"""
