"""What the reports and lookups compute, stated plainly in DuckDB SQL. The tests compare the two."""

from fleetledger.functions.sql import DEVICE_NAME, first_row_per_key_sql
from fleetledger.sources.sql import PAGES_CTE, extract_id

_DEDUPLICATED_ELEMENTS = first_row_per_key_sql(
    "(SELECT *, count(*) OVER (PARTITION BY customer_id, ne_instance_id) AS row_count"
    " FROM network_elements)",
    "customer_id, ne_instance_id",
)
_DEDUPLICATED_CONTRACTS = first_row_per_key_sql(
    "(SELECT *, count(*) OVER (PARTITION BY customer_id, serial_number) AS line_count"
    " FROM coverage)",
    "customer_id, serial_number",
)
_NULL_SAFE_EQUALS = "IS NOT DISTINCT FROM"
_UNIT_KEYS = (
    "h.arrival_no, h.customer_id, h.hw_instance_id, h.ne_instance_id, h.serial_number"
)


def _lookup_join_sql(
    table: str, alias: str, key: str, equals: str = _NULL_SAFE_EQUALS
) -> str:
    return (
        f"LEFT JOIN {table} {alias}"
        f" ON h.customer_id = {alias}.customer_id AND h.{key} {equals} {alias}.{key}"
    )


def _template_sql(**cells: str) -> str:
    cells = {"telemetry": "'Connected'", "asset_type": "'Hardware'", **cells}
    columns = """telemetry name product_id product_description advisories
        critical_security_advisories location coverage_status software_type software_release
        ip_address asset_groups contract_number managed_by coverage_end_date support_coverage
        cx_level last_date_of_support end_of_software_maintenance last_scan product_family
        product_type role serial_number asset_type sales_order_number"""
    return ",\n    ".join(
        f"coalesce(({cells.get(column, 'NULL')})::VARCHAR, '') AS {column}"
        for column in columns.split()
    )


def _advisories_with_severity_sql(equals: str) -> str:
    return f"""
    SELECT a.* EXCLUDE (fetched_at), b.arrival_no AS bulletin_arrival_no, security_impact_rating
    FROM advisories a LEFT JOIN advisory_bulletins b
        ON a.security_advisory_instance_id {equals} b.security_advisory_instance_id
    WHERE ne_instance_id IS NOT NULL AND EXISTS (FROM advisory_bulletins)"""


def _advisory_counts_sql(equals: str) -> str:
    return f"""
    SELECT customer_id, ne_instance_id, count(*) AS advisory_count,
        count(*) FILTER (security_impact_rating = 'Critical') AS critical_count
    FROM ({_advisories_with_severity_sql(equals)}) GROUP BY ALL"""


def _notices_with_dates_sql(equals: str) -> str:
    return f"""
    SELECT n.* EXCLUDE (fetched_at), b.arrival_no AS bulletin_arrival_no, last_date_of_support,
        eo_sw_maintenance_releases_date
    FROM eol_notices n LEFT JOIN eol_bulletins b
        ON n.hw_eol_instance_id {equals} b.hw_eol_instance_id"""


def _lifecycle_dates_sql(equals: str) -> str:
    return f"""
    SELECT customer_id, hw_instance_id, hw_eol_instance_id, last_date_of_support,
        eo_sw_maintenance_releases_date,
        count(DISTINCT arrival_no) OVER (PARTITION BY customer_id, hw_instance_id) AS notice_count
    FROM ({_notices_with_dates_sql(equals)}) WHERE EXISTS (FROM eol_bulletins)
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, hw_instance_id ORDER BY arrival_no, bulletin_arrival_no) = 1"""


def _full_report_sql(equals: str) -> str:
    template = _template_sql(
        name=DEVICE_NAME,
        product_id="h.product_id",
        product_description="h.product_description",
        advisories="advisory_count",
        critical_security_advisories="critical_count",
        location="sys_location",
        coverage_status="c.coverage_status",
        software_type="sw_type",
        software_release="sw_version",
        ip_address="n.ip_address",
        contract_number="c.contract_number",
        managed_by="collector_id",
        coverage_end_date="c.coverage_end_date",
        support_coverage="service_level",
        cx_level="service_program",
        last_date_of_support="d.last_date_of_support",
        end_of_software_maintenance="eo_sw_maintenance_releases_date",
        product_family="h.product_family",
        product_type="h.product_type",
        serial_number="h.serial_number",
    )
    return f"""
    SELECT h.arrival_no, h.customer_id, {template}
    FROM hardware h
    {_lookup_join_sql(_DEDUPLICATED_ELEMENTS, "n", "ne_instance_id", equals)}
    {_lookup_join_sql(_DEDUPLICATED_CONTRACTS, "c", "serial_number", equals)}
    {_lookup_join_sql(f"({_advisory_counts_sql(equals)})", "a", "ne_instance_id", equals)}
    {_lookup_join_sql(f"({_lifecycle_dates_sql(equals)})", "d", "hw_instance_id", equals)}"""


ASSET_REPORT_SQL = _full_report_sql(_NULL_SAFE_EQUALS)
ASSET_REPORT_STRICT_KEYS_SQL = _full_report_sql("=")
ADVISORY_SUMMARY_SQL = _advisory_counts_sql(_NULL_SAFE_EQUALS)
LIFECYCLE_DATES_SQL = _lifecycle_dates_sql(_NULL_SAFE_EQUALS)
JOIN_SEVERITY_SQL = _advisories_with_severity_sql(_NULL_SAFE_EQUALS)
JOIN_EOL_BULLETINS_SQL = _notices_with_dates_sql(_NULL_SAFE_EQUALS)

SNAPSHOT_EXPORT_SQL = f"""
SELECT * EXCLUDE (arrival_no, customer_id), customer_id FROM ({ASSET_REPORT_SQL})
"""

ELEMENT_LOOKUP_SQL = f"""
SELECT customer_id, ne_instance_id, arrival_no, {DEVICE_NAME} AS name, ip_address, sw_type,
    sw_version, collector_id, sys_location, row_count
FROM {_DEDUPLICATED_ELEMENTS}
"""

CONTRACT_LOOKUP_SQL = f"""
SELECT customer_id, serial_number, arrival_no, contract_number, coverage_end_date, coverage_status,
    service_level, service_program, line_count,
    (SELECT count(*) FROM hardware h WHERE h.customer_id = c.customer_id
        AND h.serial_number {_NULL_SAFE_EQUALS} c.serial_number) AS hardware_rows
FROM {_DEDUPLICATED_CONTRACTS} c
"""

UNION_ID_PAIRS_SQL = """
SELECT customer_id, ne_instance_id, serial_number, source_feed, source_rank, arrival_no
FROM (SELECT *, 'hardware' AS source_feed, 1 AS source_rank FROM hardware
    UNION ALL BY NAME SELECT *, 'coverage' AS source_feed, 2 AS source_rank FROM coverage)
WHERE ne_instance_id IS NOT NULL AND serial_number IS NOT NULL
"""

ID_BRIDGE_SQL = f"""
SELECT * EXCLUDE (source_rank),
    count(*) OVER (PARTITION BY customer_id, ne_instance_id) AS pair_count
FROM ({UNION_ID_PAIRS_SQL})
QUALIFY row_number()
    OVER (PARTITION BY customer_id, ne_instance_id ORDER BY source_rank, arrival_no) = 1
"""

JOIN_BRIDGE_SQL = f"""
SELECT customer_id, ne_instance_id AS bridged_ne_instance_id, hostname, sys_name, ip_address,
    sw_type, sw_version, serial_number
FROM {_DEDUPLICATED_ELEMENTS} JOIN ({ID_BRIDGE_SQL}) USING (customer_id, ne_instance_id)
"""

_BRIDGED_TEMPLATE = _template_sql(
    name=DEVICE_NAME,
    product_id="base_pid",
    product_description="item_description",
    coverage_status="c.coverage_status",
    software_type="sw_type",
    software_release="sw_version",
    ip_address="n.ip_address",
    contract_number="c.contract_number",
    coverage_end_date="c.coverage_end_date",
    support_coverage="service_level",
    last_date_of_support="ldos_date",
    end_of_software_maintenance="eosm_date",
    product_family="h.product_family",
    product_type="h.product_type",
    serial_number="h.serial_number",
)

BRIDGED_ASSET_REPORT_SQL = f"""
SELECT h.arrival_no, bridged_ne_instance_id, h.customer_id, {_BRIDGED_TEMPLATE}
FROM hardware h
{_lookup_join_sql(f"({JOIN_BRIDGE_SQL})", "n", "serial_number")}
{_lookup_join_sql(_DEDUPLICATED_CONTRACTS, "c", "serial_number")}
"""

JOIN_NETWORK_SQL = f"""
SELECT {_UNIT_KEYS}, n.arrival_no AS lookup_arrival_no, ip_address, hostname, sys_name, sw_type,
    sw_version, collector_id, sys_location, row_count, {DEVICE_NAME} AS name
FROM hardware h {_lookup_join_sql(_DEDUPLICATED_ELEMENTS, "n", "ne_instance_id")}
"""

JOIN_COVERAGE_SQL = f"""
SELECT {_UNIT_KEYS}, c.arrival_no AS lookup_arrival_no, contract_number, coverage_end_date,
    coverage_status, service_level, service_program, line_count
FROM hardware h {_lookup_join_sql(_DEDUPLICATED_CONTRACTS, "c", "serial_number")}
"""

JOIN_ADVISORY_COUNTS_SQL = f"""
SELECT {_UNIT_KEYS}, advisory_count, critical_count
FROM hardware h {_lookup_join_sql(f"({ADVISORY_SUMMARY_SQL})", "a", "ne_instance_id")}
"""

JOIN_LIFECYCLE_SQL = f"""
SELECT {_UNIT_KEYS}, d.* EXCLUDE (customer_id, hw_instance_id)
FROM hardware h {_lookup_join_sql(f"({LIFECYCLE_DATES_SQL})", "d", "hw_instance_id")}
"""

JOIN_NETWORK_BY_SERIAL_SQL = f"""
SELECT {_UNIT_KEYS}, n.* EXCLUDE (customer_id, serial_number)
FROM hardware h {_lookup_join_sql(f"({JOIN_BRIDGE_SQL})", "n", "serial_number")}
"""

ARRIVAL_ORDER_SQL = f"""
SELECT {_UNIT_KEYS}, row_number() OVER (PARTITION BY customer_id ORDER BY arrival_no) AS row_no
FROM hardware h
"""

CSV_ROUNDTRIP_SQL = """
SELECT arrival_no, customer_id, hw_instance_id, ne_instance_id,
    nullif(serial_number, '') AS serial_number, nullif(product_id, '') AS product_id,
    nullif(product_description, '') AS product_description,
    nullif(product_family, '') AS product_family, nullif(ldos_date, '') AS ldos_date
FROM hardware
"""

OVERLAPPING_FIELD_MERGE_SQL = f"""
WITH {PAGES_CTE},
parsed AS (
    SELECT *, {extract_id("neInstanceId")} AS element, record ->> 'ipAddress' AS ip,
        record ->> 'swVersion' AS sw
    FROM records),
elements AS (
    FROM parsed WHERE feed = 'network_elements'
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, run_at, element ORDER BY page_no, record_pos) = 1)
SELECT customer_id, run_at, h.page_no, h.record_pos, coalesce(n.ip, h.ip) AS ip_address,
    CASE WHEN n.ip IS NOT NULL THEN 'element' WHEN h.ip IS NOT NULL THEN 'hardware'
        ELSE 'none' END AS ip_source,
    coalesce(n.sw, h.sw) AS sw_version,
    CASE WHEN n.sw IS NOT NULL THEN 'element' WHEN h.sw IS NOT NULL THEN 'hardware'
        ELSE 'none' END AS sw_source,
    coalesce(n.ip != h.ip OR n.sw != h.sw, false) AS has_conflict
FROM parsed h LEFT JOIN elements n USING (customer_id, run_at, element)
WHERE h.feed = 'hardware'
"""

# Each run's records with their keys as text, and in ``has`` its filled feeds and their fields.
_RUN_RECORDS_CTE = f"""{PAGES_CTE},
keyed AS (
    SELECT *, (customer_id, run_at) AS run, record ->> 'hwInstanceId' AS unit,
        record ->> 'neInstanceId' AS element, record ->> 'serialNumber' AS serial,
        record ->> 'securityAdvisoryInstanceId' AS advisory, record ->> 'hwEolInstanceId' AS notice
    FROM kept),
runs AS (
    SELECT run, list(DISTINCT feed) || list(DISTINCT feed || '.' || field_name) AS has
    FROM (SELECT run, feed, unnest(json_keys(record) || ['']) AS field_name FROM keyed)
        GROUP BY run)
"""


def _first_records_sql(feed: str, key: str) -> str:
    return first_row_per_key_sql(
        f"keyed WHERE feed = '{feed}'", f"run, {key}", "record_no"
    )


def _has_all_sql(*facts: str) -> str:
    return f"list_has_all(has, {list(facts)})"


def _resolve_field_sql(key: str, alias: str, feed: str, used: str = "true") -> str:
    """A lookup's field: its own value, hardware's if only that has the field, blank if both do."""
    return f"""CASE WHEN NOT ({used} AND {_has_all_sql(f"{feed}.{key}")}) THEN h.record ->> '{key}'
        WHEN NOT {_has_all_sql(f"hardware.{key}")} THEN {alias}.record ->> '{key}' END"""


def _run_template_sql(device_used: str, **cells: str) -> str:
    def device(key: str) -> str:
        return _resolve_field_sql(key, "n", "network_elements", device_used)

    return "strftime(h.run_at, '%Y%m%d_%H%M%S') AS stamp, " + _template_sql(
        name=f"coalesce(nullif({device('hostname')}, ''), {device('sysName')})",
        software_type=device("swType"),
        software_release=device("swVersion"),
        ip_address=device("ipAddress"),
        coverage_status=_resolve_field_sql("coverageStatus", "c", "coverage"),
        contract_number=_resolve_field_sql("contractNumber", "c", "coverage"),
        coverage_end_date=_resolve_field_sql("coverageEndDate", "c", "coverage"),
        support_coverage=_resolve_field_sql("serviceLevel", "c", "coverage"),
        product_family="h.record ->> 'productFamily'",
        product_type="h.record ->> 'productType'",
        serial_number="h.serial",
        **cells,
    )


_USES_ADVISORY_COUNTS = _has_all_sql(
    "advisories.securityAdvisoryInstanceId", "advisory_bulletins"
)
_USES_LIFECYCLE_DATES = _has_all_sql("eol_notices.hwEolInstanceId", "eol_bulletins")

_FULL_RUN_TEMPLATE = _run_template_sql(
    "true",
    product_id=f"h.record ->> if({_has_all_sql('hardware.productId')}, 'productId', 'basePid')",
    product_description="h.record ->> 'productDescription'",
    advisories=f"if({_USES_ADVISORY_COUNTS}, total, NULL)",
    critical_security_advisories=f"if({_USES_ADVISORY_COUNTS}, critical, NULL)",
    location=_resolve_field_sql("sysLocation", "n", "network_elements"),
    managed_by=_resolve_field_sql("collectorId", "n", "network_elements"),
    cx_level=_resolve_field_sql("serviceProgram", "c", "coverage"),
    last_date_of_support=_resolve_field_sql(
        "lastDateOfSupport", "b", "eol_bulletins", _USES_LIFECYCLE_DATES
    ),
    end_of_software_maintenance=_resolve_field_sql(
        "eoSwMaintenanceReleasesDate", "b", "eol_bulletins", _USES_LIFECYCLE_DATES
    ),
)

ASSET_REPORT_FROM_PAGES_SQL = f"""
WITH {_RUN_RECORDS_CTE},
counts AS (
    SELECT a.run, a.element, count(*) AS total,
        count(*) FILTER ((b.record ->> 'securityImpactRating') = 'Critical') AS critical
    FROM (FROM keyed WHERE feed = 'advisories') a
    LEFT JOIN (FROM keyed WHERE feed = 'advisory_bulletins') b
        ON a.run = b.run AND a.advisory {_NULL_SAFE_EQUALS} b.advisory
    GROUP BY ALL)
SELECT h.customer_id, h.run_at, h.record_no, {_FULL_RUN_TEMPLATE}
FROM (FROM keyed WHERE feed = 'hardware') h
JOIN runs ON h.run = runs.run
LEFT JOIN {_first_records_sql("network_elements", "element")} n
    ON h.run = n.run AND h.element {_NULL_SAFE_EQUALS} n.element
LEFT JOIN {_first_records_sql("coverage", "serial")} c
    ON h.run = c.run AND h.serial {_NULL_SAFE_EQUALS} c.serial
LEFT JOIN counts ON h.run = counts.run AND h.element = counts.element
LEFT JOIN {_first_records_sql("eol_notices", "unit")} e
    ON h.run = e.run AND h.unit {_NULL_SAFE_EQUALS} e.unit
LEFT JOIN {_first_records_sql("eol_bulletins", "notice")} b
    ON e.run = b.run AND e.notice {_NULL_SAFE_EQUALS} b.notice
WHERE {_has_all_sql("hardware.serialNumber")}
    AND (NOT {_has_all_sql("network_elements")}
        OR {_has_all_sql("network_elements.neInstanceId", "hardware.neInstanceId")})
    AND (NOT {_has_all_sql("coverage")} OR {_has_all_sql("coverage.serialNumber")})
    AND (NOT {_USES_ADVISORY_COUNTS} OR list_has_all(has, [
        'advisories.neInstanceId', 'hardware.neInstanceId',
        'advisory_bulletins.securityAdvisoryInstanceId',
        'advisory_bulletins.securityImpactRating']))
    AND (NOT {_USES_LIFECYCLE_DATES} OR list_has_all(has, [
        'eol_notices.hwInstanceId', 'hardware.hwInstanceId', 'eol_bulletins.hwEolInstanceId',
        'eol_bulletins.lastDateOfSupport', 'eol_bulletins.eoSwMaintenanceReleasesDate']))
"""

_BRIDGED_RUN_TEMPLATE = _run_template_sql(
    "bridged_runs.run IS NOT NULL",
    product_id=f"h.record ->> if({_has_all_sql('hardware.basePid')}, 'basePid', 'productId')",
    product_description="h.record ->> 'itemDescription'",
    last_date_of_support="h.record ->> 'ldosDate'",
    end_of_software_maintenance="h.record ->> 'eosmDate'",
)

BRIDGED_REPORT_FROM_PAGES_SQL = f"""
WITH {_RUN_RECORDS_CTE},
bridge AS (
    SELECT run, element, serial FROM keyed
    WHERE feed IN ('hardware', 'coverage') AND element IS NOT NULL AND serial IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY run, element ORDER BY feed = 'coverage', record_no) = 1),
bridged AS (
    SELECT run, element, bridge.serial, record
    FROM {_first_records_sql("network_elements", "element")} JOIN bridge USING (run, element))
SELECT h.customer_id, h.run_at, h.record_no, n.element AS bridged_ne_instance_id,
    {_BRIDGED_RUN_TEMPLATE}
FROM (FROM keyed WHERE feed = 'hardware') h
JOIN runs ON h.run = runs.run
LEFT JOIN (SELECT DISTINCT run FROM bridged) bridged_runs ON h.run = bridged_runs.run
LEFT JOIN bridged n ON h.run = n.run AND h.serial = n.serial
LEFT JOIN {_first_records_sql("coverage", "serial")} c
    ON h.run = c.run AND h.serial {_NULL_SAFE_EQUALS} c.serial
WHERE {_has_all_sql("hardware.serialNumber")}
    AND (NOT {_has_all_sql("coverage")} OR {_has_all_sql("coverage.serialNumber")})
"""

OPTIONAL_ENRICHMENT_SQL = f"""
WITH {_RUN_RECORDS_CTE},
all_runs AS (
    SELECT DISTINCT customer_id, run_at, coalesce(has, []) AS has
    FROM api_pages LEFT JOIN runs ON run = (customer_id, run_at)),
demands AS (
    SELECT *,
        ['hardware.serialNumber']
        || if({_has_all_sql("network_elements")},
            ['network_elements.neInstanceId', 'hardware.neInstanceId'], [])
        || if({_has_all_sql("coverage")}, ['coverage.serialNumber'], [])
        || if({_USES_ADVISORY_COUNTS}, ['advisories.neInstanceId', 'hardware.neInstanceId',
            'advisory_bulletins.securityAdvisoryInstanceId',
            'advisory_bulletins.securityImpactRating'], [])
        || if({_USES_LIFECYCLE_DATES}, ['eol_notices.hwInstanceId', 'hardware.hwInstanceId',
            'eol_bulletins.hwEolInstanceId', 'eol_bulletins.lastDateOfSupport',
            'eol_bulletins.eoSwMaintenanceReleasesDate'], []) AS needed,
        ['network_elements.' || name FOR name IN
            ['hostname', 'sysName', 'ipAddress', 'swType', 'swVersion', 'collectorId',
                'sysLocation']]
        || ['coverage.' || name FOR name IN
            ['contractNumber', 'coverageEndDate', 'coverageStatus', 'serviceLevel',
                'serviceProgram']]
        || if({_USES_LIFECYCLE_DATES}, ['eol_bulletins.lastDateOfSupport',
            'eol_bulletins.eoSwMaintenanceReleasesDate'], []) AS looked_up
    FROM all_runs),
listed AS (
    SELECT *, list_sort(list_distinct([fact FOR fact IN needed IF NOT list_contains(has, fact)]))
        AS missing,
        [split_part(fact, '.', 2) FOR fact IN looked_up
            IF list_has_all(has, [fact, 'hardware.' || split_part(fact, '.', 2)])] AS blanked
    FROM demands)
SELECT customer_id, run_at,
    lower(regexp_replace(coalesce(array_to_string(missing, ','), ''), '([A-Z])', '_\\1', 'g'))
        AS missing_fields,
    concat_ws(',', if({_has_all_sql("network_elements")}, NULL, 'network_elements'),
        if({_has_all_sql("coverage")}, NULL, 'coverage'), if({_USES_ADVISORY_COUNTS}, NULL, 'advisories'),
        if({_USES_LIFECYCLE_DATES}, NULL, 'eol_notices')) AS skipped_feeds,
    lower(regexp_replace(coalesce(array_to_string(blanked, ','), ''), '([A-Z])', '_\\1', 'g'))
        AS blanked_fields,
    if({_has_all_sql("hardware.productId")}, 'product_id', 'base_pid') AS product_column
FROM listed
"""
