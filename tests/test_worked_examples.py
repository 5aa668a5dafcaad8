"""Edge-case tests for analyses, using small inputs and hand-computed expected results."""

from datetime import date

import pytest

from fleetledger.analyses import ANALYSES
from fleetledger.sources.catalog import SCHEMAS
from tests.building import (
    APRIL,
    FEBRUARY,
    JANUARY,
    MARCH,
    make_page,
    make_rows,
    write_tables,
)
from tests.comparing import collect_sorted_tuples

FINDING_COLUMNS = "ne_instance_id security_advisory_instance_id"
RATING_COLUMNS = "security_advisory_instance_id security_impact_rating"
NOTICE_COLUMNS = "hw_instance_id hw_eol_instance_id"
SUPPORT_END_COLUMNS = "hw_eol_instance_id last_date_of_support"
COVERAGE_COLUMNS = "serial_number contract_number coverage_status coverage_end_date"


@pytest.fixture
def analyze(spark, tmp_path):
    """Run an analysis on the given tables and return its sorted rows. Omitted tables are empty."""

    def run_analysis(name, where="true", **tables):
        data_dir = write_tables(tmp_path, dict.fromkeys(SCHEMAS, ()) | tables)
        return collect_sorted_tuples(ANALYSES[name](spark, data_dir).filter(where))

    return run_analysis


class TestQuality:
    def test_duplicate_key_conflicts(self, analyze):
        elements = make_rows(
            "ne_instance_id hostname",
            (7, None),
            (7, ""),
            (7, None),
            (None, "a"),
            (None, "b"),
        )
        coverage = make_rows(
            "serial_number ne_instance_id", ("S", 1), ("s", 2), ("S", 3)
        )
        assert analyze(
            "duplicate_key_conflicts", network_elements=elements, coverage=coverage
        ) == [
            ("coverage", 3, "ne_instance_id", 1, "S", 1, "1", "3"),
            ("network_elements", 2, "hostname", 1, "7", 1, None, ""),
        ]

    def test_duplicate_serials(self, analyze):
        hardware = make_rows(
            "customer_id hw_instance_id serial_number base_pid",
            *[
                (1, None, "A", "X"),
                (1, 1, " a", "P"),
                (2, 1, "A", ""),
                (2, 1, "A", "p"),
            ],
            *[
                (1, 2, "B", None),
                (1, 2, "B", None),
                (1, 3, "n/a", None),
                (1, 4, "N/A", None),
            ],
        )
        assert analyze("duplicate_serials", hardware=hardware) == [("A", 2, 2, 2, 2, 2)]

    def test_ip_address_conflicts(self, analyze):
        elements = make_rows(
            "ne_instance_id ip_address collector_id",
            *[(1, " FE80::1", "c"), (2, "fe80::1", "C"), (2, "fe80::1", None)],
            *[
                (n, invalid_ip, None)
                for n in (3, 4)
                for invalid_ip in ("0.0.0.0", "192.0.2.256")
            ],
            *[
                (5, "192.0.2.1", None),
                (6, "192.0.2.01", None),
                (None, "192.0.2.1", None),
            ],
        )
        assert analyze("ip_address_conflicts", network_elements=elements) == [
            (1, "fe80::1", 2, 1, 2, 2)
        ]

    def test_element_golden_record(self, analyze):
        elements = make_rows(
            "ne_instance_id ip_address hostname sys_name",
            *[(7, "first", "  ", None), (7, "later", "", ""), (7, None, " h ", None)],
            (None, "no id", None, None),
        )
        assert analyze("element_golden_record", network_elements=elements) == [
            (1, 7, "first", " h ", None, None, None, None, None, 3, 1)
        ]

    def test_orphan_records(self, analyze):
        assert analyze(
            "orphan_records",
            hardware=make_rows(
                "hw_instance_id ne_instance_id serial_number", (1, 7, "S")
            ),
            network_elements=make_rows("customer_id ne_instance_id", (2, 7)),
            coverage=make_rows("serial_number", ("S",), ("s",)),
            advisories=make_rows(FINDING_COLUMNS, (7, None), (8, 5)),
            advisory_bulletins=make_rows(RATING_COLUMNS, (None, "Low"), (5, "Low")),
            eol_notices=make_rows(NOTICE_COLUMNS, (1, 9)),
        ) == [
            ("advisories", "advisory_bulletins", 1, 1, None, "null_key"),
            ("advisories", "hardware", 2, 1, "8", "no_match"),
            ("coverage", "hardware", 2, 1, "s", "no_match"),
            ("eol_notices", "eol_bulletins", 1, 1, "9", "no_match"),
            ("hardware", "network_elements", 1, 1, "7", "no_match"),
            ("network_elements", "hardware", 1, 2, "7", "no_match"),
        ]

    def test_bridge_conflicts(self, analyze):
        key_columns = "ne_instance_id serial_number"
        assert analyze(
            "bridge_conflicts",
            hardware=make_rows(
                key_columns, (None, "A"), (5, "A"), (4, "A"), (None, "")
            ),
            coverage=make_rows(
                key_columns,
                (4, "A"),
                (9, "A"),
                (9, "A"),
                (9, ""),
                (9, "a"),
                (None, "B"),
            ),
        ) == [
            (1, 9, "", "unplaced", None, 1),
            (1, 9, "A", "moved", 5, 2),
            (1, 9, "a", "unknown_serial", None, 1),
        ]

    def test_report_disagreements(self, analyze):
        key_columns = "ne_instance_id serial_number"
        assert analyze(
            "report_disagreements",
            hardware=make_rows(
                key_columns, (1, "A"), (1, "B"), (99, "A"), (3, "C"), (1, "C")
            ),
            coverage=make_rows(key_columns, (2, "A"), (3, "A")),
            network_elements=make_rows("ne_instance_id", (1,), (2,), (3,)),
        ) == [
            (1, 1, "A", 1, 2, 1, "extra_elements"),
            (2, 1, "B", 1, 0, None, "direct_only"),
            (3, 1, "A", None, 2, 1, "bridge_only"),
            (5, 1, "C", 1, 1, 3, "different"),
        ]

    def test_report_completeness(self, analyze):
        hardware = make_rows("serial_number", ("A",), ("A",), (" ",), ("",))
        result_filter = "column_name IN ('role', 'serial_number', 'telemetry')"
        assert analyze("report_completeness", result_filter, hardware=hardware) == [
            (1, "role", 4, 0, 0, 0.0),
            (1, "serial_number", 4, 3, 2, 0.75),
            (1, "telemetry", 4, 4, 1, 1.0),
        ]

    def test_null_key_effects(self, analyze):
        key_columns = "hw_instance_id ne_instance_id serial_number"
        assert analyze(
            "null_key_effects",
            hardware=make_rows(
                key_columns, (1, None, "A"), (2, 7, "B"), (3, 8, "C"), (4, 8, "D")
            ),
            network_elements=make_rows("ne_instance_id hostname", (None, "ghost")),
            advisories=make_rows(FINDING_COLUMNS, (7, None)),
            advisory_bulletins=make_rows(RATING_COLUMNS, (None, "Critical")),
            eol_notices=make_rows(NOTICE_COLUMNS, (3, None)),
            eol_bulletins=make_rows(SUPPORT_END_COLUMNS, (None, "2030-01-01")),
        ) == [
            (1, 1, "name", "ghost", ""),
            (2, 1, "critical_security_advisories", "1", "0"),
            (3, 1, "last_date_of_support", "2030-01-01", ""),
        ]

    def test_advisory_count_inflation(self, analyze):
        findings = [(1, 7, 5), (1, 7, 5), (1, 8, 6), (1, None, 5), (2, 7, None)]
        assert analyze(
            "advisory_count_inflation",
            advisories=make_rows(f"customer_id {FINDING_COLUMNS}", *findings),
            advisory_bulletins=make_rows(
                RATING_COLUMNS, *[(5, "Low")] * 2, *[(None, "Low")] * 3
            ),
            hardware=make_rows("ne_instance_id", (7,), (7,), (7,)),
        ) == [(1, 2, 3, 5, 12, 6.0), (2, 0, 1, 3, 0, None)]

    def test_lifecycle_date_mismatches(self, analyze):
        ldos_dates = [
            (1, "2028-02-28"),
            (2, "2028-03-01T00:00:00"),
            (3, "2027-02-30"),
            (None, "TBD"),
        ]
        assert analyze(
            "lifecycle_date_mismatches",
            hardware=make_rows("hw_instance_id ldos_date", *ldos_dates),
            eol_notices=make_rows(NOTICE_COLUMNS, (1, 9), (2, 9), (3, 9), (None, 9)),
            eol_bulletins=make_rows(
                SUPPORT_END_COLUMNS, (9, "2028-03-01"), (9, "2040-01-01")
            ),
        ) == [
            (1, "support", 1, 1, date(2028, 2, 28), date(2028, 3, 1), 2),
            (3, "support", 1, 3, None, date(2028, 3, 1), None),
        ]


class TestSupport:
    def test_uncovered_assets(self, analyze):
        coverage = make_rows(
            COVERAGE_COLUMNS,
            ("A", "1", " active ", "2026-01-01"),
            ("B", "1", "ACTIVE", "2025-12-31"),
            ("B", "2", "SIGNED", "2027-01-01"),
            ("C", "1", "ACTIVE", "TBD"),
            ("N/A", "1", "ACTIVE", None),
        )
        hardware = make_rows("serial_number", (" a",), ("B",), ("C",), ("D",), ("N/A",))
        assert analyze("uncovered_assets", hardware=hardware, coverage=coverage) == [
            (2, 1, "B", None, "not_in_force", date(2027, 1, 1)),
            (4, 1, "D", None, "no_contract", None),
            (5, 1, "N/A", None, "no_serial", None),
        ]

    def test_coverage_rollup(self, analyze):
        hardware = make_rows(
            "serial_number product_family product_type",
            ("a", None, "Fan"),
            ("B", "", None),
        )
        coverage = make_rows(
            COVERAGE_COLUMNS, *[("A", "1", "active", "2001-01-01")] * 2
        )
        assert analyze("coverage_rollup", hardware=hardware, coverage=coverage) == [
            (0, None, None, None, 2, 1, 0.5),
            (1, 1, None, None, 2, 1, 0.5),
            (2, 1, "", None, 2, 1, 0.5),
            (3, 1, "", "", 1, 0, 0.0),
            (3, 1, "", "Fan", 1, 1, 1.0),
        ]

    def test_contract_renewal_calendar(self, analyze):
        coverage = make_rows(
            "serial_number contract_number coverage_end_date",
            *[
                ("A", "7", "2026-12-02"),
                ("a", "7", "2026-12-30"),
                ("A", None, "2026-12-31"),
            ],
            *[("B", "7", "2026-12-31"), ("B", "8", "2027-01-01")],
            *[("C", "7", "2025-12-31"), ("", "7", "2026-12-01")],
        )
        assert analyze("contract_renewal_calendar", coverage=coverage) == [
            (1, "7", date(2026, 12, 1), 2, 1, 1, date(2026, 12, 2))
        ]

    def test_superseded_contracts(self, analyze):
        coverage = make_rows(
            COVERAGE_COLUMNS,
            *[("A", "1", "ACTIVE", "TBD"), ("A", "2", "old", "2020-01-01")],
            *[("A", "3", "", "2020-01-01"), ("a", "4", "", "2030-01-01")],
            *[("B", "5", "", "2027-01-01"), ("B", "6", "", "2027-01-01T09:00:00")],
        )
        assert analyze("superseded_contracts", coverage=coverage) == [
            (1, "A", "1", "ACTIVE", None, "2", "old", date(2020, 1, 1))
        ]

    def test_coverage_beyond_support(self, analyze):
        ldos_dates = [
            ("a", "2026-01-01"),
            ("A", "2020-01-01"),
            ("B", "2026-01-01"),
            ("C", "2026-01-01"),
        ]
        coverage = make_rows(
            COVERAGE_COLUMNS,
            *[
                ("A", "7", "ACTIVE", end_date)
                for end_date in ("2026-01-03", "2026-01-11", "9999-12-31")
            ],
            *[("B", "7", "active", "2026-01-02"), ("B", "07", "EXPIRED", "2027-01-01")],
            ("C", "7", "ACTIVE", "2026-01-01"),
        )
        hardware = make_rows("serial_number ldos_date", *ldos_dates)
        assert analyze(
            "coverage_beyond_support", hardware=hardware, coverage=coverage
        ) == [(1, "7", 2, 11, 10)]

    def test_end_of_support_forecast(self, analyze):
        ldos_dates = [
            (1, "2025-12-31"),
            (2, "2020-01-01"),
            (3, "2030-12-31"),
            (3, "2026-01-01"),
            (4, ""),
        ]
        assert analyze(
            "end_of_support_forecast",
            "quarter_start NOT BETWEEN '2026-07-01' AND '2030-07-01'",
            hardware=make_rows(
                "hw_instance_id ldos_date", *ldos_dates, (None, "2026-01-01")
            ),
            eol_notices=make_rows(NOTICE_COLUMNS, (2, 8), (3, 9)),
            eol_bulletins=make_rows(SUPPORT_END_COLUMNS, (8, "2026-04-01"), (9, "TBD")),
        ) == [
            (1, date(2026, 1, 1), 0, 1, 0.25),
            (1, date(2026, 4, 1), 1, 2, 0.5),
            (1, date(2030, 10, 1), 1, 3, 0.75),
        ]

    def test_device_support_ends(self, analyze):
        hardware = make_rows(
            "ne_instance_id hw_instance_id product_id ldos_date",
            *[
                (7, 3, "P3", "2027-01-01"),
                (7, 2, "P2", "2027-01-01"),
                (7, 1, "P1", "2029-01-01"),
            ],
            *[(7, 4, "P4", "TBD"), (8, 5, "P5", None), (None, 6, "P6", "2020-01-01")],
        )
        assert analyze("device_support_ends", hardware=hardware) == [
            (1, 7, date(2027, 1, 1), 2, "P2", 3, date(2029, 1, 1))
        ]

    def test_asset_risk_register(self, analyze):
        hardware = [
            (1, None, "a"),
            (2, 7, "B"),
            (1, 7, "A"),
            (1, 7, None),
            (2, None, "B"),
        ]
        assert analyze(
            "asset_risk_register",
            hardware=make_rows(
                "hw_instance_id ne_instance_id serial_number", *hardware
            ),
            coverage=make_rows(
                COVERAGE_COLUMNS,
                ("A", "1", "active", None),
                (None, "1", "ACTIVE", None),
            ),
            advisories=make_rows(FINDING_COLUMNS, (7, 5), (7, 5), (None, 5)),
            advisory_bulletins=make_rows(RATING_COLUMNS, (5, "Low"), (5, "Critical")),
            eol_notices=make_rows(NOTICE_COLUMNS, (1, 8), (2, 9)),
            eol_bulletins=make_rows(
                SUPPORT_END_COLUMNS, (8, "2025-12-31"), (9, "2026-01-01")
            ),
        ) == [
            (1, 1, "a", 0, True, True, 2, 4),
            (2, 1, "B", 1, True, False, 2, 2),
            (3, 1, "A", 1, False, True, 2, 3),
            (4, 1, None, 1, True, True, 3, 1),
        ]

    def test_retired_serial_contracts(self, analyze):
        hardware_fields = "hwInstanceId serialNumber"
        coverage = make_rows(
            "serialNumber contractNumber coverageStatus coverageEndDate",
            *[("old", 7, "ACTIVE", "2026-02-01"), ("OLD", "8", "ACTIVE", "2026-01-31")],
            *[(serial, "9", "ACTIVE", None) for serial in ("GONE", "KEPT", "LATER")],
        )
        pages = [
            make_page(
                "hardware",
                make_rows(
                    hardware_fields, (1, " old"), (2, "GONE"), (3, "KEPT"), (3, "OLD")
                ),
            ),
            make_page(
                "hardware",
                make_rows(hardware_fields, ("1", "new"), (3, "KEPT")),
                run_at=FEBRUARY,
            ),
            make_page("coverage", coverage, run_at=FEBRUARY),
            make_page(
                "hardware",
                make_rows(hardware_fields, (4, "LATER")),
                pages=2,
                run_at=MARCH,
            ),
            make_page("coverage", coverage, run_at=MARCH),
        ]
        assert analyze("retired_serial_contracts", api_pages=pages) == [
            (1, "GONE", "9", FEBRUARY, JANUARY, None, None),
            (1, "OLD", "7", FEBRUARY, JANUARY, date(2026, 2, 1), "NEW"),
        ]


class TestSecurity:
    def test_critical_advisories(self, analyze):
        ratings = [
            (5, "Critical"),
            (5, "Critical"),
            (6, "Critical "),
            (None, "Critical"),
        ]
        assert analyze(
            "critical_advisories",
            advisories=make_rows(FINDING_COLUMNS, (7, 5), (7, 6), (8, None), (None, 5)),
            advisory_bulletins=make_rows(RATING_COLUMNS, *ratings),
            network_elements=make_rows(
                "ne_instance_id hostname sys_name", (7, "", "s"), (7, "h", "")
            ),
        ) == [
            (1, 1, 1, 7, 5, "s", None, None),
            (1, 2, 1, 7, 5, "s", None, None),
            (3, 4, 1, 8, None, None, None, None),
        ]

    @pytest.mark.parametrize(
        ("ratings", "leaders"), [([(6, "Critical")], [12, 11]), ([], [11, 1])]
    )
    def test_top_exposed_elements(self, analyze, ratings, leaders):
        findings = [(n, 5) for n in range(1, 12)] + [
            (11, 4),
            (12, 6),
            (3, 5),
            (3, None),
        ]
        rows = analyze(
            "top_exposed_elements",
            advisories=make_rows(FINDING_COLUMNS, *findings),
            advisory_bulletins=make_rows(RATING_COLUMNS, *ratings),
        )
        expected_ids = [*dict.fromkeys([*leaders, *range(1, 11)])][:10]
        assert [row[1:3] for row in rows] == [*enumerate(expected_ids, 1)]
        assert rows[0][5:] == ((1, 1) if ratings else (0, 2))

    def test_site_severity_matrix(self, analyze):
        sites = [(1, " HALL\t\nÑ"), (2, "hall ñ"), (3, None), (1, "elsewhere")]
        assert analyze(
            "site_severity_matrix",
            network_elements=make_rows("ne_instance_id sys_location", *sites),
            advisories=make_rows(
                FINDING_COLUMNS, (1, 5), (1, 5), (1, 6), (1, 7), (3, None), (9, 5)
            ),
            advisory_bulletins=make_rows(
                RATING_COLUMNS, (5, "High"), (5, "Critical"), (6, "low")
            ),
        ) == [(1, "", 1, 0, 0, 0, 0, 0, 0), (1, "hall ñ", 2, 1, 0, 1, 0, 0, 2)]

    def test_advisory_reach(self, analyze):
        findings = [
            (2, 7, 5),
            (2, 7, 5),
            (1, 7, 5),
            (3, None, 5),
            (1, None, 6),
            (1, 7, None),
        ]
        assert analyze(
            "advisory_reach",
            advisories=make_rows(f"customer_id {FINDING_COLUMNS}", *findings),
            advisory_bulletins=make_rows(RATING_COLUMNS, (5, " low"), (5, "High")),
            hardware=make_rows(
                "ne_instance_id hw_instance_id", (7, 1), (7, 1), (7, 2), (7, None)
            ),
        ) == [(5, " low", 3, 2, 2, 1), (6, None, 1, 0, 0, None)]

    def test_software_release_lag(self, analyze):
        elements = make_rows(
            "customer_id ne_instance_id sw_type sw_version",
            *[(1, 1, "OS", "7.9"), (1, 2, "OS", "7(012)a"), (2, 1, "OS", "7.12.0")],
            *[
                (2, 2, "OS", "7.12"),
                (1, 3, "OS", "unknown"),
                (1, 4, None, "9"),
                (1, 1, "OS", "9"),
            ],
        )
        assert analyze("software_release_lag", network_elements=elements) == [
            (1, 1, "OS", "7.9", 2, 1),
            (1, 2, "OS", "7(012)a", 1, 0),
            (2, 1, "OS", "7.12.0", 0, 0),
            (2, 2, "OS", "7.12", 1, 1),
        ]

    def test_upgrade_targets_hundreds_of_releases_ahead(self, analyze):
        releases = [(n, "OS", f"1.{n}") for n in range(1, 204)] + [
            (204, "OS", "1.0202")
        ]
        findings = [(n, 5) for n in range(1, 201)] + [(202, 6), (203, 6), (204, 4)]
        assert analyze(
            "upgrade_targets",
            "ne_instance_id IN (1, 62, 202)",
            network_elements=make_rows("ne_instance_id sw_type sw_version", *releases),
            advisories=make_rows(FINDING_COLUMNS, *findings),
            advisory_bulletins=make_rows(
                RATING_COLUMNS, (5, "Critical"), (6, "Critical")
            ),
        ) == [
            (1, 1, "OS", "1.1", 1, "1.0202", 2, 1),
            (1, 62, "OS", "1.62", 1, "1.0202", 2, 1),
            (1, 202, "OS", "1.202", 1, None, None, None),
        ]


class TestFields:
    def test_feed_validation(self, analyze):
        pages = [
            make_page(
                "hardware", [{"serialNumber": None, "HwInstanceId": 1}], page_no=3
            ),
            make_page("hardware", [{"neInstanceId": 1}], page_no=3),
            make_page("coverage", [{}, {"serialNumber": "A"}]),
            make_page("advisories", [{}], http_status=500),
        ]
        result_filter = "feed IN ('advisories', 'coverage', 'hardware')"
        assert analyze("feed_validation", result_filter, api_pages=pages) == [
            (1, JANUARY, "advisories", 0, "", "empty", True),
            (1, JANUARY, "coverage", 2, "", "ok", True),
            (
                1,
                JANUARY,
                "hardware",
                1,
                "hwInstanceId,neInstanceId",
                "missing_fields",
                True,
            ),
        ]

    def test_field_census(self, analyze):
        pages = [
            make_page("hardware", [{"a": 1, "A": None}, {"a": ""}, 5]),
            make_page("hardware", [{"a": {"nested": 1}}, {"a": None}], run_at=MARCH),
        ]
        assert analyze("field_census", api_pages=pages) == [
            ("hardware", "A", 1, 1, 0, 3, 1, ""),
            ("hardware", "a", 4, 1, 1, 0, 2, "number,object,string"),
        ]

    def test_schema_drift(self, analyze):
        pages = [
            make_page("coverage", [{"id": 1, "nulled": 1, "lost": [], "same": 1}]),
            make_page("coverage", [], run_at=FEBRUARY),
            make_page(
                "coverage",
                [{"id": "1", "nulled": None, "new": None, "same": 0.5}],
                run_at=MARCH,
            ),
        ]
        assert analyze("schema_drift", api_pages=pages) == [
            (1, "coverage", MARCH, "id", JANUARY, "retyped", "number", "string"),
            (1, "coverage", MARCH, "lost", JANUARY, "removed", "array", None),
            (1, "coverage", MARCH, "new", JANUARY, "added", None, ""),
        ]

    def test_first_record_keys(self, analyze):
        pages = [
            make_page("hardware", [7, {"z": None, "a": 1}, {"other": 1}]),
            make_page("coverage", [{"a": 1}], http_status=206),
            make_page("coverage", [{"a": 1}]),
            make_page("advisories", [None]),
            make_page("eol_notices", [{"a": 1}], page_no=2),
        ]
        assert analyze("first_record_keys", api_pages=pages) == [
            (1, JANUARY, "advisories", 200, "no_data", None),
            (1, JANUARY, "coverage", 206, "error", None),
            (1, JANUARY, "hardware", 200, "ok", ["z", "a"]),
        ]


class TestHistory:
    def test_snapshot_diff(self, analyze):
        hardware_fields = "hwInstanceId serialNumber"
        pages = [
            make_page(
                "hardware",
                make_rows(
                    hardware_fields, (1, None), (2, None), (3, "C"), ("pending", "X")
                ),
            ),
            make_page(
                "hardware",
                make_rows(hardware_fields, (9, "cut short")),
                pages=2,
                run_at=FEBRUARY,
            ),
            make_page(
                "hardware",
                make_rows(hardware_fields, ("1", None), (2, ""), (4, "D"), (1, "Y")),
                run_at=MARCH,
            ),
        ]
        assert [row[1:7] for row in analyze("snapshot_diff", api_pages=pages)] == [
            (MARCH, 2, JANUARY, "changed", None, ""),
            (MARCH, 3, JANUARY, "removed", "C", None),
            (MARCH, 4, JANUARY, "added", None, "D"),
        ]

    def test_advisory_remediation_times(self, analyze):
        snapshots = {
            JANUARY: [(1, 5), (1, 5), (2, 5)],
            FEBRUARY: [(2, "5")],
            MARCH: [(1, 5), (1, 6)],
            APRIL: [],
        }
        pages = [
            make_page(
                "advisories",
                make_rows("neInstanceId securityAdvisoryInstanceId", *findings),
                run_at=run_at,
            )
            for run_at, findings in snapshots.items()
        ]
        assert analyze("advisory_remediation_times", api_pages=pages) == [
            (1, 5, 1, 2, 1, (31 + 59) / 2),
            (1, 6, 1, 0, 0, None),
        ]

    def test_software_upgrade_paths(self, analyze):
        before = [
            (1, "OS", "7.9"),
            (2, "OS", "7.9"),
            (3, "OS", "8"),
            (4, "X", "1"),
            (5, "X", "2"),
        ]
        after = [(1, "OS", "7.12"), (2, "OS", "7.12"), (3, "OS", "7")]
        after += [(4, "Y", "2"), (5, "X", "02")]
        pages = [
            make_page(
                "network_elements",
                make_rows("neInstanceId swType swVersion", *elements),
                run_at=run_at,
            )
            for run_at, elements in ((JANUARY, before), (MARCH, after))
        ]
        assert analyze("software_upgrade_paths", api_pages=pages) == [
            ("OS", "7.9", "7.12", 2, 1, True),
            ("OS", "8", "7", 1, 1, False),
        ]

    def test_fleet_health_trend(self, analyze):
        hardware = make_rows("serialNumber", ("A",), ("B",))
        coverage = make_rows(
            "serialNumber coverageStatus", ("A", " active"), ("B", "ACTIVE")
        )
        pages = [
            *[
                make_page("hardware", hardware, run_at=run_at)
                for run_at in (JANUARY, FEBRUARY, MARCH, APRIL)
            ],
            make_page("coverage", coverage[:1]),
            make_page("coverage", coverage[:1], pages=2, run_at=FEBRUARY),
            make_page("coverage", coverage, run_at=APRIL),
        ]
        assert analyze("fleet_health_trend", api_pages=pages) == [
            (1, JANUARY, "covered", 2, 1, 0.5, None, None),
            (1, APRIL, "covered", 2, 2, 1.0, JANUARY, 0.5),
        ]
