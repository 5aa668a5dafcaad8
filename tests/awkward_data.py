"""Generate small test tables with a high rate of edge cases.

All values are synthetic, including the deliberately corrupted response bodies. They are sampled
from short lists, so keys are duplicated, collide across customers and are null in every
combination.
"""

import json
import random
from datetime import datetime, timedelta

from fleetledger.sources.catalog import FEEDS, RESPONSES_TABLE, is_id_column, json_key
from tests.building import FETCHED_AT

CUSTOMERS = (1, 5, 7)
SERIALS = [f"SN{number}" for number in range(1, 40)] + [
    "sn1",
    " SN2",
    "SN3 ",
    "",
    " ",
    "N/A",
    "unknown",
]
DATES = [
    *(
        "2024-02-29",
        "2025-12-31",
        "2026-01-01",
        "2026-03-31T00:00:00",
        "2026-04-01",
        "2026-12-31",
    ),
    *(
        "2030-12-31",
        "2031-01-01",
        "9999-12-31",
        "2027-02-30",
        "2026-1-5",
        "31/12/2026",
        "TBD",
        "",
    ),
]
TEXTS = [
    "",
    " ",
    "plain",
    " padded ",
    'a "quoted", text',
    "back\\slash",
    "two\r\nlines",
    "Ñandú 予備",
    "#1",
]
VALUES_BY_COLUMN = {
    "hw_instance_id": range(1, 40),
    "ne_instance_id": [*range(-2, 30), 2**62],
    "security_advisory_instance_id": range(100, 112),
    "hw_eol_instance_id": range(500, 510),
    "serial_number": SERIALS,
    "base_pid": ["", "P1", "P2", "P3", "p3"],
    "product_family": ["", "Alpha", "Beta"],
    "product_type": ["", "Chassis", "Fan"],
    "ip_address": [
        "192.0.2.1",
        " 192.0.2.1",
        "192.0.2.01",
        "192.0.2.256",
        "0.0.0.0",
        "2001:DB8::1",
        "dhcp",
    ],
    "sw_type": ["", "OS-A", "OS-B"],
    "sw_version": [
        "7.9",
        "7.12",
        "7.012",
        "7.12.0",
        "7.12(1)a",
        "10",
        "0.0",
        "9" * 25,
        "unknown",
        "",
    ],
    "sys_location": ["Hall 1", " hall\t1\n", "HALL  1", "Ñ", "ñ", ""],
    "contract_number": ["", "007", "7", "8"],
    "coverage_status": ["ACTIVE", " active ", "EXPIRED", ""],
    "security_impact_rating": [
        "Critical",
        "Critical",
        "critical",
        "Critical ",
        "High",
        "Medium",
        "Low",
        "",
    ],
}
FEED_SIZES = {
    "network_elements": 70,
    "advisories": 400,
    "advisory_bulletins": 18,
    "eol_bulletins": 14,
}

# One run starts at a local time that does not exist in New York because of daylight saving time.
RUN_TIMES = [datetime(2026, month, 8, 2, 30, 5) for month in range(1, 13)]

BAD_RESPONSES = [
    (None, None),
    (429, '{"error": "slow down"}'),
    (500, '{"data": [{"serialNumber": "SN1"}]}'),
    (200, None),
    (200, ""),
    (200, "<html>down</html>"),
    (200, '{"data": [{"serialNumber": "SN1"}, {"serialN'),
    (200, '{"data": [{"serialNumber": "SN1"}]} trailing'),
    (200, '{"data": [{"serialNumber": "SN1"}]}{}'),
    (200, "{'data': [{'serialNumber': 'SN1'}]}"),
    (200, '[{"data": [{"serialNumber": "SN1"}]}]'),
    (200, '{"data": []}'),
    (200, '{"data": null, "pagination": 3}'),
    (200, '{"data": {"serialNumber": "SN1"}}'),
    (200, '{"data": [1, "{}", null], "pagination": {"pages": 4}}'),
    (304, '{"Data": [{"serialNumber": "SN1"}]}'),
]
EXTRA_VALUES = [1, 2.5, "1", "", True, None, [1, {"a": 2}], {"serialNumber": "nested"}]


def _generate_value(column, rng):
    if rng.random() < 0.1:
        return None
    return rng.choice(
        VALUES_BY_COLUMN.get(column, DATES if column.endswith("_date") else TEXTS)
    )


def _generate_feed_rows(feed, rng):
    num_rows = FEED_SIZES.get(feed.name, 160)
    return [
        {
            "arrival_no": arrival_no,
            "customer_id": rng.choice(CUSTOMERS),
            "fetched_at": FETCHED_AT + timedelta(minutes=30 * rng.randrange(8)),
            **{column: _generate_value(column, rng) for column in feed.columns},
        }
        for arrival_no in rng.sample(range(-100_000, 900_000), num_rows)
    ]


def _generate_record(columns, quote_ids, rng):
    record = {}
    for column in rng.sample(columns, len(columns)):
        value = _generate_value(column, rng)
        if is_id_column(column) and value is not None:
            value = "pending" if rng.random() < 0.03 else value % 6
            value = str(value) if quote_ids else value
        elif column == "serial_number" and value:
            value = value[:3]
        elif column == "contract_number" and value == "8":
            value = 8
        if value is not None or rng.random() < 0.5:
            record[json_key(column)] = value
    if rng.random() < 0.15:
        record[rng.choice(["slot", "Slot", "odd: key"])] = rng.choice(EXTRA_VALUES)
    return record


def _generate_feed_responses(feed, rng):
    """Yield (page number, HTTP status, body) for each response in one run of a feed."""
    columns = [column for column in feed.columns if rng.random() > 0.06]
    if feed.name == "hardware" and rng.random() < 0.4:
        columns += [
            "ip_address",
            "sw_version",
            "hostname",
            "contract_number",
            "last_date_of_support",
        ]
    quote_ids, num_pages, records = rng.random() < 0.3, rng.choice([1, 1, 2, 3]), []
    for page_no in [
        *range(1, num_pages + 1),
        *([0, num_pages + 2] if rng.random() < 0.03 else []),
    ]:
        for _ in range(rng.choices([0, 1, 2], [1, 20, 5])[0]):
            if rng.random() < 0.12:
                yield page_no, *rng.choice(BAD_RESPONSES)
                continue
            duplicates = [
                dict(reversed(record.items()))
                for record in records[-1:]
                if rng.random() < 0.4
            ]
            records = [
                _generate_record(columns, quote_ids, rng)
                for _ in range(rng.randint(2, 6))
            ]
            records[1:1] = duplicates
            invalid_records = (
                [None, 5, '{"serialNumber": "text"}', [{}]]
                if rng.random() < 0.1
                else []
            )
            reported_pages = rng.choices(
                [num_pages, 0, num_pages + 1, "3", 2.5, None], [40, 1, 1, 1, 1, 1]
            )[0]
            body = {
                "data": invalid_records + records,
                "pagination": {"pages": reported_pages},
            }
            json_options = {
                "indent": rng.choice([None, 1]),
                "ensure_ascii": rng.random() < 0.5,
            }
            yield page_no, rng.choices([200, 206], [20, 1])[0], json.dumps(
                body, **json_options
            )


def _generate_saved_responses(rng):
    responses = [
        {
            "customer_id": customer,
            "run_at": run_at,
            "feed": feed.name,
            "page_no": page_no,
            "fetched_at": run_at + timedelta(minutes=rng.randrange(90)),
            "http_status": status,
            "body": body,
        }
        for customer in (*CUSTOMERS[1:], 9)
        for run_at in RUN_TIMES
        for feed in FEEDS.values()
        for page_no, status, body in _generate_feed_responses(feed, rng)
    ]
    rng.shuffle(responses)
    responses = [{"response_id": i, **response} for i, response in enumerate(responses)]
    responses += rng.sample(responses, len(responses) // 10)
    rng.shuffle(responses)
    return responses


def generate_edge_case_tables(seed):
    """Return the rows of all eight tables, keyed by table name."""
    rng = random.Random(seed)
    tables = {name: _generate_feed_rows(feed, rng) for name, feed in FEEDS.items()}
    return tables | {RESPONSES_TABLE: _generate_saved_responses(rng)}
