"""Tests for parsing free-text fields and JSON response bodies."""

import json
from datetime import date

import pytest
from pyspark.sql.functions import col

from fleetledger.functions import page_json, text
from fleetledger.sources.responses import (
    get_feed_pages,
    parse_responses,
    explode_typed_records,
)
from tests.building import make_page, make_responses_df
from tests.comparing import collect_sorted_tuples

TEXT_CASES = {
    text.clean_serial: {
        " ab1 ": "AB1",
        "\tA": "\tA",
        " n/a": None,
        "Unknown": None,
        " ": None,
        None: None,
    },
    text.parse_date: {
        "2024-02-29T10:00:00": date(2024, 2, 29),
        "9999-12-31": date(9999, 12, 31),
        **dict.fromkeys(
            [
                "2027-02-30",
                "2026-1-5",
                "2026",
                " 2026-01-05",
                "0000-01-01",
                "31/12/2026",
                None,
            ]
        ),
    },
    text.is_active: {" active ": True, "ACTIVE": True, "INACTIVE": False, None: False},
    text.site_name: {" Hall\t\r\n 1 ": "hall 1", "ÑANDÚ": "ñandú", None: ""},
    text.clean_address: {
        " 192.0.2.255": "192.0.2.255",
        "001.2.3.4": "001.2.3.4",
        "2001:DB8::1": "2001:db8::1",
        **dict.fromkeys(
            [
                "0.0.0.0",
                "192.0.2.256",
                "1.2.3",
                "1.2.3.4.5",
                "1.2.3.4\n",
                "dhcp",
                "",
                None,
            ]
        ),
    },
}


def evaluate(spark, values, expression):
    df = spark.createDataFrame([(value,) for value in values], "value string")
    return dict(df.select("value", expression).collect())


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_text_function(spark, function):
    assert (
        evaluate(spark, TEXT_CASES[function], function("value")) == TEXT_CASES[function]
    )


def test_parse_id_accepts_only_64_bit_integers(spark):
    cases = {"12": 12, "-3": -3, str(2**63 - 1): 2**63 - 1}
    cases |= dict.fromkeys([str(2**63), "1.5", " 12", "12\n", "pending", "", None])
    assert evaluate(spark, cases, text.parse_id(col("value"))) == cases


def test_version_sort_key_orders_components_numerically(spark):
    sorted_versions = ["7", "7.0", "7.9", "7.12", "7.12(1)a", "10.1", "9" * 30]
    sort_keys = evaluate(
        spark, [*sorted_versions, "07.012"], text.version_sort_key("value")
    )
    assert all(
        sort_keys[lower] < sort_keys[higher]
        for lower, higher in zip(sorted_versions, sorted_versions[1:])
    )
    assert sort_keys["07.012"] == sort_keys["7.12"]


def test_body_must_be_single_complete_json_object(spark):
    # The malformed bodies are synthetic.
    valid_bodies = [" {} ", '{"a": 1, "a": 2}', '{"data": 5}']
    invalid_bodies = [
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        "{}]",
        '{"a": [1',
        '{"a": "x',
        "[{}]",
        "null",
        "{'a': 1}",
        "",
        None,
    ]
    parsed_df = parse_responses(
        make_responses_df(
            spark,
            *[
                make_page("hardware", [], body=body)
                for body in valid_bodies + invalid_bodies
            ]
        )
    )
    assert dict(collect_sorted_tuples(parsed_df, "body", "failure")) == dict.fromkeys(
        valid_bodies
    ) | dict.fromkeys(invalid_bodies, "bad_body")


def test_extracts_only_objects_from_data_array(spark):
    first = {
        "serialNumber": "Ñ",
        "neInstanceId": "7",
        "slot": {"serialNumber": "nested"},
    }
    second = {"neInstanceId": "pending", "serialNumber": 123}
    responses_df = make_responses_df(
        spark,
        make_page(
            "hardware", [None, first, '{"serialNumber": "text"}', [{}], second, {}]
        ),
    )

    records_df = explode_typed_records(
        get_feed_pages(responses_df, "hardware", ["ne_instance_id", "serial_number"])
    )
    assert collect_sorted_tuples(
        records_df, "record_pos", "ne_instance_id", "serial_number"
    ) == [
        (1, 7, "Ñ"),
        (2, None, "123"),
        (3, None, None),
    ]
    raw_records = (
        parse_responses(responses_df).select(page_json.record_texts()).first()[0]
    )
    assert [json.dumps(json.loads(record)) for record in raw_records] == [
        json.dumps(r) for r in (first, second, {})
    ]
