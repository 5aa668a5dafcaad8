"""Tests that models match or beat simple baselines on held-out rows without data leakage."""

import json
import math
import random
from collections import Counter, defaultdict
from statistics import mean

import pytest
from pyspark.sql.functions import expr

from fleetledger.functions.sql import ELEMENTS, FINDINGS
from fleetledger.models.coverage_lapse import score_lapses
from fleetledger.models.fleet_segments import segment_customers
from fleetledger.models.likely_advisories import predict_advisories
from fleetledger.models.product_family import impute_families
from fleetledger.sources.tables import read_table, read_tables
from tests.building import make_rows, table
from tests.comparing import fetch_sql_rows, collect_sorted_tuples


def test_family_imputation_is_as_accurate_as_product_lookup(
    spark, sample_dir, tmp_path
):
    result = impute_families(read_table(spark, sample_dir, "hardware"), str(tmp_path))
    ((baseline_accuracy, test_row_count),) = fetch_sql_rows(
        sample_dir,
        """WITH labelled AS (FROM hardware WHERE product_family != '')
        SELECT count(*) FILTER (guess = product_family) / count(*), count(*) FROM labelled
        LEFT JOIN (SELECT base_pid, mode(product_family) AS guess FROM labelled
            WHERE arrival_no % 5 != 0 GROUP BY 1) USING (base_pid)
        WHERE arrival_no % 5 = 0""",
    )
    rows = result.rows.collect()
    accuracy = mean(
        row.predicted_family == row.product_family
        for row in rows
        if row.split == "test"
    )
    assert accuracy >= baseline_accuracy - 0.01
    assert all(0 < row.confidence <= 1 for row in rows)
    saved_metrics = json.loads((tmp_path / "metrics.json").read_text())
    assert saved_metrics == {
        "test_rows": test_row_count,
        "test_accuracy": pytest.approx(accuracy),
    }


def test_family_imputation_fits_on_training_rows_only(spark, tmp_path):
    rows = make_rows(
        "arrival_no base_pid product_family",
        (5, "A", "Held out"),
        (6, None, ""),
        (7, "B", "Trained"),
    )
    untrained_df = impute_families(
        table(spark, "hardware", rows[:2]), f"{tmp_path}/none"
    ).rows
    assert collect_sorted_tuples(untrained_df) == [
        (5, "test", "Held out", None, None),
        (6, "unlabeled", "", None, None),
    ]
    trained_df = impute_families(table(spark, "hardware", rows), f"{tmp_path}/one").rows
    assert (
        collect_sorted_tuples(trained_df, "predicted_family", "confidence")
        == [("Trained", 1.0)] * 3
    )


def test_lapse_scores_beat_family_rate_baseline(spark, large_sample_dir, tmp_path):
    result = score_lapses(
        *read_tables(spark, large_sample_dir, "hardware", "coverage"), str(tmp_path)
    )
    families = dict(
        fetch_sql_rows(
            large_sample_dir, "SELECT arrival_no, product_family FROM hardware"
        )
    )
    rows = result.rows.collect()
    labels_by_family = defaultdict(list)
    for row in rows:
        if row.split == "train":
            for family in {None, families[row.arrival_no]}:
                labels_by_family[family].append(row.lapsed)
    lapse_rates = {family: mean(labels) for family, labels in labels_by_family.items()}
    test_rows = [row for row in rows if row.split == "test"]
    brier_score = mean((row.lapse_probability - row.lapsed) ** 2 for row in test_rows)
    baseline_brier_score = mean(
        (lapse_rates.get(families[row.arrival_no], lapse_rates[None]) - row.lapsed) ** 2
        for row in test_rows
    )

    assert brier_score < 0.95 * baseline_brier_score
    assert result.metrics == pytest.approx(
        {
            "test_rows": len(test_rows),
            "test_error": brier_score,
            "baseline_error": baseline_brier_score,
        }
    )


def test_lapse_scores_ignore_test_labels(spark, awkward_dir, tmp_path):
    hardware_df, coverage_df = read_tables(spark, awkward_dir, "hardware", "coverage")
    relabeled_df = coverage_df.withColumn(
        "coverage_status", expr("IF(customer_id = 5, 'EXPIRED', coverage_status)")
    )
    scores = [
        dict(
            collect_sorted_tuples(
                score_lapses(hardware_df, variant_df, f"{tmp_path}/{n}").rows,
                "arrival_no",
                "lapse_probability",
            )
        )
        for n, variant_df in enumerate(
            [coverage_df, relabeled_df, coverage_df.filter("customer_id = 5")]
        )
    ]
    covered_rows = fetch_sql_rows(
        awkward_dir,
        "SELECT arrival_no FROM hardware SEMI JOIN coverage USING (customer_id, serial_number)",
    )
    assert scores[0].keys() == {arrival_no for (arrival_no,) in covered_rows}
    assert scores[1] == pytest.approx(scores[0])
    assert set(scores[2].values()) == {None}


@pytest.mark.parametrize("status", ["ACTIVE", "EXPIRED"])
def test_lapse_scores_with_single_class_training_data(spark, tmp_path, status):
    hardware_df = table(spark, "hardware", [{"serial_number": "S1"}])
    coverage_df = table(
        spark, "coverage", [{"serial_number": "S1", "coverage_status": status}]
    )
    ((probability,),) = collect_sorted_tuples(
        score_lapses(hardware_df, coverage_df, str(tmp_path)).rows, "lapse_probability"
    )
    assert probability == (status == "EXPIRED")


def test_segmentation_assigns_customers_to_nearest_centroid(
    spark, large_sample_dir, tmp_path
):
    rows = segment_customers(
        read_table(spark, large_sample_dir, "network_elements"), str(tmp_path)
    ).rows.collect()
    sw_types_by_customer = dict(
        fetch_sql_rows(
            large_sample_dir,
            f"SELECT customer_id, list(sw_type) FROM {ELEMENTS}"
            " WHERE sw_type IS NOT NULL GROUP BY 1",
        )
    )
    sw_types = sorted(
        {sw_type for fleet in sw_types_by_customer.values() for sw_type in fleet}
    )
    profiles = {
        customer_id: [fleet.count(sw_type) / len(fleet) for sw_type in sw_types]
        for customer_id, fleet in sw_types_by_customer.items()
    }
    clusters = [
        [profiles[row.customer_id] for row in rows if row.segment == segment]
        for segment in range(8)
    ]
    centroids = [[mean(shares) for shares in zip(*cluster)] for cluster in clusters]

    assert {row.customer_id: row.element_count for row in rows} == {
        customer_id: len(fleet) for customer_id, fleet in sw_types_by_customer.items()
    }
    for row in rows:
        distances = [
            math.dist(profiles[row.customer_id], centroid) for centroid in centroids
        ]
        assert (
            row.distance == pytest.approx(distances[row.segment])
            and row.distance <= min(distances) + 0.01
        )
    saved_shares = {
        row[:3]: row[3]
        for row in collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/segments"))
    }
    assert saved_shares == pytest.approx(
        {
            (segment, len(clusters[segment]), sw_type): share
            for segment, centroid in enumerate(centroids)
            for sw_type, share in zip(sw_types, centroid)
            if share
        }
    )


@pytest.mark.parametrize("distinct_profiles", [0, 1, 3, 8, 9])
def test_no_empty_segments_with_few_distinct_profiles(
    spark, tmp_path, distinct_profiles
):
    elements = [
        {
            "customer_id": customer_id,
            "ne_instance_id": 1,
            "sw_type": f"OS-{customer_id // 2}",
        }
        for customer_id in range(2 * distinct_profiles)
    ]
    segments_df = segment_customers(
        table(spark, "network_elements", elements), str(tmp_path)
    ).rows
    segments = [
        segment
        for _, segment in collect_sorted_tuples(segments_df, "customer_id", "segment")
    ]
    assert set(segments) == set(range(min(distinct_profiles, 8)))
    assert segments[::2] == segments[1::2]


def test_family_imputation_handles_high_cardinality_labels(spark, tmp_path):
    hardware_rows = [
        {
            "base_pid": f"P{n // 2}",
            "product_type": "Fan",
            "product_family": f"Family {n // 2}",
        }
        for n in range(5_000)
    ]
    result = impute_families(
        table(spark, "hardware", [*hardware_rows, {}]), str(tmp_path)
    )
    assert result.metrics == {"test_rows": 1_000, "test_accuracy": 1.0}
    assert result.rows.filter("predicted_family IS NOT NULL").count() == 5_001


def test_segmentation_handles_high_cardinality_software_types(spark, tmp_path):
    elements = [
        {"customer_id": customer_id, "ne_instance_id": n, "sw_type": sw_type}
        for customer_id in range(2_500)
        for n, sw_type in enumerate(
            [f"Own {customer_id}", *[f"Usual {customer_id % 8}"] * 3]
        )
    ]
    segments_df = segment_customers(
        table(spark, "network_elements", elements), str(tmp_path)
    ).rows
    segments = collect_sorted_tuples(segments_df, "segment")
    assert (len(segments), len(set(segments))) == (2_500, 8)


def test_advisory_predictions_beat_per_type_popularity_baseline(
    spark, large_sample_dir, tmp_path
):
    feed_dfs = read_tables(spark, large_sample_dir, "network_elements", "advisories")
    result = predict_advisories(*feed_dfs, str(tmp_path))
    findings = fetch_sql_rows(
        large_sample_dir,
        f"SELECT sw_type, f.* FROM {FINDINGS} f JOIN {ELEMENTS}"
        " USING (customer_id, ne_instance_id)",
    )
    counts_by_sw_type = defaultdict(Counter)
    held_out = defaultdict(set)
    for sw_type, customer_id, element_id, advisory_id in findings:
        if element_id % 5:
            counts_by_sw_type[sw_type][advisory_id] += 1
        else:
            held_out[sw_type, customer_id, element_id].add(advisory_id)
    baseline_precision = mean(
        len(true_advisories & dict(counts_by_sw_type[key[0]].most_common(5)).keys()) / 5
        for key, true_advisories in held_out.items()
    )

    rows = collect_sorted_tuples(result.rows)
    known_findings = {finding[1:] for finding in findings}
    precision = mean(
        (row[0], row[1], row[4]) in known_findings for row in rows if row[3] == "test"
    )
    assert precision > baseline_precision + 0.1
    assert result.metrics == pytest.approx(
        {"test_suggestions": 5 * len(held_out), "true_share": precision}
    )
    for start in range(0, len(rows), 5):
        _, _, ranks, _, advisories, scores = zip(*rows[start : start + 5])
        assert (
            ranks == (1, 2, 3, 4, 5)
            and len(set(advisories)) == 5
            and list(scores) == sorted(scores, reverse=True)
        )


def test_advisory_predictions_fall_back_and_ignore_test_findings(spark, tmp_path):
    elements = make_rows(
        "ne_instance_id sw_type sw_version",
        (1, "A", "1.0"),
        (2, None, None),
        (3, None, None),
        (4, "New", "9"),
        (5, "A", "2.0"),
    )
    advisories = make_rows(
        "ne_instance_id security_advisory_instance_id",
        (1, 20),
        (1, 20),
        (2, 10),
        (3, None),
        (5, 99),
    )
    result = predict_advisories(
        table(spark, "network_elements", elements),
        table(spark, "advisories", advisories),
        str(tmp_path),
    )
    assert collect_sorted_tuples(result.rows.drop("customer_id", "score")) == [
        *[(3, 1, "unscanned", 10), (3, 2, "unscanned", 20)],
        *[(4, 1, "unscanned", 10), (4, 2, "unscanned", 20)],
        *[(5, 1, "test", 20), (5, 2, "test", 10)],
    ]


def make_corrupted_inventory():
    """Return a synthetic inventory of two-unit devices with corrupted join keys, and the true links."""
    rng = random.Random(2)
    hardware = []
    elements = []
    coverage = []
    true_links = set()

    def generate_id():
        return "".join(rng.choices("ABCDEFGHJK0123456789", k=10))

    for element_id in range(1, 301):
        device = {
            "hostname": generate_id(),
            "ip_address": f"10.0.{element_id // 200}.{element_id % 200}",
            "sys_location": f"Hall {element_id % 9}",
        }
        elements.append(device | {"ne_instance_id": element_id})
        device_row_no = len(elements)
        serial_prefix = generate_id()
        family = f"Family {element_id % 12}"
        if element_id % 10 == 0:
            elements.append(
                device
                | {
                    "hostname": None,
                    "sys_name": f"{device['hostname'].lower()}.example",
                }
            )
            true_links.add(("device_to_device", len(elements), device_row_no))
        if element_id % 10 == 1:
            elements.append(
                {
                    "ne_instance_id": 1000 + element_id,
                    "hostname": generate_id(),
                    "sys_location": "Hall 1",
                }
            )
            coverage.append(
                {"serial_number": generate_id(), "ne_instance_id": element_id}
            )
        for serial in (f"{serial_prefix}X", f"{serial_prefix}Y"):
            corruption = (
                rng.choice(["typo", "case", "stray", *[None] * 5])
                if serial.endswith("Y")
                else None
            )
            hardware.append(
                {
                    "hw_instance_id": len(hardware),
                    "ne_instance_id": element_id,
                    "serial_number": serial,
                    "product_family": family,
                }
            )
            coverage_serial = {"typo": serial[1:], "case": f" {serial.lower()}"}.get(
                corruption, serial
            )
            coverage.append(
                {"serial_number": coverage_serial, "ne_instance_id": element_id}
            )
            if corruption == "stray":
                hardware[-1]["ne_instance_id"] = None
                true_links.add(("unit_to_device", len(hardware), device_row_no))
            elif corruption:
                true_links.add(("line_to_unit", len(coverage), len(hardware)))
    return {
        "hardware": hardware,
        "network_elements": elements,
        "coverage": coverage,
    }, true_links
