"""Test approximate aggregations and samples against exact results."""

import math
from collections import Counter, defaultdict

import pytest

from fleetledger.functions.sql import ELEMENTS, FINDINGS
from fleetledger.plans.profiling import fleets, sketches
from fleetledger.sources.tables import read_table
from tests.comparing import fetch_sql_rows, collect_sorted_tuples


@pytest.fixture(params=["awkward_dir", "large_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    profiles = collect_sorted_tuples(sketches.approx_feed_cardinality(spark, data_dir))
    assert len(profiles) == 35
    for feed, column, row_count, null_count, estimate in profiles:
        (exact,) = fetch_sql_rows(
            data_dir,
            f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {feed}",
        )
        assert (row_count, row_count - null_count, estimate) == (
            exact[0],
            exact[1],
            pytest.approx(exact[2], rel=0.05),
        )


def test_serial_overlap_error_is_within_five_percent_of_union_size(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        """SELECT customer_id, count(*), count(h), count(c), count(h + c)
        FROM (SELECT DISTINCT customer_id, serial_number, 1 AS h FROM hardware)
        FULL JOIN (SELECT DISTINCT customer_id, serial_number, 1 AS c FROM coverage)
            USING (customer_id, serial_number)
        WHERE serial_number IS NOT NULL GROUP BY ROLLUP (customer_id) ORDER BY 1 NULLS FIRST""",
    )
    estimated = collect_sorted_tuples(sketches.approx_serial_overlap(spark, data_dir))
    for (customer, *estimates), (expected_customer, union_size, *exact_counts) in zip(
        estimated, exact, strict=True
    ):
        assert (customer, estimates) == (
            expected_customer,
            pytest.approx(exact_counts, abs=0.05 * union_size),
        )
        assert estimates[2] == min(estimates) >= 0


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    counts_by_sw_type = dict(
        fetch_sql_rows(
            data_dir,
            f"""SELECT sw_type, list(findings) FROM (
                SELECT sw_type, count(security_advisory_instance_id) AS findings
                FROM {ELEMENTS} LEFT JOIN {FINDINGS} USING (customer_id, ne_instance_id)
                GROUP BY sw_type, arrival_no) GROUP BY sw_type""",
        )
    )
    for sw_type, element_count, max_findings, *quantiles in collect_sorted_tuples(
        sketches.approx_advisory_quantiles(spark, data_dir)
    ):
        finding_counts = counts_by_sw_type.pop(sw_type)
        assert (element_count, max_findings) == (
            len(finding_counts),
            max(finding_counts),
        )
        for probability, estimate in zip(sketches.QUANTILES.values(), quantiles):
            assert estimate in finding_counts
            assert (
                sum(count < estimate for count in finding_counts) / element_count
                <= probability + 0.005
            )
            assert (
                sum(count <= estimate for count in finding_counts) / element_count
                >= probability - 0.005
            )
    assert not counts_by_sw_type


def test_frequent_key_values_includes_all_heavy_hitters_and_no_rare_values(
    spark, data_dir
):
    reported = collect_sorted_tuples(sketches.frequent_key_values(spark, data_dir))
    for feed, column in sketches.IDENTIFYING_COLUMNS:
        counts = dict(
            fetch_sql_rows(
                data_dir,
                f"SELECT {column}::VARCHAR, count({column}) FROM {feed} GROUP BY 1",
            )
        )
        total = sum(counts.values())
        heavy_hitters = {
            row[2]: row[3:] for row in reported if row[:2] == (feed, column)
        }
        assert heavy_hitters.keys() >= {
            value for value, count in counts.items() if count > 0.001 * total
        }
        for value, (estimate, reported_total) in heavy_hitters.items():
            assert reported_total == total and counts[value] >= 0.0009 * total
            assert 0 <= counts[value] - estimate <= 0.0001 * total


def test_similar_customer_fleets_approximates_exact_top_k(spark, data_dir):
    product_rows = fetch_sql_rows(
        data_dir,
        "SELECT customer_id, list(DISTINCT base_pid) FROM hardware WHERE base_pid != '' GROUP BY 1",
    )
    products = {customer: set(base_pids) for customer, base_pids in product_rows}

    def jaccard(customer, peer):
        return len(products[customer] & products[peer]) / len(
            products[customer] | products[peer]
        )

    peers = collect_sorted_tuples(fleets.similar_customer_fleets(spark, data_dir))
    assert all(
        customer != peer and similarity == jaccard(customer, peer)
        for customer, peer, similarity, _ in peers
    )
    optimal_total = sum(
        sum(
            sorted(jaccard(customer, peer) for peer in products if peer != customer)[
                -3:
            ]
        )
        for customer in products
    )
    assert 0.9 * optimal_total <= sum(row[2] for row in peers) <= optimal_total + 1e-9


def test_audit_sample_has_exact_size_and_even_spread_per_stratum(spark, data_dir):
    strata = fetch_sql_rows(
        data_dir,
        "SELECT customer_id, product_type, list(arrival_no) FROM hardware GROUP BY ALL",
    )
    samples, weights = defaultdict(list), Counter()
    for row in fleets.audit_sample(spark, data_dir).collect():
        samples[row.customer_id, row.product_type].append(row.arrival_no)
        weights[row.customer_id, row.product_type] += row.weight
    for customer, product_type, population in strata:
        sample, sorted_population = samples[customer, product_type], sorted(population)
        assert len(set(sample)) == len(sample) == math.ceil(len(population) / 50)
        assert weights[customer, product_type] == pytest.approx(len(population))
        mean_position = (
            sum(sorted_population.index(arrival_no) + 0.5 for arrival_no in sample)
            / len(population)
            / len(sample)
        )
        assert abs(mean_position - 0.5) <= 2.5 / len(sample)


def test_audit_sample_depends_on_seed_but_not_partitioning(spark, awkward_dir):
    hardware_df = read_table(spark, awkward_dir, "hardware")
    sample = collect_sorted_tuples(fleets.draw_audit_sample(hardware_df, seed=1))
    assert (
        collect_sorted_tuples(
            fleets.draw_audit_sample(hardware_df.repartition(5), seed=1)
        )
        == sample
    )
    assert (
        collect_sorted_tuples(fleets.draw_audit_sample(hardware_df, seed=2)) != sample
    )
