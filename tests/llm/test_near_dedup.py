"""Test that near-duplicate groups match a brute-force all-pairs comparison of full shingle sets."""

import random

import numpy as np
import pytest

from fleetledger.llm.near_dedup import drop_near_duplicates, group_near_duplicates
from fleetledger.llm.queries import near_duplicate_documents
from fleetledger.llm.set_sketch import JointEstimate, merge_sketches, sketch_sets
from fleetledger.llm.sql import NEAR_DUPLICATE_DOCUMENTS_SQL
from tests.comparing import assert_matches_sql, collect_sorted_tuples
from tests.llm.corpus import (
    find_connected_components,
    documents,
    generate_words,
    shingles_of,
    text,
    replace_words,
)


def build_sketches(*sets):
    return sketch_sets(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))


def generate_hashes(seed, count):
    return np.random.default_rng(seed).integers(0, 2**64, count, np.uint64)


def brute_force_dedup(texts):
    shingle_sets = [shingles_of(content) for content in texts]
    adjacency = [
        [bool(a) and 100 * len(a & b) >= 75 * len(a | b) for b in shingle_sets]
        for a in shingle_sets
    ]
    return [
        (n, len(shingle_sets[n]), min_id, n == min_id)
        for n, min_id in enumerate(find_connected_components(adjacency))
    ]


@pytest.mark.parametrize("sizes", [(1, 1), (0, 5), (3, 4_000), (700, 900)])
def test_merged_sketches_equal_sketch_of_union(sizes):
    first, second = (generate_hashes(seed, size) for seed, size in enumerate(sizes))
    sketches = build_sketches(first, second)
    union_sketch = build_sketches(np.concatenate((second, first, first)))
    assert (merge_sketches(*sketches) == union_sketch[0]).all()


@pytest.mark.parametrize(
    ("shared", "own", "other", "passing"),
    [(300, 50, 50, 1), (300, 100, 0, 1), (30, 35, 35, 0)],
)
def test_joint_estimate_is_unbiased_and_keeps_true_pairs(shared, own, other, passing):
    unions = [generate_hashes(seed, own + shared + other) for seed in range(400)]
    first = build_sketches(*[union[: own + shared] for union in unions])
    second = build_sketches(*[union[own:] for union in unions])
    estimate = JointEstimate(
        (first > second).sum(axis=1),
        (first < second).sum(axis=1),
        own + shared,
        other + shared,
    )
    mle = estimate.likeliest()
    assert (
        mle.mean() == pytest.approx(shared / len(unions[0]), abs=0.02)
        and mle.std() < 0.045
    )
    assert (estimate.log_likelihood(mle) >= estimate.log_likelihood(mle - 0.01)).all()
    assert estimate.may_reach(0.75).mean() == passing


def test_finds_all_matches_in_skewed_buckets(spark, without_broadcasts):
    """Use variants of one text that are too dissimilar to match, each with its own near-duplicate."""
    rng = random.Random(1)
    base_words = generate_words(1, 150)
    texts = []
    for variant_id in range(40):
        variant = replace_words(
            base_words, *rng.sample(range(150), 4), mark=f"v{variant_id}_"
        ).split()
        texts += [" ".join(variant), replace_words(variant, *rng.sample(range(150), 3))]
    texts += [replace_words(base_words, n) for n in range(0, 150, 5)]
    long_doc_words = generate_words(2, 400)
    texts += [
        " ".join(long_doc_words[start : start + 104]) for start in range(0, 290, 12)
    ]
    rng.shuffle(texts)
    groups_df = group_near_duplicates(documents(spark, texts), block_documents=4)
    assert collect_sorted_tuples(groups_df) == brute_force_dedup(texts)


def test_applies_exact_threshold_to_full_texts(spark):
    words = generate_words(3, 104)
    long_doc_words = generate_words(4, 120_000)
    texts = [
        *(" ".join(words[:79]), " ".join(words), " ".join(words[26:])),
        *(
            " ".join(long_doc_words),
            replace_words(long_doc_words, 7),
            " ".join(long_doc_words[:60_000] + generate_words(5, 60_000)),
        ),
        *(None, None, "", " \n", "One two", "one\tTWO ", "one two three", "É b", "é b"),
    ]
    expected = brute_force_dedup(texts)
    assert [row[2] for row in expected] == [
        0,
        0,
        2,
        3,
        3,
        5,
        6,
        7,
        8,
        9,
        10,
        10,
        12,
        13,
        14,
    ]
    assert (
        collect_sorted_tuples(group_near_duplicates(documents(spark, texts)))
        == expected
    )


def test_handles_duplicate_rows_and_null_ids(spark):
    duplicate_text = text(6, 30)
    unique_text = text(7, 30)
    rows = [
        (1, duplicate_text),
        (1, duplicate_text),
        (2, duplicate_text),
        (2, duplicate_text),
        (None, duplicate_text),
        (3, unique_text),
        (3, None),
    ]
    corpus_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [
        (None,),
        (1,),
        (1,),
        (3,),
        (3,),
    ]


def test_handles_empty_table(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_matches_reference_sql_on_sample_data(spark, sample_dir):
    groups_df = near_duplicate_documents(spark, sample_dir)
    assert_matches_sql(groups_df, sample_dir, NEAR_DUPLICATE_DOCUMENTS_SQL)
