"""Test the tokenization, tiling and sampling helpers shared by several operators."""

from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from fleetledger.llm.arrays import min_component_ids
from fleetledger.llm.samples import bounded_sample, sample_labelled_examples
from fleetledger.llm.tiles import MEETS_ALL, SECOND, replicate_to_tiles, map_tiles
from fleetledger.llm.words import tokenize_words, shingle_sets
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import documents, shingles_of, split_words

many_examples = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)
parts = st.sampled_from([*"aAbÉé  \n\x0b\x00\xa0", "12345678"])
texts = st.lists(st.lists(parts, max_size=40).map("".join), min_size=1, max_size=5)


@many_examples
@given(texts)
def test_word_hashes_are_equal_iff_words_are_equal(contents):
    words = tokenize_words(pa.array(["skipped", *contents])[1:])
    expected = [word for content in contents for word in split_words(content)]
    assert np.diff(words.offsets).tolist() == [
        len(split_words(content)) for content in contents
    ]
    assert (
        len({*zip(expected, words.hashes)}) == len({*expected}) == len({*words.hashes})
    )
    word_indices = np.arange(len(expected))
    text_indices = words.text_of(word_indices)
    spans = zip(
        text_indices,
        words.start_of(word_indices, text_indices),
        words.end_of(word_indices, text_indices),
    )
    assert [
        contents[n].encode()[start:end].lower().decode() for n, start, end in spans
    ] == expected


@many_examples
@given(texts)
def test_shingle_hashing_preserves_set_and_intersection_sizes(contents):
    hashes, offsets = shingle_sets(pa.array(contents))
    hash_sets = [hashes[start:end] for start, end in pairwise(offsets)]
    expected = [*map(shingles_of, contents)]
    assert [*map(len, hash_sets)] == [*map(len, expected)]
    assert [len({*a} & {*b}) for a, b in combinations(hash_sets, 2)] == [
        len(a & b) for a, b in combinations(expected, 2)
    ]


@many_examples
@given(
    st.permutations(range(12)),
    st.lists(st.tuples(st.integers(0, 11), st.integers(0, 11))),
)
def test_connected_components_are_labelled_with_min_id(ids, edges):
    expected = list(ids)
    for src, dst in edges * len(ids):
        expected[src] = expected[dst] = min(expected[src], expected[dst])
    assert (
        min_component_ids(
            np.array(ids), *np.array(edges, int).reshape(-1, 2).T
        ).tolist()
        == expected
    )


def test_each_candidate_pair_is_compared_once_in_bounded_tiles(spark):
    rows = [(1, n % 3, n) for n in range(90)] + [(2, n % 3, n) for n in range(90, 97)]

    def generate_pairs(tiles):
        for tile in tiles:
            ids, indices = tile.rows["id"].to_pylist(), range(len(tile.rows))
            for left, right in tile.meetings:
                for i, j in (
                    (i, j) for i in indices[left] for j in indices[right] if i < j
                ):
                    yield [min(ids[i], ids[j])], [max(ids[i], ids[j])], [len(ids)]

    members_df = spark.createDataFrame(rows, "group long, side int, id long")
    pairs = collect_sorted_tuples(
        map_tiles(members_df, generate_pairs, "a long, b long, size long", block_size=5)
    )
    assert Counter(row[:2] for row in pairs) == Counter(
        (a, b)
        for (group, side, a), (other_group, other_side, b) in combinations(rows, 2)
        if group == other_group and (side == MEETS_ALL or side != other_side)
    )
    assert max(size for _, _, size in pairs) <= 20


def test_replication_is_linear_for_group_skewed_to_one_side(spark):
    side_expr = f"if(id < 3, {MEETS_ALL}, {SECOND}) AS side"
    members_df = spark.range(10_000).selectExpr(
        "id DIV 10000 AS group", side_expr, "id"
    )
    assert replicate_to_tiles(members_df, 100, lit(1)).count() < 10_400


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(5_000)
    sampled_rows = collect_sorted_tuples(bounded_sample(df, "id", 100, 5_000))
    assert len(sampled_rows) == 100
    assert sampled_rows == collect_sorted_tuples(
        bounded_sample(df.repartition(3), "id", 100, 5_000)
    )


def test_labelled_examples_require_document_and_binary_label(spark):
    documents_df = documents(
        spark, [(1, "a"), (1, "b"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    labels_df = spark.createDataFrame(
        [(1, 0), (1, 1), (2, 0), (3, None), (4, 7), (5, 1), (None, 1)],
        "doc_id long, toxic int",
    )
    assert collect_sorted_tuples(
        sample_labelled_examples(documents_df, labels_df, "toxic", 10)
    ) == [(1, 1, "b"), (2, 0, "")]
