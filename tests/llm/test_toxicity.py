"""Tests for exact block-max top-k search and calibrated k-NN toxicity scoring."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fleetledger.llm.block_max import NO_ROW, BlockMaxIndex, SparseRows
from fleetledger.llm.queries import toxicity_scores
from fleetledger.llm.toxicity import fit_toxicity_model, score_toxicity
from fleetledger.llm.words import tokenize_words
from tests.comparing import fetch_sql_rows, collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words, text

# Synthetic insults used as toxic terms.
INSULTS = ["grumbolt", "snarkle", "dribbick", "öaflump", "wazzard"]


def to_sparse_rows(matrix):
    rows, terms = np.nonzero(matrix)
    return SparseRows(
        rows.searchsorted(np.arange(len(matrix) + 1)), terms, matrix[rows, terms]
    )


@pytest.mark.parametrize("density", [0.02, 0.3])
def test_search_matches_brute_force_and_breaks_ties_by_lowest_row(density):
    rng = np.random.default_rng(1)
    matrix = rng.integers(1, 4, (700, 30)) * (rng.random((700, 30)) < density) / 8
    indexed, queries = matrix[:500], matrix[500:]
    rows, scores = BlockMaxIndex(to_sparse_rows(indexed), 30, block_rows=16).search(
        to_sparse_rows(queries), 12
    )
    dot_products = queries @ indexed.T
    top_k_rows = np.argsort(-dot_products, axis=1, kind="stable")[:, :12]
    assert (scores == np.take_along_axis(dot_products, top_k_rows, axis=1)).all()
    assert (rows == np.where(scores > 0, top_k_rows, NO_ROW)).all()


def test_search_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    index = BlockMaxIndex(to_sparse_rows(np.linspace(0.1, 1, 640)[:, None]), 1)
    scored_blocks = []
    score_blocks = index.score_blocks
    monkeypatch.setattr(
        index,
        "score_blocks",
        lambda *args: scored_blocks.extend(args[1]) or score_blocks(*args),
    )
    rows, _ = index.search(to_sparse_rows(np.ones((1, 1))), 3)
    assert rows.tolist() == [[639, 638, 637]] and scored_blocks == [9]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    words = generate_words("common", 300)
    return [
        " ".join(rng.choices(words, k=80) + rng.choices(INSULTS, k=3 * (n % 5 == 0)))
        for n in range(900)
    ]


@pytest.fixture(scope="module")
def model(spark, texts):
    labels_df = spark.range(700).selectExpr("id AS doc_id", "int(id % 5 = 0) AS toxic")
    return fit_toxicity_model(documents(spark, texts), labels_df, max_examples=600)


def extract_terms(content):
    return [
        term for word in content.split() for term in dict.fromkeys((word, word[:5]))
    ]


def test_stems_are_character_prefixes_and_hash_like_equivalent_words():
    contents = [
        "",
        "five5 sixsix öäüöäüö",
        "予定😀予定😀予定 a",
        "z" * 70_000,
        "abcdef",
    ]
    stemmed = tokenize_words(pa.array(contents), stem_length=5)
    expected = tokenize_words(
        pa.array([" ".join(extract_terms(content)) for content in contents])
    )
    assert stemmed.hashes.tolist() == expected.hashes.tolist()
    assert stemmed.offsets.tolist() == expected.offsets.tolist()


def test_detects_unseen_inflections_of_insults(spark, model):
    inflections_df = documents(
        spark, ["what grumbolts", "so snarkly", "öaflumpish", "gruel and snacks"]
    )
    scores = [row.score for row in score_toxicity(inflections_df, model).collect()]
    assert [score >= 0.5 for score in scores] == [True, True, True, False]


def test_evidence_matches_exact_cosine_similarity_with_corpus_wide_idf(
    spark, texts, model
):
    doc_freqs = Counter(word for content in texts for word in {*extract_terms(content)})
    hashes = tokenize_words(pa.array([" ".join(doc_freqs)])).hashes.view(np.int64)
    terms = [
        word
        for word, term_hash in zip(doc_freqs, hashes)
        if term_hash in model.vocabulary
    ]
    idf = [1 + math.log((1 + len(texts)) / (1 + doc_freqs[term])) for term in terms]
    counts = np.array(
        [[extract_terms(content).count(term) for term in terms] for content in texts]
    )
    vectors = (counts > 0) * (1 + np.log(np.maximum(counts, 1))) * idf
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    assert {*INSULTS} <= {*terms} and len(model.example_ids) == 600
    for row in (
        score_toxicity(documents(spark, texts), model).filter("doc_id >= 700").collect()
    ):
        cosines = vectors @ vectors[row.doc_id]
        top_cosines = [
            value for value in sorted(cosines[model.example_ids])[:-16:-1] if value > 0
        ]
        assert [neighbor.cosine for neighbor in row.evidence] == pytest.approx(
            top_cosines
        )
        assert [
            cosines[neighbor.example_id] for neighbor in row.evidence
        ] == pytest.approx(top_cosines)
        assert all(
            neighbor.label == (neighbor.example_id % 5 == 0)
            for neighbor in row.evidence
        )
        assert (row.score >= 0.5) == (row.doc_id % 5 == 0)


def test_scores_edge_case_rows_and_insult_at_end_of_long_text(spark, model):
    toxic_docs = [
        (None, "ÖAFLUMP!"),
        (8, "öaflump"),
        (8, "öaflump"),
        (9, "zzzz " * 500_000 + "öaflump"),
    ]
    scored_rows = score_toxicity(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS), *toxic_docs]), model
    ).collect()
    benign_rows = scored_rows[: len(EDGE_CASE_TEXTS)]
    toxic_rows = scored_rows[len(EDGE_CASE_TEXTS) :]
    assert all(0 < row.score < 0.2 and not row.evidence for row in benign_rows)
    assert [row.score for row in toxic_rows] == [pytest.approx(toxic_rows[0].score)] * 4
    assert toxic_rows[0].score > 0.8


def test_large_vocabulary_retains_least_predictive_terms(spark):
    # Synthetic insults: 5,000 frequent terms and one less frequent term.
    frequent_terms = " ".join(f"x{n}" for n in range(5_000))
    contents = [frequent_terms] * 24 + ["zork"] * 10 + ["kind words"] * 100
    corpus_df = documents(
        spark, [f"{content} {n}" for n, content in enumerate(contents)]
    )
    labels_df = spark.range(len(contents)).selectExpr(
        "id AS doc_id", "int(id < 34) AS toxic"
    )
    large_vocab_model = fit_toxicity_model(corpus_df, labels_df)
    (scored_row,) = score_toxicity(
        documents(spark, ["zork"]), large_vocab_model
    ).collect()
    assert scored_row.evidence and scored_row.score > 0.5
    assert len(large_vocab_model.vocabulary) == 5_001


def test_handles_empty_tables(spark):
    labels_df = spark.createDataFrame([], "doc_id long, toxic int")
    untrained_model = fit_toxicity_model(documents(spark, []), labels_df)
    assert collect_sorted_tuples(
        score_toxicity(documents(spark, [text(1, 9)]), untrained_model)
    ) == [(0, 0.5, [])]
    assert score_toxicity(documents(spark, []), untrained_model).collect() == []


def test_held_out_accuracy_and_calibration_on_sample_data(spark, large_sample_dir):
    true_labels = dict(
        fetch_sql_rows(large_sample_dir, "SELECT doc_id, toxic FROM labels")
    )
    rows = toxicity_scores(spark, large_sample_dir).collect()
    held_out_ids = {row.doc_id for row in rows if row.held_out}
    assert not held_out_ids & {
        neighbor.example_id for row in rows for neighbor in row.evidence
    }
    test_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    scores, labels = np.array(
        [(row.score, true_labels[row.doc_id]) for row in test_rows]
    ).T
    assert (scores[labels == 1] >= 0.5).mean() > 0.8 and (
        scores[labels == 0] < 0.5
    ).mean() > 0.98
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.02)
