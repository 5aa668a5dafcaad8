"""Test that the quality classifier is accurate on held-out data and uses only text features."""

import numpy as np
import pyarrow as pa
import pytest

from fleetledger.llm.quality import (
    QualityModel,
    TrainingConfig,
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from fleetledger.llm.queries import quality_scores
from fleetledger.llm.tables import is_held_out, read_training_labels
from tests.comparing import executed_plan, fetch_sql_rows, collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words, text


def generate_low_quality_text(seed, length=60):
    """Return synthetic low-quality text: uppercase with exclamation marks, or repeated words."""
    if seed % 4 == 0:
        return " ".join(f"{word.upper()}!!" for word in generate_words(seed, length))
    return " ".join(
        word for word in generate_words(seed, length // 10) for _ in range(10)
    )


@pytest.fixture(scope="module")
def model(spark):
    corpus_df = documents(
        spark,
        [text(n, 60) if n % 2 else generate_low_quality_text(n) for n in range(600)],
    )
    labels_df = spark.range(600).selectExpr("id AS doc_id", "int(id % 2) AS quality")
    return train_quality_model(
        corpus_df, labels_df, training=TrainingConfig(500, shards=3, min_steps=200)
    )


def test_shard_averaged_model_classifies_unseen_texts(spark, model):
    corpus_df = documents(
        spark,
        [
            text(n, 60) if n % 2 else generate_low_quality_text(n)
            for n in range(1_000, 1_200)
        ],
    )
    filtered_df = drop_low_quality(corpus_df, model)
    assert filtered_df.columns == corpus_df.columns
    assert collect_sorted_tuples(filtered_df, "doc_id") == [
        (n,) for n in range(1, 200, 2)
    ]


def test_score_uses_full_text_and_is_independent_of_batch(model):
    texts = [
        text(1, 60) + " " + generate_low_quality_text(4, 50_000),
        "",
        generate_low_quality_text(4) + " " + text(1, 50_000),
        "a",
        "b c",
    ]
    restored_model = QualityModel.from_bytes(model.to_bytes())
    batch_scores = model.scores(pa.array(texts))
    assert batch_scores == pytest.approx(
        [restored_model.scores(pa.array([content]))[0] for content in texts]
    )
    assert batch_scores[0] < 0.1 and batch_scores[2] > 0.9


def test_scores_edge_case_rows_without_shuffle(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "same"), (8, "same"), (8, "same")]
    scored_df = score_quality(documents(spark, rows), model)
    null_id_score, null_text_score, empty_text_score, *other_scores = scores = [
        score for _, score in collect_sorted_tuples(scored_df)
    ]
    assert len(scores) == len(rows) and all(0 <= score <= 1 for score in scores)
    assert (
        null_text_score == empty_text_score == 0.5
        and other_scores[-2:] == [null_id_score] * 2
    )
    assert "Exchange" not in executed_plan(scored_df)


def test_handles_empty_tables(spark):
    labels_df = spark.createDataFrame([], "doc_id long, quality int")
    untrained_model = train_quality_model(documents(spark, []), labels_df)
    assert collect_sorted_tuples(
        score_quality(documents(spark, ["any text"]), untrained_model)
    ) == [(0, 0.5)]
    assert score_quality(documents(spark, []), untrained_model).collect() == []


def test_held_out_accuracy_on_sample_data(spark, large_sample_dir):
    assert read_training_labels(spark, large_sample_dir).filter(is_held_out()).isEmpty()
    true_labels = dict(
        fetch_sql_rows(large_sample_dir, "SELECT doc_id, quality FROM labels")
    )
    rows = quality_scores(spark, large_sample_dir).collect()
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    for label, min_recall in ((0, 0.93), (1, 0.99)):
        held_out_rows = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= min_recall
