"""Test garbage collection, Arrow batch sizes and empty input in the corpus pipeline."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fleetledger.llm.batches import map_batches
from fleetledger.workspace import materialize
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import text

CORPUS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
        "spans": pa.string(),
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})


def write_corpus(corpus_dir, rows, labels):
    doc_records = [
        {"doc_id": doc_id, "text": content, "n_chars": content and len(content) or 0}
        for doc_id, content in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(doc_records, CORPUS_SCHEMA),
        corpus_dir / "documents.parquet",
    )
    label_records = [{"doc_id": doc_id, "quality": label} for doc_id, label in labels]
    pq.write_table(
        pa.Table.from_pylist(label_records, LABELS_SCHEMA),
        corpus_dir / "labels.parquet",
    )
    return str(corpus_dir)


def test_jvm_garbage_is_collected_before_stage_starts(spark, monkeypatch):
    referents, docs_df = [], spark.range(0)
    monkeypatch.setattr(
        corpus_pipeline,
        "drop_near_duplicates",
        lambda _: referents.append(weak_ref.get()),
    )
    weak_ref = spark._jvm.java.lang.ref.WeakReference("garbage")
    corpus_pipeline.remove_near_duplicates(spark, docs_df, "")
    assert referents == [None]


@pytest.mark.parametrize(
    ("apply", "operator", "lazy"),
    [
        (corpus_pipeline.filter_quality, "drop_low_quality", True),
        (corpus_pipeline.remove_near_duplicates, "drop_near_duplicates", False),
        (corpus_pipeline.pack, "pack_documents", True),
    ],
)
def test_stage_limits_arrow_batch_size(spark, monkeypatch, apply, operator, lazy):
    def measure_batch_sizes(docs_df, *_):
        sizes_df = map_batches(
            docs_df, lambda batches: ([[b.nbytes]] for b in batches), "size long"
        )
        return sizes_df if lazy else materialize(sizes_df)

    monkeypatch.setattr(corpus_pipeline, operator, measure_batch_sizes)
    for function_name in ("read_training_labels", "train_quality_model"):
        monkeypatch.setattr(corpus_pipeline, function_name, lambda *_: None)
    docs_df = spark.range(0, 1_000, numPartitions=1).selectExpr(
        "repeat('word ', 2000) AS text"
    )
    try:
        sizes = [size for (size,) in apply(spark, docs_df, "").collect()]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    assert sum(sizes) > 10_000_000 and max(sizes) < 2_200_000


def test_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).collect() == []
