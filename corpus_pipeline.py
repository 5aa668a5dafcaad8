"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the data directory. All but the last return the ``documents`` columns. See each
stage's operator docstring for how it handles null, empty and very long texts, ties, duplicate
rows, extra columns and empty tables.
The pipeline runs hundreds of jobs, so the larger stages first release idle memory from earlier
ones. Executors retain the memory allocated for their largest batches, so all stages send text to
Python in small Arrow batches, unless the session sets its own batch size. The first and last
stages are evaluated lazily, so outside :func:`run` they leave that setting in the session.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from fleetledger.folders import exists, publishing
from fleetledger.llm.batches import SMALL_BATCH_CONF
from fleetledger.llm.near_dedup import drop_near_duplicates
from fleetledger.llm.packing import pack_documents
from fleetledger.llm.quality import drop_low_quality, train_quality_model
from fleetledger.llm.secret_scan import redact_secrets
from fleetledger.llm.substring_dedup import drop_repeated_passages
from fleetledger.llm.tables import (
    WORD_TOKENIZER,
    read_documents,
    read_training_labels,
    tokenizer_path,
)
from fleetledger.session import (
    apply_session_defaults,
    build_session,
    default_settings,
    release_idle_memory,
)
from fleetledger.workspace import new_scratch_path, temporary_stages


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labels in ``sf_dir`` and drop low-quality documents."""
    release_idle_memory(spark)
    apply_session_defaults(spark, SMALL_BATCH_CONF)
    return drop_low_quality(
        docs, train_quality_model(docs, read_training_labels(spark, sf_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster."""
    release_idle_memory(spark)
    with default_settings(spark, SMALL_BATCH_CONF):
        return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each 50-word passage only in the first document with it, and recompute ``n_chars``."""
    release_idle_memory(spark)
    return _with_char_count(drop_repeated_passages(docs))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with redaction markers and recompute ``n_chars``."""
    return _with_char_count(redact_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return their chunks, each with its token ids and sequence."""
    release_idle_memory(spark)
    apply_session_defaults(spark, SMALL_BATCH_CONF)
    return pack_documents(docs, tokenizer_path(WORD_TOKENIZER))


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("secret_scans", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each output is published atomically to ``<output_dir>/<number>_<stage>`` and read back for the
    next stage, so an interrupted run resumes after its last completed stage when given the same
    ``output_dir``. The default is a new directory under the session's shared directory.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for stage_number, (stage_name, stage_fn) in enumerate(STAGES, 1):
        target = f"{output_dir}/{stage_number}_{stage_name}"
        if not exists(spark, target):
            with (
                default_settings(spark, SMALL_BATCH_CONF),
                temporary_stages(spark),
                publishing(spark, target) as staging_dir,
            ):
                stage_fn(spark, docs, sf_dir).write.parquet(staging_dir)
        docs = spark.read.parquet(target)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="holds documents.parquet and labels.parquet")
    parser.add_argument("output_dir", help="gets a Parquet folder for each stage")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_dir, arguments.output_dir)
