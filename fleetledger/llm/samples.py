"""Deterministic, size-bounded sampling for fitting models and indexes."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from fleetledger.llm.batches import sanitized_text
from fleetledger.operators.joins import broadcast_if_small
from fleetledger.workspace import stage

_HASH_RANGE = 2**62


def bounded_sample(
    df: DataFrame, key: str, sample_size: int, total_rows: int
) -> DataFrame:
    """Deterministically sample at most ``sample_size`` of ``total_rows`` rows by hashing ``key``.

    A pre-filter lets only slightly more than ``sample_size`` rows reach the final sort and limit.
    """
    key_hash = pmod(xxhash64(key), lit(_HASH_RANGE))
    fraction = min(
        1.0, (sample_size + 6 * math.sqrt(sample_size) + 20) / max(total_rows, 1)
    )
    return (
        df.filter(key_hash < int(fraction * _HASH_RANGE))
        .orderBy(key_hash)
        .limit(sample_size)
    )


def sample_labelled_examples(
    documents: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``text`` for at most ``max_examples`` documents.

    Labels other than 0 and 1, and labels with no matching document, are ignored. Rows are
    deduplicated by ``doc_id``, keeping the highest label and the last text in sort order.
    """
    valid_labels = stage(
        labels.select("doc_id", col(label_col).try_cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(documents.select("doc_id"), "doc_id", "semi")
    )
    sampled_labels = stage(
        bounded_sample(valid_labels, "doc_id", max_examples, valid_labels.count())
    )
    return stage(
        documents.select("doc_id", "text")
        .join(broadcast_if_small(sampled_labels), "doc_id")
        .repartition(documents.sparkSession.sparkContext.defaultParallelism, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .select("doc_id", "label", sanitized_text())
    )
