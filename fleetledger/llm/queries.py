"""Queries that run each operator on the full tables in a data directory, with auditable output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from fleetledger.llm.bpe import Vocabulary, encode_texts
from fleetledger.llm.embedding_dedup import group_similar_embeddings
from fleetledger.llm.near_dedup import group_near_duplicates
from fleetledger.llm.nearest_neighbours import build_index, find_neighbours
from fleetledger.llm.packing import pack_documents
from fleetledger.llm.quality import (
    QUALITY_THRESHOLD,
    score_quality,
    train_quality_model,
)
from fleetledger.llm.sharding import assign_shards
from fleetledger.llm.substring_dedup import remove_passages, find_repeated_passages
from fleetledger.llm.tables import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    is_held_out,
    read_documents,
    read_embeddings,
    read_training_labels,
    tokenizer_path,
)
from fleetledger.llm.toxicity import fit_toxicity_model, score_toxicity

TOXICITY_THRESHOLD = 0.5
QUERY_STRIDE = 100


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings at a cosine similarity threshold of 0.95, and flag one per cluster to keep."""
    return group_similar_embeddings(read_embeddings(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages duplicated from earlier texts, and return each text with its removed spans."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    removed_bytes_expr = (
        "aggregate(spans, 0L, (sum, span) -> sum + span.end - span.start)"
    )
    return remove_passages(documents, find_repeated_passages(documents)).selectExpr(
        "document.doc_id",
        "spans IS NOT NULL AS has_repeat",
        "coalesce(array_size(spans), 0) AS n_passages",
        f"coalesce({removed_bytes_expr}, 0) AS removed_bytes",
        "coalesce(spans, array()) AS passages",
        "document.text",
    )


def _with_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
        *scored.drop("doc_id", "score").columns,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every text for toxicity, with its nearest labelled examples as evidence."""
    documents = read_documents(spark, data_dir)
    model = fit_toxicity_model(documents, read_training_labels(spark, data_dir))
    return _with_predictions(score_toxicity(documents, model), TOXICITY_THRESHOLD)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens, and list each piece with a checksum."""
    pieces = pack_documents(
        read_documents(spark, data_dir), tokenizer_path(WORD_TOKENIZER)
    )
    return pieces.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of each embedding whose id is a multiple of 100."""
    embeddings = read_embeddings(spark, data_dir)
    queries = embeddings.filter(col("vec_id") % QUERY_STRIDE == 0)
    return find_neighbours(build_index(embeddings), queries)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every text, and return SHA-256 digests of the token ids and decoded text."""
    vocabulary = Vocabulary.load(tokenizer_path(BYTE_TOKENIZER))
    return encode_texts(
        read_documents(spark, data_dir), vocabulary, round_trip=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every text for quality, with a classifier trained on the labels."""
    documents = read_documents(spark, data_dir)
    model = train_quality_model(documents, read_training_labels(spark, data_dir))
    return _with_predictions(score_quality(documents, model), QUALITY_THRESHOLD)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at a similarity threshold of 0.75, and flag one per cluster to keep."""
    return group_near_duplicates(read_documents(spark, data_dir))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to one of 16 shards of nearly equal byte size.

    The sharding strategy (``law``) is ``bytes``, so adding a shard moves every shard boundary.
    ``grown_shard``, the row's assignment if one more shard were added, is therefore left null.
    """
    manifest = assign_shards(read_documents(spark, data_dir)).withColumn(
        "law", lit("bytes")
    )
    return manifest.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )
