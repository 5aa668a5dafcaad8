"""Pack documents into training sequences, so that related documents share a sequence.

Each document's tokens are feature-hashed into a count vector and projected to a few dimensions.
Documents are sorted along a Hilbert curve through that space. Their tokens are then concatenated
and split into fixed-length sequences, so that only the last sequence needs padding.

Only keys and lengths are range-sorted. Token ids are staged once, then joined to their positions.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
)

from fleetledger.errors import ConfigurationError
from fleetledger.llm.arrays import mix64, lengths_to_offsets, parent_indices, ranges
from fleetledger.llm.batches import (
    BLOCK_BYTES,
    Columns,
    binary_array,
    flatten_binary,
    map_batches,
    slices_by_size,
    iter_text_blocks,
    sanitized_text,
)
from fleetledger.llm.hilbert import hilbert_keys
from fleetledger.llm.pieces import WordEncoder, encode_distinct
from fleetledger.operators.joins import broadcast_if_small
from fleetledger.operators.ranking import exclusive_cumsum_by_range
from fleetledger.workspace import stage

SEQUENCE_TOKENS = 4096
EOS_TOKEN_ID = 2
HASHED_DIMENSIONS = 512
CURVE_DIMENSIONS = 5
CURVE_BITS = 12

_BYTES_PER_LOOKUP = 6 * 2**20


class _HilbertProjector:
    """Computes Hilbert sort keys from document tokens. It is deterministic, so all tasks agree."""

    def __init__(self, vocab_size: int):
        hashes = mix64(np.arange(1, vocab_size + 1, dtype=np.uint64))
        self.buckets = (hashes % HASHED_DIMENSIONS).astype(np.int16)
        sign_bits = (
            mix64(
                np.arange(1, HASHED_DIMENSIONS * CURVE_DIMENSIONS + 1, dtype=np.uint64)
            )
            >> 63
        )
        signs = (2.0 * sign_bits - 1).reshape(HASHED_DIMENSIONS, CURVE_DIMENSIONS)
        self.projection = signs - signs.mean(axis=0)

    def keys(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        flat_indices = parent_indices(offsets) * HASHED_DIMENSIONS + self.buckets[ids]
        counts = np.bincount(
            flat_indices, minlength=(len(offsets) - 1) * HASHED_DIMENSIONS
        )
        # The square roots of term frequencies form a unit vector and dampen frequent tokens.
        term_freqs = (
            counts.reshape(-1, HASHED_DIMENSIONS)
            / np.maximum(np.diff(offsets), 1)[:, None]
        )
        coordinates = (np.tanh(np.sqrt(term_freqs) @ self.projection) + 1) / 2
        return hilbert_keys(coordinates * (2**CURVE_BITS - 1), CURVE_BITS)


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str, job: uuid.UUID) -> WordEncoder:
    """Return this worker's encoder, so that its word cache is reused across the tasks of a job."""
    return WordEncoder(definition)


def _validate_tokenizer(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[Columns]:
    """Yield whether the tokenizer is supported, and its highest id. It is only loaded on workers."""
    encoder = _get_cached_encoder(*shared.value)
    for _ in batches:
        yield [encoder.works_word_by_word()], [encoder.highest_id]


def _tokenize(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, end_id: int, id_type: str
) -> Iterator[Columns]:
    encoder = _get_cached_encoder(*shared.value)
    projector = _HilbertProjector(encoder.highest_id + 1)
    for batch in iter_text_blocks(batches, _BYTES_PER_LOOKUP):
        for block, ids, offsets in encode_distinct(
            batch, encoder.split, encoder.encode
        ):
            ids_with_eos = np.insert(ids.astype(id_type), offsets[1:], end_id)
            offsets_with_eos = offsets + np.arange(len(offsets))
            keys = projector.keys(ids, offsets)
            yield block["doc_id"], keys, np.diff(offsets_with_eos), binary_array(
                ids_with_eos, offsets_with_eos
            )


def _split_at_sequence_boundaries(
    batches: Iterator[pa.RecordBatch], capacity: int, id_type: str
) -> Iterator[Columns]:
    """Split each document at sequence boundaries, given its ``position`` in the token stream."""
    # Tokenization is complete, so free the encoder before the worker is reused for other jobs.
    _get_cached_encoder.cache_clear()
    for batch in batches:
        for rows in slices_by_size(batch["size"].to_numpy(), BLOCK_BYTES):
            block = batch[rows]
            position = block["position"].to_numpy()
            size = block["size"].to_numpy()
            first_sequence_id = position // capacity
            piece_counts = (position + size - 1) // capacity - first_sequence_id + 1
            row = parent_indices(lengths_to_offsets(piece_counts))
            sequence_id = ranges(first_sequence_id, piece_counts)
            piece_start = np.maximum(position[row], sequence_id * capacity)
            length = (
                np.minimum((position + size)[row], (sequence_id + 1) * capacity)
                - piece_start
            )
            ids = flatten_binary(block["ids"])[0].view(id_type).astype("<u4")
            yield (
                block["doc_id"].take(row),
                piece_start - position[row],
                length,
                size[row],
                sequence_id,
                piece_start % capacity,
                binary_array(ids, lengths_to_offsets(length)),
            )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Return one row per document piece, with its ``sequence_id`` and ``offset`` in that sequence.

    Each document is encoded as its token ids followed by ``end_id``, ``doc_tokens`` in total. A
    piece stores ``length`` of them, beginning at ``start``, in ``ids`` as little-endian 32-bit
    integers. Sequence ids start at 0, and all sequences but the last have exactly ``capacity``
    tokens. The tokenizer must encode words independently, because each distinct word in a batch is
    encoded only once.

    A long document spans multiple sequences, and a null or empty one produces only ``end_id``. Ties
    on the Hilbert key are broken by ``doc_id``. Duplicate rows and rows with a null id are all
    packed. Other columns are ignored, and empty input gives an empty result.
    """
    spark = documents.sparkSession
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer_bc = spark.sparkContext.broadcast((definition, uuid.uuid4()))
    single_row_df = spark.range(0, 1, numPartitions=1)
    validate_fn = partial(_validate_tokenizer, shared=tokenizer_bc)
    is_supported, highest_id = map_batches(
        single_row_df, validate_fn, "ok boolean, id long"
    ).first()
    if not is_supported:
        raise ConfigurationError(
            f"{tokenizer_path} does not encode words independently"
        )
    id_type = "<u2" if max(end_id, highest_id) < 2**16 else "<u4"

    tokenized = map_batches(
        documents.select("doc_id", sanitized_text()),
        partial(_tokenize, shared=tokenizer_bc, end_id=end_id, id_type=id_type),
        "doc_id long, key long, size long, ids binary",
    )
    tokens = stage(tokenized.withColumn("row", monotonically_increasing_id()))
    with_positions = exclusive_cumsum_by_range(
        tokens.drop("ids"), [], ["key", "doc_id", "row"], position=col("size")
    )
    positions = broadcast_if_small(stage(with_positions.select("row", "position")))
    return map_batches(
        tokens.join(positions, "row").select("doc_id", "size", "ids", "position"),
        partial(_split_at_sequence_boundaries, capacity=capacity, id_type=id_type),
        "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
        "ids binary",
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return each sequence's ``ids``, with the ``doc_ids`` and ``offsets`` of its pieces.

    A sequence is padded to ``capacity``, unless ``n_tokens`` is a power of two.
    """
    grouped = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded = rpad(ids, 4 * capacity, lit(pad_id.to_bytes(4, "little")))
    return grouped.select(
        "sequence_id",
        "n_tokens",
        when(bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )
