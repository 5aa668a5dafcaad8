"""Test that packing emits each token once, fills sequences, and keeps similar texts adjacent."""

import random
import uuid
import weakref
import zlib
from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetledger.errors import ConfigurationError
from fleetledger.llm import packing
from fleetledger.llm.hilbert import hilbert_keys
from fleetledger.llm.packing import assemble_sequences, pack_documents
from fleetledger.llm.pieces import WordEncoder, encode_distinct
from fleetledger.llm.queries import packed_pieces
from fleetledger.llm.tables import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_path
from tests.comparing import fetch_sql_rows, collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words, text
from tests.llm.test_bpe import EDGE_CASE_FRAGMENTS

parts = st.sampled_from([*EDGE_CASE_FRAGMENTS, *"\x01,?ΣİA\x0b", "<|startoftext|>"])


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))


@pytest.fixture(scope="module")
def encoder(library):
    return WordEncoder(library.to_str())


def pack(spark, rows, capacity):
    return pack_documents(
        documents(spark, rows), tokenizer_path(WORD_TOKENIZER), capacity
    )


def assert_contiguous(pieces, capacity):
    position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(position, capacity)
        assert 0 < piece.length <= capacity - piece.offset
        position += piece.length


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 3), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array([*product(range(2**bits), repeat=dimensions)])
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == [*range(len(cells))]
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(parts, max_size=25).map("".join) | st.text(), min_size=1, max_size=6
    )
)
def test_encode_distinct_matches_full_text_tokenization(library, encoder, texts):
    batch = pa.record_batch({"text": texts})
    ((_, token_ids, offsets),) = encode_distinct(batch, encoder.split, encoder.encode)
    assert [token_ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        library.encode(content, add_special_tokens=False).ids for content in texts
    ]


def test_edge_case_rows_round_trip_through_sequences(
    spark, library, without_broadcasts, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (9, text(1, 5_000)),
        *[(8, "tied copy")] * 40,
    ]
    pieces_df = pack(spark, rows, capacity=100)
    assert_contiguous(pieces_df.collect(), 100)
    sequences = collect_sorted_tuples(
        assemble_sequences(pieces_df, 100), "sequence_id", "ids"
    )
    token_stream = np.frombuffer(
        b"".join(token_ids for _, token_ids in sequences), "<u4"
    ).tolist()
    first_pieces = collect_sorted_tuples(
        pieces_df.filter("start = 0"), "doc_id", "sequence_id", "offset", "doc_tokens"
    )
    assert Counter(
        (doc_id, *token_stream[100 * sequence_id + offset :][:num_tokens])
        for doc_id, sequence_id, offset, num_tokens in first_pieces
    ) == Counter(
        (doc_id, *library.encode(content or "").ids, 2) for doc_id, content in rows
    )


@pytest.mark.parametrize(("words", "padded"), [(3, 4), (4, 16)])
def test_pads_sequence_unless_length_is_power_of_two(spark, words, padded):
    (sequence,) = assemble_sequences(
        pack(spark, ["a " * words], 16), 16, pad_id=7
    ).collect()
    assert np.frombuffer(sequence.ids, "<u4")[words:].tolist() == [2] + [7] * (
        padded - words - 1
    )


def test_adjacent_documents_in_hilbert_order_share_topic(spark):
    rng = random.Random(1)
    topics = [generate_words(topic, 40) for topic in range(8)]
    texts = [" ".join(rng.choices(topics[n % 8], k=200)) for n in range(400)]
    ordered_docs = collect_sorted_tuples(
        pack(spark, texts, 4096).filter("start = 0"), "sequence_id", "offset", "doc_id"
    )
    assert np.mean([a[2] % 8 == b[2] % 8 for a, b in pairwise(ordered_docs)]) > 0.8


def test_handles_empty_table(spark):
    assert pack(spark, [], 16).collect() == []


def test_rejects_tokenizer_that_crosses_word_boundaries(spark):
    with pytest.raises(ConfigurationError, match="independently"):
        pack_documents(documents(spark, []), tokenizer_path(BYTE_TOKENIZER))


def test_piece_checksums_on_sample_data(spark, sample_dir, library):
    pieces = packed_pieces(spark, sample_dir).collect()
    pieces_by_doc = defaultdict(list)
    assert_contiguous(pieces, 4096)
    for piece in sorted(pieces):
        pieces_by_doc[piece.doc_id].append(piece)
    for doc_id, content in fetch_sql_rows(
        sample_dir, "SELECT doc_id, text FROM documents"
    ):
        token_ids = np.array([*library.encode(content).ids, 2], "<u4")
        position = 0
        for piece in pieces_by_doc[doc_id]:
            assert (piece.start, piece.doc_tokens) == (position, len(token_ids))
            assert piece.ids_crc32 == zlib.crc32(
                token_ids[position : position + piece.length]
            )
            position += piece.length
        assert position == len(token_ids)


def test_worker_releases_cached_encoder_after_splitting(library):
    encoder_ref = weakref.ref(
        packing._get_cached_encoder(library.to_str(), uuid.uuid4())
    )
    assert encoder_ref() is not None
    assert (
        list(
            packing._split_at_sequence_boundaries(iter([]), capacity=16, id_type="<u2")
        )
        == []
    )
    assert encoder_ref() is None
