"""Test BPE encoding and decoding against the tokenizers library."""

import hashlib
import sys
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetledger.errors import ConfigurationError
from fleetledger.llm.bpe import Vocabulary, decode_ids, encode_texts
from fleetledger.llm.pieces import ByteLevelSplitter, encode_distinct
from fleetledger.llm.queries import token_round_trip
from fleetledger.llm.tables import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_path
from tests.comparing import executed_plan, fetch_sql_rows, collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, text

EDGE_CASE_FRAGMENTS = [
    *"  ''sStrevmld!.0٣²éß予😀\n\t\r\xa0\x85\x1ć ​﻿\x00",
    *("'ll", "'re", " the", "aaaaa", "----", "<|endoftext|>", "<|endof", "text|>"),
]
edge_case_texts = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map(
    "".join
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(tokenizer_path(BYTE_TOKENIZER))


def assert_encodings_match(reference_tokenizer, vocabulary, texts):
    splitter = ByteLevelSplitter(list(vocabulary.special_ids))
    batch = pa.record_batch({"text": texts})
    for block, ids, offsets in encode_distinct(
        batch, splitter, vocabulary.encode_pieces
    ):
        contents = block["text"].to_pylist()
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
            reference_tokenizer.encode(content, add_special_tokens=False).ids
            for content in contents
        ]
        assert vocabulary.decode(ids, offsets) == contents


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(st.lists(edge_case_texts | st.text(), min_size=1, max_size=6))
def test_edge_case_texts_match_reference(library, vocabulary, texts):
    assert_encodings_match(library, vocabulary, texts)


def test_unicode_characters_match_reference(library, vocabulary):
    code_points = [*range(0x3100), *range(0xE000, sys.maxunicode, 211)]
    assert_encodings_match(
        library, vocabulary, [f"a{chr(c)}1 {chr(c)}  {chr(c)}'s" for c in code_points]
    )


def test_edge_case_rows_round_trip_without_shuffle(spark, library, vocabulary):
    rows = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS),
        *[(8, "twice")] * 2,
        (9, text(1, 90_000)),
    ]
    encoded_df = encode_texts(documents(spark, rows), vocabulary)
    assert collect_sorted_tuples(encoded_df) == [
        (n, library.encode(content or "").ids) for n, content in rows
    ]
    assert collect_sorted_tuples(decode_ids(encoded_df, vocabulary)) == [
        (n, content or "") for n, content in rows
    ]
    assert "Exchange" not in executed_plan(encoded_df)


def test_decoding_invalid_ids_matches_reference(spark, library, vocabulary):
    truncated_char_ids = library.encode("a予").ids[:-1]
    rows = [
        (1, truncated_char_ids),
        (2, [64, 99_999, None, -1, 50_256]),
        (3, None),
        (4, []),
    ]
    decoded_df = decode_ids(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), vocabulary
    )
    assert [content for _, content in collect_sorted_tuples(decoded_df)] == [
        library.decode(truncated_char_ids),
        "a<|endoftext|>",
        "",
        "",
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        decode_ids(encode_texts(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ConfigurationError, match="normalizer"):
        Vocabulary.load(tokenizer_path(WORD_TOKENIZER))


def test_sample_digests_match_reference(spark, sample_dir, library):
    expected = []
    for doc_id, content in fetch_sql_rows(
        sample_dir, "SELECT doc_id, text FROM documents ORDER BY 1"
    ):
        ids = library.encode(content, add_special_tokens=False).ids
        digest_inputs = ",".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        digests = [
            hashlib.sha256(value.encode()).hexdigest() for value in digest_inputs
        ]
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_tuples(token_round_trip(spark, sample_dir)) == expected
