"""Test that repeated passages are kept only in their first document and other text is preserved."""

import random
import tracemalloc
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetledger.llm import source_blocks, substring_dedup
from fleetledger.llm.compact_windows import compact_windows, tie_breakers
from fleetledger.llm.queries import repeated_passages
from fleetledger.llm.substring_dedup import (
    PassageConfig,
    remove_passages,
    drop_repeated_passages,
    find_repeated_passages,
)
from fleetledger.llm.words import (
    SHINGLE_WORDS,
    tokenize_words,
    hash_runs,
    shingle_starts,
)
from tests.comparing import fetch_sql_rows, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    get_word_ngrams,
    text,
    replace_words,
    split_words,
)


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.lists(st.integers(0, 9), max_size=25), min_size=1), st.integers(1, 6)
)
def test_each_long_subsequence_maps_to_one_window_with_its_min_hash(texts, min_length):
    hashes = np.array([value << 40 for tokens in texts for value in tokens], np.uint64)
    offsets = np.cumsum([0, *map(len, texts)])
    windows = compact_windows(
        hashes, tie_breakers(offsets), offsets[:-1], offsets[1:], min_length
    )
    assert sorted(
        (start, end, hashes[root])
        for left, root, right in zip(windows.left, windows.root, windows.right)
        for start in range(left, root + 1)
        for end in range(max(root + 1, start + min_length), right + 1)
    ) == [
        (start, end, hashes[start:end].min())
        for doc_start, doc_end in zip(offsets, offsets[1:])
        for start in range(doc_start, doc_end)
        for end in range(start + min_length, doc_end + 1)
    ]


def wrap_in_unique_text(seed, passage):
    return f"{text(f'before {seed}', 70)} {passage}\n{text(f'after {seed}', 70)}"


def run_substring_dedup(spark, texts):
    corpus_df = documents(spark, texts)
    result_df = remove_passages(corpus_df, find_repeated_passages(corpus_df))
    return collect_sorted_tuples(
        result_df, "document.doc_id", "document.text", "spans.source_id"
    )


def test_removes_exact_and_near_duplicate_passages_and_keeps_short_ones(
    spark, without_broadcasts
):
    exact_passage = text("exact", 50)
    short_passage = text("short", 49)
    near_words = generate_words("near", 120)
    cases = [
        (exact_passage, None),
        (exact_passage, [0]),
        (exact_passage.replace(" ", "\n ").replace("a", "A"), [0]),
        (short_passage, None),
        (short_passage, None),
        (" ".join(near_words), None),
        (replace_words(near_words, 30, 85), [5]),
        (replace_words(near_words, *range(0, 120, 10), mark="far"), None),
        (f"{text('own', 60)} {text('own', 60)}", None),
    ]
    assert run_substring_dedup(
        spark, [wrap_in_unique_text(n, passage) for n, (passage, _) in enumerate(cases)]
    ) == [
        (n, wrap_in_unique_text(n, "" if source_ids else passage), source_ids)
        for n, (passage, source_ids) in enumerate(cases)
    ]


def test_finds_exact_duplicate_when_earlier_documents_contain_all_fragments(spark):
    words = generate_words("passage", 60)
    passages = [
        " ".join(part) for part in (words[:25], words[15:45], words[35:], words, words)
    ]
    *earlier_rows, last_row = run_substring_dedup(
        spark, [wrap_in_unique_text(n, passage) for n, passage in enumerate(passages)]
    )
    assert [source_ids for _, _, source_ids in earlier_rows] == [None] * 4
    assert last_row == (4, wrap_in_unique_text(4, ""), [3])


def test_finds_near_duplicate_when_earlier_documents_contain_all_fragments(spark):
    words = generate_words("passage", 60)
    passages = [
        " ".join(part) for part in (words[:25], words[15:45], words[35:], words)
    ]
    # The replacement word is synthetic test data.
    passages.append(replace_words(words, 30))
    *earlier_rows, last_row = run_substring_dedup(
        spark, [wrap_in_unique_text(n, passage) for n, passage in enumerate(passages)]
    )
    assert [source_ids for _, _, source_ids in earlier_rows] == [None] * 4
    assert last_row == (4, wrap_in_unique_text(4, ""), [3])


def test_finds_near_duplicate_when_many_earlier_documents_contain_fragments(
    spark, without_broadcasts
):
    words = generate_words("passage", 60)
    fragments = [" ".join(part) for part in (words[:25], words[15:45], words[35:])] * 20
    # The replacement word is synthetic test data.
    passages = [*fragments, " ".join(words), replace_words(words, 30)]
    *earlier_rows, last_row = run_substring_dedup(
        spark, [wrap_in_unique_text(n, passage) for n, passage in enumerate(passages)]
    )
    assert [source_ids for _, _, source_ids in earlier_rows] == [None] * 61
    assert last_row == (61, wrap_in_unique_text(61, ""), [60])


def test_removes_entire_near_duplicate_when_source_repeats_variant_or_fragment(spark):
    passages = []
    for seed in range(8):
        # The replacement words are synthetic test data.
        varied_words = generate_words(f"varied {seed}", 50)
        quoted_words = generate_words(f"quoted {seed}", 80)
        passages += [
            replace_words(varied_words, 15),
            " ".join(varied_words),
            replace_words(varied_words, 35),
        ]
        passages += [
            " ".join(quoted_words[:55]),
            " ".join(quoted_words),
            replace_words(quoted_words, 60),
        ]
    results = run_substring_dedup(
        spark, [wrap_in_unique_text(n, passage) for n, passage in enumerate(passages)]
    )
    assert [
        n for n, content, _ in results[2::3] if content != wrap_in_unique_text(n, "")
    ] == []


@pytest.fixture
def meetings(monkeypatch):
    """Record the row count of the fan-out join of excerpts to candidate sources in each pass."""
    row_counts = []
    original_join = substring_dedup.fan_out_join

    def join_and_count(*args, **kwargs):
        joined_df = original_join(*args, **kwargs)
        row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(substring_dedup, "fan_out_join", join_and_count)
    return row_counts


def test_sources_sharing_common_line_are_joined_as_one_group(spark, meetings):
    lines = [text(f"line {n}", 40) for n in range(2)]
    passages = [*lines * 100, " ".join(lines)]
    texts = [
        wrap_in_unique_text(n, f"open{n} {passage} close{n}")
        for n, passage in enumerate(passages)
    ]
    assert run_substring_dedup(spark, texts) == [
        (n, content, None) for n, content in enumerate(texts)
    ]
    assert 0 < sum(meetings) < 10


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, meetings):
    # The replacement words are synthetic test data.
    words = generate_words("crowd", 260)
    rng = random.Random(1)
    variants = [
        replace_words(words, *rng.sample(range(260), 3), mark=f"m{n}x")
        for n in range(300)
    ]
    texts = [" ".join(words), *variants, replace_words(words[100:160], 30)]
    results = run_substring_dedup(spark, texts)
    assert all(source_ids for _, _, source_ids in results[1:])
    assert results[-1][1] == ""
    assert 0 < sum(meetings) < 40 * len(texts)


def test_distinct_combinations_of_shared_lines_keep_join_fan_out_bounded(
    spark, meetings
):
    lines = [generate_words(f"line {n}", 30) for n in range(48)]
    texts = [" ".join(first + second) for first, second in combinations(lines, 2)]
    # The replacement word is synthetic test data.
    *earlier_rows, last_row = run_substring_dedup(
        spark, [*texts, replace_words(lines[-2] + lines[-1], 30)]
    )
    assert earlier_rows == [(n, content, None) for n, content in enumerate(texts)]
    assert last_row == (len(texts), "", [len(texts) - 1])
    assert sum(meetings) < 20 * len(texts)


def test_pruned_source_family_is_not_rechecked_and_last_member_still_matches(
    spark, monkeypatch
):
    monkeypatch.setattr(source_blocks, "BLOCK_SHINGLES", 2_000)
    monkeypatch.setattr(source_blocks, "FAMILY_MEMBERS", 16)
    monkeypatch.setattr(substring_dedup, "_FIRST_BLOCK_REACH", 32)
    passes = []
    original_filter = substring_dedup._promising_families

    def filter_and_record(routes_df, *args):
        candidates_df = original_filter(routes_df, *args)
        passes.append(
            (
                set(routes_df.select(candidates_df.columns).collect()),
                set(candidates_df.collect()),
            )
        )
        return candidates_df

    monkeypatch.setattr(substring_dedup, "_promising_families", filter_and_record)
    # The replacement words are synthetic test data. Only the original text is similar to any other.
    words = generate_words("crowd", 50)
    edit_positions = [
        (a, b, c) for a in range(5, 11) for b in range(20, 25) for c in range(35, 40)
    ]
    variants = [
        replace_words(words, *positions, mark=f"m{n}x")
        for n, positions in enumerate(edit_positions)
    ]
    *earlier_rows, last_row = run_substring_dedup(
        spark, [*variants, " ".join(words), replace_words(words, 30)]
    )
    assert [source_ids for _, _, source_ids in earlier_rows] == [None] * (
        len(variants) + 1
    )
    assert last_row == (len(variants) + 1, "", [len(variants)])
    assert len(passes) > 1
    assert all(
        checked <= previous_candidates
        for (_, previous_candidates), (checked, _) in pairwise(passes)
    )


def compute_shingle_rows(content):
    """Return the word position, start byte, end byte and hash of each shingle in a text."""
    words = tokenize_words(pa.array([content]))
    positions, _ = shingle_starts(words, SHINGLE_WORDS)
    byte_bounds = words.start_of(positions, 0), words.end_of(
        positions + SHINGLE_WORDS - 1, 0
    )
    columns = [
        positions,
        *byte_bounds,
        hash_runs(words.hashes, SHINGLE_WORDS)[positions].view(np.int64),
    ]
    return pa.StructArray.from_arrays(
        columns, ["place", "first_byte", "end_byte", "shingle"]
    )


def get_verified_spans(content, sources, source_ids, rules):
    spans, passages = [], []
    for n in source_ids:
        pair = {
            "doc_id": 0,
            "source_id": n,
            "start": 0,
            "text": content,
            "source": sources[n],
        }
        _, source, start, end = substring_dedup._verify_passages(
            pa.RecordBatch.from_pylist([pair]), rules
        )
        passages += zip(start.tolist(), end.tolist(), source.tolist())
    for start, end, source in sorted(passages):
        if spans and start <= spans[-1][1]:
            spans[-1] = (
                spans[-1][0],
                max(spans[-1][1], end),
                min(spans[-1][2], source),
            )
        else:
            spans.append((start, end, source))
    return spans


@pytest.mark.parametrize(
    "rules", [PassageConfig(), PassageConfig(20, 60), PassageConfig(5, 100)]
)
@pytest.mark.parametrize("seed", range(8))
def test_selected_block_sources_yield_same_spans_as_all_sources(seed, rules):
    rng = random.Random(seed)
    words = [
        *generate_words(seed, 90),
        *["la"] * 30,
        *["di"] * 30,
        *generate_words("end", 40),
    ]

    def generate_variant():
        # The inserted words are synthetic test data.
        variant_words = words[rng.randrange(60) :]
        for position in rng.sample(range(len(variant_words)), rng.randrange(2, 12)):
            variant_words[position : position + rng.randrange(3)] = [
                "other"
            ] * rng.randrange(3)
        return " ".join(variant_words)

    content = generate_variant()
    sources = [generate_variant() for _ in range(40)] * 2
    reversed_shingles = [
        compute_shingle_rows(source).to_pylist()[::-1] for source in sources
    ]
    first_positions = [
        {row["shingle"]: row["place"] for row in rows} for rows in reversed_shingles
    ]
    block = pa.record_batch(
        {
            "source_id": range(80),
            "source_start": [0] * 80,
            "mixed": [False] * 80,
            "shingle": [list(positions) for positions in first_positions],
            "own_offset": pa.array(
                [list(positions.values()) for positions in first_positions],
                pa.list_(pa.int32()),
            ),
        }
    )
    span_type = pa.struct(
        {"start": pa.int32(), "end": pa.int32(), "source_id": pa.int64()}
    )
    query_shingles = compute_shingle_rows(content)
    for doc_id, verified_ids in ((70, []), (30, [0, 1, 29])):
        query = {
            "doc_id": [doc_id],
            "mixed": [False],
            "known": pa.ListArray.from_arrays([0, len(query_shingles)], query_shingles),
            "telling": [query_shingles.field("shingle").to_pylist()],
            "spans": pa.array(
                [get_verified_spans(content, sources, verified_ids, rules)],
                pa.list_(span_type),
            ),
        }
        (query,) = pa.record_batch(query).to_struct_array()
        selected_ids = (
            source_blocks._SourceBlockIndex(block).useful_to(query, rules).tolist()
        )
        expected = get_verified_spans(content, sources, range(doc_id), rules)
        assert (
            get_verified_spans(content, sources, verified_ids + selected_ids, rules)
            == expected
        )
        assert all(n < 40 and n not in verified_ids for n in selected_ids)


def test_removes_frequent_passage_including_at_end_of_long_document(spark):
    passage = text("common", 64)
    long_text = text("long", 100_000)
    repetitive_text = "la di " * 2_000
    texts = [wrap_in_unique_text(n, passage) for n in range(300)] + [
        f"{long_text} {passage}",
        repetitive_text,
        f"x {repetitive_text}y",
    ]
    assert [content for _, content, _ in run_substring_dedup(spark, texts)] == [
        texts[0],
        *(wrap_in_unique_text(n, "") for n in range(1, 300)),
        f"{long_text} ",
        repetitive_text,
        "x  y",
    ]


def test_fetches_only_matching_excerpts_of_long_source(spark, monkeypatch):
    excerpt_dfs = []
    original_fetch = substring_dedup._fetch_excerpts
    monkeypatch.setattr(
        substring_dedup,
        "_fetch_excerpts",
        lambda *args: excerpt_dfs.append(original_fetch(*args)) or excerpt_dfs[-1],
    )
    words = generate_words("scattered", 60)
    filler = text("filler", 20_000)
    source = f" {filler} ".join(
        " ".join(part) for part in (words[:32], words[28:], words)
    )
    assert run_substring_dedup(
        spark, [source, wrap_in_unique_text(1, " ".join(words))]
    )[1] == (1, wrap_in_unique_text(1, ""), [0])
    assert sum(len(row.excerpt) for df in excerpt_dfs for row in df.collect()) < 10_000


def test_verifies_short_texts_against_long_sources_with_bounded_memory():
    passage = text("quoted", 50)
    filler = text("filler", 10_000)
    source_ids = range(300)
    pairs = pa.record_batch(
        {
            "doc_id": [1_000 + n for n in source_ids],
            "source_id": list(source_ids),
            "start": [7] * len(source_ids),
            "text": [passage.encode()] * len(source_ids),
            "source": [f"only{n} {filler} {passage}".encode() for n in source_ids],
        }
    )
    list(substring_dedup._verify_in_blocks([pairs[:1]], PassageConfig()))
    tracemalloc.start()
    try:
        blocks = list(substring_dedup._verify_in_blocks([pairs], PassageConfig()))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    matches = [
        row for block in blocks for row in zip(*(column.tolist() for column in block))
    ]
    assert matches == [(1_000 + n, n, 7, 7 + len(passage.encode())) for n in source_ids]
    assert peak_bytes < pairs.nbytes


def test_finds_passages_across_many_chunks_and_small_arrow_batches(
    spark, settings, monkeypatch
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    monkeypatch.setattr(substring_dedup, "_LOT_BYTES", 1_000)
    words = generate_words("passage", 60)
    fragments = [" ".join(part) for part in (words[:25], words[15:45], words[35:])] * 5
    # The replacement word is synthetic test data.
    passages = [*fragments, " ".join(words), replace_words(words, 30)]
    *earlier_rows, last_row = run_substring_dedup(
        spark, [wrap_in_unique_text(n, passage) for n, passage in enumerate(passages)]
    )
    assert [source_ids for _, _, source_ids in earlier_rows] == [None] * 16
    assert last_row == (16, wrap_in_unique_text(16, ""), [15])
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None


def test_keeps_edge_case_rows_and_drops_rows_emptied_by_dedup(spark):
    duplicate_text = text("same", 80)
    expected_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, duplicate_text),
        (10, duplicate_text),
        (None, duplicate_text),
        (12, None),
    ]
    corpus_df = documents(
        spark,
        [
            *expected_rows,
            (11, duplicate_text),
            (11, duplicate_text),
            (12, f" {duplicate_text}\n"),
        ],
    )
    deduplicated_df = drop_repeated_passages(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    assert Counter(collect_sorted_tuples(deduplicated_df, "doc_id", "text")) == Counter(
        expected_rows
    )


def test_handles_empty_table(spark):
    assert drop_repeated_passages(documents(spark, [])).collect() == []


def test_removes_all_repeats_and_preserves_original_text_on_sample_data(
    spark, sample_dir
):
    results = {
        row.doc_id: row for row in repeated_passages(spark, sample_dir).collect()
    }
    seen_shingles, seen_ngrams, retained_ngrams = set(), set(), set()
    for doc_id, content in fetch_sql_rows(
        sample_dir, "SELECT doc_id, text FROM documents ORDER BY 1"
    ):
        result = results.pop(doc_id)
        words = split_words(content)
        assert result.has_repeat or (
            result.text == content and not get_word_ngrams(words, 50) & seen_ngrams
        )
        assert not get_word_ngrams(split_words(result.text), 50) & retained_ngrams
        assert result.removed_bytes == len(content.encode()) - len(result.text.encode())
        for start, end, source_id in result.passages:
            removed_words = split_words(content.encode()[start:end].decode())
            is_seen = [
                tuple(removed_words[n : n + 5]) in seen_shingles
                for n in range(len(removed_words) - 4)
            ]
            assert (
                len(removed_words) >= 50
                and np.mean(is_seen) >= 0.75
                and source_id < doc_id
            )
        seen_shingles |= get_word_ngrams(words, 5)
        seen_ngrams |= get_word_ngrams(words, 50)
        retained_ngrams |= get_word_ngrams(split_words(result.text), 50)
    assert not results
