"""Find and remove passages that are exact or near duplicates of text in an earlier document.

1. Tokens are five-word shingles. For each of a few hash functions, a Cartesian tree groups a
   text's subsequences into compact windows that share a min-hash, their *signature*.
2. Each window is matched to the first document with its signature. This is an aggregation and a
   many-to-one join, so a passage in a third of all documents costs only one row per occurrence.
3. An interval join finds the intervals in which enough hash functions agree on the same source.
4. Only these intervals and their sources are fetched and verified by comparing shingles.
5. The first document with a signature may contain only part of the passage. Matched intervals not
   covered by a verified passage are therefore verified against the other documents with their
   signatures, until no remaining source could add a passage. Equivalent sources are reduced to
   the first one, and near-duplicate sources are pruned as a group. After the first few, sources
   are searched block by block, and only viable candidates are verified.

Positions are UTF-8 byte offsets, so that excerpts can be extracted natively in Spark.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from fleetledger.llm.arrays import (
    salt_hashes,
    lookup_sorted,
    mix64,
    lengths_to_offsets,
    parent_indices,
    ranges,
    run_starts,
)
from fleetledger.llm.batches import (
    BLOCK_BYTES,
    SMALL_BATCH_CONF,
    Columns,
    map_batches,
    map_texts,
    slices_by_size,
    iter_complete_group_batches,
    sanitized_text,
)
from fleetledger.llm.compact_windows import compact_windows, tie_breakers
from fleetledger.llm.excerpts import (
    EXCERPT_KEYS,
    flag_conflicting_rows,
    shingles_with_totals,
    count_shingles,
)
from fleetledger.llm.source_blocks import (
    SourceBlocks,
    assign_source_blocks,
    find_candidate_pairs,
)
from fleetledger.llm.source_classes import (
    SOURCE_KEYS,
    find_families,
    select_class_representatives,
    rank_sources_by_shingle,
)
from fleetledger.llm.spans import merge_spans, replace_spans
from fleetledger.llm.sparse_join import sparse_join, split_by_bloom_filter
from fleetledger.llm.tallies import (
    PACKED_COUNTS_SCHEMA,
    COUNT_DTYPE,
    estimate_partition_count,
    map_lots,
    map_bucket_totals,
    pack_counts,
    totals_by_lot,
)
from fleetledger.llm.words import (
    SHINGLE_WORDS,
    Words,
    tokenize_words,
    hash_runs,
    shingle_starts,
)
from fleetledger.operators.joins import (
    broadcast_if_small,
    fan_out_join,
    join_on,
    semi_join,
)
from fleetledger.session import default_settings, release_idle_memory
from fleetledger.workspace import stage, temporary_stage

_PAIR_KEYS = ("doc_id", "source_id")
_INTERVAL_KEYS = (*_PAIR_KEYS, "stretch")
_PART_KEYS = (*EXCERPT_KEYS, "goal_start", "goal_end")
_PART_SCHEMA = "doc_id long, start int, goal_start int, goal_end int"
_PASSAGE_SCHEMA = "doc_id long, source_id long, start long, end long"
# Each pass multiplies the rank limit on a shingle's sources by this factor.
_SOURCE_GROWTH_FACTOR = 16
# Rank limit of the first block pass. It is high because a block holds thousands of sources.
_FIRST_BLOCK_REACH = _SOURCE_GROWTH_FACTOR**3
# A task holds the shingles of this many bytes of text at a time, or about as many signatures.
_LOT_BYTES = 2**21
_SIGNATURE_COUNT_DTYPE = np.dtype([*COUNT_DTYPE.descr, ("extent", "<i8")])
_SEARCH_CONF = {
    **SMALL_BATCH_CONF,
    # Every step is staged, so shuffle files from earlier steps are safe to delete.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Spark regenerates the plan description after each shuffle and retains the last thousand.
    "spark.sql.ui.explainMode": "simple",
}


@dataclass(frozen=True)
class PassageConfig:
    """Thresholds and MinHash settings for detecting duplicate passages.

    A passage has at least ``min_words`` words, and its shingles have a Jaccard similarity of at
    least ``percent`` with those of its source. It becomes a candidate if ``quorum`` of ``hashes``
    min-hashes agree. Recall is 100% for exact duplicates, and 95% for the shortest, least similar
    passages that the defaults allow.
    """

    min_words: int = 50
    percent: int = 75
    hashes: int = 4
    quorum: int = 2

    def __post_init__(self):
        if self.min_words < SHINGLE_WORDS or not 1 <= self.quorum <= self.hashes:
            raise ValueError(f"no passage could be found under {self}")

    @property
    def min_tokens(self) -> int:
        """The number of shingles in a minimum-length passage."""
        return self.min_words - SHINGLE_WORDS + 1

    @property
    def max_tokens(self) -> int:
        """The number of shingles in the longest source a minimum-length passage can match."""
        return 100 * self.min_tokens // min(self.percent, 100)

    def are_enough(self, shared: np.ndarray | int) -> np.ndarray | bool:
        """Return whether ``shared`` matching shingles are enough to form a passage."""
        return 100 * shared >= min(self.percent, 100) * self.min_tokens

    def are_similar(
        self, shared: np.ndarray, size: np.ndarray, distance: np.ndarray
    ) -> np.ndarray:
        """Return whether each passage meets the similarity threshold.

        ``distance`` is the offset between the passage's first and last shingle in its source.
        """
        source_size = np.maximum(np.abs(distance) + 1, shared)
        return (shared == size) | (
            100 * shared >= self.percent * (size + source_size - shared)
        )

    def passages(
        self, text_pos: np.ndarray, source_pos: np.ndarray, pair_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last shared shingle index of each run of overlapping passages.

        For each shared shingle, ``text_pos`` is its position in the text (sorted ascending),
        ``source_pos`` is its position in the source, and ``pair_ids`` identifies the pair.
        """
        last = text_pos.searchsorted(text_pos + self.min_tokens - 1)
        first = np.flatnonzero(np.append(pair_ids, -1)[last] == pair_ids)
        last = last[first]
        shared = last - first + 1
        size = text_pos[last] - text_pos[first] + 1
        is_similar = self.are_similar(
            shared, size, source_pos[last] - source_pos[first]
        )
        first, last = first[is_similar], last[is_similar]
        merge_starts = np.flatnonzero(first > np.append(-1, last[:-1]))
        return first[merge_starts], np.maximum.reduceat(last, merge_starts)


def _compute_windows(texts: pa.Array, rules: PassageConfig) -> np.ndarray:
    """Return a six-row array with each window's text index, signature and four byte offsets.

    The window's minimum-length passages begin in ``[start, stop)``, all contain the token at
    ``root``, and end no later than ``end``.
    """
    words = tokenize_words(texts)
    tokens = hash_runs(words.hashes, SHINGLE_WORDS)
    ties = tie_breakers(words.offsets)
    bounds = words.offsets[:-1], words.offsets[1:] - SHINGLE_WORDS + 1
    results = []
    for multiplier in mix64(np.arange(1, rules.hashes + 1, dtype=np.uint64)) | 1:
        hashes = tokens * multiplier
        windows = compact_windows(hashes, ties, *bounds, rules.min_tokens)
        text_idx, (first, last) = windows.text, windows.starts(rules.min_tokens)
        offsets = [
            words.start_of(word, text_idx) for word in (first, last + 1, windows.root)
        ]
        end = words.end_of(last + rules.min_words - 1, text_idx)
        results.append(
            np.stack((text_idx, hashes[windows.root].view(np.int64), *offsets, end))
        )
    return np.concatenate(results, axis=1)


def _emit_windows(block: pa.RecordBatch, rules: PassageConfig) -> Columns:
    """Return all windows, packing two offsets per column since Spark shuffles 8 bytes per field."""
    text_idx, signature, start, stop, root, end = _compute_windows(block["text"], rules)
    return (
        signature,
        block["doc_id"].take(text_idx),
        start << 32 | end,
        stop << 32 | root,
    )


def _count_signatures(
    block: pa.RecordBatch, rules: PassageConfig, buckets: int
) -> Columns:
    """Count each signature once per text, recording the extent of its first window."""
    text_idx, signature, start, _, _, end = _compute_windows(block["text"], rules)
    order = np.argsort(salt_hashes(text_idx, signature.view(np.uint64)))
    group_starts = run_starts(text_idx[order], signature[order])
    return pack_counts(
        buckets,
        dtype=_SIGNATURE_COUNT_DTYPE,
        key=signature[order[group_starts]].view(np.uint64),
        count=1,
        least=block["doc_id"].to_numpy()[text_idx[order[group_starts]]],
        extent=np.minimum.reduceat((start << 32 | end)[order], group_starts),
    )


def _emit_first_occurrences(totals: np.ndarray) -> Columns:
    shared = totals[totals["count"] > 1]
    return (
        shared["key"].astype(np.int64),
        shared["least"].copy(),
        shared["extent"].copy(),
    )


def _unpack_int_pair_sql(column: str, high_alias: str, low_alias: str) -> list[str]:
    return [
        f"int({column} >> 32) AS {high_alias}",
        f"int({column} & {2**32 - 1}) AS {low_alias}",
    ]


def _match_windows(texts: DataFrame, rules: PassageConfig) -> DataFrame:
    """Join each window whose signature occurs in multiple documents to its first occurrence."""
    windows_per_word = 2 * rules.hashes / rules.min_tokens
    buckets = estimate_partition_count(
        texts, f"octet_length(text) * {windows_per_word}d", _LOT_BYTES
    )
    packed = map_texts(
        texts,
        partial(_count_signatures, rules=rules, buckets=buckets),
        PACKED_COUNTS_SCHEMA,
    )
    schema = "signature long, source_id long, source_extent long"
    sources = stage(
        map_bucket_totals(
            packed, _SIGNATURE_COUNT_DTYPE, _emit_first_occurrences, schema
        )
    )
    windows = map_texts(
        texts,
        partial(_emit_windows, rules=rules),
        "signature long, doc_id long, extent long, marks long",
    )
    # Most signatures are unique to one document, so filter those windows out before the shuffle.
    candidates, _ = split_by_bloom_filter(windows, sources, "signature")
    return join_on(candidates, sources, ["signature"], "inner").selectExpr(
        "signature",
        "doc_id",
        "source_id",
        *_unpack_int_pair_sql("extent", "start", "end"),
        *_unpack_int_pair_sql("marks", "stop", "root"),
        *_unpack_int_pair_sql("source_extent", "source_start", "source_end"),
    )


def _partition_and_sort_windows(windows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return windows.repartition(*keys).sortWithinPartitions(*keys, "start")


def _merge_intervals(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], quorum: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield the windows of merged intervals that reach the quorum, and each interval's first row.

    Windows from the same hash function never overlap, so the sweep-line count of open windows is
    the number of hash functions that agree on the passage starting at that position.
    """
    for windows in iter_complete_group_batches(batches, keys):
        group_starts = run_starts(*(windows[key].to_numpy() for key in keys))
        group_prefix = parent_indices(np.append(group_starts, len(windows))) << 32
        start, stop = (
            group_prefix | windows[bound].to_numpy() for bound in ("start", "stop")
        )
        depth = np.arange(1, len(windows) + 1) - np.sort(stop).searchsorted(
            start, "right"
        )
        interval_ids = np.cumsum(depth == 1) - 1
        has_quorum = (
            np.maximum.reduceat(depth, np.flatnonzero(depth == 1))[interval_ids]
            >= quorum
        )
        yield windows.filter(has_quorum), run_starts(interval_ids[has_quorum])


def _fetch_excerpts(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Add an ``excerpt`` column: bytes ``first_byte`` to ``end_byte`` of document ``holder``."""
    contents = texts.selectExpr("doc_id AS holder", "binary(text) AS content")
    return (
        sparse_join(contents, wanted, "holder", 96)
        .withColumn(
            "excerpt", expr("substring(content, first_byte + 1, end_byte - first_byte)")
        )
        .drop("content")
    )


def _shingles_by_source(
    words: Words, sources: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts, offsets = shingle_starts(words, SHINGLE_WORDS)
    return starts, salt_hashes(
        sources[parent_indices(offsets)], hash_runs(words.hashes, SHINGLE_WORDS)[starts]
    )


def _verify_passages(block: pa.RecordBatch, rules: PassageConfig) -> Columns:
    """Return the spans of each ``text`` that are near duplicates of part of its ``source``.

    Starting at each shared shingle, take the shortest passage that meets the minimum length and
    ends on a shared shingle, and compare it with the source range between the same two shingles.
    """
    words = tokenize_words(block["text"])
    sources = block["source"].dictionary_encode()
    starts, shingles = _shingles_by_source(words, sources.indices.to_numpy())
    source_starts, source_shingles = _shingles_by_source(
        tokenize_words(sources.dictionary), np.arange(len(sources.dictionary))
    )
    order = np.argsort(source_shingles)
    distinct = run_starts(source_shingles[order])
    matches, match_idx = lookup_sorted(source_shingles[order[distinct]], shingles)
    text_pos = starts[matches]
    source_pos = source_starts[np.minimum.reduceat(order, distinct)[match_idx]]
    text_idx = words.text_of(text_pos)

    first, last = rules.passages(text_pos, source_pos, text_idx)
    text_idx = text_idx[first]
    base_offset = block["start"].to_numpy()[text_idx]
    start = base_offset + words.start_of(text_pos[first], text_idx)
    end = base_offset + words.end_of(text_pos[last] + SHINGLE_WORDS - 1, text_idx)
    return block["doc_id"].take(text_idx), block["source_id"].take(text_idx), start, end


def _verify_in_blocks(
    batches: Iterator[pa.RecordBatch], rules: PassageConfig
) -> Iterator[Columns]:
    """Verify pairs in blocks sized by both sides, since a short text may have a long source."""
    for batch in batches:
        sizes = sum(
            pc.binary_length(batch[side]).to_numpy() for side in ("text", "source")
        )
        for rows in slices_by_size(sizes, BLOCK_BYTES):
            yield _verify_passages(batch[rows], rules)


def _emit_candidate_ranges(
    batches: Iterator[pa.RecordBatch], quorum: int
) -> Iterator[Columns]:
    for windows, first_rows in _merge_intervals(batches, _PAIR_KEYS, quorum):
        doc_id, source_id, start, _, end, source_start, source_end = map(
            np.asarray, windows.columns
        )
        interval_keys = doc_id[first_rows], source_id[first_rows], start[first_rows]
        yield *interval_keys, doc_id[first_rows], start[
            first_rows
        ], np.maximum.reduceat(end, first_rows)

        interval_ids = parent_indices(np.append(first_rows, len(windows)))
        order = np.argsort(interval_ids << 32 | source_start)
        source_start = source_start[order]
        source_end = source_end[order]
        max_end = np.maximum.accumulate(interval_ids << 32 | source_end)
        merge_starts = np.flatnonzero(
            interval_ids << 32 | source_start > np.append(-1, max_end)[:-1]
        )
        range_keys = [key[interval_ids[merge_starts]] for key in interval_keys]
        yield *range_keys, source_id[merge_starts], source_start[
            merge_starts
        ], np.maximum.reduceat(source_end, merge_starts)


def _find_candidate_ranges(matched: DataFrame, quorum: int) -> DataFrame:
    """Return each interval that reaches the quorum, and the source ranges it matches.

    The source ranges may be far apart, but their total size is proportional to the interval's.
    """
    windows = matched.filter("source_id < doc_id").select(
        *_PAIR_KEYS, "start", "stop", "end", "source_start", "source_end"
    )
    return map_batches(
        _partition_and_sort_windows(windows, _PAIR_KEYS),
        partial(_emit_candidate_ranges, quorum=quorum),
        "doc_id long, source_id long, stretch int, holder long, first_byte int, end_byte int",
    )


def _verify_matched_windows(
    texts: DataFrame, matched: DataFrame, rules: PassageConfig
) -> DataFrame:
    parts_sql = "collect_set((first_byte, string(excerpt) AS part)) FILTER (WHERE holder = source_id)"
    text_pairs = (
        _fetch_excerpts(texts, stage(_find_candidate_ranges(matched, rules.quorum)))
        .repartition(*_INTERVAL_KEYS)
        .groupBy(*_INTERVAL_KEYS)
        .agg(
            expr("max(first_byte) FILTER (WHERE holder = doc_id) AS start"),
            expr("max(excerpt) FILTER (WHERE holder = doc_id) AS text"),
            expr(
                rf"binary(array_join(sort_array({parts_sql}).part, ' \0 ')) AS source"
            ),
        )
    )
    return map_batches(
        text_pairs, partial(_verify_in_blocks, rules=rules), _PASSAGE_SCHEMA
    )


def _merge_passages(passages: DataFrame) -> DataFrame:
    return stage(merge_spans(passages, ["doc_id"], source_id=F.min("source_id")))


def _filter_uncovered(
    rows: DataFrame, found: DataFrame, start: str, end: str
) -> DataFrame:
    spans = found.selectExpr(
        "doc_id AS holder", "inline(spans) AS (first_byte, end_byte, origin)"
    )
    is_covered = expr(
        f"doc_id = holder AND {start} >= first_byte AND {end} <= end_byte"
    )
    return rows.join(spans, is_covered, "anti")


def _emit_unresolved_windows(
    batches: Iterator[pa.RecordBatch], quorum: int
) -> Iterator[Columns]:
    for windows, _ in _merge_intervals(batches, ["doc_id"], quorum):
        yield windows.drop_columns("stop").columns


def _fetch_unresolved_excerpts(
    texts: DataFrame, matched: DataFrame, found: DataFrame, quorum: int
) -> tuple[DataFrame, int]:
    """Fetch excerpts for unresolved intervals and all other windows that share their signatures.

    Also returns the number of lots (hash partitions) used for each of the two kinds. Unresolved
    excerpts go to the odd-numbered lots.
    """
    later_windows = matched.filter("source_id < doc_id").select(
        "signature", *EXCERPT_KEYS, "stop", "end"
    )
    uncovered = _partition_and_sort_windows(
        _filter_uncovered(later_windows, found, "start", "end"), ["doc_id"]
    )
    emit_fn = partial(_emit_unresolved_windows, quorum=quorum)
    unresolved = stage(
        map_batches(
            uncovered, emit_fn, "signature long, doc_id long, start int, end int"
        )
    ).withColumn("unsettled", lit(True))
    related = semi_join(matched, unresolved, ["signature"]).withColumn(
        "unsettled", lit(False)
    )
    windows = unresolved.union(related.select(unresolved.columns))
    byte_ranges = stage(
        merge_spans(windows, ["doc_id"], unsettled=F.max("unsettled")).selectExpr(
            "doc_id AS holder", "inline(spans) AS (first_byte, end_byte, unsettled)"
        )
    )
    num_lots = estimate_partition_count(
        byte_ranges, "end_byte - first_byte", _LOT_BYTES
    )
    excerpts = _fetch_excerpts(texts, byte_ranges).selectExpr(
        "holder AS doc_id",
        "first_byte AS start",
        "excerpt AS text",
        f"2 * pmod(xxhash64(holder, first_byte), {num_lots}) + int(unsettled) AS lot",
    )
    return stage(excerpts.repartition("lot").sortWithinPartitions("lot")), num_lots


def _bound_candidate_passages(
    positions: np.ndarray, is_uncovered: np.ndarray, rules: PassageConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Bound the passages with an uncovered shingle that any subset of ``positions`` could verify.

    Returns the index of each possible start shingle and of its last possible end shingle.
    """
    first = np.arange(len(positions))
    min_last = positions.searchsorted(positions + rules.min_tokens - 1)
    max_length = 100 * (min_last - first + 1) / min(rules.percent, 100)
    last = positions.searchsorted(positions + max_length - 1, "right") - 1
    uncovered_before = lengths_to_offsets(is_uncovered)
    is_feasible = (last >= min_last) & (
        uncovered_before[last + 1] > uncovered_before[first]
    )
    return first[is_feasible], last[is_feasible]


def _select_filter_shingles(
    positions: np.ndarray,
    is_uncovered: np.ndarray,
    frequencies: np.ndarray,
    rules: PassageConfig,
) -> np.ndarray:
    """Select rare shingles such that the source of any possible passage contains at least one."""
    order = np.argsort(frequencies, kind="stable")

    def is_sufficient(prefix_size: int) -> bool:
        remaining = np.sort(order[prefix_size:])
        return not len(
            _bound_candidate_passages(
                positions[remaining], is_uncovered[remaining], rules
            )[0]
        )

    max_prefix_size = np.cumsum(frequencies[order]).searchsorted(
        frequencies[is_uncovered].sum()
    )
    if not is_sufficient(max_prefix_size):
        return np.flatnonzero(is_uncovered)
    return order[: bisect_left(range(max_prefix_size), True, key=is_sufficient)]


def _span_bounds(spans: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    if not spans.is_valid:
        return np.zeros(0, np.int32), np.zeros(0, np.int32)
    starts, ends, _ = map(np.asarray, spans.values.flatten())
    return starts, ends


def _emit_query_shingles(
    lot: pa.RecordBatch, totals: np.ndarray, rules: PassageConfig
) -> Iterator[Columns]:
    """Yield each excerpt's query shingles, chosen from those that occur in an earlier document."""
    shared = shingles_with_totals(lot, totals)
    shared = shared.take(shared.least < lot["doc_id"].to_numpy()[shared.row])
    is_query, is_filter = np.zeros((2, len(shared.row)), bool)
    goal_ranges = np.zeros((len(shared.row), 2), np.int32)
    spans = lot["spans"]
    for lo, hi in pairwise(shared.offsets().tolist()):
        if not rules.are_enough(hi - lo):
            continue
        row, positions, start, end, _, frequencies, _ = shared.take(slice(lo, hi))
        span_starts, span_ends = _span_bounds(spans[row[0]])
        is_uncovered = span_starts.searchsorted(end) == span_ends.searchsorted(
            start, "right"
        )
        if not is_uncovered.any():
            continue
        first, last = _bound_candidate_passages(positions, is_uncovered, rules)
        merge_starts = np.flatnonzero(
            first > np.append(-1, np.maximum.accumulate(last)[:-1])
        )
        for part in map(
            np.arange, first[merge_starts], np.maximum.reduceat(last, merge_starts) + 1
        ):
            filter_idx = _select_filter_shingles(
                positions[part], is_uncovered[part], frequencies[part], rules
            )
            is_query[lo + part], is_filter[lo + part[filter_idx]] = True, True
            uncovered_idx = part[is_uncovered[part]]
            goal_ranges[lo + part] = (
                end[uncovered_idx[0]] - 1,
                start[uncovered_idx[-1]] + 1,
            )
    row, positions, start, end, shingles, _, _ = shared.take(is_query)
    excerpt_keys = lot.select(EXCERPT_KEYS).take(row).columns
    has_conflict = flag_conflicting_rows(lot)[row]
    yield *excerpt_keys, *goal_ranges[
        is_query
    ].T, has_conflict, positions, start, end, shingles, is_filter[is_query]


def _find_query_shingles(
    excerpts: DataFrame, found: DataFrame, rules: PassageConfig, buckets: int
) -> DataFrame:
    """Return the shingles of the excerpt parts that may contain passages missing from ``found``.

    A shingle is uncovered if no passage overlaps it. Each part must be compared with the sources
    containing its filter shingles (flagged ``telling``), until a passage spans ``goal_start`` to
    ``goal_end`` and so leaves no shingle uncovered.
    """
    shingle_schema = (
        "place int, first_byte int, end_byte int, shingle long, telling boolean"
    )
    shingle_counts = count_shingles(
        excerpts, buckets, lambda ids: {"count": 1, "least": ids}
    )
    is_unresolved = col("lot") % 2 == 1
    spans = broadcast_if_small(found, 96 + 64 * F.size("spans"))
    query_excerpts = excerpts.filter(is_unresolved).join(spans, "doc_id", "left")
    with temporary_stage(
        totals_by_lot(shingle_counts, min_count=2).filter(is_unresolved)
    ) as totals:
        emit_fn = partial(_emit_query_shingles, rules=rules)
        schema = f"{_PART_SCHEMA}, mixed boolean, {shingle_schema}"
        return stage(map_lots(query_excerpts, totals, emit_fn, schema))


def _filter_candidate_pairs(
    batches: Iterator[pa.RecordBatch], rules: PassageConfig
) -> Iterator[Columns]:
    for batch in batches:
        is_candidate = np.zeros(len(batch), bool)
        for row, (shingles, spans) in enumerate(zip(batch["known"], batch["spans"])):
            text_pos, start, end, source_pos = map(
                np.asarray, shingles.values.flatten()
            )
            span_starts, span_ends = _span_bounds(spans)
            is_uncovered = span_starts.searchsorted(
                start, "right"
            ) <= span_ends.searchsorted(end)
            first, max_last = _bound_candidate_passages(text_pos, is_uncovered, rules)
            min_last = text_pos.searchsorted(text_pos[first] + rules.min_tokens - 1)
            num_ends = max_last - min_last + 1
            shared = np.repeat(min_last - first + 1, num_ends)
            first = np.repeat(first, num_ends)
            last = ranges(min_last, num_ends)
            uncovered_before = lengths_to_offsets(is_uncovered)
            size = text_pos[last] - text_pos[first] + 1
            is_similar = rules.are_similar(
                shared, size, source_pos[last] - source_pos[first]
            )
            is_candidate[row] = (
                is_similar & (uncovered_before[last + 1] > uncovered_before[first])
            ).any()
        yield batch.select([*_PART_KEYS, "family"]).filter(is_candidate).columns


def _promising_families(
    probes: DataFrame,
    unmet: DataFrame,
    outlines: DataFrame,
    found: DataFrame,
    rules: PassageConfig,
) -> DataFrame:
    """Return the probed (part, family) pairs where a subset of the outline could add a passage."""
    part_families = probes.select(*_PART_KEYS, "family").distinct()
    shingles_sql = (
        "sort_array(collect_list((place, first_byte, end_byte, offset))) AS known"
    )
    shared_shingles = (
        join_on(
            unmet.join(part_families, list(_PART_KEYS)),
            outlines,
            ["family", "shingle"],
            "inner",
        )
        .repartition("doc_id")
        .groupBy(*_PART_KEYS, "family")
        .agg(expr(shingles_sql))
        .join(found, "doc_id", "left")
    )
    filter_fn = partial(_filter_candidate_pairs, rules=rules)
    return map_batches(shared_shingles, filter_fn, f"{_PART_SCHEMA}, family long")


def _verify_excerpt_pairs(
    excerpts: DataFrame, pairs: DataFrame, rules: PassageConfig
) -> DataFrame:
    """Verify staged excerpt pairs without shuffling the excerpts of unpaired documents."""

    def select_excerpts(id_col: str) -> DataFrame:
        ids = pairs.select(col(id_col).alias("doc_id")).distinct()
        return sparse_join(excerpts, ids, "doc_id", 32).select(*EXCERPT_KEYS, "text")

    with_text = join_on(pairs, select_excerpts("doc_id"), EXCERPT_KEYS, "inner")
    sources = select_excerpts("source_id").toDF(*SOURCE_KEYS, "source")
    text_pairs = join_on(with_text, sources, SOURCE_KEYS, "inner")
    return map_batches(
        text_pairs, partial(_verify_in_blocks, rules=rules), _PASSAGE_SCHEMA
    )


def _add_verified_passages(
    excerpts: DataFrame, pairs: DataFrame, found: DataFrame, rules: PassageConfig
) -> DataFrame:
    verified = _verify_excerpt_pairs(
        excerpts, stage(pairs.select(*EXCERPT_KEYS, *SOURCE_KEYS).distinct()), rules
    )
    return _merge_passages(
        verified.unionByName(found.selectExpr("doc_id", "inline(spans)"))
    )


def _build_block_queries(
    query_shingles: DataFrame, visits: DataFrame, found: DataFrame
) -> DataFrame:
    """Join each (part, block) pair in ``visits`` to the part's shingles and overlapping spans."""
    overlap_sql = (
        "span.end > known[0].first_byte AND span.start < element_at(known, -1).end_byte"
    )
    parts = (
        semi_join(query_shingles, visits, _PART_KEYS)
        .repartition("doc_id")
        .groupBy(*_PART_KEYS, "mixed")
        .agg(
            expr(
                "sort_array(collect_set((place, first_byte, end_byte, shingle))) AS known"
            ),
            expr("collect_set(shingle) FILTER (WHERE telling) AS telling"),
        )
        .join(found, "doc_id", "left")
        .withColumn(
            "spans", expr(f"filter(coalesce(spans, array()), span -> {overlap_sql})")
        )
    )
    return visits.join(parts, list(_PART_KEYS)).drop("goal_start", "goal_end")


def _add_passages_from_source_blocks(
    excerpts: DataFrame,
    query_shingles: DataFrame,
    shingle_groups: DataFrame,
    probes: DataFrame,
    source_blocks: SourceBlocks,
    found: DataFrame,
    rules: PassageConfig,
) -> DataFrame:
    """Search the source blocks of each probe's ``circle``. Pruned families are not rechecked."""
    keys = ["circle", "family"]
    last_ranks = source_blocks.blocks.groupBy(*keys).agg(
        F.max("rank").alias("last_rank")
    )
    active_probes = stage(
        join_on(probes.drop("members"), last_ranks, ["circle"], "inner")
    )
    rank_start = _SOURCE_GROWTH_FACTOR
    rank_end = _FIRST_BLOCK_REACH
    while not active_probes.isEmpty():
        release_idle_memory(active_probes.sparkSession)
        family_probes = active_probes.filter("family IS NOT NULL")
        if not family_probes.isEmpty():
            # An unchecked source cannot contain a shingle whose sources have all been checked.
            pending_shingles = join_on(
                semi_join(query_shingles, family_probes, _PART_KEYS),
                shingle_groups,
                ["shingle"],
            ).filter(~col("telling") | (col("members") > rank_start))
            candidates = _promising_families(
                family_probes, pending_shingles, source_blocks.outlines, found, rules
            )
            candidate_probes = semi_join(family_probes, candidates, candidates.columns)
            active_probes = stage(
                active_probes.filter("family IS NULL").union(candidate_probes)
            )
        next_blocks = source_blocks.blocks.filter(
            col("rank").between(rank_start, rank_end - 1)
        ).drop("rank")
        probe_blocks = fan_out_join(
            active_probes, next_blocks, keys, "inner", nulls_match=True
        )
        part_blocks = stage(probe_blocks.select(*_PART_KEYS, "group").distinct())
        with temporary_stage(
            _build_block_queries(query_shingles, part_blocks, found)
        ) as queries:
            pairs = find_candidate_pairs(queries, source_blocks.sources, rules)
            found = _add_verified_passages(excerpts, pairs, found, rules)
        rank_start = rank_end
        rank_end = rank_end * _SOURCE_GROWTH_FACTOR
        pending_probes = active_probes.filter(col("last_rank") >= rank_start)
        active_probes = stage(
            _filter_uncovered(pending_probes, found, "goal_start", "goal_end")
        )
    return found


def _add_missed_passages(
    excerpts: DataFrame, num_lots: int, found: DataFrame, rules: PassageConfig
) -> DataFrame:
    """Add duplicate passages whose signatures first occur in documents that lack the passage.

    Each excerpt is compared with the sources of its rarest shingles in ascending id order, until
    no remaining source could add a passage. This avoids an all-pairs comparison in large groups
    of documents that share only a line, or that are exact or near duplicates of an early source.
    """
    if excerpts.isEmpty():
        return found
    query_shingles = _find_query_shingles(excerpts, found, rules, buckets=num_lots)
    if query_shingles.isEmpty():
        return found
    sources = select_class_representatives(
        excerpts, query_shingles, rules.max_tokens, buckets=num_lots
    )
    shingle_groups, ranked_sources = rank_sources_by_shingle(sources)
    filter_shingles = join_on(
        query_shingles.filter("telling"), shingle_groups, ["shingle"], "inner"
    )
    probes = stage(filter_shingles.select(*_PART_KEYS, "circle", "members").distinct())

    # The first few sources resolve most parts, and comparing them directly is cheaper than
    # assigning them to blocks.
    for rank_start, rank_end in pairwise((0, 1, _SOURCE_GROWTH_FACTOR)):
        release_idle_memory(probes.sparkSession)
        next_sources = ranked_sources.filter(
            col("rank").between(rank_start, rank_end - 1)
        ).drop("rank")
        pairs = fan_out_join(
            probes, next_sources, ["circle"], "inner", nulls_match=True
        )
        found = _add_verified_passages(
            excerpts, pairs.filter("source_id < doc_id"), found, rules
        )
        pending_probes = probes.filter(col("members") > rank_end)
        probes = stage(
            _filter_uncovered(pending_probes, found, "goal_start", "goal_end")
        )
        if probes.isEmpty():
            return found
    source_blocks = assign_source_blocks(
        sources, ranked_sources.filter(col("rank") >= _SOURCE_GROWTH_FACTOR), probes
    )
    return _add_passages_from_source_blocks(
        excerpts, query_shingles, shingle_groups, probes, source_blocks, found, rules
    )


def find_repeated_passages(
    documents: DataFrame, rules: PassageConfig = PassageConfig()
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each document that repeats passages of earlier ones.

    Each span has ``start`` and ``end`` byte offsets and the lowest ``source_id`` it was found in.
    Earlier means a lower id. Words are split on ASCII whitespace, and only A-Z are lowercased. If
    several documents share ``min_words`` consecutive words, all but one get a span within those
    words. Repetition within a single document is ignored. Beyond the first document with a
    signature, a source is considered if it shares at least one whole shingle outside the spans
    found so far.

    Texts are never truncated. Null, empty and short texts have no passages, and rows with a null
    id are skipped. Rows with the same id are treated as one document. Other columns are ignored,
    and empty input gives an empty result.
    """
    texts = documents.select(col("doc_id").cast("long"), sanitized_text()).filter(
        "doc_id IS NOT NULL"
    )
    with default_settings(documents.sparkSession, _SEARCH_CONF):
        with temporary_stage(_match_windows(texts, rules)) as matched:
            found = _merge_passages(_verify_matched_windows(texts, matched, rules))
            excerpts, num_lots = _fetch_unresolved_excerpts(
                texts, matched, found, rules.quorum
            )
        release_idle_memory(documents.sparkSession)
        return _add_missed_passages(excerpts, num_lots, found, rules)


def remove_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """Return each row as a ``document`` struct with its passages removed, plus their ``spans``."""
    return replace_spans(documents, passages, col("doc_id"), "''")


def drop_repeated_passages(
    documents: DataFrame, rules: PassageConfig = PassageConfig()
) -> DataFrame:
    """Remove duplicate passages from the texts, and drop rows that become blank as a result.

    All other rows and columns are unchanged.
    """
    deduplicated = remove_passages(documents, find_repeated_passages(documents, rules))
    became_blank = col("spans").isNotNull() & ~col("document.text").rlike(r"\S")
    return deduplicated.filter(~became_blank.eqNullSafe(True)).select("document.*")
