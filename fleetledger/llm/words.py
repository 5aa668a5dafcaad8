"""Tokenize batches of texts into 64-bit word and shingle hashes."""

from __future__ import annotations

import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetledger.llm.arrays import (
    GOLDEN_RATIO_64,
    interleave,
    mix64,
    lengths_to_offsets,
    ranges,
)
from fleetledger.llm.batches import flatten_binary

SHINGLE_WORDS = 5

_LANE_BYTES = 8
_LANE_MASKS = np.array(
    [2 ** (8 * size) - 1 for size in range(_LANE_BYTES + 1)], np.uint64
)


def _build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases ASCII and maps separators to spaces."""
    from_chars = string.ascii_uppercase + separators
    return bytes.maketrans(
        from_chars.encode(), string.ascii_lowercase.ljust(len(from_chars)).encode()
    )


WHITESPACE_TRANSLATION = _build_translation_table(string.whitespace)
PUNCTUATION_TRANSLATION = _build_translation_table(
    string.whitespace + string.punctuation
)


@dataclass(frozen=True)
class Words:
    """The flattened word hashes of a batch of texts, with per-text offsets."""

    hashes: np.ndarray
    offsets: np.ndarray
    _edges: np.ndarray
    _text_starts: np.ndarray

    def text_of(self, word_idx: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word."""
        return self.offsets.searchsorted(word_idx, "right") - 1

    def start_of(self, word_idx: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
        """Return each word's start byte offset within its text."""
        return self._edges[2 * word_idx] - self._text_starts[text_idx]

    def end_of(self, word_idx: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
        """Return each word's exclusive end byte offset within its text."""
        return self._edges[2 * word_idx + 1] - self._text_starts[text_idx]


def padded_bytes(texts: pa.Array, padding: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``padding`` spaces to each text and return the concatenated bytes and offsets."""
    return flatten_binary(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" " * padding)
    )


def _hash_lanes(
    lanes: np.ndarray, starts: np.ndarray, remaining: np.ndarray
) -> np.ndarray:
    """Hash up to eight bytes from each start, salted with the word's ``remaining`` byte count."""
    content = lanes[starts] & _LANE_MASKS[np.minimum(remaining, _LANE_BYTES)]
    return mix64(content + remaining.view(np.uint64) * GOLDEN_RATIO_64)


def _hash_spans(lanes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span by summing the hashes of its eight-byte lanes."""
    lengths = ends - starts
    hashes = _hash_lanes(lanes, starts, lengths)
    long_spans = np.flatnonzero(lengths > _LANE_BYTES)
    extra_lanes = (lengths[long_spans] - 1) // _LANE_BYTES
    span = np.repeat(long_spans, extra_lanes)
    offset = _LANE_BYTES * ranges(np.ones_like(extra_lanes), extra_lanes)
    np.add.at(
        hashes, span, _hash_lanes(lanes, starts[span] + offset, lengths[span] - offset)
    )
    return hashes


def _with_stems(content: np.ndarray, edges: np.ndarray, stem_length: int) -> np.ndarray:
    starts, ends = edges[::2], edges[1::2]
    char_starts = np.flatnonzero(content & 0xC0 != 0x80)
    stem_ends = char_starts.take(
        char_starts.searchsorted(starts) + stem_length, mode="clip"
    )
    long_words = np.flatnonzero(stem_ends < ends)
    return np.insert(
        edges,
        np.repeat(2 * long_words + 2, 2),
        interleave(starts[long_words], stem_ends[long_words]),
    )


def tokenize_words(
    texts: pa.Array, translation: bytes = WHITESPACE_TRANSLATION, stem_length: int = 0
) -> Words:
    """Split texts into hashed words, lowercasing ASCII letters.

    If ``stem_length`` is set, each longer word is followed by its prefix of that many characters.
    """
    content, text_offsets = padded_bytes(texts, 1)
    normalized = b" " + content.tobytes().translate(translation) + b" " * _LANE_BYTES
    in_word = np.frombuffer(normalized, np.uint8) != ord(" ")
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    if stem_length:
        edges = _with_stems(content, edges, stem_length)
    starts = np.ascontiguousarray(edges[::2])
    # Overlapping view: lane i holds the eight bytes starting at byte i.
    lanes = np.ndarray(len(content), "<u8", normalized, offset=1, strides=1)
    hashes = _hash_spans(lanes, starts, edges[1::2])
    return Words(hashes, starts.searchsorted(text_offsets), edges, text_offsets)


def hash_runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` words. Windows crossing a text boundary are invalid."""
    rolling_hashes = hashes.copy()
    for shift in range(1, width):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes[:-shift] += hashes[shift:]
    return mix64(rolling_hashes)


def shingle_starts(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of every full ``width``-word shingle, with per-text offsets."""
    counts = np.maximum(np.diff(words.offsets) - width + 1, 0)
    return ranges(words.offsets[:-1], counts), lengths_to_offsets(counts)


def shingle_sets(
    texts: pa.Array, width: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, with per-text offsets.

    A text with fewer than ``width`` words yields one shingle; a text with no words yields none.
    """
    words = tokenize_words(texts)
    counts = np.diff(words.offsets)
    # Zero-pad between texts so that a short text still fills one shingle.
    padded = np.insert(words.hashes, np.repeat(words.offsets[1:], width - 1), 0)
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(counts))
    sizes = np.maximum(counts - width + 1, np.minimum(counts, 1))
    shingles = hash_runs(padded, width)[ranges(starts, sizes)]
    offsets = lengths_to_offsets(sizes)

    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    unique_idx = np.flatnonzero(is_first[:-1])
    return shingles[unique_idx], unique_idx.searchsorted(offsets)
