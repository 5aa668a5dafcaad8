"""Pre-tokenize texts into independently encodable pieces, and encode each distinct piece once."""

from __future__ import annotations

import os
import re
import string
import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fleetledger.llm.batches import (
    binary_array,
    flatten_binary,
    flatten_lists,
    list_array,
    iter_text_blocks,
)

Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]

_UNSEEN, _LETTER, _NUMBER, _SIGN, _SPACE = range(5)
# Suffixes that form a single piece with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_WORDS_PER_CALL = 512
_MAX_CACHE_BYTES = 64 * 2**20
_WORD_CACHE_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.list_(pa.int32())})
_SEPARATOR = " \x01 "
_PROBE_TEXT = "Is  it\tword by word?\n\n\n Yes, it's\xa0  42... 'Tis!"


def encode_distinct(
    batch: pa.RecordBatch,
    split_fn: Splitter,
    encode_fn: Callable[[pa.Array], pa.ListArray],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield the batch in blocks, each with its token ids and per-text offsets.

    ``split_fn`` splits texts into pieces with offsets, and ``encode_fn`` maps pieces to token ids.
    ``encode_fn`` is called once, on the batch's distinct pieces (typically a tenth of the total).
    """
    blocks = list(iter_text_blocks([batch]))
    pieces, piece_offsets = zip(*[split_fn(block["text"]) for block in blocks])
    dict_array = pa.chunked_array(pieces).dictionary_encode().combine_chunks()
    del pieces
    encoded = encode_fn(dict_array.dictionary)
    start = 0
    for block, offsets in zip(blocks, piece_offsets):
        ids, id_offsets = flatten_lists(
            encoded.take(dict_array.indices[start : start + offsets[-1]])
        )
        start += offsets[-1]
        yield block, ids, id_offsets[offsets]


class ByteLevelSplitter:
    """The standard byte-level BPE pre-tokenizer, vectorized over a block of texts.

    A piece is a special token, a contraction, a run of whitespace, or a run of letters, digits or
    symbols with its leading space. Each character is classified by the tokenizers library on first
    use and then cached, so that both implementations follow the same Unicode version.
    """

    def __init__(self, special_tokens: Sequence[bytes]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._classes = np.zeros(sys.maxunicode + 1, np.uint8)
        self._library = ByteLevel(add_prefix_space=False)

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        classes = self._classes[code_points]
        if classes.all():
            return classes
        for code in set(code_points[classes == _UNSEEN].tolist()):
            same_class = [
                len(self._library.pre_tokenize_str(probe + chr(code))) == 1
                for probe in "a1!"
            ]
            self._classes[code] = _LETTER + [*same_class, True].index(True)
        return self._classes[code_points]

    def _special_spans(self, content: bytes, offsets: np.ndarray) -> np.ndarray:
        spans = []
        if self._special.search(content):
            for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                spans += [
                    match.span()
                    for match in self._special.finditer(content, start, end)
                ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _piece_starts(
        self, code_points: np.ndarray, is_boundary: np.ndarray
    ) -> np.ndarray:
        """Return a mask of piece starts, treating each ``is_boundary`` position as a new text."""
        classes = self._classify(code_points)
        starts = is_boundary.copy()
        starts[1:-1] |= classes[1:] != classes[:-1]
        is_last_space = (
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_boundary[1:-1]
        )
        starts[1:-1] &= ~(is_last_space & (code_points[:-1] == ord(" ")))
        starts[:-2] |= is_last_space

        apostrophes = np.flatnonzero(starts[:-1] & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            positions = apostrophes
            for lookahead, letter in enumerate(suffix, 1):
                positions = positions[~is_boundary[positions + lookahead]]
                positions = positions[code_points[positions + lookahead] == ord(letter)]
            starts[positions + 1], starts[positions + 1 + len(suffix)] = False, True
        return starts

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, offsets = flatten_binary(texts)
        content = data.tobytes()
        code_points = np.frombuffer(content.decode().encode("utf-32-le"), "<u4")
        char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        special_spans = char_offsets.searchsorted(self._special_spans(content, offsets))
        is_boundary = np.zeros(len(char_offsets), bool)
        is_boundary[char_offsets.searchsorted(offsets)] = is_boundary[special_spans] = (
            True
        )
        starts = self._piece_starts(code_points, is_boundary)
        for start, end in special_spans:
            starts[start + 1 : end] = False
        piece_offsets = char_offsets[starts]
        return binary_array(data, piece_offsets), piece_offsets.searchsorted(offsets)


class WordEncoder:
    """Wraps a tokenizer from the tokenizers library that encodes each word independently.

    Encoded words are cached up to a size limit, without eviction: frequent words appear early.
    """

    _LETTERS, _SPACES, _STOPS = (
        bytes(byte in characters.encode() for byte in range(256))
        for characters in (string.ascii_letters, string.whitespace, ".,;:!?")
    )

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.highest_id = max(self.tokenizer.get_vocab().values())
        (self._separator_ids,) = self._ids_of([_SEPARATOR])
        self._known = _WORD_CACHE_SCHEMA.empty_table()

    def _ids_of(self, texts: list[str]) -> list[list[int]]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts before whitespace, and before punctuation that follows a letter."""
        data, offsets = flatten_binary(texts)
        is_letter, is_space, is_punctuation = (
            np.frombuffer(data.tobytes().translate(table), bool)
            for table in (self._LETTERS, self._SPACES, self._STOPS)
        )
        starts = np.append(is_space, True)
        starts[1:-1] |= is_letter[:-1] & is_punctuation[1:]
        starts[offsets] = True
        word_offsets = np.flatnonzero(starts)
        return binary_array(data, word_offsets), word_offsets.searchsorted(offsets)

    def _encode_together(self, words: pa.Array) -> pa.ListArray:
        """Encode the words as one separator-delimited string, which halves the cost.

        Falls back to encoding each word separately if the separator token count does not match.
        """
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(words)], words), _SEPARATOR
        )
        ids = np.array(
            self._ids_of([f"{_SEPARATOR}{joined[0]}{_SEPARATOR}"])[0], np.int32
        )
        is_separator = np.isin(ids, self._separator_ids)
        if is_separator.sum() != len(words) + 1:
            return pa.array(self._ids_of(words.to_pylist()), pa.list_(pa.int32()))
        return list_array(
            ids[~is_separator], np.flatnonzero(is_separator) - np.arange(len(words) + 1)
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word."""
        hit_positions = pc.index_in(self._known["word"], words)
        is_new = np.ones(len(words), bool)
        is_new[hit_positions.drop_null()] = False
        new_words = words.filter(is_new)
        new_ids = pa.concat_arrays(
            self._encode_together(
                new_words[start : start + _WORDS_PER_CALL].cast(pa.string())
            )
            for start in range(0, max(len(new_words), 1), _WORDS_PER_CALL)
        )
        cached_ids = self._known["ids"].filter(hit_positions.is_valid())
        ids = pa.concat_arrays([*cached_ids.chunks, new_ids])
        positions = np.concatenate((hit_positions.drop_null(), np.flatnonzero(is_new)))

        updated_cache = pa.concat_tables(
            [self._known, pa.table({"word": new_words, "ids": new_ids})]
        )
        if len(new_words) and updated_cache.nbytes <= _MAX_CACHE_BYTES:
            self._known = updated_cache
        return ids.take(np.argsort(positions))

    def works_word_by_word(self) -> bool:
        """Check that per-word encoding matches whole-text encoding on a sentence of edge cases."""
        words, _ = self.split(pa.array([_PROBE_TEXT]))
        return [self.encode(words).flatten().to_pylist()] == self._ids_of([_PROBE_TEXT])
