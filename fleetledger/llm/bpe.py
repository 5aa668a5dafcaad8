"""Encode text to token ids and decode it back with a byte-level BPE vocabulary.

Reads the ``tokenizer.json`` format of the tokenizers library and matches its output. Each task
pre-tokenizes a batch of texts into pieces, then applies the merges to all distinct pieces at once
using an index of pair occurrences. No shuffle is required.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce

from fleetledger.errors import ConfigurationError
from fleetledger.llm.batches import (
    BLOCK_BYTES,
    Columns,
    flatten_binary,
    flatten_lists,
    list_array,
    map_batches,
    slices_by_size,
    sanitized_text,
)
from fleetledger.llm.pair_index import Merges, merge_pieces
from fleetledger.llm.pieces import ByteLevelSplitter, encode_distinct

_MAX_INDEXED_BYTES = 2**22


def _build_byte_decoder() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible bytes map directly; the rest start at U+0100."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + i): b for i, b in enumerate(remapped)
    }


def _find_unsupported_settings(config: dict) -> list[str]:
    """Return the names of tokenizer settings that plain byte-level BPE does not support."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    checks = {
        "model": model.get("type", "BPE") != "BPE"
        or any(map(model.get, model_options)),
        "normalizer": config.get("normalizer"),
        "pre_tokenizer": pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        "added_tokens": any(
            token.get(option)
            for token in config["added_tokens"]
            for option in token_options
        ),
    }
    return [name for name, is_unsupported in checks.items() if is_unsupported]


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: id-to-bytes and byte-to-id lookups, merge rules and special tokens."""

    spellings: pa.Array
    byte_ids: np.ndarray
    merges: Merges
    special_ids: dict[bytes, int]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a tokenizer file. The file only needs to exist on the driver."""
        config = json.loads(Path(path).read_bytes())
        if unsupported := _find_unsupported_settings(config):
            raise ConfigurationError(
                f"{path} goes beyond byte-level BPE in {unsupported}"
            )
        vocab = config["model"]["vocab"]
        char_to_byte = _build_byte_decoder()
        special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            id_: bytes(map(char_to_byte.get, token)) for token, id_ in vocab.items()
        }
        id_to_bytes |= {id_: content for content, id_ in special_ids.items()}
        merges = config["model"]["merges"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        return cls(
            pa.array(
                [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)],
                pa.binary(),
            ),
            np.array(
                [vocab[c] for c in sorted(char_to_byte, key=char_to_byte.get)], np.int32
            ),
            Merges(
                [
                    (vocab[left], vocab[right], vocab[left + right])
                    for left, right in pairs
                ]
            ),
            special_ids,
        )

    def encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each piece."""
        encoded = [pa.array([], pa.list_(pa.int32()))]
        for chunk in slices_by_size(
            pc.binary_length(pieces).to_numpy(), _MAX_INDEXED_BYTES
        ):
            data, offsets = flatten_binary(pieces[chunk])
            encoded.append(
                list_array(*merge_pieces(self.byte_ids[data], offsets, self.merges))
            )
        special_idx = pc.index_in(pieces, pa.array(list(self.special_ids), pa.binary()))
        special_lists = pa.array(
            [[id_] for id_ in self.special_ids.values()], encoded[0].type
        )
        return pc.coalesce(special_lists.take(special_idx), pa.concat_arrays(encoded))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each list of token ids to text. All ids must be in the vocabulary."""
        data, bounds = flatten_binary(self.spellings.take(ids))
        return [
            str(data[a:b], "utf-8", "replace")
            for a, b in pairwise(bounds[offsets].tolist())
        ]


def _encode_batches(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, round_trip: bool
) -> Iterator[Columns]:
    vocabulary = shared.value
    splitter = ByteLevelSplitter(list(vocabulary.special_ids))
    for batch in batches:
        for block, ids, offsets in encode_distinct(
            batch, splitter, vocabulary.encode_pieces
        ):
            decoded = [vocabulary.decode(ids, offsets)] if round_trip else []
            yield block["doc_id"], list_array(ids, offsets), *decoded


def _decode_batches(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[Columns]:
    for batch in batches:
        for chunk in slices_by_size(
            batch["ids"].value_lengths().to_numpy(), BLOCK_BYTES
        ):
            yield batch["doc_id"][chunk], shared.value.decode(
                *flatten_lists(batch["ids"][chunk])
            )


def encode_texts(
    documents: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Tokenize each row into ``doc_id`` and ``ids``, plus ``decoded`` text if ``round_trip``.

    Special tokens are not added, but any that appear in the text are encoded to their own ids.
    Texts are never truncated, and null or empty text produces no ids. Duplicate rows and rows with
    a null ``doc_id`` each produce an output row. Other columns are ignored, and empty input
    returns an empty DataFrame.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    return map_batches(
        documents.select("doc_id", sanitized_text()),
        partial(_encode_batches, shared=shared, round_trip=round_trip),
        "doc_id long, ids array<int>" + (", decoded string" if round_trip else ""),
    )


def decode_ids(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row of ``doc_id`` and ``ids`` into ``doc_id`` and ``text``.

    Special tokens are included in the output. Null and out-of-vocabulary ids are skipped, a null
    array is treated as empty, and invalid UTF-8 is replaced with U+FFFD.
    """
    shared = encoded_df.sparkSession.sparkContext.broadcast(vocabulary)
    valid_ids = F.filter(
        "ids", lambda id_: id_.between(0, len(vocabulary.spellings) - 1)
    )
    ids_df = encoded_df.select("doc_id", coalesce(valid_ids, array()).alias("ids"))
    return map_batches(
        ids_df, partial(_decode_batches, shared=shared), "doc_id long, text string"
    )
