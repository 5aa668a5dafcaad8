"""Score text quality with a fastText-style classifier (Joulin et al., EACL 2017).

Word unigrams, word bigrams and character n-grams are hashed into an embedding table. A document is
represented by the mean of its embeddings, which a softmax layer maps to label probabilities.

Training runs stochastic gradient descent on several shards in parallel and averages their weights
after every epoch. Scoring is a single pass over the texts without a shuffle.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, pmod

from fleetledger.llm.arrays import interleave, mix64, lengths_to_offsets, parent_indices
from fleetledger.llm.batches import iter_text_blocks, sanitized_text
from fleetledger.llm.samples import sample_labelled_examples
from fleetledger.llm.words import (
    Words,
    tokenize_words,
    hash_runs,
    padded_bytes,
    shingle_starts,
)
from fleetledger.shipping import ship_package

QUALITY_THRESHOLD = 0.3
BUCKET_BITS = 17
CHAR_NGRAM_SIZES = (2, 3, 4)
WORD_NGRAM_SIZES = (1, 2)

# A bag of n-grams cannot detect repetition, so a few repeat tokens are added for each consecutive
# duplicate word and for each word trigram that occurred earlier in the text.
_REPEAT_TOKEN = 0
_REPEAT_WORDS = 3
_TOKENS_PER_REPEAT = 4

# Texts with fewer features are padded with zero vectors, so that a word or two has little effect.
_MIN_FEATURES = 256


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier on at most ``max_examples`` labelled documents.

    Each shard runs at least ``min_steps`` steps per epoch, cycling through its examples if
    necessary. The learning rate decays linearly to zero.
    """

    max_examples: int = 12_000
    dimensions: int = 8
    shards: int = 6
    epochs: int = 3
    min_steps: int = 1_000
    learning_rate: float = 0.2


class _Features(NamedTuple):
    """Hashed features of one type for a block: text ``i`` has ``buckets[starts[i]:ends[i]]``."""

    buckets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _count_repeats(words: Words) -> np.ndarray:
    starts, offsets = shingle_starts(words, _REPEAT_WORDS)
    shingle_hashes = hash_runs(words.hashes, _REPEAT_WORDS)[starts] >> 24
    shingle_keys = parent_indices(offsets) << 40 | shingle_hashes.view(np.int64)
    adjacent_repeats = shingle_keys[words.hashes[starts] == words.hashes[starts + 1]]
    shingle_keys.sort()
    repeats = np.concatenate(
        (adjacent_repeats, shingle_keys[1:][shingle_keys[1:] == shingle_keys[:-1]])
    )
    return np.bincount(repeats >> 40, minlength=len(offsets) - 1)


def _extract_char_ngrams(texts: pa.Array) -> Iterator[_Features]:
    """Yield hashed n-grams of UTF-8 bytes, which are case-sensitive and span word boundaries."""
    max_size = max(CHAR_NGRAM_SIZES)
    content, offsets = padded_bytes(texts, max_size)
    windows = np.ndarray(len(content) - max_size + 1, "<u4", content, strides=1).copy()
    for size in CHAR_NGRAM_SIZES:
        multiplier = np.uint32(mix64(np.array([size], np.uint64))[0] >> 32 | 1)
        buckets = ((windows & (2 ** (8 * size) - 1)) * multiplier) >> (32 - BUCKET_BITS)
        yield _Features(buckets, offsets[:-1], offsets[1:] - max_size)


def _extract_word_ngrams(texts: pa.Array) -> Iterator[_Features]:
    words = tokenize_words(texts)
    for size in WORD_NGRAM_SIZES:
        buckets = (hash_runs(words.hashes, size) >> (64 - BUCKET_BITS)).view(np.int64)
        ends = np.maximum(words.offsets[1:] - size + 1, words.offsets[:-1])
        yield _Features(buckets, words.offsets[:-1], ends)
    offsets = lengths_to_offsets(_TOKENS_PER_REPEAT * _count_repeats(words))
    yield _Features(np.full(offsets[-1], _REPEAT_TOKEN), offsets[:-1], offsets[1:])


def _extract_features(texts: pa.Array) -> list[_Features]:
    return [*_extract_char_ngrams(texts), *_extract_word_ngrams(texts)]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass
class QualityModel:
    """Classifier weights: an embedding per hash bucket, and an output vector per label (0 and 1)."""

    vectors: np.ndarray
    output: np.ndarray

    @classmethod
    def untrained(cls, dimensions: int) -> QualityModel:
        """Return an initial model that scores every text 0.5."""
        output = np.random.default_rng(0).normal(0, dimensions**-0.5, (2, dimensions))
        return cls(
            np.zeros((2**BUCKET_BITS, dimensions), np.float32),
            output.astype(np.float32),
        )

    def to_bytes(self) -> bytes:
        """Serialize the weights in NumPy's ``.npz`` format."""
        buffer = io.BytesIO()
        np.savez(buffer, vectors=self.vectors, output=self.output)
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> QualityModel:
        """Deserialize a model written by :meth:`to_bytes`."""
        return cls(**np.load(io.BytesIO(content)))

    @cached_property
    def _margins(self) -> np.ndarray:
        """Logit margin per bucket. A scalar suffices, as pooling and the output layer are linear."""
        return self.vectors.astype(np.float64) @ (self.output[1] - self.output[0])

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        margin_sum, num_features = 0, 0
        for buckets, starts, ends in _extract_features(texts):
            margins = np.zeros(len(buckets) + 1)
            self._margins.take(buckets, out=margins[:-1], mode="clip")
            margin_sum += np.add.reduceat(margins, interleave(starts, ends))[::2] * (
                ends > starts
            )
            num_features += ends - starts
        return (
            1 + np.tanh(margin_sum / np.maximum(num_features, _MIN_FEATURES) / 2)
        ) / 2

    def learn(self, buckets: np.ndarray, label: int, learning_rate: float) -> None:
        """Run one SGD step on the cross-entropy loss of a single example."""
        rows, counts = np.unique(buckets, return_counts=True)
        term_freqs = (counts / max(len(buckets), _MIN_FEATURES)).astype(np.float32)
        vectors = self.vectors.take(rows, axis=0)
        mean = term_freqs @ vectors
        error = _softmax(self.output @ mean)
        error[label] -= 1
        # Normalize the step so that the mean embedding moves equally far for long and short texts.
        step_size = (
            learning_rate
            * len(buckets)
            / max(len(buckets), _MIN_FEATURES)
            / (term_freqs @ term_freqs or 1)
        )
        self.vectors[rows] = vectors - np.outer(
            term_freqs, step_size * error @ self.output
        )
        self.output -= learning_rate / (1 + mean @ mean) * np.outer(error, mean)


def _iter_shuffled_examples(
    examples: pa.Table, seed: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield each example's feature buckets and label indefinitely, reshuffling on every pass."""
    rng = np.random.default_rng(seed)
    examples = examples.sort_by("doc_id")
    while True:
        for block in iter_text_blocks(
            examples.take(rng.permutation(len(examples))).to_batches()
        ):
            features = _extract_features(block["text"])
            for row, label in enumerate(block["label"].to_pylist()):
                row_buckets = [
                    buckets[starts[row] : ends[row]]
                    for buckets, starts, ends in features
                ]
                yield np.concatenate(row_buckets, dtype=np.int32), label


def _run_sgd_epoch(
    examples: pa.Table, start: Broadcast, training: TrainingConfig, epoch: int
) -> pa.Table:
    """Train one epoch on one shard, from the initial weights broadcast in ``start``."""
    model = QualityModel.from_bytes(start.value)
    steps = max(training.min_steps, len(examples))
    for step, (buckets, label) in zip(
        range(steps), _iter_shuffled_examples(examples, epoch)
    ):
        progress = (epoch + step / steps) / training.epochs
        model.learn(buckets, label, training.learning_rate * (1 - progress))
    return pa.table({"shard": examples["shard"][:1], "weights": [model.to_bytes()]})


def _average_weights(fitted: pa.Table) -> pa.Table:
    models = [
        QualityModel.from_bytes(weights.as_py())
        for weights in fitted.sort_by("shard")["weights"]
    ]
    averaged = QualityModel(
        sum(model.vectors for model in models) / len(models),
        sum(model.output for model in models) / len(models),
    )
    return pa.table({"weights": [averaged.to_bytes()]})


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train the classifier on the documents labelled 0 or 1 in ``labels``.

    Features come from the text only. If there are no valid labels, the model scores every text 0.5.
    """
    spark = documents.sparkSession
    ship_package(spark)
    examples = sample_labelled_examples(
        documents, labels, label_col, training.max_examples
    )
    # Weight averaging only helps if each shard has enough examples to learn the task on its own.
    num_shards = min(training.shards, 1 + examples.count() // training.min_steps)
    sharded = examples.withColumn("shard", pmod(F.hash("doc_id"), lit(num_shards)))
    by_shard = sharded.repartitionById(num_shards, "shard").groupBy("shard")

    weights = QualityModel.untrained(training.dimensions).to_bytes()
    for epoch in range(training.epochs):
        weights_bc = spark.sparkContext.broadcast(weights)
        train_fn = partial(
            _run_sgd_epoch, start=weights_bc, training=training, epoch=epoch
        )
        fitted = by_shard.applyInArrow(
            lambda shard: train_fn(shard), "shard int, weights binary"
        )
        if (
            averaged := fitted.groupBy()
            .applyInArrow(_average_weights, "weights binary")
            .collect()
        ):
            weights = averaged[0].weights
        weights_bc.destroy()
    return QualityModel.from_bytes(weights)


def quality_score(documents: DataFrame, model: QualityModel) -> Column:
    """Return a column expression that scores the ``text`` column from 0 to 1."""
    ship_package(documents.sparkSession)
    model_bc = documents.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        blocks = iter_text_blocks([pa.record_batch({"text": texts})])
        scores = [model_bc.value.scores(block["text"]) for block in blocks]
        return pa.array(np.concatenate([[], *scores]))

    return arrow_udf(score, "double")(sanitized_text())


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the predicted probability of label 1, for each row.

    Texts are never truncated, and null or empty ones score 0.5. Duplicate rows and rows with a null
    id are all scored. Other columns are ignored, and empty input gives an empty result.
    """
    return documents.select("doc_id", quality_score(documents, model).alias("score"))


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Filter to the rows that score at least ``threshold``, preserving all columns."""
    return documents.filter(quality_score(documents, model) >= threshold)
