"""Score text toxicity with k-nearest neighbours, returning the neighbours as evidence.

A few abusive words make a text toxic, but among hundreds of other words they barely affect cosine
similarity. Feature selection therefore first restricts the vocabulary to terms indicative of
toxicity, as is standard for k-NN text classifiers (Yang and Pedersen, ICML 1997). A block-max
index then finds the exact nearest labelled examples by TF-IDF cosine similarity, with document
frequencies computed over the whole corpus. Neighbours cast similarity-weighted votes, which a
logistic calibration curve converts to a probability. The curve is fitted on examples held out
from feature selection, each excluded from its own neighbours.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, log, log1p, pmod, when

from fleetledger.llm.arrays import (
    salt_hashes,
    lookup_sorted,
    lengths_to_offsets,
    parent_indices,
)
from fleetledger.llm.batches import (
    Columns,
    flatten_lists,
    list_array,
    map_texts,
    sanitized_text,
)
from fleetledger.llm.block_max import NO_ROW, BlockMaxIndex, SparseRows
from fleetledger.llm.samples import sample_labelled_examples
from fleetledger.llm.words import PUNCTUATION_TRANSLATION, Words, tokenize_words

NEIGHBOURS = 15
MAX_EXAMPLES = 24_000
MIN_LIFT = 10
# Truncation is an effective stemmer in many languages (McNamee, Nicholas and Mayfield, SIGIR 2009).
STEM_LENGTH = 5

_CALIBRATION_FOLDS = 4
_BLOCK_BYTES = 2**21
_EVIDENCE_TYPE = "struct<example_id long, label int, cosine double>"


def _extract_terms(texts: pa.Array) -> Words:
    return tokenize_words(pc.utf8_lower(texts), PUNCTUATION_TRANSLATION, STEM_LENGTH)


def _count_terms(texts: pa.Array, vocabulary: np.ndarray) -> SparseRows:
    """Return each text's term frequencies over the sorted ``vocabulary``."""
    words = _extract_terms(texts)
    matched, terms = lookup_sorted(vocabulary, words.hashes.view(np.int64))
    packed_keys, counts = np.unique(
        words.text_of(matched) << 32 | terms, return_counts=True
    )
    row_lengths = np.bincount(packed_keys >> 32, minlength=len(texts))
    return SparseRows(
        lengths_to_offsets(row_lengths), packed_keys & (2**32 - 1), counts
    )


def tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Weight each term count ``n`` as ``(1 + ln n) * idf`` and L2-normalize each row."""
    weights = (1 + np.log(counts.weights)) * idf[counts.terms]
    rows = parent_indices(counts.offsets)
    return counts._replace(
        weights=weights / np.sqrt(np.bincount(rows, weights**2))[rows]
    )


def _count_by_label(block: pa.RecordBatch) -> Columns:
    words = _extract_terms(block["text"])
    text_idx = parent_indices(words.offsets)
    _, unique_idx = np.unique(salt_hashes(text_idx, words.hashes), return_index=True)
    terms, term_idx = np.unique(
        words.hashes[unique_idx].view(np.int64), return_inverse=True
    )
    is_toxic = block["label"].to_numpy()[text_idx[unique_idx]] == 1
    return (
        terms,
        np.bincount(term_idx),
        np.bincount(term_idx[is_toxic], minlength=len(terms)),
    )


def _select_vocabulary(examples: DataFrame, min_lift: float) -> np.ndarray:
    """Select terms with a statistically significant lift of at least ``min_lift`` in toxic texts.

    Significance alone would admit every ordinary word of a heavily duplicated toxic text. The
    likelihood-ratio threshold rises with the number of examples to correct for multiple testing.
    """
    counts = examples.agg(F.count("*"), count_if(col("label") == 1)).first()
    total, toxic = map(lit, counts)
    freq, toxic_freq = F.sum("texts"), F.sum("toxic")

    def log_likelihood(successes: Column, trials: Column) -> Column:
        outcome_counts = (successes, trials - successes)
        return sum(
            when(n > 0, n * log(n / trials)).otherwise(0) for n in outcome_counts
        )

    split_ll = log_likelihood(toxic_freq, freq) + log_likelihood(
        toxic - toxic_freq, total - freq
    )
    g_statistic = 2 * (split_ll - log_likelihood(toxic, total))
    meets_min_lift = (
        toxic_freq * (total - toxic) >= min_lift * (freq - toxic_freq) * toxic
    )
    selected_terms = (
        map_texts(
            examples, _count_by_label, "term long, texts long, toxic long", _BLOCK_BYTES
        )
        .groupBy("term")
        .agg(g_statistic.alias("evidence"), meets_min_lift.alias("lifted"))
        .filter(col("lifted") & (col("evidence") > 1.5 * log1p(total)))
        .select("term")
    )
    return np.sort(np.array([row.term for row in selected_terms.collect()], np.int64))


def _count_document_frequencies(
    block: pa.RecordBatch, vocabulary: np.ndarray
) -> Columns:
    """Count the texts containing each term, with the total text count under an extra term id."""
    terms = _count_terms(block["text"], vocabulary).terms
    counts = np.bincount(terms, minlength=len(vocabulary) + 1)
    counts[-1] = len(block)
    return np.flatnonzero(counts), counts[counts > 0]


def _compute_idf(documents: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    texts = documents.select(sanitized_text())
    count_fn = partial(_count_document_frequencies, vocabulary=vocabulary)
    block_counts = map_texts(texts, count_fn, "term long, texts long", _BLOCK_BYTES)
    doc_freqs = np.zeros(len(vocabulary) + 1)
    for term, count in block_counts.groupBy("term").agg(F.sum("texts")).collect():
        doc_freqs[term] = count
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))


def _emit_term_counts(block: pa.RecordBatch, vocabulary: np.ndarray) -> Columns:
    offsets, terms, counts = _count_terms(block["text"], vocabulary)
    passthrough_cols = block.select(["doc_id", "label", "calibrates"]).columns
    return *passthrough_cols, list_array(terms, offsets), list_array(counts, offsets)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_calibration_curve(votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression by Newton's method, weakly regularized towards a majority vote."""
    prior, penalty = np.array([0.0, 1.0, -1.0]), 0.5
    coefs = np.zeros(3)
    for _ in range(30):
        probs = _sigmoid(votes @ coefs)
        hessian = (votes.T * probs * (1 - probs)) @ votes + penalty * np.eye(3)
        coefs += np.linalg.solve(
            hessian, votes.T @ (labels - probs) + penalty * (prior - coefs)
        )
    return coefs


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN model: vocabulary, IDF weights, indexed examples and calibration coefficients."""

    vocabulary: np.ndarray
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    example_labels: np.ndarray
    neighbours: int
    curve: np.ndarray | None = None

    def votes(self, rows: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Return an intercept and the square-rooted toxic and non-toxic vote totals per text."""
        weights = cosines**2
        toxic = np.append(self.example_labels, 0)[rows]
        class_votes = [
            np.sqrt((weights * mask).sum(axis=1)) for mask in (toxic, 1 - toxic)
        ]
        return np.column_stack((np.ones(len(rows)), *class_votes))


def _sort_by_top_term(
    examples: pa.Table, idf: np.ndarray
) -> tuple[pa.Table, SparseRows]:
    """Sort examples by their highest-weighted term to keep the block-max bounds tight."""
    terms, offsets = flatten_lists(examples["terms"].combine_chunks())
    counts, _ = flatten_lists(examples["counts"].combine_chunks())
    vectors = tf_idf(SparseRows(offsets, terms, counts), idf)
    top_terms = np.full(vectors.count, len(idf))
    by_weight = np.argsort(vectors.weights, kind="stable")
    top_terms[parent_indices(offsets)[by_weight]] = terms[by_weight]
    order = np.argsort(top_terms, kind="stable")
    return examples.take(order), vectors.take(order)


def _calibrate_model(
    model: ToxicityModel, vectors: SparseRows, holdout: np.ndarray
) -> ToxicityModel:
    """Fit the calibration curve to the leave-one-out votes for the ``holdout`` rows."""
    rows, cosines = model.index.search(vectors.take(holdout), model.neighbours + 1)
    non_self = np.argsort(rows == holdout[:, None], axis=1, kind="stable")[
        :, : model.neighbours
    ]
    votes = model.votes(
        *(np.take_along_axis(arr, non_self, axis=1) for arr in (rows, cosines))
    )
    return replace(
        model, curve=_fit_calibration_curve(votes, model.example_labels[holdout])
    )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    neighbours: int = NEIGHBOURS,
    max_examples: int = MAX_EXAMPLES,
    min_lift: float = MIN_LIFT,
) -> ToxicityModel:
    """Fit a k-NN model on at most ``max_examples`` documents labelled 0 or 1 in ``labels``.

    Three quarters of the examples are used to select the vocabulary: terms that are significantly
    more frequent in toxic texts, by a factor of at least ``min_lift``. The rest are held out for
    calibration. The broadcast model's size depends on the examples' terms, not on the corpus size.
    """
    is_holdout = pmod(F.hash("text"), lit(_CALIBRATION_FOLDS)) == 0
    examples = sample_labelled_examples(documents, labels, label_col, max_examples)
    vocabulary = _select_vocabulary(examples.filter(~is_holdout), min_lift)
    idf = _compute_idf(documents, vocabulary)
    term_counts = map_texts(
        examples.withColumn("calibrates", is_holdout),
        partial(_emit_term_counts, vocabulary=vocabulary),
        "doc_id long, label int, calibrates boolean, terms array<int>, counts array<int>",
    )
    table, vectors = _sort_by_top_term(term_counts.toArrow().sort_by("doc_id"), idf)
    ids, targets, holdout = (
        table[name].to_numpy() for name in ("doc_id", "label", "calibrates")
    )
    index = BlockMaxIndex(vectors, len(vocabulary))
    model = ToxicityModel(vocabulary, idf, index, ids, targets, neighbours)
    return _calibrate_model(model, vectors, np.flatnonzero(holdout))


def _score_block(block: pa.RecordBatch, shared: Broadcast) -> Columns:
    model = shared.value
    vectors = tf_idf(_count_terms(block["text"], model.vocabulary), model.idf)
    rows, cosines = model.index.search(vectors, model.neighbours)
    found = rows != NO_ROW
    evidence = pa.StructArray.from_arrays(
        [
            model.example_ids[rows[found]],
            model.example_labels[rows[found]],
            cosines[found],
        ],
        ["example_id", "label", "cosine"],
    )
    scores = _sigmoid(model.votes(rows, cosines) @ model.curve)
    return (
        block["doc_id"],
        scores,
        list_array(evidence, lengths_to_offsets(found.sum(axis=1))),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``evidence`` for each row.

    The score is the probability of label 1. The evidence lists the nearest examples, with ties
    broken by index order. Text is lowercased and split on ASCII whitespace and punctuation. Each
    word is a term, as is the five-character prefix of any longer word, so examples also match
    word forms not seen in training.

    Texts are never truncated. A null or empty text, or one with no vocabulary terms, has no
    evidence and gets the calibrated score for zero votes (0.5 if the model had no labels).
    Duplicate rows and rows with a null id are all scored. Other columns are ignored, and empty
    input gives an empty result.
    """
    return map_texts(
        documents.select("doc_id", sanitized_text()),
        partial(
            _score_block, shared=documents.sparkSession.sparkContext.broadcast(model)
        ),
        f"doc_id long, score double, evidence array<{_EVIDENCE_TYPE}>",
        _BLOCK_BYTES,
    )
