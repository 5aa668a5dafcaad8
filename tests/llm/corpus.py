"""Test data builders for small corpora and embedding tables. All texts are synthetic."""

import math
import random
import re

import numpy as np

from fleetledger.llm.arrays import min_component_ids

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id group side row size key place start end spans document score label digest kept ids "
    "position component signature hex owner matches slot"
).split()

EDGE_CASE_TEXTS = [None, "", " \t\n", "one", "Ünï cödé 😀 予定 x\x00y", "z" * 70_000]


def generate_words(seed, length):
    """Generate random words that share no 5-gram with those of any other seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghiklmnoprstuéñ", k=rng.randint(2, 11)))
        for _ in range(length)
    ]


def text(seed, length):
    return " ".join(generate_words(seed, length))


def replace_words(words, *positions, mark="changed"):
    """Join the words into a string, replacing those at ``positions``."""
    return " ".join(
        f"{mark}{n}" if n in positions else word for n, word in enumerate(words)
    )


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *[f"'extra' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "a.b"]]
    )


def documents(spark, texts):
    """Create a DataFrame from texts (with sequential IDs) or (id, text[, source]) tuples."""
    rows = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(texts)]
    padded_rows = [(*row, None)[:3] for row in rows]
    df = spark.createDataFrame(
        padded_rows, "doc_id long, text string, source string"
    ).coalesce(2)
    return with_conflicting_columns(df)


def make_embeddings_df(spark, vectors):
    """Create a DataFrame from vectors (with sequential IDs) or (id, vector) tuples."""
    rows = [
        row if isinstance(row, tuple) else (n, row) for n, row in enumerate(vectors)
    ]
    python_rows = [(n, v.tolist() if isinstance(v, np.ndarray) else v) for n, v in rows]
    df = spark.createDataFrame(
        python_rows, "vec_id long, embedding array<double>"
    ).coalesce(2)
    return with_conflicting_columns(df)


def make_invalid_vectors(dimension):
    tail = [1.0] * (dimension - 1)
    non_finite_vectors = [
        [first, *tail] for first in (None, math.nan, math.inf, -math.inf)
    ]
    return [None, [], [0.0] * dimension, tail, *non_finite_vectors]


def split_words(content):
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), content or "")
    return re.findall(r"[^ \t-\r]+", lowercased)


def get_word_ngrams(words, length):
    return {tuple(words[n : n + length]) for n in range(len(words) - length + 1)}


def shingles_of(content):
    words = split_words(content)
    return get_word_ngrams(words, min(5, len(words))) if words else set()


def find_connected_components(adjacency):
    """Return the minimum index in each node's connected component, given an adjacency matrix."""
    return min_component_ids(np.arange(len(adjacency)), *np.nonzero(adjacency)).tolist()
