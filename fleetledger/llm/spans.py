"""Merge and replace text spans. A span is a zero-based, half-open range of UTF-8 byte offsets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    lit,
    size,
    sort_array,
    struct,
)

from fleetledger.llm.sparse_join import sparse_join


def merge_spans(
    spans: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Merge overlapping ``start``-``end`` intervals per key into a sorted ``spans`` array.

    ``aggregates`` defines extra fields, computed over the rows of each merged span.
    """
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("opens", coalesce(col("start") > prev_max_end, lit(True)))
        .withColumn("span", count_if("opens").over(window))
        .groupBy(*keys, "span")
        .agg(
            F.min("start").cast("int").alias("start"),
            F.max("end").cast("int").alias("end"),
            *[aggregate.alias(name) for name, aggregate in aggregates.items()],
        )
        .groupBy(*keys)
        .agg(
            sort_array(collect_list(struct("start", "end", *aggregates))).alias("spans")
        )
    )


def replace_spans(
    documents: DataFrame, spans: DataFrame, key: Column, replacement: str
) -> DataFrame:
    """Replace the ``spans`` of a staged :func:`merge_spans` result in the matching documents.

    ``key`` computes the join key from a document and must be named like the key column of
    ``spans``; null keys never match. ``replacement`` is a SQL expression over ``span``. Returns
    ``spans`` (null if there are none) and a ``document`` struct, which nests the columns of
    ``documents`` to avoid name collisions.
    """
    wrapped = documents.select(key, struct("*").alias("document"))
    joined = sparse_join(
        wrapped, spans, wrapped.columns[0], 96 + 64 * size("spans"), "left"
    )
    gap_start = "coalesce(get(spans, i - 1).end, 0)"
    parts = f"""array_append(
        transform(spans, (span, i) -> concat(
            string(substring(content, {gap_start} + 1, span.start - {gap_start})), {replacement})),
        string(substring(content, element_at(spans, -1).end + 1)))"""
    # Bind the bytes to a lambda variable so that Spark copies them once rather than once per span.
    edited = f"""transform(
        array(binary(make_valid_utf8(document.text))),
        content -> make_valid_utf8(array_join({parts}, '')))[0]"""
    text = expr(f"if(spans IS NULL OR document.text IS NULL, document.text, {edited})")
    return joined.select(
        col("document").withField("text", text).alias("document"), "spans"
    )
