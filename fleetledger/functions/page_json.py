"""Expressions for parsing a JSON page: ``{"data": [record, ...], "pagination": {"pages": n}}``.

:func:`parse_document` parses the ``body`` column into a variant, which preserves the exact type of
every value. The other expressions expect that variant in the ``document`` column. Only objects in
``data`` count as records, and a page without a ``data`` array has no records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from fleetledger.sources.catalog import json_key

# Spark stops parsing after the first JSON value. The body is therefore parsed as the first item
# of an array that ends with this sentinel, which makes trailing content a syntax error.
_END_SENTINEL = "fleetledger:end-of-body"

# Casting to this type is a cheap type check: it succeeds only for JSON objects.
_EMPTY_STRUCT_TYPE = "struct<>"


def parse_document() -> Column:
    """Parse ``body`` into a variant, or null if it is not valid JSON."""
    return expr(f"""try_parse_json(concat('[', body, ',"{_END_SENTINEL}"]'))""")


def is_single_json_object() -> Column:
    """Return whether the body is exactly one JSON object. Never null."""
    return expr(
        f"try_variant_get(document, '$[1]', 'string') <=> '{_END_SENTINEL}'"
        f" AND try_variant_get(document, '$[0]', '{_EMPTY_STRUCT_TYPE}') IS NOT NULL"
    )


def declared_page_count() -> Column:
    """Return ``pagination.pages``, or 1 if it is missing or not an integer."""
    pages = "try_variant_get(document, '$[0].pagination.pages')"
    return expr(
        f"coalesce(IF(schema_of_variant({pages}) = 'BIGINT', try_cast({pages} AS int), NULL), 1)"
    )


def _items_sql(item_type: str) -> str:
    """Return SQL that casts the ``data`` items to ``item_type``, with null where the cast fails."""
    return f"coalesce(try_variant_get(document, '$[0].data', 'array<{item_type}>'), array())"


def _records_sql(record_type: str) -> str:
    """Return SQL that casts the objects in ``data`` to a struct or map type."""
    return f"array_compact({_items_sql(record_type)})"


def _filter_to_objects_sql(values_sql: str) -> str:
    """Return SQL that filters an array aligned with ``data`` to the positions holding objects."""
    masked = f"zip_with({_items_sql(_EMPTY_STRUCT_TYPE)}, {values_sql}, (item, text) -> nvl2(item, text, NULL))"
    return f"array_compact({masked})"


def _items_from_body_sql(item_type: str) -> str:
    """Return SQL that parses ``data`` from the raw body, which is faster and keeps key order."""
    return f"from_json(body, 'data array<{item_type}>').data"


def record_count() -> Column:
    """Return the number of records in the page."""
    return expr(f"bigint(size({_records_sql(_EMPTY_STRUCT_TYPE)}))")


def record_fields(columns: Sequence[str]) -> Column:
    """Return one struct per record with the given feed columns as strings, null where missing."""
    json_schema = (
        f"struct<{', '.join(f'{json_key(column)}: string' for column in columns)}>"
    )
    output_schema = f"struct<{', '.join(f'{column}: string' for column in columns)}>"
    has_non_objects = f"exists({_items_sql(_EMPTY_STRUCT_TYPE)}, item -> item IS NULL)"
    json_strings = _filter_to_objects_sql(_items_from_body_sql("string"))
    parsed_per_record = (
        f"transform({json_strings}, text -> from_json(text, '{json_schema}'))"
    )
    return expr(
        f"CAST(IF({has_non_objects}, {parsed_per_record}, {_items_from_body_sql(json_schema)}) AS array<{output_schema}>)"
    )


def record_texts() -> Column:
    """Return each record as a JSON string, preserving the original key order."""
    return expr(_filter_to_objects_sql(_items_from_body_sql("string")))


def canonical_record_texts() -> Column:
    """Return each record as a JSON string with normalized whitespace, escapes and key order."""
    return expr(_filter_to_objects_sql(_items_sql("string")))


def distinct_record_keys() -> Column:
    """Return the distinct top-level keys across all records, including keys with null values."""
    records = _records_sql(f"map<string, {_EMPTY_STRUCT_TYPE}>")
    return expr(
        f"array_distinct(flatten(transform({records}, record -> map_keys(record))))"
    )


def value_kind_counts() -> Column:
    """Count records by top-level key and value type.

    The result is an array of ``(field_name, kind, records)``. ``kind`` is ``EMPTY`` for the empty
    string and the Spark type name otherwise; see :func:`json_type`.
    """
    type_name = "substring_index(schema_of_variant(value), '<', 1)"
    kind = f"IF(try_cast(value AS string) = '', 'EMPTY', {type_name})"
    labels = f"""flatten(transform(
        {_records_sql("map<string, variant>")},
        record -> map_values(transform_values(record, (key, value) -> concat({kind}, ':', key)))
    ))"""
    label_counts = """transform(array_distinct(labels), label -> named_struct(
        'field_name', substr(label, instr(label, ':') + 1),
        'kind', substring_index(label, ':', 1),
        'records', size(labels) - size(array_remove(labels, label))
    ))"""
    # Bind the labels through a single-element array so they are evaluated once, not per reference.
    return expr(f"transform(array({labels}), labels -> {label_counts})[0]")


def json_type() -> Column:
    """Map the ``kind`` column to array, boolean, number, object or string; null for JSON null."""
    return expr("""CASE
            WHEN kind IN ('STRING', 'EMPTY') THEN 'string'
            WHEN kind IN ('ARRAY', 'BOOLEAN', 'OBJECT') THEN lower(kind)
            WHEN kind != 'VOID' THEN 'number'
        END""")
