"""Read tables from a data directory, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from fleetledger.sources.catalog import FEEDS, RESPONSES_TABLE, SCHEMAS

Tables = Mapping[str, DataFrame]


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Columns missing from the files are read as null."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_feeds(
    spark: SparkSession, data_dir: str, names: Iterable[str] = tuple(FEEDS)
) -> dict[str, DataFrame]:
    """Read landed feeds by name, all seven by default."""
    return {name: read_table(spark, data_dir, name) for name in names}


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved API responses."""
    return read_table(spark, data_dir, RESPONSES_TABLE)


def stored_columns(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Return the columns of a table's merged Parquet schema, or an empty list if it has no files."""
    try:
        return (
            spark.read.option("mergeSchema", True)
            .parquet(table_path(data_dir, name))
            .columns
        )
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return []
        raise


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with the given schema, which the optimizer prunes from joins."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0")
