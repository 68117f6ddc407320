"""Readers for a dataset: a directory that stores each feed and table as ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import (
    LANDED_ROWS_SCHEMA,
    LINES_SCHEMA,
    STAGED_TABLES,
    STORED_TABLES,
)

Tables = Mapping[str, DataFrame]

SCHEMAS = {
    "invoice_lines": LINES_SCHEMA,
    "landed_csv_rows": LANDED_ROWS_SCHEMA,
    **{name: table.schema for name, table in STORED_TABLES.items()},
    **{name: table.staged_schema for name, table in STAGED_TABLES.items()},
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory of part files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read the given tables into a dict keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in names}


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw invoice lines."""
    return read_table(spark, data_dir, "invoice_lines")


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales fact table."""
    return read_table(spark, data_dir, "fact_sales")
