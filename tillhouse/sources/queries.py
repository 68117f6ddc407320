"""Dataset queries on the CSV files in the landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.dataset import read_table
from tillhouse.sources.landing import parse_records
from tillhouse.sources.landing_checks import check_files, infer_column_types


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the records of fully uploaded files into typed lines. Fails fast if the landed rows table is missing."""
    return parse_records(read_table(spark, data_dir, "landed_csv_rows")).drop(
        "header_id", "row_text"
    )


def csv_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which landed files are ready to load, and which are incomplete, malformed, empty or duplicates."""
    return check_files(read_table(spark, data_dir, "landed_csv_rows"))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of every column in every fully uploaded file."""
    return infer_column_types(read_table(spark, data_dir, "landed_csv_rows"))
