"""Parse point-of-sale CSV exports whose column order and count vary between files.

The input is *landed rows*, one per record: ``row_id`` (arrival order), ``file_name`` and the
unparsed ``row_text``. A file's first row is its header. Joining each record to its header resolves
columns by name for any number of layouts in one scan.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.functions.numbers import parse_number
from tillhouse.functions.text import csv_fields, unless_missing_token
from tillhouse.operators.lookup import lookup_join
from tillhouse.runtime import materialize
from tillhouse.schemas import RAW_COLUMNS, RawColumn

_TEXT_COLUMNS = [column for column in RAW_COLUMNS if column.type == "string"]
_NUMERIC_COLUMNS = [column for column in RAW_COLUMNS if column.type != "string"]


def is_upload_complete() -> Column:
    """Return a predicate for rows whose file has been fully uploaded."""
    return F.col("file_name").endswith(".csv")


def parse_file_headers(landed_df: DataFrame) -> DataFrame:
    """Return each file's ``header_id``, ``header`` names, column count (``width``) and raw column indices."""
    first_rows = landed_df.groupBy("file_name").agg(
        F.min("row_id").alias("header_id"),
        F.min_by("row_text", "row_id").alias("header"),
    )
    headers = first_rows.withColumn("header", csv_fields(F.col("header")))
    layout = {
        "width": F.size("header"),
        "text_places": _header_indices(_TEXT_COLUMNS),
        "number_places": _header_indices(_NUMERIC_COLUMNS),
    }
    return materialize(headers.withColumns(layout), "headers")


def _header_indices(columns: list[RawColumn]) -> Column:
    """Return the index of each column's first occurrence in the header, or -1 if it is missing."""
    names = F.lit([column.header for column in columns])
    return F.transform(
        names, lambda name: (F.array_position("header", name) - 1).cast("int")
    )


def with_fields(landed_df: DataFrame, headers: DataFrame) -> DataFrame:
    """Join rows to their header, adding the parsed ``fields`` and ``surplus`` (field count minus header width).

    ``is_record`` is false for headers and empty rows.
    """
    parsed_df = lookup_join(landed_df, headers, "file_name").withColumn(
        "fields", csv_fields(F.col("row_text"))
    )
    return parsed_df.selectExpr(
        "*",
        "size(fields) - width AS surplus",
        "row_id <> header_id AND row_text <> '' AS is_record",
    )


def parse_records(landed_df: DataFrame) -> DataFrame:
    """Parse the records of fully uploaded files into typed lines, mapping fields to raw columns by header name.

    Absent fields, missing-value tokens and text in a numeric column become null. A record with more
    fields than its header cannot be mapped reliably: it is flagged ``malformed`` and all its values are null.
    """
    uploaded_df = landed_df.filter(is_upload_complete())
    records = with_fields(uploaded_df, parse_file_headers(uploaded_df)).filter(
        "is_record"
    )
    # Parsing the fields as two arrays keeps the generated code small enough for the JVM to compile.
    extracted_df = records.withColumns(
        {
            "texts": _extract_fields("text_places", unless_missing_token),
            "numbers": _extract_fields("number_places", parse_number),
        }
    )
    cast_exprs = {
        name: f"try_cast(get({array_col}, {index}) AS {dtype}) AS {name}"
        for array_col, columns in (
            ("texts", _TEXT_COLUMNS),
            ("numbers", _NUMERIC_COLUMNS),
        )
        for index, (name, dtype, _) in enumerate(columns)
    }
    ordered_exprs = (cast_exprs[column.name] for column in RAW_COLUMNS)
    passthrough_cols = (
        name for name in landed_df.columns if name not in ("row_id", "file_name")
    )
    return extracted_df.selectExpr(
        "row_id",
        "file_name",
        "surplus > 0 AS malformed",
        *ordered_exprs,
        "header_id",
        *passthrough_cols,
    )


def _extract_fields(indices_col: str, parse: Callable[[Column], Column]) -> Column:
    fields = F.transform(indices_col, lambda index: F.get("fields", index))
    return F.when(F.col("surplus") <= 0, F.transform(fields, parse))


def to_invoice_lines(
    landed_df: DataFrame, received_at: datetime | None = None
) -> DataFrame:
    """Convert landed rows to invoice lines for loading, treating each file as one batch.

    The lines keep ``file_name`` and ``row_text`` so that quarantined records show the original input.
    """
    lines = parse_records(landed_df).withColumnsRenamed(
        {"row_id": "line_id", "header_id": "batch_no"}
    )
    return lines.withColumn("received_at", timestamp_ntz_literal(received_at))
