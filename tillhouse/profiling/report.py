"""Data profiling report that helps analysts decide how to clean a raw feed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.profiling import cleaning, profile
from tillhouse.schemas import RAW_COLUMN_NAMES, RAW_NUMERIC_COLUMNS
from tillhouse.sources.csv_files import save_all_csv


def save_profile(lines: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Write the six profile sections as CSV to ``output_dir`` and return DataFrames that read them back."""
    raw = lines.select(*RAW_COLUMN_NAMES)
    sections = {
        "columns": lambda: profile.profile_columns(raw),
        "first_lines": lambda: lines.orderBy("line_id").limit(5),
        "repeated_lines": lambda: profile.count_duplicates(raw, "invoice_date"),
        "numbers": lambda: profile.describe(raw, RAW_NUMERIC_COLUMNS),
        "countries": lambda: profile.value_counts(raw, "country"),
        "unparsed_invoice_dates": lambda: cleaning.parse_till_times(lines).filter(
            "status = 'unparsed'"
        ),
    }
    return save_all_csv(lines.sparkSession, sections, output_dir)
