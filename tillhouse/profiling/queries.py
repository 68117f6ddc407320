"""Dataset queries that profile, clean and explore the raw invoice lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.profiling import cleaning, exploration, profile
from tillhouse.profiling.heavy_keys import find_heavy_hitters
from tillhouse.profiling.report import save_profile
from tillhouse.runtime import scratch_folder, repartition_if_few_splits
from tillhouse.schemas import RAW_AMOUNT_COLUMNS, RAW_COLUMN_NAMES, RAW_NUMERIC_COLUMNS
from tillhouse.sources.dataset import read_lines

PROFILED_TEXT_COLUMNS = [
    "country",
    "invoice_date",
    "product_category",
    "payment_mode",
    "return_flag",
]

# Supported POS timestamp formats. Ambiguous values are parsed with the first matching format.
TILL_FORMATS = (
    "yyyy-MM-dd HH:mm:ss",
    "dd/MM/yyyy HH:mm",
    "MM/dd/yyyy HH:mm",
    "yyyy-MM-dd",
)


def raw_profile_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a six-section profile of the raw lines to ``output_dir`` as CSV and return the column profile."""
    return save_profile(
        read_lines(spark, data_dir), output_dir or scratch_folder(spark, "profile")
    )["columns"]


def preview_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five lines of each batch, with source and calculated revenue side by side."""
    columns = [
        "line_id",
        "invoice_no",
        "stock_code",
        "description",
        "invoice_date",
        *RAW_AMOUNT_COLUMNS,
        "calculated_revenue",
    ]
    preview_df = profile.first_lines(read_lines(spark, data_dir))
    return cleaning.with_calculated_revenue(preview_df).select(
        "batch_no", "line_no", *columns
    )


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate lines, both including and excluding the POS timestamp."""
    return profile.count_duplicates(
        read_lines(spark, data_dir).select(*RAW_COLUMN_NAMES), "invoice_date"
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for every numeric column."""
    return profile.describe(read_lines(spark, data_dir), RAW_NUMERIC_COLUMNS)


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and the 99th percentile of each amount column per batch, as a cheap drift check."""
    return profile.estimate_quantiles(read_lines(spark, data_dir), RAW_AMOUNT_COLUMNS)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices, products and customers that account for approximately 1% or more of the lines."""
    return find_heavy_hitters(read_lines(spark, data_dir))


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw value frequencies for the profiled text columns, ranked by first appearance."""
    return profile.value_frequencies(read_lines(spark, data_dir), PROFILED_TEXT_COLUMNS)


def parse_invoice_dates(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse each line's POS timestamp. With ``strict``, an unparseable value fails the job."""
    return cleaning.parse_till_times(read_lines(spark, data_dir), strict)


def till_time_formats(
    spark: SparkSession,
    data_dir: str,
    formats: Sequence[str] = TILL_FORMATS,
    strict: bool = False,
) -> DataFrame:
    """Report the timestamp formats used in each batch and whether the timestamps match the sale dates."""
    return cleaning.till_time_formats(read_lines(spark, data_dir), formats, strict)


def revenue_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines whose revenue is inconsistent with their quantity, price and discount."""
    return cleaning.revenue_mismatches(read_lines(spark, data_dir))


def label_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the raw spellings that map to each normalised label."""
    return cleaning.label_spellings(read_lines(spark, data_dir))


def clean_raw_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned lines to ``output_dir`` as CSV and read them back."""
    lines_df = repartition_if_few_splits(read_lines(spark, data_dir), "line_id")
    return cleaning.save_cleaned(
        lines_df, output_dir or scratch_folder(spark, "export")
    )


def revenue_exploration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and mean revenue of the cleaned lines, overall and by each of the four breakdown columns."""
    return exploration.revenue_breakdown(read_lines(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by revenue in the cleaned lines."""
    return exploration.top_countries(read_lines(spark, data_dir))


def payment_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment mode's revenue and percentage share in the cleaned lines."""
    return exploration.payment_shares(read_lines(spark, data_dir))


def return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return rates by category and order type."""
    return exploration.return_rates(read_lines(spark, data_dir))
