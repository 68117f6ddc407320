"""Cleaning transformations and data quality reports for raw invoice lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import POS_TIMESTAMP_FORMAT, till_time
from tillhouse.functions.text import clean_label
from tillhouse.operators.frames import nullify_non_finite
from tillhouse.quality.validation import sale_date
from tillhouse.schemas import CLEANED_COLUMNS
from tillhouse.sources.csv_files import save_csv

# The free-text columns whose spelling is normalised.
LABEL_COLUMNS = (
    "description",
    "country",
    "product_category",
    "region",
    "weekday",
    "order_type",
    "payment_mode",
)

REVENUE_TOLERANCE = 0.01

CLEANED_LINES = "cleaned_lines"


def _gross_revenue() -> Column:
    return F.col("quantity") * F.col("unit_price")


def with_calculated_revenue(lines_df: DataFrame) -> DataFrame:
    """Add ``calculated_revenue`` (quantity * unit price - discount) without replacing the source revenue."""
    return nullify_non_finite(lines_df).withColumn(
        "calculated_revenue", _gross_revenue() - F.col("discount")
    )


def clean_lines(lines_df: DataFrame) -> DataFrame:
    """Drop the POS timestamp, normalise the labels and add the calculated revenue. All rows are retained."""
    cleaned_df = lines_df.drop("invoice_date").withColumns(
        {name: clean_label(F.col(name)) for name in LABEL_COLUMNS}
    )
    return with_calculated_revenue(cleaned_df)


def save_cleaned(lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Clean the lines, write them to ``<output_dir>/cleaned_lines`` for loading, and read them back."""
    return save_csv(
        clean_lines(lines_df).select(*(column.name for column in CLEANED_COLUMNS)),
        output_dir,
        CLEANED_LINES,
    )


def parse_till_times(
    lines_df: DataFrame,
    strict: bool = False,
    formats: Sequence[str] = (POS_TIMESTAMP_FORMAT,),
) -> DataFrame:
    """Parse each line's POS timestamp and report its parse status and whether it matches the sale date.

    Uses the first matching format. With ``strict``, raises ``ValueError`` if a non-null value cannot be parsed.
    """
    status = (
        F.when(F.isnull("invoice_ts"), F.col("time_format"))
        .otherwise("parsed")
        .alias("status")
    )
    parsed_df = _with_till_times(lines_df, formats, strict)
    return parsed_df.select(
        "line_id", "invoice_date", "invoice_ts", status, "matches_sale_date"
    )


def till_time_formats(
    lines_df: DataFrame, formats: Sequence[str], strict: bool = False
) -> DataFrame:
    """Summarise POS timestamps and sale date matches per batch and format, including ``missing`` and ``unparsed``."""
    return (
        _with_till_times(lines_df, formats, strict)
        .groupBy("batch_no", "time_format")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("invoice_ts").alias("distinct_times"),
            F.count_if("matches_sale_date").alias("agreeing_lines"),
            F.min("invoice_ts").alias("earliest_time"),
            F.max("invoice_ts").alias("latest_time"),
        )
    )


def _with_till_times(
    lines_df: DataFrame, formats: Sequence[str], strict: bool
) -> DataFrame:
    raw_timestamp = F.col("invoice_date")

    def build_parse_result(fmt: Column, timestamp: Column) -> Column:
        return F.struct(
            fmt.alias("time_format"),
            timestamp.cast("timestamp_ntz").alias("invoice_ts"),
        )

    timestamps = {fmt: till_time(raw_timestamp, fmt) for fmt in formats}
    parse_attempts = (
        F.when(timestamp.isNotNull(), build_parse_result(F.lit(fmt), timestamp))
        for fmt, timestamp in timestamps.items()
    )
    fallback = build_parse_result(
        F.when(raw_timestamp.isNull(), "missing").otherwise("unparsed"), F.lit(None)
    )
    parsed_df = lines_df.withColumn(
        "reading", F.coalesce(*parse_attempts, fallback)
    ).select(*lines_df.columns, "reading.*")
    if strict and (
        invalid_row := parsed_df.filter(
            "invoice_date IS NOT NULL AND invoice_ts IS NULL"
        ).first()
    ):
        raise ValueError(
            f"Line {invalid_row.line_id} has an invoice_date that does not parse: {invalid_row.invoice_date!r}"
        )
    return parsed_df.withColumn(
        "matches_sale_date", F.col("invoice_ts").cast("date") == sale_date()
    )


def revenue_mismatches(lines_df: DataFrame) -> DataFrame:
    """Return lines whose source and calculated revenue differ by more than a cent, with the likely cause."""
    revenue = F.col("revenue")
    matches_gross_revenue = F.abs(revenue - _gross_revenue()) <= REVENUE_TOLERANCE
    comparison_df = with_calculated_revenue(lines_df).select(
        "line_id",
        "revenue",
        "calculated_revenue",
        (revenue - F.col("calculated_revenue")).alias("difference"),
        F.when(matches_gross_revenue, "discount_not_subtracted")
        .otherwise("other")
        .alias("cause"),
    )
    return comparison_df.filter(F.abs("difference") > REVENUE_TOLERANCE)


def label_spellings(lines_df: DataFrame) -> DataFrame:
    """Count the raw spellings and changed lines for each normalised label, and find its most frequent spelling."""
    unpivoted_df = lines_df.unpivot(
        [], list(LABEL_COLUMNS), "column_name", "spelling"
    ).dropna()
    counts_df = unpivoted_df.groupBy("column_name", "spelling").agg(
        F.count("*").alias("lines")
    )
    return (
        counts_df.withColumn("label", clean_label(F.col("spelling")))
        .groupBy("column_name", "label")
        .agg(
            F.count("*").alias("spelling_count"),
            F.sum("lines").alias("line_count"),
            F.expr("sum(IF(spelling <> label, lines, 0))").alias("changed_lines"),
            F.min_by("spelling", F.struct(-F.col("lines"), "spelling")).alias(
                "commonest_spelling"
            ),
        )
    )
