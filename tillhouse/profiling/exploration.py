"""Exploratory analysis of revenue and returns in the cleaned invoice lines.

The data is not yet validated, so totals include duplicates and refunds and differ from the warehouse's.
Lines are pre-aggregated by raw label, so only the few distinct labels need to be normalised and re-aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import finite_or_null, rate, total
from tillhouse.functions.text import clean_label
from tillhouse.operators.frames import with_placeholder_rows, with_grand_total

BREAKDOWN_COLUMNS = ("product_category", "country", "payment_mode", "return_flag")


def revenue_breakdown(lines_df: DataFrame) -> DataFrame:
    """Compute line count, total and mean revenue, overall and by category, country, payment mode and return flag."""
    revenue_df = lines_df.withColumns(
        {"revenue": finite_or_null(F.col("revenue")), "total": F.lit("all")}
    )
    agg_exprs = (
        F.count("*").alias("lines"),
        F.count("revenue").alias("priced"),
        F.sum("revenue").alias("revenue"),
    )
    unpivoted_df = revenue_df.unpivot(
        "revenue", ["total", *BREAKDOWN_COLUMNS], "section", "label"
    ).dropna(subset="label")
    raw_totals_df = with_placeholder_rows(
        unpivoted_df.groupBy("section", "label").agg(*agg_exprs), "section", ["total"]
    )
    section = F.col("section")
    raw_label = F.col("label")
    label = (
        F.when(section == "total", "all")
        .when(section == "return_flag", raw_label)
        .otherwise(clean_label(raw_label))
    )
    return raw_totals_df.groupBy("section", label.alias("label")).agg(
        total("lines").alias("line_count"),
        total("revenue").alias("total_revenue"),
        F.try_divide(F.sum("revenue"), F.sum("priced")).alias("mean_revenue"),
    )


def revenue_by(lines_df: DataFrame, column: str) -> DataFrame:
    """Sum revenue by the normalised, non-null labels in ``column``."""
    raw_totals_df = (
        lines_df.dropna(subset=column)
        .groupBy(column)
        .agg(F.sum(finite_or_null(F.col("revenue"))).alias("revenue"))
    )
    return raw_totals_df.groupBy(clean_label(F.col(column)).alias(column)).agg(
        total("revenue").alias("total_revenue")
    )


def top_countries(lines_df: DataFrame, how_many: int = 10) -> DataFrame:
    """Return the top countries by revenue, ranked from 1 with ties broken alphabetically."""
    order_by = (F.desc("total_revenue"), "country")
    top_df = revenue_by(lines_df, "country").orderBy(*order_by).limit(how_many)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("revenue_rank"),
        "country",
        "total_revenue",
    )


def payment_shares(lines_df: DataFrame) -> DataFrame:
    """Compute each payment mode's revenue and percentage share, excluding lines with no payment mode."""
    revenue_df = with_grand_total(
        revenue_by(lines_df, "payment_mode"), "total_revenue", "all_modes"
    )
    share = F.try_divide(100 * F.col("total_revenue"), "all_modes").try_cast(
        "decimal(20,1)"
    )
    return revenue_df.select(
        "payment_mode", "total_revenue", share.alias("share_percentage")
    )


def return_rates(lines_df: DataFrame) -> DataFrame:
    """Compute return rates by category and order type. Flags other than exactly ``Yes`` or ``No`` count as unknown."""
    group_by = ["product_category", "order_type"]
    raw_counts_df = (
        lines_df.dropna(subset=group_by)
        .groupBy(*group_by)
        .agg(
            F.count("*").alias("lines"),
            F.count_if(F.col("return_flag") == "Yes").alias("returned"),
            F.count_if(F.col("return_flag") == "No").alias("kept"),
        )
    )
    returned_count = F.sum("returned")
    not_returned_count = F.sum("kept")
    return raw_counts_df.groupBy(
        *(clean_label(F.col(name)).alias(name) for name in group_by)
    ).agg(
        returned_count.alias("returned_lines"),
        not_returned_count.alias("kept_lines"),
        (F.sum("lines") - returned_count - not_returned_count).alias("unknown_lines"),
        rate(returned_count, returned_count + not_returned_count).alias("return_rate"),
    )
