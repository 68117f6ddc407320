"""Approximate distinct counts using HyperLogLog sketches, which shuffle a few KB per group instead of every ID."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.frames import fill_missing_periods
from tillhouse.reports.business import with_location

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard deviations away.
SKETCH_BITS = 14


def _sketch_agg(column: str) -> Column:
    """Aggregate a string column into an HLL sketch. Values are hashed first because sketches skip empty strings."""
    return F.hll_sketch_agg(F.xxhash64(column), SKETCH_BITS)


def geographic_counts(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return exact sale counts and revenue, and approximate customer and order counts, by country and region."""
    enriched = with_location(
        sales.select("customer_id", "order_id", "total_sale_amount"), customers
    )
    return enriched.groupBy("country", "region").agg(
        F.count("*").alias("sale_count"),
        F.sum("total_sale_amount").alias("total_revenue"),
        F.hll_sketch_estimate(_sketch_agg("customer_id")).alias("approx_customers"),
        F.hll_sketch_estimate(_sketch_agg("order_id")).alias("approx_orders"),
    )


def rolling_active_customers(
    sales: DataFrame, widths: Sequence[int] = (7, 30, 365)
) -> DataFrame:
    """Estimate distinct customers for each day over trailing windows of ``widths`` days.

    A single scan builds one sketch per day. Days are then partitioned into blocks of the window's width,
    so any window is a suffix (``tail``) of one block plus a prefix (``head``) of the next. Cumulative
    unions in both directions give all prefixes and suffixes, at a cost independent of the width.
    """
    daily = sales.groupBy("sale_date").agg(_sketch_agg("customer_id").alias("buyers"))
    # Blocks are aligned to the first day, so a window that starts earlier needs only a prefix.
    day_no = F.row_number().over(Window.orderBy("sale_date")) - 1
    days = fill_missing_periods(daily, "sale_date", "day").withColumn("day_no", day_no)
    blocks = days.withColumn("width", F.explode(F.lit(list(widths)))).withColumn(
        "block", F.expr("day_no div width")
    )
    block_window = Window.partitionBy("width", "block")
    cumulative_sketches = blocks.withColumns(
        {
            "head": F.hll_union_agg("buyers").over(block_window.orderBy("sale_date")),
            "tail": F.hll_union_agg("buyers").over(
                block_window.orderBy(F.desc("sale_date"))
            ),
        }
    )
    partial_sketches = cumulative_sketches.selectExpr(
        "width",
        "stack(2, sale_date, head, true, sale_date + (width - 1), tail, false) AS (activity_date, piece, is_day)",
    )

    def estimate(width: int) -> Column:
        # An empty union has Spark's default lgConfigK, so it must be excluded from further unions.
        sketch = F.when(
            (F.col("width") == width) & (F.hll_sketch_estimate("piece") > 0),
            F.col("piece"),
        )
        return F.hll_sketch_estimate(F.hll_union_agg(sketch)).alias(f"approx_{width}d")

    counts = partial_sketches.groupBy("activity_date").agg(
        *map(estimate, widths), F.bool_or("is_day").alias("is_day")
    )
    return counts.filter("is_day").drop("is_day")
