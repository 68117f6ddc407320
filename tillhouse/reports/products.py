"""Revenue bridge and inventory coverage reports for purchasing and category managers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.numbers import divide_money, sum_money, total
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.ranking import with_preceding_total
from tillhouse.runtime import materialize
from tillhouse.schemas import MONEY_TOTAL_TYPE

RECENT_DAYS = 90
# A product gets the first class whose threshold exceeds the cumulative revenue share (%) of higher-revenue products.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def revenue_bridge(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Break down the year-over-year revenue change for each category and month.

    Products sold in only one of the two months count as gained or lost. For the others, the volume effect
    is the change in units at the prior year's realised price, and the price effect is the remainder.
    """
    grouped = sales.filter("quantity_ordered > 0").groupBy(
        "product_id", month_start("sale_date").alias("month")
    )
    monthly = grouped.agg(
        F.sum("quantity_ordered").alias("units"),
        F.sum("total_sale_amount").alias("amount"),
    )
    monthly = materialize(
        monthly.join(products.select("product_id", "category"), "product_id"),
        "monthly-products",
    )
    start, end = monthly.select(
        F.add_months(F.min("month"), 12), F.max("month")
    ).first()

    stack_expr = (
        "stack(2, month, true, add_months(month, 12), false) AS (sale_month, is_later)"
    )
    stacked = monthly.selectExpr("*", stack_expr).filter(
        F.col("sale_month").between(F.lit(start), F.lit(end))
    )
    period_aggs = (
        F.max(F.when(F.col("is_later") == is_current, F.col(measure))).alias(
            f"{prefix}{measure}"
        )
        for prefix, is_current in (("prior_", False), ("", True))
        for measure in ("units", "amount")
    )
    year_over_year = stacked.groupBy("product_id", "category", "sale_month").agg(
        *period_aggs
    )

    prior_amount = F.col("prior_amount")
    current_amount = F.col("amount")
    units_delta = (F.col("units") - F.col("prior_units")).cast("decimal(17,0)")
    volume_effect = sum_money(
        divide_money(units_delta * prior_amount, F.col("prior_units"))
    )
    return year_over_year.groupBy("category", "sale_month").agg(
        sum_money(prior_amount).alias("prior_revenue"),
        sum_money(F.when(prior_amount.isNull(), current_amount)).alias(
            "gained_revenue"
        ),
        sum_money(F.when(current_amount.isNull(), prior_amount)).alias("lost_revenue"),
        volume_effect.alias("volume_effect"),
        (sum_money(current_amount - prior_amount) - volume_effect)
        .cast(MONEY_TOTAL_TYPE)
        .alias("price_effect"),
        sum_money(current_amount).alias("revenue"),
    )


def inventory_review(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return each product's ABC revenue class and days of inventory cover at the recent sales rate.

    Products tied on revenue share a class. Recent means the 90 days up to the last sale of any known product.
    """
    stock = products.select("product_id", "inventory_stock")
    matched_sales = lookup_join(
        sales.select("product_id", "sale_date"), stock, "product_id", "semi"
    )
    is_recent = (
        F.datediff(F.lit(matched_sales.agg(F.max("sale_date")).first()[0]), "sale_date")
        < RECENT_DAYS
    )
    totals = sales.groupBy("product_id").agg(
        F.sum("total_sale_amount").alias("total_revenue"),
        F.max("sale_date").alias("last_sale_date"),
        total(F.when(is_recent, F.col("quantity_ordered"))).alias("recent_units"),
    )
    stats = materialize(
        stock.join(totals, "product_id", "left").fillna(
            0, ["total_revenue", "recent_units"]
        ),
        "stock",
    )

    by_revenue = stats.groupBy("total_revenue").agg(
        F.sum("total_revenue").alias("earned")
    )
    ranked = with_preceding_total(
        by_revenue, [F.desc("total_revenue")], "earned", "higher", "overall"
    )
    classes = ranked.select("total_revenue", _abc_class().alias("abc_class"))
    units = F.col("recent_units")
    days_of_cover = divide_money(
        F.col("inventory_stock").cast("bigint") * RECENT_DAYS, F.when(units > 0, units)
    )
    return lookup_join(stats, classes, "total_revenue").select(
        *stock.columns,
        "total_revenue",
        "last_sale_date",
        "abc_class",
        units,
        days_of_cover.alias("days_of_cover"),
    )


def _abc_class() -> Column:
    cases = (
        F.when(F.col("higher") * 100 < F.col("overall") * cutoff, name)
        for name, cutoff in ABC_THRESHOLDS.items()
    )
    return F.coalesce(*cases, F.lit("C"))
