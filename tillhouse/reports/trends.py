"""Time series reports for sales, orders and shipping delays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_index, month_start
from tillhouse.functions.numbers import mean_money, percentage
from tillhouse.operators.frames import fill_missing_periods
from tillhouse.operators.ranking import SortedCounts
from tillhouse.reports.business import sales_measures
from tillhouse.schemas import MONEY_TOTAL_TYPE


def daily_sales(sales: DataFrame) -> DataFrame:
    """Return daily orders, units and revenue, with seven-day rolling and cumulative revenue. Gaps are zero-filled."""
    totals = (
        sales.groupBy("sale_date")
        .agg(*sales_measures())
        .withColumnRenamed("total_revenue", "revenue")
    )
    daily = fill_missing_periods(totals, "sale_date", "day").fillna(0)
    window = Window.orderBy("sale_date")
    return daily.select(
        "*",
        F.sum("revenue")
        .over(window.rowsBetween(-6, 0))
        .cast(MONEY_TOTAL_TYPE)
        .alias("revenue_7d"),
        F.sum("revenue").over(window).cast(MONEY_TOTAL_TYPE).alias("running_revenue"),
    )


def monthly_categories(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compare each category's monthly revenue with its revenue exactly one and twelve calendar months earlier."""
    month = month_start("sale_date").alias("sale_month")
    by_product = sales.groupBy("product_id", month).agg(
        F.sum("total_sale_amount").alias("revenue")
    )
    monthly = by_product.join(products, "product_id").groupBy("category", "sale_month")
    monthly = monthly.agg(F.sum("revenue").cast(MONEY_TOTAL_TYPE).alias("revenue"))

    window = Window.partitionBy("category").orderBy("month_no")
    with_prior_revenue = monthly.withColumn(
        "month_no", month_index("sale_month")
    ).select(
        *monthly.columns,
        F.max("revenue").over(window.rangeBetween(-1, -1)).alias("prior_month_revenue"),
        F.max("revenue")
        .over(window.rangeBetween(-12, -12))
        .alias("prior_year_revenue"),
    )

    def compute_growth(prior_column: str) -> Column:
        return percentage(F.col("revenue") - F.col(prior_column), F.col(prior_column))

    return with_prior_revenue.withColumns(
        {
            "month_growth": compute_growth("prior_month_revenue"),
            "year_growth": compute_growth("prior_year_revenue"),
        }
    )


def shipping_delays(sales: DataFrame, shipping: DataFrame) -> DataFrame:
    """Return shipment counts and the mean, median, 95th percentile and maximum delay per carrier and month.

    Delays are whole days, so exact percentiles can be computed from a small frequency table.
    """
    month = month_start("sale_date").alias("sale_month")
    delay = F.col("shipping_delay_days").alias("delay")
    group_keys = ["shipping_carrier", "sale_month"]
    by_route = sales.groupBy("shipping_id", month, delay).count()
    counts = (
        by_route.join(shipping, "shipping_id")
        .groupBy(*group_keys, "delay")
        .agg(F.sum("count").alias("sales"))
    )
    window = Window.partitionBy(*group_keys)
    cumulative_counts = counts.withColumns(
        {
            "up_to": F.sum("sales").over(window.orderBy("delay")),
            "all_sales": F.sum("sales").over(window),
        }
    )
    return cumulative_counts.groupBy(*group_keys).agg(
        F.sum("sales").alias("total_shipments"),
        F.expr("sum(IF(delay > 0, sales, 0))").alias("delayed_shipments"),
        F.expr("sum(delay * sales) / sum(sales)").alias("mean_delay_days"),
        F.expr("min(delay) FILTER (WHERE 100 * up_to >= 50 * all_sales)").alias(
            "median_delay_days"
        ),
        F.expr("min(delay) FILTER (WHERE 100 * up_to >= 95 * all_sales)").alias(
            "p95_delay_days"
        ),
        F.max("delay").alias("max_delay_days"),
    )


def order_values(sales: DataFrame) -> DataFrame:
    """Return order counts and the mean, exact median and maximum order value per month.

    An order is assigned to the month of its first sale. For an even count, the median is the lower middle value.
    """
    orders = sales.groupBy("order_id").agg(
        month_start(F.min("sale_date")).alias("order_month"),
        F.sum("total_sale_amount").alias("value"),
        F.count("*").alias("lines"),
    )
    value_counts = orders.groupBy("order_month", "value").agg(
        F.count("*").alias("orders"),
        F.sum("lines").alias("lines"),
        F.count_if(F.col("lines") > 1).alias("multi_line"),
    )
    distribution = SortedCounts(value_counts, ["order_month"], "value", "orders")
    medians = distribution.values_at(
        {"median_order_value": lambda size: F.ceil(size / 2)}
    )
    monthly = distribution.rows.groupBy("order_month").agg(
        F.sum("orders").alias("order_count"),
        F.sum("lines").alias("line_count"),
        F.sum("multi_line").alias("multi_line_orders"),
        mean_money(F.sum(F.col("value") * F.col("orders")), F.sum("orders")).alias(
            "mean_order_value"
        ),
        F.max("value").alias("max_order_value"),
    )
    return monthly.join(medians, "order_month").select(
        *monthly.columns[:-1], "median_order_value", "max_order_value"
    )
