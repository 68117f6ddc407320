"""The six business reports. Monetary amounts and distinct counts are exact.

The customer and product dimensions grow with the business, so they are joined with ``lookup_join``, which handles
hot keys such as the walk-in account. Each report excludes sales with no matching row in its dimension.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import mean_money, percentage, rate
from tillhouse.operators.frames import union_all, with_grand_total
from tillhouse.operators.lookup import lookup_join
from tillhouse.reports import customers as customer_reports
from tillhouse.schemas import MONEY_TOTAL_TYPE

# Input columns required by ``sales_measures``.
MEASURE_COLUMNS = ("order_id", "quantity_ordered", "total_sale_amount")


def sales_measures() -> tuple[Column, ...]:
    """Return aggregate expressions for distinct orders, units sold and revenue."""
    return (
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("quantity_ordered").alias("units_sold"),
        F.sum("total_sale_amount").cast(MONEY_TOTAL_TYPE).alias("total_revenue"),
    )


def with_location(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer's current country and region to each sale, dropping sales with no matching customer."""
    return lookup_join(
        sales, customers.select("customer_id", "country", "region"), "customer_id"
    )


def aggregate_buyers_and_sales(
    sales: DataFrame, aggregate: Callable[..., DataFrame]
) -> DataFrame:
    """Compute distinct buyers and ``sales_measures`` for the groups defined by ``aggregate(df, *measures)``.

    Two distinct counts in one aggregation would triple its input, so they are computed separately and combined.
    """
    buyer_counts = aggregate(
        sales, F.count_distinct("customer_id").alias("active_customers")
    )
    combined = union_all([buyer_counts, aggregate(sales, *sales_measures())])
    group_keys = buyer_counts.columns[:-1]
    return combined.groupBy(group_keys).agg(
        *(F.max(name).alias(name) for name in combined.columns[len(group_keys) :])
    )


def sales_overview(sales: DataFrame) -> DataFrame:
    """Summarize orders, units, gross and net revenue and discounts in one row.

    ``average_order_value_aov`` is the mean per sale row; ``trends.order_values`` measures whole orders.
    """
    gross = F.sum("total_sale_amount")
    discounts = F.sum("discount_amount")
    return sales.agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("quantity_ordered").alias("total_units_sold"),
        gross.alias("gross_revenue"),
        discounts.alias("total_discounts_given"),
        (gross - discounts).cast(MONEY_TOTAL_TYPE).alias("net_revenue"),
        mean_money(gross, F.count("*")).alias("average_order_value_aov"),
    )


def category_brand_performance(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return orders, units, revenue and revenue share per category and brand, highest revenue first."""
    product_lookup = products.select("product_id", "category", "brand")
    enriched_sales = lookup_join(
        sales.select("product_id", *MEASURE_COLUMNS), product_lookup, "product_id"
    )
    brand_totals = enriched_sales.groupBy("category", "brand").agg(*sales_measures())
    with_overall_revenue = with_grand_total(
        brand_totals, "total_revenue", "all_revenue"
    )
    revenue_share = percentage(F.col("total_revenue"), F.col("all_revenue")).alias(
        "revenue_percentage"
    )
    return with_overall_revenue.select(*brand_totals.columns, revenue_share).orderBy(
        F.desc("total_revenue"), "category", "brand"
    )


def geographic_performance(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return buyers, orders, units and revenue by current customer country and region, highest revenue first."""
    enriched_sales = with_location(
        sales.select("customer_id", *MEASURE_COLUMNS), customers
    )
    region_totals = aggregate_buyers_and_sales(
        enriched_sales,
        lambda df, *measures: df.groupBy("country", "region").agg(*measures),
    )
    return region_totals.orderBy(F.desc("total_revenue"), "country", "region")


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Return the monthly retention rate of each cohort, defined by month of first purchase."""
    retention = customer_reports.with_cohort_size(
        customer_reports.retention_counts(customer_reports.active_months(sales))
    )
    return retention.select(
        "cohort",
        "cohort_size",
        "retention_period_month",
        "active_customer_count",
        rate(F.col("active_customer_count"), F.col("cohort_size")).alias(
            "retention_rate_percentage"
        ),
    ).orderBy("cohort", "retention_period_month")


def shipping_performance(sales: DataFrame, shipping: DataFrame) -> DataFrame:
    """Return shipments and delays per carrier, service level and warehouse, lowest average delay first."""
    group_keys = ["shipping_carrier", "shipping_service_level", "warehouse_location"]
    route_stats = sales.groupBy("shipping_id").agg(
        F.count("*").alias("shipments"),
        F.sum("shipping_delay_days").alias("days"),
        F.max("shipping_delay_days").alias("worst"),
    )
    service_stats = (
        route_stats.join(shipping, "shipping_id")
        .groupBy(*group_keys)
        .agg(
            F.sum("shipments").alias("total_shipments"),
            (F.sum("days") / F.sum("shipments")).alias("avg_delivery_delay_days"),
            F.max("worst").alias("max_delivery_delay_days"),
        )
    )
    return service_stats.orderBy("avg_delivery_delay_days", *group_keys)


def payment_performance(sales: DataFrame, payments: DataFrame) -> DataFrame:
    """Return transactions, revenue and mean value per payment method and provider, highest revenue first."""
    payment_totals = sales.groupBy("payment_id").agg(
        F.count("*").alias("sales"), F.sum("total_sale_amount").alias("revenue")
    )
    method_totals = (
        payment_totals.join(payments, "payment_id")
        .groupBy("payment_method", "card_provider")
        .agg(
            F.sum("sales").alias("transaction_count"),
            F.sum("revenue").cast(MONEY_TOTAL_TYPE).alias("transaction_revenue"),
            mean_money(F.sum("revenue"), F.sum("sales")).alias("avg_transaction_value"),
        )
    )
    return method_totals.orderBy(
        F.desc("transaction_revenue"), "payment_method", "card_provider"
    )
