"""Reporting queries over a dataset's warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.reports import (
    business,
    customers,
    dashboard,
    estimates,
    products,
    trends,
)
from tillhouse.runtime import scratch_folder
from tillhouse.schemas import STORED_TABLES
from tillhouse.sources.dataset import read_sales, read_table, read_tables


def _read_sales_and_dimension(
    dimension: str, spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_sales(spark, data_dir), read_table(spark, data_dir, dimension)


def sales_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the executive summary of all sales."""
    return business.sales_overview(read_sales(spark, data_dir))


def category_brand_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and revenue share per category and brand."""
    return business.category_brand_performance(
        *_read_sales_and_dimension("dim_products", spark, data_dir)
    )


def geographic_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active customers and sales per country and region."""
    return business.geographic_performance(
        *_read_sales_and_dimension("dim_customers", spark, data_dir)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer retention for each monthly cohort."""
    return business.cohort_retention(read_sales(spark, data_dir))


def shipping_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipments and delays per carrier, service level and warehouse."""
    return business.shipping_performance(
        *_read_sales_and_dimension("dim_shipping", spark, data_dir)
    )


def payment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions and revenue per payment method and provider."""
    return business.payment_performance(
        *_read_sales_and_dimension("dim_payments", spark, data_dir)
    )


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's cohort and its size."""
    return customers.cohorts(read_sales(spark, data_dir))


def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months in which each customer made a purchase."""
    return customers.monthly_activity(read_sales(spark, data_dir))


def monthly_customer_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and lapsed customers per month."""
    return customers.monthly_customer_lifecycle(read_sales(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency and monetary (RFM) scores."""
    return customers.rfm_scores(read_sales(spark, data_dir))


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales with seven-day rolling and cumulative revenue."""
    return trends.daily_sales(read_sales(spark, data_dir))


def monthly_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month and year-over-year revenue growth per category."""
    return trends.monthly_categories(
        *_read_sales_and_dimension("dim_products", spark, data_dir)
    )


def shipping_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipping delay statistics per carrier and month."""
    return trends.shipping_delays(
        *_read_sales_and_dimension("dim_shipping", spark, data_dir)
    )


def order_value_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order value statistics per month."""
    return trends.order_values(read_sales(spark, data_dir))


def dashboard_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the star schema to ``output_dir`` as one denormalized table and read it back."""
    return dashboard.save_extract(
        read_tables(spark, data_dir, STORED_TABLES),
        output_dir or scratch_folder(spark, "dashboard"),
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each category."""
    return dashboard.top_products(
        *_read_sales_and_dimension("dim_products", spark, data_dir)
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each category's year-over-year revenue change by volume, price, and products gained and lost."""
    return products.revenue_bridge(
        *_read_sales_and_dimension("dim_products", spark, data_dir)
    )


def inventory_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's ABC class and days of inventory cover, to identify shortages and dead stock."""
    return products.inventory_review(
        *_read_sales_and_dimension("dim_products", spark, data_dir)
    )


def geographic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly sales per region, with country subtotals and an overall total."""
    return dashboard.geographic_rollup(
        *_read_sales_and_dimension("dim_customers", spark, data_dir)
    )


def approx_geographic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a faster geographic report with approximate customer and order counts."""
    return estimates.geographic_counts(
        *_read_sales_and_dimension("dim_customers", spark, data_dir)
    )


def approx_rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active customers for each day over trailing 7-, 30- and 365-day windows."""
    return estimates.rolling_active_customers(read_sales(spark, data_dir))
