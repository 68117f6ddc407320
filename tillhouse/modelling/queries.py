"""Dataset queries that build or merge one star schema table, or report the changes that merges make.

The ``build_`` queries treat all lines as a single batch. The merge queries apply the batches in order to a
copy of the stored table, publish it at ``location`` and return the published table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.modelling import changes, star
from tillhouse.modelling.sale_lines import as_single_batch, build_sale_lines
from tillhouse.schemas import (
    CUSTOMERS,
    DATES,
    PAYMENTS,
    PRODUCTS,
    SALES,
    SHIPPING,
    Table,
)
from tillhouse.settings import PERIOD_RULES
from tillhouse.sources.dataset import read_lines, read_sales, read_table
from tillhouse.sources.warehouse import Warehouse


def _read_sale_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_sale_lines(read_lines(spark, data_dir), PERIOD_RULES)


def _merge_and_read_table(
    table: Table, incoming: DataFrame, data_dir: str, location: str | None
) -> DataFrame:
    warehouse = Warehouse.copy_of(incoming.sparkSession, data_dir, location)
    warehouse.merge(table, incoming)
    warehouse.publish()
    return warehouse.table(table)


def build_dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension, using each customer's first-seen location."""
    return star.customers(as_single_batch(_read_sale_lines(spark, data_dir))).drop(
        "created_at"
    )


def build_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension, using each product's first-seen attributes."""
    return star.products(as_single_batch(_read_sale_lines(spark, data_dir)))


def build_dim_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the shipping dimension from the routes used in the sale lines."""
    return star.shipping(
        as_single_batch(_read_sale_lines(spark, data_dir)), PERIOD_RULES
    )


def build_dim_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payment dimension from the payment methods used in the sale lines."""
    return star.payments(
        as_single_batch(_read_sale_lines(spark, data_dir)), PERIOD_RULES
    )


def build_dim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-free date dimension from the first sale date to the last."""
    return star.calendar(as_single_batch(_read_sale_lines(spark, data_dir)))


def build_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table with corrections applied."""
    return star.facts(as_single_batch(_read_sale_lines(spark, data_dir)))


def upsert_customers(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Insert new customers and update the location of existing ones, preserving contacts and creation time."""
    return _merge_and_read_table(
        CUSTOMERS, star.customers(_read_sale_lines(spark, data_dir)), data_dir, location
    )


def upsert_products(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Insert new products and update the name, category and price of existing ones, preserving brand and stock."""
    return _merge_and_read_table(
        PRODUCTS, star.products(_read_sale_lines(spark, data_dir)), data_dir, location
    )


def upsert_shipping(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert every shipping route used in the batches."""
    return _merge_and_read_table(
        SHIPPING,
        star.shipping(_read_sale_lines(spark, data_dir), PERIOD_RULES),
        data_dir,
        location,
    )


def upsert_payments(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert every payment method used in the batches."""
    return _merge_and_read_table(
        PAYMENTS,
        star.payments(_read_sale_lines(spark, data_dir), PERIOD_RULES),
        data_dir,
        location,
    )


def insert_new_dates(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Insert the missing dates in each batch's date range, leaving existing rows unchanged."""
    return _merge_and_read_table(
        DATES, star.calendar(_read_sale_lines(spark, data_dir)), data_dir, location
    )


def upsert_sales(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Insert new sales and update the quantity and amount of existing ones."""
    return _merge_and_read_table(
        SALES, star.facts(_read_sale_lines(spark, data_dir)), data_dir, location
    )


def repeated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales received more than once and which of their corrections a merge applies."""
    return changes.repeated_sales(_read_sale_lines(spark, data_dir))


def customer_move_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location history that is lost when customer rows are overwritten."""
    return changes.get_customer_location_changes(
        _read_sale_lines(spark, data_dir), read_table(spark, data_dir, "dim_customers")
    )


def product_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, category and price history that is lost when product rows are overwritten."""
    return changes.get_product_changes(
        _read_sale_lines(spark, data_dir), read_table(spark, data_dir, "dim_products")
    )


def monthly_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how the batches change each month's reported revenue."""
    return changes.restate_monthly_revenue(
        _read_sale_lines(spark, data_dir), read_sales(spark, data_dir)
    )
