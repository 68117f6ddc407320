"""Sale lines: valid invoice lines mapped to the warehouse's keys, types and measures."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import keys
from tillhouse.functions.numbers import sales_tax, to_cents
from tillhouse.quality.validation import loadable_lines
from tillhouse.settings import BusinessRules

# The order in which lines are applied.
ARRIVAL_ORDER = ("batch_no", "line_id")

_PASSTHROUGH_COLUMNS = (
    "received_at",
    "sale_date",
    "country",
    "region",
    "payment_mode",
    "order_type",
    "return_flag",
)


def build_sale_lines(lines: DataFrame, rules: BusinessRules) -> DataFrame:
    """Validate raw lines and transform the valid ones. Spark prunes the columns that a job does not use."""
    return transform_valid_lines(loadable_lines(lines, rules), rules)


def transform_valid_lines(
    valid_lines: DataFrame, rules: BusinessRules, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Derive the columns needed by the fact and dimension tables from already validated lines."""
    return valid_lines.select(
        *ARRIVAL_ORDER, *_PASSTHROUGH_COLUMNS, *extra_columns, *_derived_columns(rules)
    )


def as_single_batch(sales: DataFrame) -> DataFrame:
    """Treat sale lines as a single batch, ordered by ``line_id`` alone."""
    return sales.withColumn("batch_no", F.lit(0))


@cache
def _derived_columns(rules: BusinessRules) -> tuple[Column, ...]:
    order_id = keys.canonicalize_id(F.col("invoice_no"))
    product_id = keys.canonicalize_id(F.col("stock_code"))
    country = F.col("country")
    revenue = F.col("revenue")
    # The feed has no shipping delay, so online orders are assigned one to four days based on the sale hour.
    delay = F.when(
        F.col("order_type") == "Online", F.pmod("sale_hour", 4) + 1
    ).otherwise(0)
    columns = {
        "sale_id": keys.sale_id(order_id, product_id, F.col("sale_date")),
        "customer_id": keys.canonicalize_id(F.col("customer_id")),
        "product_id": product_id,
        "shipping_id": keys.shipping_id(F.col("region"), country),
        "payment_id": keys.payment_id(F.col("payment_mode"), country),
        "order_id": order_id,
        "quantity_ordered": F.col("quantity").try_cast("int"),
        "unit_price": to_cents(F.col("unit_price")),
        "discount_amount": to_cents(F.col("discount")),
        "total_tax": sales_tax(revenue, rules.tax_rate),
        "total_sale_amount": to_cents(revenue),
        "shipping_delay_days": delay,
        "product_name": F.col("description"),
        "category": F.col("product_category"),
    }
    return tuple(column.alias(name) for name, column in columns.items())
