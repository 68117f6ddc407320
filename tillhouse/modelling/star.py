"""Build the rows to merge into each star schema table from sale lines.

Customer and product attributes come from the first line within a batch, and later batches override
earlier ones. Each builder applies both rules in a single aggregation, so a backlog of any number
of batches is processed in one pass, with the same result as merging them sequentially.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import matches_label
from tillhouse.modelling.sale_lines import ARRIVAL_ORDER
from tillhouse.operators.merge import collapse, earliest, latest
from tillhouse.schemas import (
    CUSTOMERS,
    DATES,
    PAYMENTS,
    PRODUCTS,
    SALES,
    SHIPPING,
    Table,
)
from tillhouse.settings import ShippingRoute, BusinessRules


def build_table(sales: DataFrame, table: Table, rules: BusinessRules) -> DataFrame:
    """Build the rows to merge into one of the six tables, deduplicated by key."""
    if table in (SHIPPING, PAYMENTS):
        return (shipping if table is SHIPPING else payments)(sales, rules)
    return {CUSTOMERS: customers, PRODUCTS: products, DATES: calendar, SALES: facts}[
        table
    ](sales)


def customers(sales: DataFrame) -> DataFrame:
    """Return each customer's location and first-seen time. Contacts are placeholders, as the feed has none."""
    per_customer = sales.groupBy("customer_id").agg(
        _first_in_latest_batch(["country", "region"]).alias("current"),
        earliest(["received_at"], ARRIVAL_ORDER).alias("initial"),
    )
    return per_customer.selectExpr(
        "customer_id",
        "'CustomerFirst_' || customer_id AS first_name",
        "'CustomerLast_' || customer_id AS last_name",
        "'customer_' || customer_id || '@retail-platform.com' AS email",
        "'+1-555-' || lpad(right(customer_id, 4), 4, '0') AS phone",
        "current.*",
        "initial.received_at AS created_at",
    )


def products(sales: DataFrame) -> DataFrame:
    """Return each product's name, category and price, with placeholders for brand and stock.

    The brand is derived from the product's first-seen category and is never updated.
    """
    per_product = sales.groupBy("product_id").agg(
        _first_in_latest_batch(["product_name", "category", "unit_price"]).alias(
            "current"
        ),
        earliest(["category"], ARRIVAL_ORDER).alias("initial"),
    )
    return per_product.selectExpr(
        "product_id",
        "current.product_name",
        "current.category",
        "'Brand_' || upper(left(initial.category, 3)) AS brand",
        "current.unit_price AS original_price",
        "int(bigint(product_id) % 500 + 10) AS inventory_stock",
    )


def shipping(sales: DataFrame, rules: BusinessRules) -> DataFrame:
    """Return the carrier, service level and warehouse for each region and country."""

    def as_struct(route: ShippingRoute) -> Column:
        return F.struct(
            *(F.lit(value).alias(name) for name, value in route._asdict().items())
        )

    routes = [(country, as_struct(route)) for country, route in rules.routes]
    route = _map_label(F.col("country"), routes, as_struct(rules.fallback_route), rules)
    destinations = _get_latest_spelling(sales, "shipping_id", ["region", "country"])
    return destinations.withColumn("route", route).select("shipping_id", "route.*")


def payments(sales: DataFrame, rules: BusinessRules) -> DataFrame:
    """Return the method, provider and billing country for each payment mode and country."""
    providers = [(mode, F.lit(provider)) for mode, provider in rules.providers]
    return _get_latest_spelling(
        sales, "payment_id", ["payment_mode", "country"]
    ).select(
        "payment_id",
        F.col("payment_mode").alias("payment_method"),
        _map_label(
            F.col("payment_mode"), providers, F.lit(rules.fallback_provider), rules
        ).alias("card_provider"),
        F.col("country").alias("billing_country"),
    )


def calendar(sales: DataFrame) -> DataFrame:
    """Generate a row for every date from each batch's first sale to its last. Gaps between batches are not filled."""
    date_ranges = sales.groupBy("batch_no").agg(
        F.min("sale_date").alias("first_day"), F.max("sale_date").alias("last_day")
    )
    # Keep the longest range per start date to bound the exploded row count, regardless of the number of batches.
    longest_ranges = date_ranges.groupBy("first_day").agg(
        F.max("last_day").alias("last_day")
    )
    days = longest_ranges.select(
        F.explode(F.sequence("first_day", "last_day")).alias("date_actual")
    ).distinct()
    return days.selectExpr(
        "date_actual",
        "bigint(unix_date(date_actual)) * 86400 AS epoch",
        """CASE WHEN day(date_actual) IN (1, 21, 31) THEN 'st'
                WHEN day(date_actual) IN (2, 22) THEN 'nd'
                WHEN day(date_actual) IN (3, 23) THEN 'rd'
                ELSE 'th' END AS day_suffix""",
        "weekday(date_actual) + 1 AS day_of_week",
        "date_format(date_actual, 'EEEE') AS day_name",
        "day(date_actual) AS day_of_month",
        "dayofyear(date_actual) AS day_of_year",
        "weekofyear(date_actual) AS week_of_year",
        "month(date_actual) AS month_actual",
        "date_format(date_actual, 'MMMM') AS month_name",
        "quarter(date_actual) AS quarter_actual",
        "year(date_actual) AS year_actual",
    )


def facts(sales: DataFrame) -> DataFrame:
    """Deduplicate to one row per sale. Later lines overwrite the quantity and amount instead of adding to them."""
    return collapse(
        sales, [SALES.key], ARRIVAL_ORDER, first=SALES.preserved, last=SALES.overwritten
    ).select(SALES.columns)


def _first_in_latest_batch(columns: list[str]) -> Column:
    """Build an aggregate that selects ``columns`` from the first line of the latest batch."""
    return latest(columns, ["batch_no", F.bitwise_not("line_id")])


def _get_latest_spelling(sales: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """For each upper-cased key, return the spelling of ``columns`` that its latest batch introduced last."""
    first_occurrences = sales.groupBy(key, *columns, "batch_no").agg(
        F.min("line_id").alias("line_id")
    )
    return collapse(first_occurrences, [key], ARRIVAL_ORDER, last=columns)


def _map_label(
    label: Column,
    choices: Iterable[tuple[str, Column]],
    fallback: Column,
    rules: BusinessRules,
) -> Column:
    cases = (
        F.when(matches_label(label, text, rules.match_case), choice)
        for text, choice in choices
    )
    return F.coalesce(*cases, fallback)
