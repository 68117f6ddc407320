"""Dashboard tables: a denormalized extract and two drill-down reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import percentage
from tillhouse.operators.lookup import lookup_join
from tillhouse.reports.business import (
    MEASURE_COLUMNS,
    aggregate_buyers_and_sales,
    with_location,
)
from tillhouse.runtime import materialize
from tillhouse.schemas import FOREIGN_KEYS, SALES
from tillhouse.sources.dataset import Tables
from tillhouse.sources.files import replace_output

# Dimension attributes to include in the extract, by foreign key.
DIMENSION_ATTRIBUTES = {
    "customer_id": ("country", "region"),
    "product_id": ("product_name", "category", "brand"),
    "shipping_id": ("shipping_carrier",),
    "payment_id": ("payment_method",),
    "sale_date": ("day_name", "week_of_year", "quarter_actual", "year_actual"),
}


def flatten(tables: Tables) -> DataFrame:
    """Denormalize the star schema to one row per sale, with nulls for unmatched dimensions."""
    sales = extract = tables[SALES.name].drop("unit_price", "total_tax")
    for foreign_key, attributes in DIMENSION_ATTRIBUTES.items():
        dimension = FOREIGN_KEYS[foreign_key]
        lookup = tables[dimension.name].select(
            F.col(dimension.key).alias(foreign_key), *attributes
        )
        extract = lookup_join(extract, lookup, foreign_key, "left", like=sales)
    return extract.selectExpr(
        "sale_id",
        "order_id",
        "sale_date",
        "quantity_ordered",
        "total_sale_amount",
        "total_sale_amount - discount_amount AS net_amount",
        "shipping_delay_days",
        *(name for attributes in DIMENSION_ATTRIBUTES.values() for name in attributes),
    )


def save_extract(tables: Tables, output_dir: str) -> DataFrame:
    """Overwrite ``<output_dir>/dashboard_extract`` with the extract in Parquet format and read it back."""
    extract = flatten(tables)
    path = replace_output(
        extract.sparkSession, output_dir, "dashboard_extract", extract.write.parquet
    )
    return extract.sparkSession.read.schema(extract.schema).parquet(path)


def top_products(
    sales: DataFrame, products: DataFrame, how_many: int = 10
) -> DataFrame:
    """Return each category's top products by revenue, with their share of total category revenue.

    Spark applies the limit in every task before the shuffle, so no partition has to hold an entire category.
    """
    totals = sales.groupBy("product_id").agg(
        F.sum("quantity_ordered").alias("units_sold"),
        F.sum("total_sale_amount").alias("total_revenue"),
    )
    by_product = materialize(
        totals.join(
            products.select("product_id", "product_name", "category"), "product_id"
        ),
        "sold",
    )
    by_category = by_product.groupBy("category").agg(
        F.sum("total_revenue").alias("category_revenue")
    )
    window = Window.partitionBy("category").orderBy(
        F.desc("total_revenue"), "product_id"
    )
    top_n = by_product.withColumn("revenue_rank", F.row_number().over(window)).filter(
        F.col("revenue_rank") <= how_many
    )
    share = percentage(F.col("total_revenue"), F.col("category_revenue")).alias(
        "category_share"
    )
    return top_n.join(by_category, "category").select(
        "category",
        "revenue_rank",
        "product_id",
        "product_name",
        "units_sold",
        "total_revenue",
        share,
    )


def geographic_rollup(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Roll up quarterly sales by region, by country and overall, with distinct counts at each grain.

    Grouping sets replicate every input row, so sales are pre-aggregated to one row per order and customer.
    """
    quarter = "sale_quarter"
    facts = sales.select(
        F.trunc("sale_date", "quarter").alias(quarter), "customer_id", *MEASURE_COLUMNS
    )
    orders = (
        with_location(facts, customers)
        .groupBy(quarter, "country", "region", "customer_id", "order_id")
        .agg(
            F.sum("quantity_ordered").alias("quantity_ordered"),
            F.sum("total_sale_amount").alias("total_sale_amount"),
        )
    )
    grains = [[quarter, "country", "region"], [quarter, "country"], [quarter]]
    grain = (
        F.when(F.grouping("country") == 1, "total")
        .when(F.grouping("region") == 1, "country")
        .otherwise("region")
    )
    rollup = aggregate_buyers_and_sales(
        orders,
        lambda df, *measures: df.groupingSets(grains, *grains[0]).agg(
            grain.alias("grain"), *measures
        ),
    )
    return rollup.select(
        quarter,
        "grain",
        "country",
        "region",
        "active_customers",
        "total_orders",
        "units_sold",
        "total_revenue",
    )
