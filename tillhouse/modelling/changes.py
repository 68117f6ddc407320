"""Change tracking for merges: derive the history that is lost when warehouse rows are overwritten."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.numbers import sum_money, total
from tillhouse.modelling.sale_lines import ARRIVAL_ORDER
from tillhouse.operators.frames import union_all
from tillhouse.operators.merge import collapse, earliest, latest
from tillhouse.operators.sieve import BloomFilter
from tillhouse.runtime import materialize
from tillhouse.schemas import (
    CUSTOMERS,
    MONEY_TOTAL_TYPE,
    PRODUCTS,
    SALE_KEY,
    SALES,
    Table,
)

_BEFORE_ANY_BATCH = -(2**63)


def repeated_sales(sales: DataFrame) -> DataFrame:
    """Find sales received more than once and compare their first and last lines.

    ``overwritten`` flags a change that a merge applies; ``change_ignored`` flags one that it silently drops.
    """
    updated_columns = SALES.overwritten
    ignored_columns = ("customer_id", "unit_price", "discount_amount")
    per_sale = sales.groupBy(*SALE_KEY).agg(
        F.count("*").alias("line_count"),
        F.count_distinct("batch_no").alias("batch_count"),
        earliest([*updated_columns, *ignored_columns], ["line_id"]).alias("old"),
        latest([*updated_columns, *ignored_columns], ["line_id"]).alias("new"),
    )

    def build_change_predicate(columns: tuple[str, ...]) -> str:
        return " OR ".join(f"old.{name} <> new.{name}" for name in columns)

    return per_sale.filter("line_count > 1").selectExpr(
        *SALE_KEY,
        "line_count",
        "batch_count",
        "old.total_sale_amount AS first_amount",
        "new.total_sale_amount AS last_amount",
        f"{build_change_predicate(updated_columns)} AS overwritten",
        f"{build_change_predicate(ignored_columns)} AS change_ignored",
    )


def get_customer_location_changes(
    sales: DataFrame, stored_customers: DataFrame
) -> DataFrame:
    """Return every change to a customer's location, with the batch that introduced it."""
    return _build_change_log(sales, stored_customers, CUSTOMERS)


def get_product_changes(sales: DataFrame, stored_products: DataFrame) -> DataFrame:
    """Return every change to a product's name, category or price, with the batch that introduced it."""
    return _build_change_log(
        sales.withColumnRenamed("unit_price", "original_price"),
        stored_products,
        PRODUCTS,
    )


def _build_change_log(
    sales: DataFrame, stored: DataFrame, dimension: Table
) -> DataFrame:
    """Return old and new values wherever a key's first line in a batch changes its overwritten columns.

    The window processes one row per key and batch, regardless of how many lines the key has.
    """
    key = dimension.key
    tracked_columns = dimension.overwritten
    versions = sales.groupBy(key, "batch_no").agg(
        earliest(tracked_columns, ["line_id"]).alias("new")
    )
    versions = versions.withColumn(
        "prior", F.lag("new").over(Window.partitionBy(key).orderBy("batch_no"))
    )
    joined = versions.join(
        stored.select(key, F.struct(*tracked_columns).alias("stored")), key, "left"
    )
    changed = joined.withColumn("old", F.coalesce("prior", "stored")).filter(
        "old <> new"
    )
    value_exprs = (
        f"{side}.{name} AS {side}_{name}"
        for side in ("old", "new")
        for name in tracked_columns
    )
    return changed.selectExpr(key, "batch_no", *value_exprs)


def restate_monthly_revenue(sales: DataFrame, stored_sales: DataFrame) -> DataFrame:
    """Compute how merging the sale lines changes each month's revenue, split into new sales and corrections."""
    incoming = collapse(
        sales, ["sale_id"], ARRIVAL_ORDER, last=["sale_date", "total_sale_amount"]
    )
    incoming = incoming.toDF("sale_id", "offered_date", "new")
    stored = stored_sales.selectExpr(
        "sale_id", "sale_date AS stored_date", "total_sale_amount AS old"
    )
    old, new = F.col("old"), F.col("new")
    month = month_start(F.coalesce("stored_date", "offered_date")).alias("sale_month")
    return (
        stored.join(incoming, "sale_id", "full")
        .groupBy(month)
        .agg(
            sum_money(old).alias("revenue_before"),
            F.count_if(old.isNull()).alias("inserted_sales"),
            sum_money(F.when(old.isNull(), new)).alias("inserted_revenue"),
            F.count_if(new != old).alias("corrected_sales"),
            sum_money(new - old).alias("correction_revenue"),
            sum_money(F.coalesce(new, old)).alias("revenue_after"),
        )
    )


def overview_by_batch(
    sales: DataFrame, stored_sales: DataFrame, batches: DataFrame
) -> DataFrame:
    """Compute warehouse totals as of each ``batch_no`` in ``batches``, without loading them sequentially.

    The totals are running sums of the deltas that each batch applies to each sale.
    A new sale with a single line contributes its full values and needs no comparison.
    """
    duplicate_filter = BloomFilter.of_repeated("sale_id", sales, stored_sales)
    possible_duplicates, unique_sales = duplicate_filter.split(sales)
    deltas = materialize(
        _compute_sale_deltas(
            possible_duplicates, duplicate_filter.caught(stored_sales)
        ),
        "steps",
    )

    def to_insert_deltas(df: DataFrame, step_expr: str) -> DataFrame:
        return df.selectExpr(
            f"{step_expr} AS step",
            "order_id AS new_order",
            "quantity_ordered AS units",
            "total_sale_amount AS revenue",
            "discount_amount AS discounts",
        )

    all_deltas = union_all(
        [
            to_insert_deltas(stored_sales, f"{_BEFORE_ANY_BATCH}L"),
            to_insert_deltas(unique_sales, "bigint(batch_no)"),
            deltas,
        ]
    )
    first_seen = (
        all_deltas.filter(F.isnotnull("new_order"))
        .groupBy("new_order")
        .agg(F.min("step").alias("step"))
    )
    per_step = (
        union_all(
            [
                all_deltas,
                first_seen.selectExpr("step", "1 AS orders"),
                batches.selectExpr("batch_no AS step", "batch_no"),
            ]
        )
        .groupBy("step")
        .agg(
            F.max("batch_no").alias("batch_no"),
            F.count("new_order").alias("sales"),
            *(
                total(name).alias(name)
                for name in ("orders", "units", "revenue", "discounts")
            ),
        )
    )
    # This unpartitioned window processes only one row per batch.
    running_window = Window.orderBy("step")
    return per_step.select(
        "batch_no",
        F.sum("sales").over(running_window).alias("sale_count"),
        F.sum("orders").over(running_window).alias("total_orders"),
        F.sum("units").over(running_window).alias("total_units_sold"),
        F.sum("revenue")
        .over(running_window)
        .cast(MONEY_TOTAL_TYPE)
        .alias("gross_revenue"),
        F.sum("discounts")
        .over(running_window)
        .cast(MONEY_TOTAL_TYPE)
        .alias("total_discounts_given"),
        F.sum(F.col("revenue") - F.col("discounts"))
        .over(running_window)
        .cast(MONEY_TOTAL_TYPE)
        .alias("net_revenue"),
    ).dropna(subset="batch_no")


def _compute_sale_deltas(sales: DataFrame, stored_sales: DataFrame) -> DataFrame:
    """Compute each batch's delta for each sale. ``new_order`` is set only by the batch that inserts the sale."""
    values = F.struct(*SALES.overwritten)
    versions = collapse(
        sales,
        ["sale_id", "batch_no"],
        ["line_id"],
        first=["order_id", "discount_amount"],
        last=SALES.overwritten,
    )
    joined = versions.join(
        stored_sales.select("sale_id", values.alias("stored")), "sale_id", "left"
    )
    previous_values = F.coalesce(
        F.lag(values).over(Window.partitionBy("sale_id").orderBy("batch_no")), "stored"
    )
    return joined.withColumn("old", previous_values).selectExpr(
        "bigint(batch_no) AS step",
        "IF(old IS NULL, order_id, NULL) AS new_order",
        "bigint(quantity_ordered) - coalesce(old.quantity_ordered, 0) AS units",
        "total_sale_amount - coalesce(old.total_sale_amount, 0) AS revenue",
        "IF(old IS NULL, discount_amount, 0) AS discounts",
    )
