"""Incremental revenue aggregates over streamed lines, where a correction replaces the original line.

The *ledger* is a state table of every line that was the latest version of its sale on arrival. Each
micro-batch is compared with it: newer versions are appended and their deltas are added to the totals,
so nothing is double counted. Ledger and totals are published atomically, which makes retries idempotent.
The result does not depend on how the lines are split into files or on their arrival order.
Superseded lines are removed from the ledger when a monthly partition is compacted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.modelling.sale_lines import ARRIVAL_ORDER, build_sale_lines
from tillhouse.operators.frames import union_all
from tillhouse.operators.merge import collapse, latest
from tillhouse.runtime import cached, run_concurrently
from tillhouse.schemas import MONEY_TYPE, MONEY_TOTAL_TYPE, SALE_KEY, SALES, Field
from tillhouse.settings import BusinessRules
from tillhouse.sources.editions import MONTHS, Snapshot
from tillhouse.streaming.running import RunningTotals, start

_LEDGER = "ledger"
_LEDGER_SCHEMA = (
    "order_id string, product_id string, sale_date date, batch_no int, line_id bigint, "
    f"quantity_ordered int, total_sale_amount {MONEY_TYPE}"
)
_VERSION_COLUMNS = (*ARRIVAL_ORDER, *SALES.overwritten)

_SALE_COUNT = Field("sale_count", "bigint")
_UNITS = Field("units_sold", "bigint")
_DAILY_REVENUE = RunningTotals(
    "daily_revenue",
    keys=(Field("sale_date", "date"),),
    sums=(
        _SALE_COUNT,
        Field("total_orders", "bigint"),
        _UNITS,
        Field("revenue", MONEY_TOTAL_TYPE),
    ),
)
_CATEGORY_REVENUE = RunningTotals(
    "category_revenue",
    keys=(Field("category", "string"), Field("brand", "string")),
    sums=(_SALE_COUNT, _UNITS, Field("total_revenue", MONEY_TOTAL_TYPE)),
)


def start_daily_revenue_stream(
    lines: DataFrame, location: str, rules: BusinessRules, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains sales, distinct orders, units and revenue per day."""

    def with_new_orders(deltas: DataFrame, ledger: DataFrame) -> DataFrame:
        order_key = ["sale_date", "order_id"]
        incoming_orders = deltas.filter("sale_count = 1").select(order_key)
        existing_orders = ledger.join(incoming_orders, order_key, "semi").select(
            *order_key, F.lit(1).alias("known")
        )
        order_deltas = (
            union_all([incoming_orders, existing_orders])
            .groupBy(order_key)
            .agg(F.expr("int(count(known) = 0) AS total_orders"))
        )
        return union_all([deltas, order_deltas])

    return _start_totals_stream(
        _DAILY_REVENUE, with_new_orders, lines, location, rules, interval
    )


def daily_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest totals published by ``start_daily_revenue_stream``."""
    return _DAILY_REVENUE.scan(Snapshot(spark, f"{location}/{_DAILY_REVENUE.name}"))


def start_category_revenue_stream(
    lines: DataFrame,
    products: DataFrame,
    location: str,
    rules: BusinessRules,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains sales, units and revenue per category and brand.

    Unknown products are grouped under a null category and brand. ``products`` must not change across runs
    that share a ``location``, since existing totals are not regrouped.
    """

    def with_category(deltas: DataFrame, _ledger: DataFrame) -> DataFrame:
        product_deltas = deltas.groupBy("product_id").agg(
            F.sum("sale_count").alias("sale_count"),
            F.sum("units_sold").alias("units_sold"),
            F.sum("revenue").alias("total_revenue"),
        )
        return product_deltas.join(products, "product_id", "left")

    return _start_totals_stream(
        _CATEGORY_REVENUE, with_category, lines, location, rules, interval
    )


def category_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest totals published by ``start_category_revenue_stream``."""
    return _CATEGORY_REVENUE.scan(
        Snapshot(spark, f"{location}/{_CATEGORY_REVENUE.name}")
    )


def _start_totals_stream(
    totals: RunningTotals,
    transform_deltas: Callable[[DataFrame, DataFrame], DataFrame],
    lines: DataFrame,
    location: str,
    rules: BusinessRules,
    interval: str | None,
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        snapshot = Snapshot(batch_df.sparkSession, f"{location}/{totals.name}")
        with cached(_get_latest_lines(batch_df)) as incoming:
            ledger = snapshot.scan(_LEDGER, _LEDGER_SCHEMA, MONTHS.parts_in(incoming))
            with cached(_compute_deltas(incoming, ledger)) as deltas:
                tasks = [
                    lambda: snapshot.write_parts(
                        _LEDGER,
                        deltas.select(ledger.columns),
                        compact=_get_latest_lines,
                    ),
                    lambda: totals.add(snapshot, transform_deltas(deltas, ledger)),
                ]
                run_concurrently(snapshot.spark, tasks)
        snapshot.publish()

    versions = build_sale_lines(lines, rules).select(*SALE_KEY, *_VERSION_COLUMNS)
    return start(
        versions.writeStream.foreachBatch(process_batch),
        location,
        totals.name,
        interval,
    )


def _get_latest_lines(versions: DataFrame) -> DataFrame:
    return collapse(versions, SALE_KEY, ARRIVAL_ORDER, last=_VERSION_COLUMNS)


def _compute_deltas(incoming: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return incoming lines that are new or supersede the ledger's version, with their deltas to the totals."""
    join_keys = list(SALE_KEY)
    previous = (
        ledger.join(incoming, join_keys, "semi")
        .groupBy(join_keys)
        .agg(latest(_VERSION_COLUMNS, ARRIVAL_ORDER).alias("old"))
    )
    joined = incoming.join(previous, join_keys, "left")
    return joined.filter(
        "old IS NULL OR (batch_no, line_id) > (old.batch_no, old.line_id)"
    ).selectExpr(
        *incoming.columns,
        "int(old IS NULL) AS sale_count",
        "quantity_ordered - coalesce(old.quantity_ordered, 0) AS units_sold",
        "total_sale_amount - coalesce(old.total_sale_amount, 0) AS revenue",
    )
