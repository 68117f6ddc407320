"""A recovery drill, run on a warehouse copy, showing that an interrupted load is safe to retry."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import sum_money, total
from tillhouse.operators.frames import union_all, with_placeholder_rows
from tillhouse.plans.load import load_lines
from tillhouse.schemas import CUSTOMERS, PRODUCTS, SALES, Table
from tillhouse.settings import BusinessRules
from tillhouse.sources.warehouse import MergeStats, Warehouse


class LoadInterrupted(Exception):
    """Raised to simulate a load failure during the recovery drill."""


class InterruptedWarehouse(Warehouse):
    """A fault-injecting warehouse that merges dimensions but fails before writing any sales."""

    def merge(
        self, table: Table, source_df: DataFrame, foreign_ids: bool = False
    ) -> MergeStats:
        if table is SALES:
            raise LoadInterrupted(f"Stopped before writing {table.name}")
        return super().merge(table, source_df, foreign_ids)


def run_restart_drill(
    lines_df: DataFrame, location: str, rules: BusinessRules, one_batch: bool = False
) -> DataFrame:
    """Run the load three times and summarise the published data ``before`` the drill and after each run.

    The runs are an interrupted load (``failed``), a retry (``restarted``) and a rerun (``replayed``).
    If loads are atomic and idempotent, neither the first run nor the third changes the published data.
    """
    spark = lines_df.sparkSession

    def read_snapshot(stage: str) -> DataFrame:
        warehouse = Warehouse.open(spark, location)
        table_dfs = [
            warehouse.table(CUSTOMERS).selectExpr("1 AS customer"),
            warehouse.table(PRODUCTS).selectExpr("1 AS product"),
            warehouse.table(SALES).selectExpr("1 AS sale", *SALES.overwritten),
        ]
        return union_all(table_dfs).withColumn("stage", F.lit(stage))

    snapshots = {"before": read_snapshot("before")}
    for stage, warehouse_cls in (
        ("failed", InterruptedWarehouse),
        ("restarted", Warehouse),
        ("replayed", Warehouse),
    ):
        with suppress(LoadInterrupted):
            load_lines(lines_df, warehouse_cls.open(spark, location), rules, one_batch)
        snapshots[stage] = read_snapshot(stage)

    return (
        with_placeholder_rows(union_all(snapshots.values()), "stage", list(snapshots))
        .groupBy("stage")
        .agg(
            *(
                F.count(entity).alias(f"{entity}_count")
                for entity in ("customer", "product", "sale")
            ),
            total("quantity_ordered").alias("total_units"),
            sum_money("total_sale_amount").alias("total_revenue"),
        )
    )
