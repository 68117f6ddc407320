"""Correct previous loads by replaying quarantined lines or rolling back deliveries."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import till_time
from tillhouse.functions.numbers import finite_or_null
from tillhouse.modelling.sale_lines import transform_valid_lines
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.merge import latest
from tillhouse.operators.sieve import BloomFilter
from tillhouse.plans import journal
from tillhouse.plans.load import QUARANTINED
from tillhouse.quality.validation import loadable_lines, sale_date, with_loadable_flag
from tillhouse.runtime import materialize, run_concurrently
from tillhouse.schemas import DATES, DIMENSIONS, SALES, Table, to_ddl
from tillhouse.settings import BusinessRules
from tillhouse.sources.editions import filter_by_months
from tillhouse.sources.files import SharedPath
from tillhouse.sources.quarantine import REJECTED_LINES, read_rejects, save_rejects
from tillhouse.sources.warehouse import JOURNAL, Warehouse

_REJECTS_SCHEMA = f"{to_ddl(QUARANTINED)}, sale_date_str string, sale_date date, failed_rules string, delivery string"
_DELIVERY_COLUMNS = [field.name for field in journal.DELIVERY]


def repair(lines_df: DataFrame) -> DataFrame:
    """Default missing discounts to 0 and derive missing or invalid sale dates from the POS timestamp."""
    dated_df = lines_df.withColumn(
        "till_day",
        F.when(sale_date().isNull(), till_time(F.col("invoice_date")).cast("date")),
    )
    date_parts = {
        f"sale_{part}": F.expr(f"coalesce({part}(till_day), sale_{part})")
        for part in ("year", "month", "day")
    }
    return dated_df.withColumns(
        {
            **date_parts,
            "discount": F.coalesce(finite_or_null(F.col("discount")), F.lit(0.0)),
        }
    ).drop("till_day")


def replay_quarantine(
    warehouse: Warehouse, rules: BusinessRules, quarantine_dir: str | None = None
) -> DataFrame:
    """Repair the lines in ``quarantine_dir`` (by default the warehouse's own) and load those that pass validation.

    Recovered lines keep their original load order, so they never overwrite later corrections. Dimension
    merges are insert-only. The quarantine is rewritten last, so an interrupted replay is safe to retry.
    Returns each sale with recovered lines, marked as ``inserted``, ``updated`` or ``superseded``.
    """
    spark, rules, quarantine_dir = (
        warehouse.spark,
        rules.pinned(),
        quarantine_dir or warehouse.quarantine_folder,
    )
    if SharedPath(spark, f"{quarantine_dir}/{REJECTED_LINES}").exists():
        rejects_df = materialize(
            read_rejects(spark, quarantine_dir, _REJECTS_SCHEMA), "rejects"
        )
    else:
        rejects_df = spark.createDataFrame([], _REJECTS_SCHEMA)
    journal_df = journal.journal(warehouse)
    recovered_df = journal.record(
        warehouse,
        transform_valid_lines(
            loadable_lines(repair(rejects_df), rules), rules, _DELIVERY_COLUMNS
        ),
    )

    months = warehouse.months_holding(recovered_df)
    bloom_filter = BloomFilter.of(SALES.key, recovered_df)
    existing_keys_df = bloom_filter.caught(warehouse.table(SALES, months)).select(
        SALES.key, F.lit(True).alias("was_stored")
    )
    recovered_keys_df = materialize(recovered_df.select(SALES.key).distinct(), "keys")
    existing_lines_df = lookup_join(
        bloom_filter.caught(filter_by_months(journal_df, months)),
        recovered_keys_df,
        SALES.key,
    )
    lines_df = existing_lines_df.withColumn("recovered", F.lit(False)).unionByName(
        recovered_df.withColumn("recovered", F.lit(True))
    )
    lines_df = materialize(lines_df, "rivals")

    def insert_missing_rows(table: Table) -> None:
        source_df = journal.offered_by(
            journal.journal(warehouse) if table is DATES else recovered_df, table, rules
        )
        warehouse.merge(
            table, source_df.join(warehouse.table(table), table.key, "anti")
        )

    if months:
        merge_sales = partial(
            warehouse.merge, SALES, journal.offered_by(lines_df, SALES, rules)
        )
        run_concurrently(
            spark,
            [
                merge_sales,
                *(partial(insert_missing_rows, table) for table in DIMENSIONS),
            ],
        )
        warehouse.publish()
        validated_df = with_loadable_flag(
            repair(rejects_df.withColumn("saved", F.struct("*"))), rules
        )
        save_rejects(
            validated_df.filter("NOT loadable").select("saved.*"),
            rejects_df,
            quarantine_dir,
        )

    latest_line = latest(["recovered"], [*_DELIVERY_COLUMNS, "line_id"]).alias("last")
    sales_df = lines_df.groupBy(SALES.key).agg(
        F.count_if("recovered").alias("recovered_lines"), latest_line
    )
    merged_df = bloom_filter.caught(warehouse.table(SALES, months))
    return (
        sales_df.join(merged_df, SALES.key)
        .join(existing_keys_df, SALES.key, "left")
        .selectExpr(
            SALES.key,
            "recovered_lines",
            *SALES.overwritten,
            "CASE WHEN was_stored IS NULL THEN 'inserted' WHEN last.recovered THEN 'updated' ELSE 'superseded' END outcome",
        )
    )


def roll_back_deliveries(
    warehouse: Warehouse,
    rules: BusinessRules,
    batches: Collection[int] = (),
    files: Collection[str] = (),
) -> DataFrame:
    """Roll back ``batches`` (by number) and CSV ``files`` (by name) from all six tables, as if never loaded.

    Only deliveries in the warehouse's journal can be rolled back; unknown, already rolled back or finalised
    ones are ignored. Returns each affected sale, marked as ``removed``, ``restored`` or ``unchanged``.
    """
    file_name = F.substring_index("delivery_file", "/", -1)
    should_roll_back = F.when(
        file_name == "", F.col("batch_no").isin(list(batches))
    ).otherwise(file_name.isin(list(files)))
    journal_df = journal.journal(warehouse)
    rollback_df = journal_df.filter(should_roll_back)
    months = warehouse.months_holding(rollback_df)
    bloom_filter = BloomFilter.of(SALES.key, rollback_df)

    def read_sales_snapshot(alias: str) -> DataFrame:
        values = F.struct("customer_id", *SALES.overwritten).alias(alias)
        return bloom_filter.caught(warehouse.table(SALES, months)).select(
            SALES.key, values
        )

    before_df = read_sales_snapshot("before")
    if months:
        warehouse.write(JOURNAL, journal_df.filter(~should_roll_back))
        journal.rebuild(warehouse, rollback_df, rules)
        warehouse.publish()
    sales_df = (
        rollback_df.select(SALES.key)
        .distinct()
        .join(before_df, SALES.key)
        .join(read_sales_snapshot("after"), SALES.key, "left")
    )
    return sales_df.selectExpr(
        SALES.key,
        "after.*",
        "before.total_sale_amount AS amount_before",
        "CASE WHEN after IS NULL THEN 'removed' WHEN after = before THEN 'unchanged' ELSE 'restored' END AS outcome",
    )
