"""Audits of keys, referential integrity, tax and the date dimension, for stored and staged tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import keys
from tillhouse.functions.dates import month_start
from tillhouse.functions.numbers import sum_money, total
from tillhouse.operators.frames import (
    nullify_non_finite,
    union_all,
    with_placeholder_rows,
)
from tillhouse.runtime import materialize
from tillhouse.schemas import (
    ALL_TABLES,
    FOREIGN_KEYS,
    SALE_KEY,
    SALES,
    STAGED_TABLES,
    Table,
)
from tillhouse.settings import BusinessRules
from tillhouse.sources.dataset import Tables

# An aggregate function and the fact table expression it aggregates.
Measure = tuple[Callable[[str], Column], Column]


def get_tables_by_scope(tables: Tables, table: Table) -> dict[str, DataFrame]:
    """Return the DataFrames in ``tables`` that belong to ``table``, keyed by ``"stored"`` or ``"staged"``."""
    return {
        "staged" if name in STAGED_TABLES else "stored": df
        for name, df in tables.items()
        if ALL_TABLES[name] is table
    }


def count_key_usage(
    tables: Tables,
    foreign_keys: Iterable[str],
    measures: Mapping[str, Measure] | None = None,
) -> DataFrame:
    """Count the fact rows and parent rows in each scope, per foreign key column and value.

    Facts and parents are unioned and aggregated once to avoid a join per foreign key. Each fact table is
    scanned once, and partial aggregation reduces a hot key to one row per task before the shuffle.
    Additional fact ``measures`` are computed in the same aggregation, each as ``<scope>_<name>``.
    """
    foreign_keys, measures = list(foreign_keys), measures or {}
    stack_args = ", ".join(f"'{name}', string({name})" for name in foreign_keys)
    facts = (
        nullify_non_finite(df).select(
            F.expr(
                f"stack({len(foreign_keys)}, {stack_args}) AS (column_name, key_value)"
            ),
            F.lit(1).alias(f"{scope}_facts"),
            *(value.alias(f"{scope}_{name}") for name, (_, value) in measures.items()),
        )
        for scope, df in get_tables_by_scope(tables, SALES).items()
    )
    parents = (
        df.selectExpr(
            f"'{name}' AS column_name",
            f"string({FOREIGN_KEYS[name].key}) AS key_value",
            f"1 AS {scope}_parents",
        )
        for name in foreign_keys
        for scope, df in get_tables_by_scope(tables, FOREIGN_KEYS[name]).items()
    )
    combined = union_all([*facts, *parents])
    agg_funcs = {name: agg_func for name, (agg_func, _) in measures.items()}
    return combined.groupBy("column_name", "key_value").agg(
        *(
            agg_funcs.get(name.partition("_")[2], F.count)(name).alias(name)
            for name in combined.columns[2:]
        )
    )


def count_orphans(
    tables: Tables, foreign_keys: Iterable[str] = tuple(FOREIGN_KEYS)
) -> DataFrame:
    """Count fact rows with a null or orphaned foreign key, per scope and foreign key column.

    A stored fact needs a stored parent. A staged fact may have a stored or a staged one.
    """
    foreign_keys = list(foreign_keys)
    usage = count_key_usage(tables, foreign_keys)
    all_parents_sql = " + ".join(
        name for name in usage.columns if name.endswith("_parents")
    )
    scope_metrics = []
    for scope in get_tables_by_scope(tables, SALES):
        fact_count = F.col(f"{scope}_facts")
        parent_count = F.expr(
            all_parents_sql if scope == "staged" else "stored_parents"
        )
        is_orphan = F.isnotnull("key_value") & (fact_count > 0) & (parent_count == 0)
        scope_metrics.append(
            F.struct(
                F.lit(scope).alias("scope"),
                "column_name",
                total(fact_count).alias("fact_rows"),
                total(F.when(F.isnull("key_value"), fact_count)).alias("null_rows"),
                total(F.when(is_orphan, fact_count)).alias("orphan_rows"),
                F.count_if(is_orphan).alias("orphan_keys"),
            )
        )
    by_foreign_key = with_placeholder_rows(usage, "column_name", foreign_keys).groupBy(
        "column_name"
    )
    return by_foreign_key.agg(F.array(*scope_metrics).alias("scopes")).select(
        F.inline("scopes")
    )


def find_unreferenced_rows(tables: Tables) -> DataFrame:
    """Return the stored dimension rows that no stored sale references. Only these are safe to delete."""
    table_by_foreign_key = F.create_map(
        *(
            F.lit(text)
            for name, table in FOREIGN_KEYS.items()
            for text in (name, table.name)
        )
    )
    unused = count_key_usage(tables, FOREIGN_KEYS).filter(
        "stored_parents > 0 AND stored_facts = 0"
    )
    return unused.select(
        table_by_foreign_key[F.col("column_name")].alias("table_name"), "key_value"
    )


def check_unique_keys(tables: Tables) -> DataFrame:
    """Count null keys, duplicate keys and duplicate keys with conflicting rows, per table.

    The first pass shuffles only the keys. Full rows are compared only in tables with duplicate keys.
    """
    all_keys = union_all(
        df.selectExpr(
            f"'{name}' AS table_name", f"string({ALL_TABLES[name].key}) AS key"
        )
        for name, df in tables.items()
    )
    key_counts = all_keys.groupBy("table_name", "key").agg(F.count("*").alias("copies"))
    table_stats = (
        with_placeholder_rows(key_counts, "table_name", list(tables))
        .groupBy("table_name")
        .agg(
            total("copies").alias("row_count"),
            total(F.when(F.isnull("key"), F.col("copies"))).alias("null_keys"),
            F.count_if(F.isnotnull("key") & (F.col("copies") > 1)).alias(
                "repeated_keys"
            ),
            total(F.when(F.isnotnull("key"), F.col("copies") - 1)).alias(
                "surplus_rows"
            ),
        )
    )
    table_stats = materialize(table_stats, "key-tallies")

    tables_with_duplicates = [
        row.table_name for row in table_stats.filter("repeated_keys > 0").collect()
    ]
    if not tables_with_duplicates:
        return table_stats.withColumn("conflicting_keys", F.lit(0).cast("bigint"))
    conflicts = union_all(
        _count_conflicts(name, tables[name]) for name in tables_with_duplicates
    )
    return table_stats.join(conflicts, "table_name", "left").fillna(0)


def _count_conflicts(table_name: str, df: DataFrame) -> DataFrame:
    table = ALL_TABLES[table_name]
    distinct_rows = (
        nullify_non_finite(df.select(table.columns)).dropna(subset=table.key).distinct()
    )
    conflicting = distinct_rows.groupBy(table.key).count().filter("count > 1")
    return conflicting.selectExpr(
        f"'{table_name}' AS table_name", "count(*) AS conflicting_keys"
    )


def find_invalid_sale_ids(*fact_tables: DataFrame) -> DataFrame:
    """Return sale ids that do not match their natural key, or that collide and would merge distinct sales."""
    combined = union_all(
        facts.select("sale_id", *SALE_KEY) for facts in fact_tables
    ).dropna()
    sales = combined.groupBy("sale_id", *SALE_KEY).agg(F.count("*").alias("copies"))
    is_mismatched = F.col("sale_id") != keys.sale_id(*map(F.col, SALE_KEY))
    id_stats = sales.groupBy("sale_id").agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("distinct_sales"),
        total(F.when(is_mismatched, F.col("copies"))).alias("mismatched_rows"),
    )
    return id_stats.filter("distinct_sales > 1 OR mismatched_rows > 0")


def measure_stale_tax(sales: DataFrame, rules: BusinessRules) -> DataFrame:
    """Summarize stale tax per month, caused by corrections that update a sale's amount but not its tax.

    Differences of up to half a cent are treated as rounding and ignored.
    """
    tax_diffs = sales.withColumn(
        "gap", F.col("total_sale_amount") * rules.tax_rate - F.col("total_tax")
    )
    is_stale = F.expr("abs(gap) > 0.005")
    return tax_diffs.groupBy(month_start("sale_date").alias("sale_month")).agg(
        F.count("*").alias("sale_count"),
        sum_money("total_tax").alias("stored_tax"),
        F.count_if(is_stale).alias("stale_sales"),
        total(F.when(is_stale, F.col("gap"))).cast("decimal(24,4)").alias("tax_gap"),
    )


def find_calendar_gaps(
    dates: DataFrame, stored_sales: DataFrame, staged_sales: DataFrame
) -> DataFrame:
    """Return the gaps in the date dimension, with counts of the stored and staged facts in each.

    Each gap is exploded to one row per day and joined to daily counts, which avoids a range join on the facts.
    """
    gaps = dates.select(
        F.date_add("date_actual", 1).alias("gap_start"),
        F.date_sub(F.lead("date_actual").over(Window.orderBy("date_actual")), 1).alias(
            "gap_end"
        ),
    ).filter("gap_start <= gap_end")
    missing_dates = gaps.withColumn(
        "sale_date", F.explode(F.sequence("gap_start", "gap_end"))
    )
    facts = union_all(
        [
            stored_sales.selectExpr("sale_date", "1 AS stored"),
            staged_sales.selectExpr("sale_date", "1 AS staged"),
        ]
    )
    daily_counts = facts.groupBy("sale_date").agg(
        F.count("stored").alias("stored"), F.count("staged").alias("staged")
    )
    return (
        missing_dates.join(daily_counts, "sale_date", "left")
        .groupBy("gap_start", "gap_end")
        .agg(
            F.count("*").cast("int").alias("missing_days"),
            total("stored").alias("stored_rows"),
            total("staged").alias("staged_rows"),
        )
    )
