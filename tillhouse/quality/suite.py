"""Post-load data quality checks, run as one job that evaluates every check before failing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import total
from tillhouse.quality.audits import get_tables_by_scope, count_key_usage
from tillhouse.quality.validation import last_day
from tillhouse.schemas import FOREIGN_KEYS, SALES
from tillhouse.settings import BusinessRules
from tillhouse.sources.dataset import Tables


class QualityError(Exception):
    """At least one quality check found violations."""


def run_checks(tables: Tables, rules: BusinessRules) -> DataFrame:
    """Check amounts, keys, referential integrity and date bounds of the stored and any staged tables.

    Every table is scanned once. The lower and upper date checks also report the min and max sale date, respectively.
    """
    sale_date = F.col("sale_date")
    foreign_keys = {"customer": "customer_id", "product": "product_id"}
    violation_conditions = {
        "positive_amounts": F.expr(
            "quantity_ordered <= 0 OR unit_price <= 0 OR total_sale_amount <= 0"
        ),
        "sale_key": F.isnull("sale_id"),
        "before_launch": sale_date < rules.launch_date,
        "after_today": sale_date > last_day(rules),
    }
    date_aggs = {"before_launch": F.min, "after_today": F.max}
    measures = {
        name: (F.count_if, condition)
        for name, condition in violation_conditions.items()
    }
    measures |= {
        f"{name}_date": (agg_func, sale_date) for name, agg_func in date_aggs.items()
    }
    usage = count_key_usage(tables, foreign_keys.values(), measures)

    def sum_for_key(
        column: str, foreign_key: str = "customer_id", where: str = "true"
    ) -> Column:
        return total(
            F.when(
                F.expr(f"column_name = '{foreign_key}' AND ({where})"), F.col(column)
            )
        )

    checks = [
        _build_check_result(
            scope,
            f"{dimension}_key",
            sum_for_key(f"{scope}_parents", foreign_key, "key_value IS NULL"),
        )
        for dimension, foreign_key in foreign_keys.items()
        for scope in get_tables_by_scope(tables, FOREIGN_KEYS[foreign_key])
    ]
    for scope in get_tables_by_scope(tables, SALES):
        for name in violation_conditions:
            extreme_date = (
                date_aggs[name](f"{scope}_{name}_date") if name in date_aggs else None
            )
            checks.append(
                _build_check_result(
                    scope, name, sum_for_key(f"{scope}_{name}"), extreme_date
                )
            )
        # A stored fact needs a stored parent. A staged fact may have a stored or a staged one.
        parent_count_sql = " + ".join(
            name
            for name in ("stored_parents", f"{scope}_parents")
            if name in usage.columns
        )
        for dimension, foreign_key in foreign_keys.items():
            orphan_count = sum_for_key(
                f"{scope}_facts",
                foreign_key,
                f"key_value IS NULL OR {parent_count_sql} = 0",
            )
            checks.append(
                _build_check_result(scope, f"{dimension}_orphans", orphan_count)
            )
    return usage.select(F.inline(F.array(*checks)))


def _build_check_result(
    scope: str, name: str, violations: Column, extreme_date: Column | None = None
) -> Column:
    return F.struct(
        F.lit(scope).alias("scope"),
        F.lit(name).alias("check_name"),
        violations.alias("violations"),
        (violations == 0).alias("passed"),
        F.lit(extreme_date).cast("date").alias("extreme_date"),
    )


def require_quality(tables: Tables, rules: BusinessRules) -> None:
    """Run every check and, if any fail, raise a ``QualityError`` listing all failures."""
    failed_checks = run_checks(tables, rules).filter("NOT passed").collect()
    if failed_checks:
        raise QualityError(
            "; ".join(
                sorted(
                    f"{row.scope} {row.check_name}: {row.violations} rows"
                    for row in failed_checks
                )
            )
        )
