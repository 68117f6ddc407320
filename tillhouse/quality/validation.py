"""Validation rules that determine whether an invoice line can be loaded into the warehouse.

A line is *valid* if it passes the three business rules: its keys are present, its amounts are
positive and its date is between the launch date and today. It is *loadable* if its ids are also
well-formed and its values fit the warehouse columns. All other lines are quarantined, so one bad
line never fails a load. All checks are row-level and need no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import keys
from tillhouse.functions.dates import date_from_parts, format_date_parts
from tillhouse.functions.numbers import (
    HALF_CENT,
    MONEY_UPPER_BOUND,
    finite_or_null,
    rate,
)
from tillhouse.schemas import PAYMENTS, PRODUCTS, RAW_ID_COLUMNS, SHIPPING, Table
from tillhouse.settings import BusinessRules

BUSINESS_RULES = ("missing_key", "non_positive_amount", "date_out_of_window")


@cache
def sale_date() -> Column:
    """Build the sale date from the year, month and day columns, or null if they are not a valid date."""
    return date_from_parts(F.col("sale_year"), F.col("sale_month"), F.col("sale_day"))


def _all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def last_day(rules: BusinessRules) -> Column:
    """Return the latest allowed sale date."""
    return F.lit(rules.today) if rules.today else F.current_date()


def _in_date_window(rules: BusinessRules) -> Column:
    return F.col("sale_date").between(rules.launch_date, last_day(rules))


def _key_fits_column(
    table: Table,
    build_key: Callable[[Column, Column], Column],
    label: Column,
    country: Column,
) -> Column:
    """Check the key length. Short labels skip building the key: upper-casing yields at most three characters per two bytes."""
    max_length = table.max_length(table.key)
    return (F.octet_length(label) + F.octet_length(country) <= max_length // 2) | (
        F.length(build_key(label, country)) <= max_length
    )


@cache
def _within_load_limits() -> Column:
    """Check that every value fits its warehouse column.

    Monetary values are compared as doubles against their rounding boundaries. This avoids a decimal
    cast, allows Parquet predicate pushdown, and excludes NaN, which Spark sorts above every number.
    """
    quantity = F.col("quantity")
    discount = F.col("discount")
    country = F.col("country")
    return _all_of(
        [
            (quantity >= 1) & (quantity < 2**31),
            *(
                (F.col(name) >= HALF_CENT) & (F.col(name) < MONEY_UPPER_BOUND)
                for name in ("unit_price", "revenue")
            ),
            (discount > -HALF_CENT) & (discount < MONEY_UPPER_BOUND),
            F.length("description") <= PRODUCTS.max_length("product_name"),
            F.length("product_category") <= PRODUCTS.max_length("category"),
            _key_fits_column(SHIPPING, keys.shipping_id, F.col("region"), country),
            _key_fits_column(PAYMENTS, keys.payment_id, F.col("payment_mode"), country),
            F.col("sale_hour").isNotNull() | ~F.col("order_type").eqNullSafe("Online"),
        ]
    )


@cache
def _is_loadable(rules: BusinessRules) -> Column:
    """Return a nullable predicate for loadable lines. Well-formed ids and the load limits imply the first two business rules."""
    return _all_of(
        [
            _within_load_limits(),
            _in_date_window(rules),
            *(keys.is_valid_id(F.col(name)) for name in RAW_ID_COLUMNS),
        ]
    )


@cache
def failures(rules: BusinessRules) -> dict[str, Column]:
    """Return a non-null failure condition for each rule. Requires a ``sale_date`` column."""
    amount_columns = ("quantity", "unit_price", "revenue")
    pass_conditions = {
        "missing_key": _all_of(
            F.isnotnull(name) for name in (*RAW_ID_COLUMNS, "sale_date")
        ),
        "non_positive_amount": _all_of(
            finite_or_null(F.col(name)) > 0 for name in amount_columns
        ),
        "date_out_of_window": _in_date_window(rules),
        "malformed_id": _all_of(
            F.isnull(name) | keys.is_valid_id(F.col(name)) for name in RAW_ID_COLUMNS
        ),
        "load_limit": _within_load_limits(),
    }
    return {
        name: ~F.coalesce(passed, F.lit(False))
        for name, passed in pass_conditions.items()
    }


def with_loadable_flag(lines: DataFrame, rules: BusinessRules) -> DataFrame:
    """Add the ``sale_date`` column and the ``loadable`` flag to every line."""
    with_date = lines.withColumn("sale_date", sale_date())
    return with_date.withColumn(
        "loadable", F.coalesce(_is_loadable(rules), F.lit(False))
    )


def loadable_lines(lines: DataFrame, rules: BusinessRules) -> DataFrame:
    """Return the lines that can be loaded into the warehouse, with their ``sale_date``."""
    return lines.withColumn("sale_date", sale_date()).filter(_is_loadable(rules))


def get_rejected_lines(validated: DataFrame, rules: BusinessRules) -> DataFrame:
    """Return the lines rejected by ``with_loadable_flag``, with their raw values, date and ``failed_rules``."""
    # array_compact keeps this out of the filter's codegen stage. Combined, they exceed the JVM's compilation size limit.
    reasons = F.array_compact(
        F.array(*(F.when(failed, name) for name, failed in failures(rules).items()))
    )
    return validated.filter("NOT loadable").select(
        *(name for name in validated.columns if name not in ("sale_date", "loadable")),
        format_date_parts(
            F.col("sale_year"), F.col("sale_month"), F.col("sale_day")
        ).alias("sale_date_str"),
        "sale_date",
        F.array_join(reasons, ",").alias("failed_rules"),
    )


def line_verdicts(lines: DataFrame, rules: BusinessRules) -> DataFrame:
    """Return each line's sale date, canonical ids and validation results."""
    missing_key, invalid_amount, invalid_date = (
        failures(rules)[name] for name in BUSINESS_RULES
    )
    return with_loadable_flag(lines, rules).select(
        "line_id",
        "sale_date",
        keys.canonical_id(F.col("invoice_no")).alias("order_id"),
        keys.canonical_id(F.col("stock_code")).alias("product_id"),
        keys.canonical_id(F.col("customer_id")).alias("customer_id"),
        (~missing_key).alias("keys_present"),
        (~invalid_amount).alias("amounts_positive"),
        (~invalid_date).alias("date_in_window"),
        (~(missing_key | invalid_amount | invalid_date)).alias("valid"),
        "loadable",
    )


def summarize_validation(lines: DataFrame, rules: BusinessRules) -> DataFrame:
    """Return rule failure counts, retained and quarantined line counts and the success rate per batch."""
    validated = with_loadable_flag(lines, rules).withColumns(
        {name: failures(rules)[name] for name in BUSINESS_RULES}
    )
    counts = validated.groupBy("batch_no").agg(
        F.count("*").alias("total_lines"),
        F.count_if("missing_key").alias("failed_keys"),
        F.count_if("non_positive_amount").alias("failed_amounts"),
        F.count_if("date_out_of_window").alias("failed_dates"),
        F.count_if(~F.greatest("loadable", *BUSINESS_RULES)).alias("failed_other"),
        F.count_if("loadable").alias("retained_lines"),
        F.count_if(~F.col("loadable")).alias("quarantined_lines"),
    )
    return counts.withColumn(
        "success_rate", rate(F.col("retained_lines"), F.col("total_lines"))
    )
