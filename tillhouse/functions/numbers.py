"""Column expressions for missing numeric values, monetary amounts and exactly rounded ratios."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schemas import MONEY_TYPE, MONEY_TOTAL_TYPE

NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]{1,18}\z"

# Thresholds at which a double rounds up to one cent and overflows the money type, respectively.
HALF_CENT = 0.005
MONEY_UPPER_BOUND = 99_999_999.995


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite doubles with null."""
    return F.when(F.abs(value) < float("inf"), value)


def parse_number(text: Column) -> Column:
    """Parse digits with an optional sign, decimal point and exponent as a double; return null if invalid or out of range."""
    return finite_or_null(F.when(text.rlike(NUMBER_PATTERN), text).cast("double"))


def to_cents(value: Column) -> Column:
    """Round a double's decimal representation to cents, with ties away from zero: 1.005 gives 1.01.

    Return null if the value is missing or overflows the money type.
    """
    return finite_or_null(value).try_cast(MONEY_TYPE)


def sales_tax(revenue: Column, tax_rate: Decimal) -> Column:
    """Multiply revenue by the tax rate as doubles and round the product's exact binary value to cents.

    Exact ties round half to even, so at 5% a revenue of 2.50 gives 0.12 and 0.30 gives 0.01.
    ``round`` and ``bround`` use the decimal representation and are off by a cent for about 1% of
    amounts. Here the product is split into high and low parts that each scale to cents without
    error, which determines exactly whether it is above or below the half-cent midpoint.
    """
    tax = revenue * float(tax_rate)
    tax_high = tax.cast("float").cast("double")
    midpoint = F.floor(tax * 100) + 0.5
    direction = F.signum((tax_high * 100 - midpoint) + (tax - tax_high) * 100)
    return (
        F.rint(midpoint + direction / 4).try_cast("bigint") * Decimal("0.01")
    ).try_cast(MONEY_TYPE)


def sum_money(amount: Column | str) -> Column:
    """Sum monetary amounts exactly, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL_TYPE)


def total(value: Column | str) -> Column:
    """Sum counts or doubles, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def mean_money(amount: Column, count: Column) -> Column:
    """Divide an amount by a count and round to cents. ``round(avg(...))`` rounds twice and can be off by a cent."""
    return F.round(_divide_decimals(amount, count), 2).cast(MONEY_TOTAL_TYPE)


def divide_money(amount: Column, divisor: Column) -> Column:
    """Divide an amount of any size by a positive integer, rounding once to cents with ties away from zero."""
    doubled_cents = (F.abs(amount.cast("decimal(33,2)")) * 200).cast("decimal(36,0)")
    cents = F.call_function("div", doubled_cents + divisor, 2 * divisor)
    return (F.when(amount < 0, -cents).otherwise(cents) * Decimal("0.01")).cast(
        MONEY_TOTAL_TYPE
    )


def percentage(part: Column, whole: Column, data_type: str = "decimal(20,2)") -> Column:
    """Return ``100 * part / whole`` to two decimal places, with ties away from zero, or null if ``whole`` is 0."""
    return (F.round(_divide_decimals(part, whole), 4) * 100).cast(data_type)


def rate(count: Column, total_count: Column) -> Column:
    """Return ``count`` as a percentage of the ``total_count`` that includes it."""
    return percentage(count, total_count, "decimal(5,2)")


def _divide_decimals(dividend: Column, divisor: Column) -> Column:
    return F.try_divide(dividend.cast(MONEY_TOTAL_TYPE), divisor.cast(MONEY_TOTAL_TYPE))
