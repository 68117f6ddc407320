"""Deterministic warehouse keys. Each is derived from the invoice line alone, so loads need no lookup joins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_VALID_ID_PATTERN = r"\A[0-9]{1,18}(?:\.[0-9]+)?\z"


def is_valid_id(raw_id: Column) -> Column:
    """Check whether an ID is 1 to 18 digits, optionally with the decimal suffix that spreadsheets append."""
    return raw_id.rlike(_VALID_ID_PATTERN)


def canonicalize_id(raw_id: Column) -> Column:
    """Strip leading zeros and any decimal suffix from an already validated ID."""
    return F.substring_index(raw_id, ".", 1).try_cast("bigint").cast("string")


def canonical_id(raw_id: Column) -> Column:
    """Return the canonical ID (``42`` for ``0042``, ``42.0`` and ``42.5``), or null if the ID is invalid."""
    return canonicalize_id(F.when(is_valid_id(raw_id), raw_id))


def sale_id(order_id: Column, product_id: Column, sale_date: Column) -> Column:
    """Build the sale's surrogate key: the first 16 hex digits of the MD5 of ``<order>_<product>_<yyyy-MM-dd>``."""
    return F.substring(
        F.md5(_joined(order_id, product_id, sale_date.cast("string"))), 1, 16
    )


def shipping_id(region: Column, country: Column) -> Column:
    """Build the shipping key ``SHIP_<REGION>_<COUNTRY>``; return null if either input is null."""
    return F.upper(_joined(F.lit("SHIP"), region, country))


def payment_id(payment_mode: Column, country: Column) -> Column:
    """Build the payment key ``PAY_<MODE>_<COUNTRY>``; return null if either input is null."""
    return F.upper(_joined(F.lit("PAY"), payment_mode, country))


def _joined(first: Column, second: Column, third: Column) -> Column:
    separator = F.lit("_")
    return F.concat(first, separator, second, separator, third)
