"""Data quality queries over a dataset's raw lines, stored warehouse and staged batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.modelling.sale_lines import build_sale_lines
from tillhouse.quality import audits, deliveries, prices, suite, validation
from tillhouse.runtime import scratch_folder
from tillhouse.schemas import (
    ALL_TABLES,
    RAW_ID_COLUMNS,
    SALES,
    STAGED_TABLES,
    STORED_TABLES,
)
from tillhouse.settings import PERIOD_RULES
from tillhouse.sources.dataset import read_lines, read_sales, read_table, read_tables


def validate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw line's sale date, canonical ids and validation results."""
    return validation.line_verdicts(read_lines(spark, data_dir), PERIOD_RULES)


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained and quarantined lines per batch."""
    return validation.summarize_validation(read_lines(spark, data_dir), PERIOD_RULES)


def quarantine_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each rejected line was repaired by a later line."""
    return deliveries.track_reject_resolution(read_lines(spark, data_dir), PERIOD_RULES)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line counts and revenue per batch and merge outcome."""
    return deliveries.reconcile(
        read_lines(spark, data_dir), read_sales(spark, data_dir), PERIOD_RULES
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late-arriving sales per batch."""
    return deliveries.measure_lateness(read_lines(spark, data_dir), PERIOD_RULES)


def misrouted_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spellings that map loadable lines to the fallback carrier or provider, with the revenue affected."""
    return deliveries.find_unmatched_spellings(
        read_lines(spark, data_dir), PERIOD_RULES
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loadable lines with outlier prices that may be mistyped."""
    return prices.find_price_outliers(
        build_sale_lines(read_lines(spark, data_dir), PERIOD_RULES)
    )


def warehouse_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the post-load checks on the stored warehouse and the staged batch."""
    table_names = ["fact_sales", "dim_customers", "dim_products", *STAGED_TABLES]
    return suite.run_checks(read_tables(spark, data_dir, table_names), PERIOD_RULES)


def audit_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and orphaned foreign keys in the stored and staged facts."""
    return audits.count_orphans(read_tables(spark, data_dir, ALL_TABLES))


def audit_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, duplicate and conflicting primary keys in every stored and staged table."""
    return audits.check_unique_keys(read_tables(spark, data_dir, ALL_TABLES))


def audit_sale_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored and staged sale ids that collide or do not match their natural key."""
    return audits.find_invalid_sale_ids(
        read_sales(spark, data_dir), read_table(spark, data_dir, "staged_facts")
    )


def audit_stale_tax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stored tax that is inconsistent with the sale amount, by month."""
    return audits.measure_stale_tax(read_sales(spark, data_dir), PERIOD_RULES)


def audit_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the date dimension and count the facts in each."""
    dates = read_table(spark, data_dir, "dim_dates")
    staged = read_table(spark, data_dir, "staged_facts")
    return audits.find_calendar_gaps(dates, read_sales(spark, data_dir), staged)


def unused_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension rows that no sale references."""
    return audits.find_unreferenced_rows(read_tables(spark, data_dir, STORED_TABLES))
