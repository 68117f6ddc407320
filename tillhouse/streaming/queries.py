"""Dataset queries that stream all available invoice lines and return the published result.

Given the ``location`` of an earlier run, a query resumes from its checkpoint and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.runtime import run_concurrently, scratch_folder
from tillhouse.settings import PERIOD_RULES
from tillhouse.sources.dataset import read_sales, read_table, table_path
from tillhouse.sources.feeds import FILES_PER_TRIGGER, stream_feed
from tillhouse.streaming import cohorts, revenue, validation


def _read_lines_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_feed(
        spark,
        table_path(data_dir, "invoice_lines"),
        files_per_trigger=FILES_PER_TRIGGER,
    )


def stream_validation_counts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return failure counts per rule and received date, and quarantine the rejected lines."""
    lines, location = _read_lines_stream(spark, data_dir), location or scratch_folder(
        spark, "stream"
    )
    tasks = [
        lambda: validation.start_quarantine_stream(
            lines, location, PERIOD_RULES
        ).awaitTermination(),
        lambda: validation.start_failure_counts_stream(
            lines, location, PERIOD_RULES
        ).awaitTermination(),
    ]
    run_concurrently(spark, tasks)
    return validation.failure_counts(spark, location)


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return sales, orders, units and revenue per day, with corrections applied."""
    lines = _read_lines_stream(spark, data_dir)
    location = location or scratch_folder(spark, "stream")
    revenue.start_daily_revenue_stream(lines, location, PERIOD_RULES).awaitTermination()
    return revenue.daily_revenue(spark, location)


def stream_category_revenue(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return sales, units and revenue per stored category and brand, with corrections applied."""
    lines = _read_lines_stream(spark, data_dir)
    location = location or scratch_folder(spark, "stream")
    products = read_table(spark, data_dir, "dim_products")
    revenue.start_category_revenue_stream(
        lines, products, location, PERIOD_RULES
    ).awaitTermination()
    return revenue.category_revenue(spark, location)


def stream_cohort_activity(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return active customers per cohort and month, across stored sales and streamed lines."""
    lines = _read_lines_stream(spark, data_dir)
    location = location or scratch_folder(spark, "stream")
    cohorts.start_cohort_activity_stream(
        lines, read_sales(spark, data_dir), location, PERIOD_RULES
    ).awaitTermination()
    return cohorts.cohort_activity(spark, location)
