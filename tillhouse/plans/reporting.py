"""Export the six business reports, either standalone or as the last step of a scheduled load."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import sum_money
from tillhouse.operators.frames import union_all
from tillhouse.plans.load import load_lines
from tillhouse.profiling.cleaning import CLEANED_LINES, save_cleaned
from tillhouse.reports import business
from tillhouse.runtime import scratch_scope
from tillhouse.schemas import CUSTOMERS, PAYMENTS, PRODUCTS, SALES, SHIPPING, Table
from tillhouse.settings import BusinessRules
from tillhouse.sources.csv_files import save_all_csv
from tillhouse.sources.dataset import Tables
from tillhouse.sources.feeds import FeedFormat, read_feed
from tillhouse.sources.warehouse import Warehouse


class Report(NamedTuple):
    """A report's builder, the dimensions passed to it after the sales table, and its reconciliation column."""

    build: Callable[..., DataFrame]
    dimensions: tuple[Table, ...]
    control_column: str


REPORTS = {
    "sales_overview": Report(business.sales_overview, (), "gross_revenue"),
    "category_brand_performance": Report(
        business.category_brand_performance, (PRODUCTS,), "total_revenue"
    ),
    "geographic_performance": Report(
        business.geographic_performance, (CUSTOMERS,), "total_revenue"
    ),
    "cohort_retention": Report(business.cohort_retention, (), "active_customer_count"),
    "shipping_performance": Report(
        business.shipping_performance, (SHIPPING,), "total_shipments"
    ),
    "payment_performance": Report(
        business.payment_performance, (PAYMENTS,), "transaction_revenue"
    ),
}


def save_reports(
    spark: SparkSession, location: str, output_dir: str | None = None
) -> dict[str, DataFrame]:
    """Build all reports from one warehouse snapshot, overwrite their CSV exports, and read them back.

    ``output_dir`` defaults to the warehouse's ``reports`` folder.
    """
    warehouse = Warehouse.open(spark, location)
    sales_df = warehouse.table(SALES)
    builders = {
        name: partial(report.build, sales_df, *map(warehouse.table, report.dimensions))
        for name, report in REPORTS.items()
    }
    return save_all_csv(spark, builders, output_dir or warehouse.reports_folder)


def compute_control_totals(reports: Tables) -> DataFrame:
    """Return each report's row count and control total. Revenue totals reconcile unless sales lack a dimension row."""
    return union_all(
        report_df.select(
            F.lit(name).alias("report"),
            F.count("*").alias("row_count"),
            sum_money(REPORTS[name].control_column).alias("control_total"),
        )
        for name, report_df in reports.items()
    )


def daily_run(
    spark: SparkSession,
    source: str,
    location: str,
    rules: BusinessRules,
    feed: FeedFormat = FeedFormat.LINES,
    one_batch: bool = False,
) -> dict[str, DataFrame]:
    """Run the daily job: check that the input exists, merge it into the warehouse, and refresh the reports.

    Any failure raises and skips the remaining steps. The job is idempotent, so it is safe to retry.
    """
    with scratch_scope(spark):
        load_lines(
            read_feed(spark, source, feed),
            Warehouse.open(spark, location),
            rules,
            one_batch,
        )
    return save_reports(spark, location)


def run_clean_pipeline(
    spark: SparkSession,
    source: str,
    location: str,
    rules: BusinessRules,
    feed: FeedFormat = FeedFormat.LINES,
) -> dict[str, DataFrame]:
    """Clean and export the raw lines, load the export into a new warehouse, and save the reports."""
    save_cleaned(read_feed(spark, source, feed), location)
    load_lines(
        read_feed(spark, f"{location}/{CLEANED_LINES}", FeedFormat.CLEANED),
        Warehouse.empty(spark, location),
        rules,
    )
    return save_reports(spark, location)
