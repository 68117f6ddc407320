"""Dataset queries that run an end-to-end job and return its output.

The input dataset is never modified. Each job uses a warehouse at ``location`` (by default a new folder
in shared scratch space) that starts empty or as a copy of the dataset's stored tables.
"""

from __future__ import annotations

from collections.abc import Collection
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.lookup import lookup_join
from tillhouse.plans import recovery, reporting, revisions
from tillhouse.runtime import materialize, scratch_folder
from tillhouse.schemas import CUSTOMERS, PRODUCTS, SALES, STAGED_TABLES, STORED_TABLES
from tillhouse.settings import PERIOD_RULES
from tillhouse.sources.dataset import read_tables, table_path
from tillhouse.sources.feeds import FeedFormat, read_feed
from tillhouse.sources.files import require_input
from tillhouse.sources.warehouse import Warehouse


def _prepare_load_paths(
    spark: SparkSession, data_dir: str, location: str | None
) -> tuple[str, str]:
    """Check that the invoice lines exist, copy the stored warehouse, and return the source and warehouse paths."""
    source_path = table_path(data_dir, "invoice_lines")
    require_input(spark, source_path)
    return source_path, Warehouse.copy_of(spark, data_dir, location).root


def daily_load_and_report(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Run the daily load and reports on a copy of the stored warehouse, and return the saved geographic report."""
    reports = reporting.daily_run(
        spark,
        *_prepare_load_paths(spark, data_dir, location),
        PERIOD_RULES,
        one_batch=True,
    )
    return reports["geographic_performance"]


def clean_load_and_report(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Clean the lines, load them into a new warehouse, run the reports, and return the saved shipping report."""
    location = location or scratch_folder(spark, "warehouse")
    reports = reporting.run_clean_pipeline(
        spark, table_path(data_dir, "invoice_lines"), location, PERIOD_RULES
    )
    return reports["shipping_performance"]


def warehouse_load_restart(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Interrupt, restart and replay a load on a warehouse copy, and summarise the published data at each stage."""
    source_path, warehouse_path = _prepare_load_paths(spark, data_dir, location)
    return recovery.run_restart_drill(
        read_feed(spark, source_path), warehouse_path, PERIOD_RULES, one_batch=True
    )


def report_suite_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the six reports for the stored warehouse to ``output_dir`` and return their control totals."""
    return reporting.compute_control_totals(
        reporting.save_reports(
            spark, Warehouse.copy_of(spark, data_dir).root, output_dir
        )
    )
