"""Command-line interface. Every command exits with status 0 on success and 1 on failure, for use by schedulers."""

from __future__ import annotations

import csv
import logging
import os
import sys
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog import get_dataset_queries
from tillhouse.plans import export, load, reporting, revisions, staged
from tillhouse.profiling.cleaning import save_cleaned
from tillhouse.profiling.report import save_profile
from tillhouse.quality.suite import QualityError, require_quality
from tillhouse.reports.dashboard import save_extract
from tillhouse.runtime import start_session
from tillhouse.schemas import STAGED_TABLES
from tillhouse.settings import BusinessRules
from tillhouse.sources.csv_files import save_csv
from tillhouse.sources.database import Database, ExportError
from tillhouse.sources.dataset import read_tables
from tillhouse.sources.feeds import FeedFormat, read_feed
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.ingest import watch_folder
from tillhouse.streaming.intake import take_drops

log = logging.getLogger("tillhouse")


def _build_rules(options: Namespace) -> BusinessRules:
    return BusinessRules(today=options.today, match_case=not options.ignore_case)


def _build_database(options: Namespace) -> Database:
    password = options.password_variable and os.environ[options.password_variable]
    credentials = {
        name: value
        for name, value in (("user", options.user), ("password", password))
        if value
    }
    return Database(options.url, credentials)


def _print_csv(df: DataFrame) -> None:
    """Write every row to standard output as CSV, one partition at a time."""
    writer = csv.writer(sys.stdout, lineterminator="\n")
    writer.writerow(df.columns)
    writer.writerows(df.toLocalIterator())


def _profile(spark: SparkSession, options: Namespace) -> None:
    """Profile raw invoice lines and save the results."""
    _print_csv(
        save_profile(read_feed(spark, options.input, options.feed), options.output)[
            "columns"
        ]
    )


def _clean(spark: SparkSession, options: Namespace) -> None:
    """Save cleaned invoice lines, ready to be loaded with --feed cleaned."""
    save_cleaned(read_feed(spark, options.input, options.feed), options.output)


def _init(spark: SparkSession, options: Namespace) -> None:
    """Create or replace the six warehouse tables, either empty or imported from a dataset."""
    if options.from_dataset:
        Warehouse.imported(spark, options.from_dataset, options.warehouse)
    else:
        Warehouse.empty(spark, options.warehouse).publish()


def _load(spark: SparkSession, options: Namespace) -> None:
    """Validate invoice lines, quarantine invalid ones and merge the rest into the warehouse."""
    load.incremental_load(
        spark, options.input, options.warehouse, _build_rules(options), options.feed
    ).show()


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill historical batches and save the sales overview as of each batch."""
    history_df = load.backfill(
        spark, options.input, options.warehouse, _build_rules(options), options.feed
    )
    save_csv(history_df.orderBy("batch_no"), options.output, "overview_by_batch")


def _daily(spark: SparkSession, options: Namespace) -> None:
    """Check that input has landed, load it and refresh the warehouse's reports."""
    reporting.daily_run(
        spark, options.input, options.warehouse, _build_rules(options), options.feed
    )


def _watch(spark: SparkSession, options: Namespace) -> None:
    """Ingest each new file in a landing folder once and refresh the warehouse's reports."""
    query = watch_folder(
        spark,
        options.input,
        options.warehouse,
        _build_rules(options),
        options.feed,
        options.every,
    )
    query.awaitTermination()


def _intake(spark: SparkSession, options: Namespace) -> None:
    """Move each CSV file out of a landing folder and load it, even if its file name was used before."""
    while True:
        log.info(
            "Took %d files",
            take_drops(spark, options.input, options.warehouse, _build_rules(options)),
        )
        if options.poll_seconds is None:
            return
        time.sleep(options.poll_seconds)


def _replay(spark: SparkSession, options: Namespace) -> None:
    """Repair the quarantined lines and load those that now pass validation."""
    warehouse = Warehouse.open(spark, options.warehouse)
    replayed_df = revisions.replay_quarantine(
        warehouse, _build_rules(options), options.quarantine
    )
    replayed_df.groupBy("outcome").count().show()


def _withdraw(spark: SparkSession, options: Namespace) -> None:
    """Roll back previously loaded batches or files."""
    warehouse = Warehouse.open(spark, options.warehouse)
    rollback_df = revisions.roll_back_deliveries(
        warehouse, _build_rules(options), options.batches, options.files
    )
    rollback_df.groupBy("outcome").count().show()


def _merge_staged(spark: SparkSession, options: Namespace) -> None:
    """Merge the valid rows of a dataset's staged batch into the warehouse."""
    merged_df = staged.merge_staged(
        read_tables(spark, options.dataset, STAGED_TABLES),
        Warehouse.open(spark, options.warehouse),
    )
    merged_df.groupBy("outcome").count().show()


def _check(spark: SparkSession, options: Namespace) -> None:
    """Run the data quality checks and fail on any violation."""
    require_quality(
        Warehouse.open(spark, options.warehouse).tables(),
        BusinessRules(today=options.today),
    )
    log.info("All quality checks passed")


def _settle(spark: SparkSession, options: Namespace) -> None:
    """Finalize all loaded batches, making their journal obsolete."""
    warehouse = Warehouse.open(spark, options.warehouse)
    warehouse.settle()
    warehouse.publish()


def _obsolete(spark: SparkSession, options: Namespace) -> None:
    """List the table folders that the current snapshot no longer references. Nothing is deleted."""
    for folder in Warehouse.open(spark, options.warehouse).obsolete_folders():
        print(folder)


def _report(spark: SparkSession, options: Namespace) -> None:
    """Save the six reports and show their control totals."""
    reporting.compute_control_totals(
        reporting.save_reports(spark, options.warehouse, options.output)
    ).show(truncate=False)


def _extract(spark: SparkSession, options: Namespace) -> None:
    """Save the star schema as one denormalized table for a dashboard."""
    save_extract(Warehouse.open(spark, options.warehouse).tables(), options.output)


def _export(spark: SparkSession, options: Namespace) -> None:
    """Export the six warehouse tables to a relational database and verify them."""
    export.export_tables(
        Warehouse.open(spark, options.warehouse).tables(), _build_database(options)
    ).show(truncate=False)


def _load_database(spark: SparkSession, options: Namespace) -> None:
    """Validate invoice lines, merge them into a relational database with key constraints and write rejects to --output."""
    export.load_database(
        spark,
        options.input,
        _build_database(options),
        options.output,
        _build_rules(options),
        options.feed,
    )


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run a Spark SQL statement on the six warehouse tables and print the full result or save it under --output."""
    Warehouse.open(spark, options.warehouse).create_views()
    if options.output:
        save_csv(spark.sql(options.statement), options.output, "result")
    else:
        _print_csv(spark.sql(options.statement))


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a dataset query and save its result."""
    save_csv(
        get_dataset_queries()[options.name](spark, options.dataset),
        options.output,
        options.name,
    )
    log.info("Saved %s/%s", options.output, options.name)


_OPTIONS = {
    "--input": {"required": True, "help": "file or folder of invoice lines"},
    "--feed": {
        "type": FeedFormat,
        "default": FeedFormat.CSV,
        "help": f"one of {', '.join(feed.value for feed in FeedFormat)}",
    },
    "--warehouse": {"required": True, "help": "location of the warehouse"},
    "--output": {
        "required": True,
        "help": "folder in which each result gets a folder of its own",
    },
    "--dataset": {"required": True, "help": "folder of <table>.parquet"},
    "--from-dataset": {"help": "folder of <table>.parquet"},
    "--today": {
        "type": date.fromisoformat,
        "help": "last acceptable sale date (default: the current date)",
    },
    "--ignore-case": {
        "action": "store_true",
        "help": "match carriers and providers in any capitalisation",
    },
    "--every": {
        "help": "keep watching at an interval such as '1 minute', instead of ending once caught up"
    },
    "--poll-seconds": {
        "type": float,
        "help": "keep looking for files at this interval, instead of ending",
    },
    "--quarantine": {"help": "folder of rejected lines (default: the warehouse's own)"},
    "--batches": {
        "type": int,
        "nargs": "+",
        "default": (),
        "help": "batch numbers of typed lines",
    },
    "--files": {"nargs": "+", "default": (), "help": "names of CSV files"},
    "--url": {"required": True, "help": "JDBC URL of the database"},
    "--user": {"help": "database user"},
    "--password-variable": {
        "help": "name of the environment variable that holds the password"
    },
    "statement": {"help": "a Spark SQL query"},
    "name": {
        "choices": sorted(get_dataset_queries()),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
}
_LOAD_OPTIONS = ("--input", "--feed", "--warehouse", "--today", "--ignore-case")
_CONNECTION_OPTIONS = ("--url", "--user", "--password-variable")
# Square brackets mark a normally required option as optional for that command.
_COMMANDS = {
    "profile": (_profile, "--input", "--feed", "--output"),
    "clean": (_clean, "--input", "--feed", "--output"),
    "init": (_init, "--warehouse", "--from-dataset"),
    "load": (_load, *_LOAD_OPTIONS),
    "backfill": (_backfill, *_LOAD_OPTIONS, "--output"),
    "daily": (_daily, *_LOAD_OPTIONS),
    "watch": (_watch, *_LOAD_OPTIONS, "--every"),
    "intake": (
        _intake,
        "--input",
        "--warehouse",
        "--today",
        "--ignore-case",
        "--poll-seconds",
    ),
    "replay": (_replay, "--warehouse", "--quarantine", "--today", "--ignore-case"),
    "withdraw": (
        _withdraw,
        "--warehouse",
        "--batches",
        "--files",
        "--today",
        "--ignore-case",
    ),
    "merge-staged": (_merge_staged, "--dataset", "--warehouse"),
    "check": (_check, "--warehouse", "--today"),
    "settle": (_settle, "--warehouse"),
    "obsolete": (_obsolete, "--warehouse"),
    "report": (_report, "--warehouse", "--output"),
    "extract": (_extract, "--warehouse", "--output"),
    "export": (_export, "--warehouse", *_CONNECTION_OPTIONS),
    "load-database": (
        _load_database,
        "--input",
        "--feed",
        "--output",
        "--today",
        "--ignore-case",
        *_CONNECTION_OPTIONS,
    ),
    "sql": (_sql, "--warehouse", "[--output]", "statement"),
    "query": (_query, "name", "--dataset", "--output"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillhouse",
        description="Load, check and report on a retail sales warehouse.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, *flags) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag in flags:
            option_name = flag.strip("[]")
            subparser.add_argument(
                option_name,
                **_OPTIONS[option_name]
                | ({} if option_name == flag else {"required": False}),
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status. Unexpected errors propagate with their traceback."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.run(start_session(), options)
    except (FileNotFoundError, FileExistsError, QualityError, ExportError) as exc:
        log.error("%s: %s", type(exc).__name__, exc)
        return 1
    return 0
