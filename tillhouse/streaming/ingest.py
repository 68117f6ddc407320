"""Streaming ingestion from a watched folder into the warehouse and its reports."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.plans.journal import journal, rebuild
from tillhouse.plans.load import Load
from tillhouse.plans.reporting import save_reports
from tillhouse.runtime import scratch_scope
from tillhouse.settings import BusinessRules
from tillhouse.sources.feeds import FILES_PER_TRIGGER, FeedFormat, stream_feed
from tillhouse.sources.records import list_landed_files
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.running import start

log = logging.getLogger(__name__)


def watch_folder(
    spark: SparkSession,
    source_dir: str,
    location: str,
    rules: BusinessRules,
    feed_format: FeedFormat = FeedFormat.LINES,
    interval: str | None = None,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Load each new file in ``source_dir`` into the warehouse at ``location`` once, then refresh the reports.

    The final tables match a single ordered load, regardless of file arrival order or stream restarts.
    An interrupted micro-batch is retried idempotently. Add each file by renaming it into the directory.
    Each file name is processed only once, and a warning is logged at startup for CSV files modified since
    they were loaded. Use ``intake.take_drops`` for producers that reuse file names.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        session = batch_df.sparkSession
        with scratch_scope(session):
            lines = feed_format.to_lines(batch_df).withColumn(
                "trigger_no", F.lit(batch_id)
            )
            _load_in_order(lines, Warehouse.open(session, location), rules)
            save_reports(session, location)

    source_stream = stream_feed(spark, source_dir, feed_format, files_per_trigger)
    if feed_format is FeedFormat.CSV:
        for row in find_modified_files(
            Warehouse.open(spark, location), source_dir
        ).toLocalIterator():
            log.warning(
                "%s has changed since it was loaded, and is not loaded again",
                row.file_name,
            )
    return start(
        source_stream.writeStream.foreachBatch(process_batch),
        location,
        "ingest",
        interval,
    )


def find_modified_files(warehouse: Warehouse, source_dir: str) -> DataFrame:
    """Return the CSV files in ``source_dir`` that are newer than their lines in the warehouse's journal."""
    loaded_files = (
        journal(warehouse)
        .groupBy("delivery_file")
        .max("delivery_no")
        .toDF("file_name", "as_of")
    )
    return (
        list_landed_files(warehouse.spark, source_dir)
        .join(loaded_files, "file_name")
        .filter("landed_at > as_of")
        .select("file_name")
    )


def _load_in_order(
    lines: DataFrame, warehouse: Warehouse, rules: BusinessRules
) -> None:
    """Merge in-order deliveries, or rebuild the affected rows if any delivery arrives late.

    Micro-batches share one load number until another job publishes between them.
    """
    progress = warehouse.notes.get("watcher", {})
    if progress.get("edition") != warehouse.number:
        progress = {"load_no": warehouse.number + 1, "newest": []}
    load = Load.begin(lines, warehouse, rules, load_no=progress["load_no"])

    delivery_key = F.struct("delivery_no", "delivery_file")
    min_key, max_key = (
        list(key or ())
        for key in load.sales.select(F.min(delivery_key), F.max(delivery_key)).first()
    )
    is_late = bool(min_key) and min_key <= progress["newest"]
    warehouse.notes["watcher"] = progress | {
        "edition": warehouse.number + 1,
        "newest": max(max_key, progress["newest"]),
    }
    load.publish(
        partial(rebuild, warehouse, load.sales, load.rules) if is_late else load.merge
    )
