"""Data quality monitoring for streamed invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.numbers import rate
from tillhouse.quality.validation import (
    BUSINESS_RULES,
    failures,
    get_rejected_lines,
    with_loadable_flag,
)
from tillhouse.settings import BusinessRules
from tillhouse.sources.csv_files import CSV_DIALECT
from tillhouse.sources.editions import Snapshot
from tillhouse.streaming.running import start

_FAILURE_COUNTS = "failure_counts"
_FAILURE_COUNTS_SCHEMA = "received_date date, rule_name string, total_lines bigint, failed_lines bigint, failure_rate decimal(5,2)"


def start_quarantine_stream(
    lines: DataFrame, location: str, rules: BusinessRules, interval: str | None = None
) -> StreamingQuery:
    """Append rejected lines to ``<location>/quarantine`` as CSV, with exactly-once semantics for Spark readers."""
    rejected_lines = get_rejected_lines(with_loadable_flag(lines, rules), rules)
    writer = rejected_lines.writeStream.format("csv").options(
        **CSV_DIALECT, path=f"{location}/quarantine"
    )
    return start(writer, location, "quarantine", interval)


def start_failure_counts_stream(
    lines: DataFrame, location: str, rules: BusinessRules, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that counts failures per rule and received date. Its state is one row per day."""
    failure_conditions = {name: failures(rules)[name] for name in BUSINESS_RULES} | {
        "not_loadable": ~F.col("loadable")
    }
    daily_counts = (
        with_loadable_flag(lines, rules)
        .groupBy(F.col("received_at").cast("date").alias("received_date"))
        .agg(
            F.count("*").alias("total_lines"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in failure_conditions.items()
            ),
        )
    )

    def publish_counts(batch_df: DataFrame, _batch_id: int) -> None:
        counts = batch_df.unpivot(
            ["received_date", "total_lines"],
            list(failure_conditions),
            "rule_name",
            "failed_lines",
        )
        snapshot = Snapshot(batch_df.sparkSession, location)
        snapshot.write(
            _FAILURE_COUNTS,
            counts.withColumn(
                "failure_rate", rate(F.col("failed_lines"), F.col("total_lines"))
            ),
        )
        snapshot.publish()

    return start(
        daily_counts.writeStream.outputMode("complete").foreachBatch(publish_counts),
        location,
        _FAILURE_COUNTS,
        interval,
    )


def failure_counts(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest counts published by ``start_failure_counts_stream``."""
    return Snapshot(spark, location).scan(_FAILURE_COUNTS, _FAILURE_COUNTS_SCHEMA)
