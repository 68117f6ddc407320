"""Cohort retention, updated incrementally from a stream of invoice lines.

The state is the set of months in which each customer made a purchase. Each micro-batch adds the new months,
retracts the affected customers from the counts, and adds them back using their full history.
A late-arriving sale can thus move its customer to an earlier cohort, and replaying a micro-batch is idempotent.
The state is hash-bucketed by customer id, and a micro-batch reads only its customers' buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.modelling.sale_lines import build_sale_lines
from tillhouse.reports.customers import (
    active_months,
    retention_counts,
    with_cohort_size,
)
from tillhouse.runtime import cached, run_concurrently
from tillhouse.schemas import Field
from tillhouse.settings import BusinessRules
from tillhouse.sources.editions import Snapshot, PartitionSpec
from tillhouse.streaming.running import RunningTotals, start

_ACTIVITY = "activity"
_ACTIVITY_SCHEMA = "customer_id string, activity_month date"
_RETENTION = RunningTotals(
    "cohort_activity",
    keys=(Field("cohort", "string"), Field("retention_period_month", "int")),
    sums=(Field("active_customer_count", "bigint"),),
)


def start_cohort_activity_stream(
    lines: DataFrame,
    history_df: DataFrame,
    location: str,
    rules: BusinessRules,
    interval: str | None = None,
    num_buckets: int = 32,
) -> StreamingQuery:
    """Start a stream that counts active customers per cohort and month, bootstrapped from the sales in ``history_df``.

    ``num_buckets`` is fixed on the first run. Use one bucket per few hundred megabytes of expected state.
    """
    root = f"{location}/{_RETENTION.name}"
    if not (snapshot := Snapshot(history_df.sparkSession, root)).number:
        snapshot.notes["buckets"] = num_buckets
        _add_activity(history_df, snapshot)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        _add_activity(batch_df, Snapshot(batch_df.sparkSession, root))

    purchases = build_sale_lines(lines, rules).select("customer_id", "sale_date")
    return start(
        purchases.writeStream.foreachBatch(process_batch),
        location,
        _RETENTION.name,
        interval,
    )


def cohort_activity(spark: SparkSession, location: str) -> DataFrame:
    """Read the current output of ``start_cohort_activity_stream``."""
    retention_df = with_cohort_size(
        _RETENTION.scan(Snapshot(spark, f"{location}/{_RETENTION.name}"))
    )
    return retention_df.select(
        "cohort", "retention_period_month", "cohort_size", "active_customer_count"
    )


def _add_activity(purchases: DataFrame, snapshot: Snapshot) -> None:
    bucket_spec = PartitionSpec(
        "bucket", f"pmod(hash(customer_id), {snapshot.notes['buckets']})", "customer_id"
    )

    def read_customer_history(incoming_df: DataFrame) -> DataFrame:
        return snapshot.scan(
            _ACTIVITY, _ACTIVITY_SCHEMA, bucket_spec.parts_in(incoming_df)
        ).join(incoming_df, "customer_id", "semi")

    with cached(active_months(purchases)) as incoming_df, cached(
        read_customer_history(incoming_df)
    ) as existing_df:
        new_df = incoming_df.join(existing_df, incoming_df.columns, "anti")
        retractions = retention_counts(existing_df).withColumn(
            "active_customer_count", -F.col("active_customer_count")
        )
        steps = [
            lambda: snapshot.write_parts(_ACTIVITY, new_df, by=bucket_spec),
            lambda: _RETENTION.add(
                snapshot,
                retention_counts(existing_df.unionByName(new_df)).unionByName(
                    retractions
                ),
            ),
        ]
        run_concurrently(snapshot.spark, steps)
    snapshot.publish()
