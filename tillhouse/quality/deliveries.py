"""Batch quality reports: reject resolution, load reconciliation, late arrivals and misrouted lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.keys import canonical_id
from tillhouse.functions.numbers import sum_money, to_cents
from tillhouse.functions.text import matches_label, strip
from tillhouse.modelling.sale_lines import ARRIVAL_ORDER, build_sale_lines
from tillhouse.operators.frames import union_all
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.merge import collapse
from tillhouse.operators.ranking import with_next_non_null
from tillhouse.quality.validation import loadable_lines, with_loadable_flag
from tillhouse.runtime import materialize
from tillhouse.settings import BusinessRules


def track_reject_resolution(lines: DataFrame, rules: BusinessRules) -> DataFrame:
    """Match each rejected line to the next loadable line for the same order and product.

    The status is ``repaired`` if there is a match and ``open`` otherwise. Rejects without well-formed
    order and product ids are ``untraceable``.
    """
    key_columns = ["order_id", "product_id"]
    validated = with_loadable_flag(lines, rules).select(
        canonical_id(F.col("invoice_no")).alias("order_id"),
        canonical_id(F.col("stock_code")).alias("product_id"),
        "line_id",
        "batch_no",
        "loadable",
    )
    validated = materialize(validated, "verdicts")
    is_traceable = F.isnotnull("order_id") & F.isnotnull("product_id")
    traceable = validated.filter(is_traceable)

    rejected_keys = materialize(
        traceable.filter("NOT loadable").select(key_columns).distinct(), "sought"
    )
    repair_candidate = F.when(F.col("loadable"), F.struct("line_id", "batch_no"))
    matched_lines = lookup_join(
        traceable, rejected_keys, key_columns, "semi"
    ).withColumn("offer", repair_candidate)
    with_repairs = with_next_non_null(
        matched_lines, key_columns, "line_id", "offer", "repair"
    )

    return union_all(
        [with_repairs.filter("NOT loadable"), validated.filter(~is_traceable)]
    ).select(
        "line_id",
        "batch_no",
        F.when(~is_traceable, "untraceable")
        .when(F.isnull("repair"), "open")
        .otherwise("repaired")
        .alias("status"),
        F.col("repair.line_id").alias("repaired_by"),
        F.col("repair.batch_no").alias("repaired_in"),
    )


def reconcile(
    lines: DataFrame, stored_sales: DataFrame, rules: BusinessRules
) -> DataFrame:
    """Return line counts and revenue per batch and outcome, reconciling the input with what a merge loads.

    A line is ``quarantined``, ``superseded`` by a later line for the same sale, or, if it is the latest,
    ``updated`` or ``inserted``. All loadable lines are first counted as superseded and the latest
    ones are then reclassified, so only one row per sale is joined.
    """
    initial_outcome = (
        F.when(F.col("loadable"), "superseded")
        .otherwise("quarantined")
        .alias("outcome")
    )
    initial_totals = (
        with_loadable_flag(lines, rules)
        .groupBy("batch_no", initial_outcome)
        .agg(
            F.count("*").alias("line_count"),
            F.sum(to_cents(F.col("revenue"))).alias("revenue"),
        )
    )
    latest_lines = collapse(
        build_sale_lines(lines, rules),
        ["sale_id"],
        ARRIVAL_ORDER,
        last=["batch_no", "total_sale_amount"],
    )
    upsert_totals = (
        latest_lines.join(
            stored_sales.select("sale_id", F.lit("updated").alias("outcome")),
            "sale_id",
            "left",
        )
        .fillna({"outcome": "inserted"})
        .groupBy("batch_no", "outcome")
        .agg(F.count("*").alias("lines"), F.sum("total_sale_amount").alias("amount"))
    )
    adjustments = upsert_totals.selectExpr(
        "batch_no",
        "stack(2, outcome, lines, amount, 'superseded', -lines, -amount) AS (outcome, line_count, revenue)",
    )
    return (
        initial_totals.unionByName(adjustments)
        .groupBy("batch_no", "outcome")
        .agg(
            F.sum("line_count").alias("line_count"),
            sum_money("revenue").alias("revenue"),
        )
        .filter("line_count > 0")
    )


def measure_lateness(lines: DataFrame, rules: BusinessRules) -> DataFrame:
    """Measure the age on arrival of each batch's loadable sales and the number of months they affect.

    A sale is late if its date precedes the arrival date of any earlier batch.
    """
    batches = lines.groupBy("batch_no").agg(
        F.max("received_at").cast("date").alias("received_on")
    )
    # The unpartitioned window processes only one row per batch.
    prior_batches_window = Window.orderBy("batch_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    cutoffs = batches.select(
        "batch_no", F.max("received_on").over(prior_batches_window).alias("cutoff")
    )

    age = F.datediff(F.col("received_at").cast("date"), "sale_date").alias("age")
    age_counts = (
        loadable_lines(lines, rules)
        .groupBy("batch_no", "sale_date", age)
        .agg(F.count("*").alias("lines"))
    )
    # The percentile and collect_set buffers hold at most one entry per calendar day, regardless of line count.
    return (
        age_counts.join(cutoffs, "batch_no")
        .groupBy("batch_no")
        .agg(
            F.sum("lines").alias("loadable_lines"),
            F.expr("sum(IF(sale_date < cutoff, lines, 0))").alias("late_lines"),
            F.percentile("age", 0.5, F.col("lines")).alias("median_age_days"),
            F.max("age").alias("max_age_days"),
            F.size(F.collect_set(month_start("sale_date")))
            .cast("bigint")
            .alias("months_touched"),
            F.min("sale_date").alias("oldest_sale_date"),
        )
    )


def find_unmatched_spellings(lines: DataFrame, rules: BusinessRules) -> DataFrame:
    """Find countries and payment modes whose carrier or provider lookup fails only due to case or whitespace.

    Such lines pass validation and are silently ``assigned`` the fallback instead of the ``intended`` value.
    """
    carriers = {country: route.shipping_carrier for country, route in rules.routes}
    lookups = {
        "country": (carriers, rules.fallback_route.shipping_carrier),
        "payment_mode": (dict(rules.providers), rules.fallback_provider),
    }
    labels = build_sale_lines(lines, rules).unpivot(
        "total_sale_amount", list(lookups), "column_name", "spelling"
    )
    spellings = labels.groupBy("column_name", "spelling").agg(
        F.count("*").alias("line_count"),
        sum_money("total_sale_amount").alias("revenue"),
    )
    spelling = F.col("spelling")
    mismatch_cases = (
        F.when(
            (F.col("column_name") == column)
            & (F.upper(strip(spelling)) == label.upper())
            & ~matches_label(spelling, label, rules.match_case),
            F.struct(
                F.lit(fallback).alias("assigned"), F.lit(intended).alias("intended")
            ),
        )
        for column, (mapping, fallback) in lookups.items()
        for label, intended in mapping.items()
    )
    unmatched = spellings.withColumn("miss", F.coalesce(*mismatch_cases)).dropna(
        subset="miss"
    )
    return unmatched.select(
        "column_name", "spelling", "miss.*", "line_count", "revenue"
    )
