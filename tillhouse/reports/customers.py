"""Customer analytics: cohorts, monthly activity and RFM scores.

Sales are aggregated to one row per customer and month before any window function. This limits skew,
as even the busiest account contributes at most one row per month to a task.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_index, month_start
from tillhouse.operators.frames import fill_missing_periods
from tillhouse.operators.ranking import SortedCounts
from tillhouse.runtime import materialize

SCORE_LEVELS = 5


def active_months(sales: DataFrame) -> DataFrame:
    """Return one row per customer and ``activity_month`` with a purchase."""
    return sales.select(
        "customer_id", month_start("sale_date").alias("activity_month")
    ).distinct()


def _with_cohort(activity: DataFrame) -> DataFrame:
    with_cohort_month = activity.withColumn(
        "cohort_month", F.min("activity_month").over(Window.partitionBy("customer_id"))
    )
    return with_cohort_month.withColumn(
        "period_index", month_index("activity_month") - month_index("cohort_month")
    )


def retention_counts(activity: DataFrame) -> DataFrame:
    """Count active customers by cohort and months since first purchase, given the output of ``active_months``."""
    return (
        _with_cohort(activity)
        .groupBy("cohort_month", "period_index")
        .count()
        .selectExpr(
            "date_format(cohort_month, 'yyyy-MM') AS cohort",
            "period_index AS retention_period_month",
            "count AS active_customer_count",
        )
    )


def with_cohort_size(counts: DataFrame) -> DataFrame:
    """Add ``cohort_size`` to ``retention_counts``: the max count, since all members are active in the first month."""
    return counts.withColumn(
        "cohort_size", F.max("active_customer_count").over(Window.partitionBy("cohort"))
    )


def cohorts(sales: DataFrame) -> DataFrame:
    """Return each customer's first purchase date, cohort month and cohort size."""
    first_purchases = sales.groupBy("customer_id").agg(
        F.min("sale_date").alias("first_sale_date")
    )
    members = first_purchases.withColumn("cohort_month", month_start("first_sale_date"))
    cohort_sizes = members.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    # cohort_sizes has one row per calendar month, so it is always small enough to broadcast.
    return members.join(F.broadcast(cohort_sizes), "cohort_month").select(
        *members.columns, "cohort_size"
    )


def monthly_activity(sales: DataFrame) -> DataFrame:
    """Return orders and revenue per customer and month, with the number of months since first purchase."""
    monthly_totals = sales.groupBy(
        "customer_id", month_start("sale_date").alias("activity_month")
    ).agg(
        F.count_distinct("order_id").alias("order_count"),
        F.sum("total_sale_amount").alias("revenue"),
    )
    return _with_cohort(monthly_totals).select(
        "customer_id", "activity_month", "period_index", "order_count", "revenue"
    )


def monthly_customer_lifecycle(sales: DataFrame) -> DataFrame:
    """Count active (new, retained and reactivated) and lapsed customers per calendar month."""
    month = month_index("activity_month")
    months_since_previous = month - F.lag(month).over(
        Window.partitionBy("customer_id").orderBy("activity_month")
    )
    monthly_counts = (
        active_months(sales)
        .withColumn("pause", months_since_previous)
        .groupBy("activity_month")
        .agg(
            F.count("*").alias("active_customers"),
            F.count_if(F.isnull("pause")).alias("new_customers"),
            F.count_if(F.col("pause") == 1).alias("retained_customers"),
            F.count_if(F.col("pause") > 1).alias("returning_customers"),
        )
    )
    previous_active = F.lag("active_customers", default=0).over(
        Window.orderBy("activity_month")
    )
    filled = fill_missing_periods(monthly_counts, "activity_month", "month").fillna(0)
    return filled.withColumn(
        "lapsed_customers", previous_active - F.col("retained_customers")
    )


def rfm_metrics(sales: DataFrame) -> DataFrame:
    """Return each customer's recency (days from their last sale to the latest sale overall), order count and spend."""
    totals = sales.groupBy("customer_id").agg(
        F.max("sale_date").alias("last_sale"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum("total_sale_amount").alias("total_spend"),
    )
    totals = materialize(totals, "customers")
    recency = F.datediff(totals.select(F.max("last_sale")).scalar(), "last_sale")
    return totals.select(
        "customer_id", recency.alias("recency_days"), "order_count", "total_spend"
    )


def rfm_scores(sales: DataFrame) -> DataFrame:
    """Score each customer's recency, frequency and spend from 1 to 5; ties get the same score.

    A customer gains a point for each full quintile of customers ranked strictly lower. This is equivalent
    to exceeding that quintile's upper bound, so twelve exact cut points replace three global sorts.
    """
    customers = rfm_metrics(sales)
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("order_count"),
        "spend_score": F.col("total_spend"),
    }

    def get_cut_position(level: int, size: Column) -> Column:
        return F.ceil(size * level / SCORE_LEVELS)

    unpivoted = customers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    positions = {
        f"cut_{level}": partial(get_cut_position, level)
        for level in range(1, SCORE_LEVELS)
    }
    quantiles = SortedCounts(
        unpivoted.groupBy("score", "merit").count(), ["score"], "merit"
    ).values_at(positions)
    cut_points = {score: points for score, *points in quantiles.collect()}
    scores = {
        score: sum(
            (
                (metric > cut_point).cast("int")
                for cut_point in cut_points.get(score, ())
            ),
            start=F.lit(1),
        )
        for score, metric in metrics.items()
    }
    return customers.withColumns(scores)
