"""Outlier detection for mistyped prices that pass validation."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_all
from tillhouse.operators.lookup import lookup_join
from tillhouse.runtime import materialize


def find_price_outliers(sales: DataFrame) -> DataFrame:
    """Find sale lines whose price is an outlier for their product, using iterative sigma clipping.

    An outlier differs from the mean by more than three standard deviations and by more than 25%. A large
    outlier inflates the standard deviation and masks smaller ones, so removal repeats until none are
    found. Each iteration uses counts per product and price, and skips products that have converged.
    """
    line_prices = materialize(
        sales.select("line_id", "product_id", "unit_price"), "priced-lines"
    )
    remaining = materialize(
        line_prices.groupBy("product_id", "unit_price").agg(
            F.count("*").alias("lines")
        ),
        "prices",
    )
    iteration_results = []
    for iteration in count(1):
        flagged = materialize(_flag_outliers(remaining), "price-pass")
        iteration_results.append(
            flagged.withColumn("removed_in_round", F.lit(iteration))
        )
        remaining = flagged.filter("NOT settled AND NOT removed").select(
            remaining.columns
        )
        if remaining.isEmpty():
            break

    history = union_all(iteration_results)
    clipped_means = (
        history.filter("settled")
        .groupBy("product_id")
        .agg(F.max("mean").alias("usual_price"))
    )
    outliers = (
        history.filter("removed")
        .select("product_id", "unit_price", "removed_in_round")
        .join(clipped_means, "product_id")
    )
    outlier_lines = lookup_join(
        line_prices, materialize(outliers, "outliers"), ["product_id", "unit_price"]
    )
    return outlier_lines.select(
        "line_id", "product_id", "unit_price", "removed_in_round", "usual_price"
    )


def _flag_outliers(price_counts: DataFrame) -> DataFrame:
    """Run one iteration, flagging outlier prices as ``removed`` and products without outliers as ``settled``."""
    with_cents = price_counts.withColumn(
        "cents", (F.col("unit_price") * 100).cast("decimal(10,0)")
    )
    product_stats = with_cents.groupBy("product_id").agg(
        F.expr("CAST(sum(lines) AS decimal(15,0)) AS n"),
        F.expr("CAST(sum(lines * cents) AS decimal(25,0)) AS total"),
        F.expr("sum(lines * cents * cents) AS squares"),
        F.min("cents").alias("lowest"),
        F.max("cents").alias("highest"),
    )
    moments = product_stats.selectExpr(
        "*",
        "CAST(total div n AS decimal(10,0)) AS centre",
        "total % n AS rest",
        "squares - centre * (total + rest) AS spread",
    )
    return lookup_join(with_cents, moments, "product_id").selectExpr(
        *price_counts.columns,
        f"{_outlier_condition_sql('cents')} AS removed",
        f"NOT ({_outlier_condition_sql('lowest')} OR {_outlier_condition_sql('highest')}) AS settled",
        "double(total) / double(n * 100) AS mean",
    )


def _outlier_condition_sql(cents_column: str) -> str:
    """Build the SQL outlier predicate in integer arithmetic, so a price exactly on a threshold is never flagged.

    The mean is ``centre + rest / n`` and ``spread`` is the sum of squared deviations from ``centre``. With
    d as the deviation from ``centre``, a price is over three standard deviations from the mean when
    (n d - rest)^2 > 9 (n spread - rest^2). Dividing by n keeps every term within 38 digits.
    """
    d = f"({cents_column} - centre)"
    exceeds_three_sigma = f"9 * spread - n * {d} * {d} + 2 * {d} * rest < (10 * rest * rest + n - 1) div n"
    return f"(4 * abs(n * {d} - rest) > total AND {exceeds_three_sigma})"
