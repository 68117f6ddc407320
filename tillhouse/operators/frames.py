"""DataFrame reshaping helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import finite_or_null


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    return df.withColumns(
        {
            name: finite_or_null(F.col(name))
            for name, dtype in df.dtypes
            if dtype == "double"
        }
    )


def with_placeholder_rows(
    df: DataFrame, column: str, labels: Sequence[str]
) -> DataFrame:
    """Add one otherwise null row per label, so that grouping by ``column`` includes labels with no data."""
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(labels))).alias(column)
    )
    return union_all([df, placeholders])


def with_grand_total(df: DataFrame, column: str, output_column: str) -> DataFrame:
    """Add the sum of ``column`` over all rows, avoiding the single-partition shuffle of ``OVER ()``."""
    return df.withColumn(output_column, df.select(F.sum(column)).scalar())


def fill_missing_periods(totals: DataFrame, period_column: str, unit: str) -> DataFrame:
    """Add a null row for each ``"day"`` or ``"month"`` missing between the first and last period.

    ``totals`` has one row per period, so the date range bounds the size of the unpartitioned window.
    """
    step = F.expr(f"INTERVAL 1 {unit}")
    start = F.col(period_column)
    end = F.coalesce(
        (F.lead(start).over(Window.orderBy(start)) - step).cast("date"), start
    )
    date_ranges = totals.withColumn("_until", end)
    periods = date_ranges.withColumn(
        "_period", F.explode(F.sequence(start, F.col("_until"), step))
    )
    is_original_row = F.col("_period") == start
    measures = [
        F.when(is_original_row, F.col(name)).alias(name)
        for name in totals.columns
        if name != period_column
    ]
    return periods.select(F.col("_period").alias(period_column), *measures)
