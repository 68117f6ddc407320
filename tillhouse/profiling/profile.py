"""Profiling statistics for raw tables, exact unless noted. NaN and infinite values are treated as null."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import total
from tillhouse.operators.frames import nullify_non_finite, with_placeholder_rows
from tillhouse.operators.ranking import SortedCounts, with_row_number

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def first_lines(lines_df: DataFrame, how_many: int = 5) -> DataFrame:
    """Return the first ``how_many`` lines of each batch, numbered by ``line_no``.

    Spark applies the limit in every task before the shuffle, so no task has to collect an entire batch.
    """
    batch_window = Window.partitionBy("batch_no").orderBy("line_id")
    return lines_df.withColumn("line_no", F.row_number().over(batch_window)).filter(
        F.col("line_no") <= how_many
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the data type and the row, null, distinct and negative counts of each string or numeric column.

    All columns are counted in one aggregation by column and value, which distributes evenly across
    the cluster regardless of cardinality.
    """
    dtypes = dict(df.dtypes)
    stack_args = ", ".join(
        (
            f"'{name}', {name}, double(NULL)"
            if dtype == "string"
            else f"'{name}', string(NULL), double({name})"
        )
        for name, dtype in dtypes.items()
    )
    unpivoted_df = nullify_non_finite(
        df.selectExpr(
            f"stack({len(dtypes)}, {stack_args}) AS (column_name, text, number)"
        )
    )
    counts_df = unpivoted_df.groupBy("column_name", "text", "number").agg(
        F.count("*").alias("rows")
    )

    row_count = F.col("rows")
    is_not_null = F.isnotnull("text") | F.isnotnull("number")
    data_type = F.map_from_arrays(F.lit(list(dtypes)), F.lit(list(dtypes.values())))[
        F.col("column_name")
    ]
    return (
        with_placeholder_rows(counts_df, "column_name", list(dtypes))
        .groupBy("column_name")
        .agg(
            data_type.alias("data_type"),
            total(row_count).alias("row_count"),
            total(F.when(is_not_null, row_count)).alias("non_null_count"),
            total(F.when(~is_not_null, row_count)).alias("null_count"),
            F.count_if(is_not_null).alias("distinct_count"),
            F.when(
                data_type != "string", total(F.when(F.col("number") < 0, row_count))
            ).alias("negative_count"),
        )
    )


def _unpivot_numeric_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Cast ``columns`` to double and unpivot them into ``column_name`` and ``number``, retaining the ``keep`` columns."""
    numeric_df = df.selectExpr(
        *keep, *(f"double({name}) AS {name}" for name in columns)
    )
    return nullify_non_finite(
        numeric_df.unpivot(list(keep), list(columns), "column_name", "number")
    )


def count_duplicates(df: DataFrame, ignored_col: str) -> DataFrame:
    """Count duplicate rows, both across all columns and excluding ``ignored_col``.

    The second aggregation reuses the result of the first, so the table is scanned once.
    """
    key_columns = [name for name in df.columns if name != ignored_col]
    exact_counts_df = (
        nullify_non_finite(df)
        .groupBy(*key_columns, ignored_col)
        .agg(F.count("*").alias("copies"))
    )
    key_counts_df = exact_counts_df.groupBy(*key_columns).agg(
        F.sum("copies").alias("rows"),
        F.count("*").alias("variants"),
        F.count_if(F.col("copies") > 1).alias("repeated_variants"),
        F.max("copies").alias("largest_variant"),
    )

    def build_summary(
        scope: str,
        group_count: Column,
        duplicate_group_count: Column,
        group_size_col: str,
    ) -> Column:
        return F.struct(
            F.lit(scope).alias("scope"),
            total("rows").alias("total_lines"),
            (total("rows") - group_count).alias("duplicate_lines"),
            duplicate_group_count.alias("repeated_groups"),
            F.coalesce(F.max(group_size_col), F.lit(0)).alias("largest_group"),
        )

    summaries = F.array(
        build_summary(
            "all_columns",
            total("variants"),
            total("repeated_variants"),
            "largest_variant",
        ),
        build_summary(
            f"without_{ignored_col}",
            F.count("*"),
            F.count_if(F.col("rows") > 1),
            "rows",
        ),
    )
    return key_counts_df.select(F.inline(summaries))


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact interpolated quartiles of numeric columns.

    Values stay distributed, whereas Spark's exact ``percentile`` collects a column's values in one task.
    """
    unpivoted_df = _unpivot_numeric_columns(df, columns).dropna()
    stats_df = (
        with_placeholder_rows(unpivoted_df, "column_name", columns)
        .groupBy("column_name")
        .agg(
            F.count("number").alias("value_count"),
            F.mean("number").alias("mean"),
            F.stddev_samp("number").alias("std_dev"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
        )
    )

    def get_quantile_rank(
        round_func: Callable[[Column], Column], quantile: float, size: Column
    ) -> Column:
        return round_func((size - 1) * quantile) + 1

    positions = {
        f"{name}_{bound}": partial(get_quantile_rank, round_func, quantile)
        for name, quantile in QUARTILES.items()
        for bound, round_func in (("below", F.floor), ("above", F.ceil))
    }
    sorted_counts = SortedCounts(
        unpivoted_df.groupBy("column_name", "number").count(), ["column_name"], "number"
    )
    quartile_exprs = (
        f"{name}_below + ({name}_above - {name}_below) * ((value_count - 1) * {quantile}D % 1) AS {name}"
        for name, quantile in QUARTILES.items()
    )
    return stats_df.join(
        sorted_counts.values_at(positions), "column_name", "left"
    ).selectExpr(
        "column_name",
        "value_count",
        "mean",
        "std_dev",
        "min_value",
        *quartile_exprs,
        "max_value",
    )


def estimate_quantiles(
    lines_df: DataFrame, columns: Sequence[str], accuracy: int = 10_000
) -> DataFrame:
    """Estimate quartiles and the 99th percentile per batch in a single scan, using mergeable sketches.

    Each estimate is an actual column value with a relative rank error of at most ``1 / accuracy``.
    """
    quantiles = {**QUARTILES, "q99": 0.99}
    estimates_df = (
        _unpivot_numeric_columns(lines_df, columns, keep=["batch_no"])
        .groupBy("batch_no", "column_name")
        .agg(
            F.count("number").alias("value_count"),
            F.percentile_approx("number", list(quantiles.values()), accuracy).alias(
                "estimates"
            ),
        )
    )
    quantile_exprs = (
        f"estimates[{index}] AS {name}" for index, name in enumerate(quantiles)
    )
    return estimates_df.selectExpr(
        "batch_no", "column_name", "value_count", *quantile_exprs
    )


def value_frequencies(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count occurrences of each value in string columns, including null, and rank the values by first appearance."""
    value_groups = lines_df.unpivot(
        "line_id", list(columns), "column_name", "raw_value"
    ).groupBy("column_name", "raw_value")
    counts_df = value_groups.agg(
        F.count("*").alias("line_count"), F.min("line_id").alias("first_line_id")
    )
    ranked_df = with_row_number(
        counts_df, ["column_name"], ["first_line_id"], "first_seen_rank"
    )
    return ranked_df.select(
        "column_name", "first_seen_rank", "raw_value", "line_count", "first_line_id"
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count rows per non-null value of ``column``, most frequent first."""
    counts_df = (
        df.dropna(subset=column).groupBy(column).agg(F.count("*").alias("line_count"))
    )
    return counts_df.orderBy(F.desc("line_count"), column)
