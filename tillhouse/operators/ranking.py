"""Exact ranks, order statistics and next-row lookups over groups too large for one task.

A window function processes each group in a single task. These operators instead range-partition the
rows, process each partition locally, and combine the results using per-partition summaries. The
partitions are materialized once so that task retries see the same boundaries. Group columns must not be null.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.runtime import materialize


def _partition_by_range(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort rows, adding a partition ID (``_range``) and consecutive IDs within it (``_serial``)."""
    partitioned_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = partitioned_df.withColumns(
        {"_range": F.spark_partition_id(), "_serial": F.monotonically_increasing_id()}
    )
    return materialize(indexed_df, "ranges")


def _compute_range_offsets(
    partitioned_df: DataFrame, group_by: Sequence[str], weight: Column
) -> DataFrame:
    """Sum ``weight`` per group for each partition (``_size``), earlier partitions (``_before``) and overall (``_total``)."""
    sizes_df = partitioned_df.groupBy(*group_by, "_range").agg(
        F.sum(weight).alias("_size"), F.min("_serial").alias("_start")
    )
    group_window = Window.partitionBy(*group_by)
    offset = F.sum("_size").over(group_window.orderBy("_range")) - F.col("_size")
    return sizes_df.withColumns(
        {"_before": offset, "_total": F.sum("_size").over(group_window)}
    )


def with_row_number(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group, like ``row_number``. ``order_by`` must not produce ties."""
    partitioned_df = _partition_by_range(df, [*group_by, *order_by])
    joined_df = partitioned_df.join(
        _compute_range_offsets(partitioned_df, group_by, F.lit(1)),
        [*group_by, "_range"],
    )
    return joined_df.select(
        *df.columns, F.expr("_before + _serial - _start + 1").alias(output_col)
    )


def with_preceding_total(
    df: DataFrame,
    order_by: Sequence[Column | str],
    weight_col: str,
    output_col: str,
    total_col: str,
) -> DataFrame:
    """Add the exclusive running total of ``weight_col`` as ``output_col`` and its grand total as ``total_col``."""
    partitioned_df = _partition_by_range(df, order_by)
    local_sum = F.sum(weight_col).over(
        Window.partitionBy("_range").orderBy("_serial")
    ) - F.col(weight_col)
    joined_df = partitioned_df.join(
        _compute_range_offsets(partitioned_df, [], F.col(weight_col)), "_range"
    )
    return joined_df.select(
        *df.columns,
        (F.col("_before") + local_sum).alias(output_col),
        F.col("_total").alias(total_col),
    )


class SortedCounts:
    """A range-partitioned frequency table for computing exact order statistics per group."""

    def __init__(
        self,
        counts_df: DataFrame,
        group_by: Sequence[str],
        value_col: str,
        count_col: str = "count",
    ):
        self.groups = list(group_by)
        self.value = value_col
        self.count = count_col
        self.rows = _partition_by_range(counts_df, [*group_by, value_col])

    def values_at(
        self, positions: Mapping[str, Callable[[Column], Column]]
    ) -> DataFrame:
        """Return one row per group with the value at each named position in ascending order.

        Each position is a function from the group size to a 1-based rank. Only partitions that
        contain a requested rank are sorted again.
        """
        ranks = {
            name: rank_func(F.col("_total")) for name, rank_func in positions.items()
        }
        offset = F.col("_before")
        count = F.col(self.count)

        def contains_rank(start: Column, size: Column, rank: Column) -> Column:
            return (rank - start).between(1, size)

        offsets_df = _compute_range_offsets(self.rows, self.groups, count)
        target_ranges_df = offsets_df.filter(
            reduce(
                or_,
                (
                    contains_rank(offset, F.col("_size"), rank)
                    for rank in ranks.values()
                ),
            )
        )
        range_window = Window.partitionBy(*self.groups, "_range").orderBy("_serial")
        candidates_df = self.rows.join(target_ranges_df, [*self.groups, "_range"])
        candidates_df = candidates_df.withColumn(
            "_before", offset + F.sum(count).over(range_window) - count
        )
        value = F.col(self.value)
        agg_exprs = (
            F.max(F.when(contains_rank(offset, count, rank), value)).alias(name)
            for name, rank in ranks.items()
        )
        return candidates_df.groupBy(*self.groups).agg(*agg_exprs)


def with_next_non_null(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: str,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the first non-null ``value_col`` at or after each row in its group (a forward as-of lookup, or backward fill)."""
    partitioned_df = _partition_by_range(df, [*group_by, order_by])
    range_keys = [*group_by, "_range"]

    reverse_window = (
        Window.partitionBy(*range_keys)
        .orderBy(F.desc("_serial"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_fill_df = partitioned_df.withColumn(
        "_near", F.last(value_col, ignorenulls=True).over(reverse_window)
    )

    non_null_position = F.when(F.col(value_col).isNotNull(), F.col("_serial"))
    first_values_df = partitioned_df.groupBy(*range_keys).agg(
        F.min_by(value_col, non_null_position).alias("_head")
    )
    following_window = (
        Window.partitionBy(*group_by)
        .orderBy(F.desc("_range"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    fallback_df = first_values_df.select(
        *range_keys,
        F.last("_head", ignorenulls=True).over(following_window).alias("_far"),
    ).dropna(subset="_far")

    return local_fill_df.join(fallback_df, range_keys, "left").select(
        *df.columns, F.coalesce("_near", "_far").alias(output_col)
    )
