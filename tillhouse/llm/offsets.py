"""Distributed prefix sums over groups of any size, with rows in a keyed pseudo-random order.

Rows are ordered by a hash and range-partitioned into buckets. Prefix sums are computed within each bucket,
then offset using one aggregate row per bucket. The result does not depend on the number of buckets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hash_range_bucket(hash_col: Column, num_buckets: Column | int) -> Column:
    """Map a 64-bit hash to one of ``num_buckets`` equal-width ranges, numbered in ascending order."""
    return F.shiftright((F.shiftright(hash_col, 32) + 2**31) * num_buckets, 32)


def exclusive_prefix_sum(
    weight: Column, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    """Return the sum of ``weight`` over the preceding rows in each row's group."""
    running_window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(weight).over(running_window) - weight


def with_offsets(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    weights: Mapping[str, Column],
) -> DataFrame:
    """Add a column with the per-group exclusive prefix sum of each named weight.

    ``df`` must have a ``bucket`` column that is non-decreasing in ``order_by``, and no nulls in ``group_cols``.
    It is scanned twice and shuffled once.
    """
    partition_cols = [*group_cols, "bucket"]
    bucket_totals = df.groupBy(*partition_cols).agg(
        *(F.sum(weight).alias(name) for name, weight in weights.items())
    )
    bucket_offsets = bucket_totals.withColumns(
        {
            name: exclusive_prefix_sum(F.col(name), group_cols, ["bucket"])
            for name in weights
        }
    )
    return df.join(bucket_offsets, partition_cols).withColumns(
        {
            name: F.col(name) + exclusive_prefix_sum(weight, partition_cols, order_by)
            for name, weight in weights.items()
        }
    )
