"""Detect heavy hitters: IDs frequent enough to cause data skew when used as shuffle keys."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.keys import canonical_id
from tillhouse.schemas import RAW_ID_COLUMNS

# Number of intermediate groups for merging per-partition sketches, so that no single task merges them all.
MERGE_GROUPS = 256


def find_heavy_hitters(lines_df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find invoice, product and customer IDs that occur in at least ``min_share`` of the lines with a valid ID.

    A single scan builds a fixed-size frequent-items sketch per column, so raw IDs are not shuffled. The count
    error is below ``0.1 * min_share`` of the total, so a reporting threshold of ``0.75 * min_share``
    includes every heavy hitter and excludes all IDs below ``0.5 * min_share``.
    """
    max_items_tracked = math.ceil(40 / min_share)
    top_k = math.ceil(2 / min_share) + 1
    ids_df = lines_df.select(
        *(
            canonical_id(F.col(name)).cast("bigint").alias(name)
            for name in RAW_ID_COLUMNS
        )
    )
    sketches_df = ids_df.groupBy(F.spark_partition_id() % MERGE_GROUPS).agg(
        *(F.count(name).alias(f"{name}_count") for name in RAW_ID_COLUMNS),
        *(
            F.expr(f"approx_top_k_accumulate({name}, {max_items_tracked})").alias(name)
            for name in RAW_ID_COLUMNS
        ),
    )
    stack_args = ", ".join(f"'{name}', {name}_count, {name}" for name in RAW_ID_COLUMNS)
    unpivoted_df = sketches_df.selectExpr(
        f"stack({len(RAW_ID_COLUMNS)}, {stack_args}) AS (column_name, size, sketch)"
    )
    top_k_estimate = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
    )
    top_k_df = unpivoted_df.groupBy("column_name").agg(
        F.sum("size").alias("total_values"), top_k_estimate.alias("commonest")
    )
    candidates_df = top_k_df.selectExpr(
        "column_name", "total_values", "inline(commonest) AS (id, approx_lines)"
    )
    heavy_hitters_df = candidates_df.filter(
        F.isnotnull("id")
        & (F.col("approx_lines") >= F.col("total_values") * (0.75 * min_share))
    )
    return heavy_hitters_df.selectExpr(
        "column_name", "string(id) AS canonical_id", "approx_lines", "total_values"
    )
