"""Ordered deduplication, update and upsert operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SortOrder = Sequence[Column | str]


def earliest(columns: Sequence[str], order_by: SortOrder) -> Column:
    """Aggregate each group to its first row's ``columns``, using a struct so all values come from the same row."""
    return _pick_by_order(F.min, columns, order_by)


def latest(columns: Sequence[str], order_by: SortOrder) -> Column:
    """Aggregate each group to its last row's ``columns``, using a struct so all values come from the same row."""
    return _pick_by_order(F.max, columns, order_by)


def _pick_by_order(
    agg_func: Callable[[Column], Column], columns: Sequence[str], order_by: SortOrder
) -> Column:
    # A single struct prefixed with the sort keys needs fewer copies than the two structs that min_by buffers.
    sort_keys = {
        f"_rank_{index}": F.col(expr) if isinstance(expr, str) else expr
        for index, expr in enumerate(order_by)
    }
    return agg_func(
        F.struct(*(expr.alias(name) for name, expr in sort_keys.items()), *columns)
    ).dropFields(*sort_keys)


def collapse(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    *,
    first: Sequence[str] = (),
    last: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate by key, taking the ``first`` columns from the earliest row and ``last`` from the latest.

    Uses an aggregation rather than a window so that rows are partially aggregated before the shuffle.
    Each task shuffles one row per key, regardless of the number of duplicates.
    """
    agg_exprs = {}
    if first:
        agg_exprs["_first"] = earliest(first, order_by)
    if last:
        agg_exprs["_last"] = latest(last, order_by)
    deduplicated_df = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return deduplicated_df.select(*keys, *(f"{name}.*" for name in agg_exprs))


def update(
    target_df: DataFrame, updates_df: DataFrame, keys: list[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``target_df`` with ``columns`` updated from the rows of ``updates_df`` that match on ``keys``."""
    joined_df = target_df.join(
        updates_df.select(*keys, F.struct(*columns).alias("_new")), keys, "left"
    )
    return joined_df.selectExpr(
        *(
            (
                f"IF(_new IS NULL, {name}, _new.{name}) AS {name}"
                if name in columns
                else name
            )
            for name in target_df.columns
        )
    )


def upsert(
    target_df: DataFrame, source_df: DataFrame, key: str, update_columns: Sequence[str]
) -> DataFrame:
    """Insert source rows with new keys and overwrite ``update_columns`` for existing keys.

    Both inputs must be unique on ``key``. Nulls in the source also overwrite target values.
    """
    value_columns = [name for name in target_df.columns if name != key]
    old_df = target_df.select(key, F.struct(*value_columns).alias("_old"))
    new_df = source_df.select(key, F.struct(*value_columns).alias("_new"))
    precedence = {
        name: "_new, _old" if name in update_columns else "_old, _new"
        for name in value_columns
    }
    merge_exprs = (
        f"coalesce({structs}).{name} AS {name}" for name, structs in precedence.items()
    )
    return old_df.join(new_df, key, "full").selectExpr(key, *merge_exprs)
