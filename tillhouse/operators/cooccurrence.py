"""Exact co-occurrence counts for frequent item pairs, without enumerating every pair in large baskets.

Small baskets are self-joined directly. Three optimisations limit the cost of large ones:

- Items with the same frequency and the same set of large baskets form an equivalence class, or *kind*, and
  kinds are paired instead of items. A catalogue that is only ever ordered in full becomes a single row.
- Prefix filtering, as in set-similarity joins: if a kind must share t baskets with any more frequent kind,
  the smallest shared basket is not among its t - 1 largest. Those form its suffix, which is excluded from
  candidate generation and probed only for pairs that could still reach t.
- The rest of each basket is joined in blocks, so that no basket becomes a single hot join key.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup_join
from tillhouse.runtime import materialize

# Maximum basket size for pairing items directly. Also the block size for larger baskets.
SMALL_BASKET = 64

MinSupportFn = Callable[[Column, Column], Column]
_KINDS = ["left_kind", "right_kind"]


class FrequentPairs(NamedTuple):
    """All frequent pairs, in a representation that stays compact when bulk orders make whole ranges frequent.

    ``kinds`` maps each ``item`` to its ``kind``. In ``kind_pairs``, every item of ``left_kind`` forms a frequent
    pair with every other item of ``right_kind``, and ``bulk`` counts their shared large baskets. ``item_pairs``
    holds the frequent ``(left, right)`` pairs that share a small basket: ``together`` is their co-occurrence
    count, and ``in_bulk`` flags those also covered by ``kind_pairs``.
    """

    kinds: DataFrame
    kind_pairs: DataFrame
    item_pairs: DataFrame

    def spelled_out(self) -> DataFrame:
        """Expand to one ``(left, right, together)`` row per frequent pair, with the rarer item as ``left``."""
        left_items = self.kind_pairs.join(
            self.kinds.toDF("left", "left_kind"), "left_kind"
        )
        bulk_pairs = left_items.join(
            self.kinds.toDF("right", "right_kind"), "right_kind"
        )
        bulk_pairs = bulk_pairs.filter(
            "left_kind <> right_kind OR left < right"
        ).select("left", "right", "bulk")
        pair_counts = self.item_pairs.select("left", "right", "together")
        return pair_counts.union(
            bulk_pairs.join(pair_counts, ["left", "right"], "anti")
        )


def find_frequent_pairs(
    basket_items: DataFrame, min_support_fn: MinSupportFn
) -> FrequentPairs:
    """Find the item pairs whose co-occurrence count meets their minimum support.

    ``basket_items`` holds distinct ``(basket, item)`` rows and is scanned several times. ``min_support_fn``
    maps the basket counts of the less and the more frequent item to the number of baskets they must share.
    It must return at least 1 and be non-decreasing in both arguments.
    """
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    large_baskets = materialize(
        basket_sizes.filter(F.col("size") > SMALL_BASKET), "large-baskets"
    )
    items_with_size = lookup_join(basket_items, large_baskets, "basket", "left")
    # XORed hashes fingerprint an item's set of large baskets without collecting it.
    hash_exprs = (
        f"ifnull(bit_xor(xxhash64({seed}, basket)) FILTER (WHERE size > 0), 0) AS hash{seed}"
        for seed in (0, 1)
    )
    kind = F.struct(
        F.count("*").alias("baskets"),
        F.count("size").alias("large"),
        *map(F.expr, hash_exprs),
    )
    kinds = items_with_size.groupBy("item").agg(kind.alias("kind"))
    kinds = materialize(
        kinds.filter(
            F.col("kind.baskets") >= min_support_fn(F.lit(1), F.col("kind.baskets"))
        ),
        "kinds",
    )
    items_with_kind = lookup_join(items_with_size, kinds, "item", like=basket_items)
    min_support = min_support_fn(
        F.col("left_kind.baskets"), F.col("right_kind.baskets")
    )

    small_baskets = items_with_kind.filter("size IS NULL").select(
        "basket", "kind", "item"
    )
    pairs = small_baskets.toDF("basket", "left_kind", "left").join(
        small_baskets.toDF("basket", "right_kind", "right"), "basket"
    )
    pairs = pairs.filter(
        "left_kind < right_kind OR left_kind = right_kind AND left < right"
    )
    pair_counts = (
        pairs.filter(F.col("left_kind.baskets") >= min_support)
        .groupBy("left", "right", *_KINDS)
        .count()
    )
    upper_bound = F.expr("count + least(left_kind.large, right_kind.large)")
    candidates = materialize(pair_counts.filter(upper_bound >= min_support), "pairs")

    large_basket_kinds = materialize(
        items_with_kind.filter("size > 0").select("kind", "basket", "size").distinct(),
        "kinds-in-bulk",
    )
    bulk_counts = materialize(
        _count_shared_large_baskets(large_basket_kinds, candidates, min_support_fn),
        "bulk",
    )
    totals = lookup_join(candidates, bulk_counts, _KINDS, "left").fillna({"bulk": 0})
    item_pairs = totals.filter(F.expr("count + bulk") >= min_support).select(
        "left",
        "right",
        F.expr("count + bulk").alias("together"),
        (F.col("bulk") >= min_support).alias("in_bulk"),
    )
    return FrequentPairs(
        kinds, bulk_counts.filter(F.col("bulk") >= min_support), item_pairs
    )


def _count_shared_large_baskets(
    large_basket_kinds: DataFrame, candidates: DataFrame, min_support_fn: MinSupportFn
) -> DataFrame:
    """Return the exact shared large basket count, ``bulk``, for each kind pair that could yield a frequent pair."""
    # The window processes one row per kind and basket size, not one per basket.
    cumulative_count = F.sum("count").over(
        Window.partitionBy("kind").orderBy(F.desc("size"))
    )
    is_suffix = cumulative_count < min_support_fn(
        F.col("kind.baskets"), F.col("kind.baskets")
    )
    suffix_flags = materialize(
        large_basket_kinds.groupBy("kind", "size")
        .count()
        .withColumn("is_aside", is_suffix),
        "plans",
    )
    flagged = lookup_join(
        large_basket_kinds, suffix_flags.drop("count"), ["kind", "size"]
    ).withColumnRenamed("kind", "left_kind")

    num_blocks = F.ceil(F.col("size") / SMALL_BASKET)
    left_blocks = flagged.filter("NOT is_aside").withColumn(
        "block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    right_blocks = large_basket_kinds.withColumn(
        "block", F.pmod(F.xxhash64("kind"), num_blocks)
    ).withColumnRenamed("kind", "right_kind")
    prefix_matches = left_blocks.join(right_blocks, ["basket", "block"]).filter(
        "left_kind <= right_kind"
    )
    small_basket_counts = candidates.selectExpr(*_KINDS, "0 AS seen", "count AS small")
    grouped_pairs = small_basket_counts.union(
        prefix_matches.selectExpr(*_KINDS, "1", "0")
    ).groupBy(_KINDS)
    suffix_counts = (
        suffix_flags.filter("is_aside")
        .groupBy(F.col("kind").alias("left_kind"))
        .agg(F.sum("count").alias("aside"))
    )
    partial_counts = lookup_join(
        materialize(
            grouped_pairs.agg(
                F.sum("seen").alias("seen"), F.max("small").alias("small")
            ),
            "evidence",
        ),
        suffix_counts,
        "left_kind",
        "left",
    )
    min_support = min_support_fn(
        F.col("left_kind.baskets"), F.col("right_kind.baskets")
    )
    viable_pairs = partial_counts.filter(
        F.expr("seen + small + ifnull(aside, 0)") >= min_support
    ).select(*_KINDS, "seen")

    probes = lookup_join(
        viable_pairs.select(_KINDS),
        flagged.filter("is_aside").select("left_kind", "basket"),
        "left_kind",
    )
    suffix_matches = probes.join(
        large_basket_kinds.withColumnRenamed("kind", "right_kind"),
        ["right_kind", "basket"],
        "semi",
    )
    return (
        viable_pairs.union(suffix_matches.selectExpr(*_KINDS, "1"))
        .groupBy(_KINDS)
        .agg(F.sum("seen").alias("bulk"))
    )
