"""Market basket analysis. All counts are exact, and large orders are not truncated."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.components import connected_components
from tillhouse.operators.cooccurrence import find_frequent_pairs
from tillhouse.operators.frames import union_all
from tillhouse.operators.lookup import lookup_join
from tillhouse.runtime import materialize


def get_basket_items(sales: DataFrame) -> DataFrame:
    """Return the distinct (order, product) pairs as ``basket`` and ``item`` columns."""
    return materialize(
        sales.selectExpr("order_id AS basket", "product_id AS item").distinct(),
        "baskets",
    )


def mine_frequent_itemsets(
    sales: DataFrame, min_orders: int = 5, min_support: Fraction = Fraction(1, 10_000)
) -> DataFrame:
    """Return all itemsets of two or more products that meet both ``min_orders`` and ``min_support``.

    Uses pattern growth, starting from the frequent pairs. Each frequent prefix (``stem``) is stored with the
    suffix (``tail``) of products that can extend it within an order. Identical suffixes are merged, so a very
    common bundle is extended only once. Suffixes contain only frequent extensions, regardless of order size.
    """
    basket_items = get_basket_items(sales)
    total_orders = basket_items.select("basket").distinct().count()
    min_count = max(min_orders, math.ceil(total_orders * min_support))

    pairs = find_frequent_pairs(
        basket_items, lambda _lower_count, _higher_count: F.lit(min_count)
    ).spelled_out()
    level = materialize(
        pairs.selectExpr(
            "array(left) AS stem", "right AS item", "together AS order_count"
        ),
        "sets",
    )
    candidates = lookup_join(
        basket_items.toDF("basket", "first"),
        level.withColumn("first", F.expr("stem[0]")),
        "first",
    )
    by_prefix = candidates.join(basket_items, ["basket", "item"], "semi").groupBy(
        "basket", "stem"
    )
    suffixes = by_prefix.agg(
        F.sort_array(F.collect_list("item")).alias("tail"), F.lit(1).alias("orders")
    )

    levels = [level]
    while not (extended := materialize(_extend_prefixes(suffixes), "tails")).isEmpty():
        by_itemset = extended.withColumn("item", F.explode("tail")).groupBy(
            "stem", "item"
        )
        counts = by_itemset.agg(F.sum("orders").alias("order_count"))
        levels.append(
            materialize(counts.filter(F.col("order_count") >= min_count), "sets")
        )
        frequent_items = (
            levels[-1].groupBy("stem").agg(F.collect_list("item").alias("viable"))
        )
        suffixes = lookup_join(extended, frequent_items, "stem").withColumn(
            "tail", F.array_intersect("tail", "viable")
        )

    itemset = F.sort_array(F.array_append("stem", F.col("item")))
    return union_all(levels).select(
        F.array_join(itemset, ",").alias("product_ids"),
        F.size(itemset).alias("set_size"),
        "order_count",
        (F.col("order_count") / total_orders).alias("support"),
    )


def _extend_prefixes(suffixes: DataFrame) -> DataFrame:
    """Extend each prefix by each item of its sorted suffix, keeping the subsequent items as the new suffix."""
    merged = (
        suffixes.filter(F.size("tail") > 1)
        .groupBy("stem", "tail")
        .agg(F.sum("orders").alias("orders"))
    )
    return merged.selectExpr(
        "*", "explode(sequence(1, size(tail) - 1)) AS place"
    ).selectExpr(
        "array_append(stem, element_at(tail, place)) AS stem",
        "slice(tail, place + 1, size(tail)) AS tail",
        "orders",
    )


def find_affinity_groups(
    sales: DataFrame, min_orders: int = 3, min_percent: int = 5
) -> DataFrame:
    """Assign each sold product to its connected component in the co-purchase graph.

    Two products share an edge if they co-occur in at least ``min_orders`` orders with a Jaccard similarity of
    at least ``min_percent`` percent. The group ID is the component's smallest product ID. Products linked
    through bulk orders are counted and connected by ``kind``, which avoids enumerating their pairs.
    """

    def min_pair_count(count_a: Column, count_b: Column) -> Column:
        return F.greatest(
            F.lit(min_orders),
            F.ceil((count_a + count_b) * min_percent / (100 + min_percent)),
        )

    basket_items = get_basket_items(sales)
    kinds, kind_pairs, item_pairs = find_frequent_pairs(basket_items, min_pair_count)
    edges = materialize(
        item_pairs.filter("NOT in_bulk").select("left", "right"), "links"
    )

    kind_stats = kinds.groupBy("kind").agg(
        F.min("item").alias("head"), F.count("*").alias("size")
    )
    adjacency = kind_pairs.selectExpr(
        "stack(2, left_kind, right_kind, right_kind, left_kind) AS (own, kind)"
    ).distinct()
    adjacency = materialize(adjacency.join(kind_stats, "kind"), "partner-kinds")
    degrees = adjacency.groupBy("own").agg(
        F.expr("sum(size - int(own = kind)) AS link"), F.min("head").alias("anchor")
    )
    bulk_items = lookup_join(kinds.toDF("product_id", "own"), degrees, "own")
    bulk_edges = (
        adjacency.join(degrees, "own")
        .select("anchor", "head")
        .union(bulk_items.select("anchor", "product_id"))
    )

    labels = connected_components(edges.union(bulk_edges)).toDF(
        "product_id", "group_id"
    )
    components = lookup_join(
        labels,
        labels.groupBy("group_id").agg(F.count("*").alias("group_size")),
        "group_id",
    )

    endpoints = edges.selectExpr(
        "explode(array(left, right)) AS product_id", "1 AS link"
    )
    by_product = union_all(
        [
            basket_items.selectExpr("item AS product_id", "0 AS link"),
            endpoints,
            bulk_items,
        ]
    ).groupBy("product_id")
    return (
        by_product.agg(F.sum("link").alias("link_count"))
        .join(components, "product_id", "left")
        .selectExpr(
            "product_id",
            "coalesce(group_id, product_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
            "link_count",
        )
    )
