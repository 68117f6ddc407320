"""Item-to-item recommendations based on order co-occurrence, blended with product popularity."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.insights.baskets import get_basket_items
from tillhouse.insights.link_sums import UNIT, affinity, best_totals
from tillhouse.operators.frames import union_all
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.ranking import with_row_number
from tillhouse.runtime import materialize, run_concurrently

# Bulk orders are salted into buckets of about this many items to avoid skew in the self-join.
ORDER_SIZE = 64

# Pseudo-count of orders that smooths the weights of rarely ordered products.
PRODUCT_PRIOR = 5

POPULARITY_WEIGHT = 1

# Best sellers link to much of the catalogue. For products with over LONG_LIST links, the top HEAD links by weight and
# the links to the top HEAD best sellers are summed first. The rest (the tail) are added only if they could matter.
LONG_LIST = 1_024
HEAD = 256

_RANKS_PER_ROW = 1_000


def recommend_products(
    sales: DataFrame, history_end: date, how_many: int = 10
) -> DataFrame:
    """Return each customer's top ``how_many`` products, excluding those they purchased by ``history_end``.

    A product's score is its probability of co-occurring in an order with a randomly chosen purchase of
    the customer, plus its weighted share of all sales. Only co-purchased products (companions) and the
    customer's top unpurchased best sellers can rank highest, so only these candidates are scored. The
    result is identical to scoring every product for every customer.
    """
    history = sales.filter(F.col("sale_date") <= history_end)
    purchases = history.groupBy("customer_id", "product_id").agg(
        F.count("*").alias("times")
    )
    bought, popular, companions = run_concurrently(
        sales.sparkSession,
        [
            lambda: materialize(purchases, "bought"),
            lambda: materialize(_rank_by_popularity(history), "popularity"),
            lambda: materialize(_compute_cooccurrence_weights(history), "companions"),
        ],
    )
    totals = bought.groupBy("customer_id").agg(
        F.count("*").alias("products"), F.sum("times").alias("purchases")
    )
    customers = materialize(totals, "customers")

    affinities = materialize(
        _affinities(bought, customers, companions, popular, how_many), "affinities"
    )
    affinity_candidates = lookup_join(affinities, popular, "popularity_rank")
    best_sellers = _get_best_seller_candidates(customers, popular, how_many).join(
        bought, ["customer_id", "product_id"], "anti"
    )
    score = F.col("affinity") + POPULARITY_WEIGHT * F.col("share")
    # Zero affinity is safe for best sellers: a pruned companion cannot outrank the top ones on popularity alone.
    candidate_sets = affinity_candidates, best_sellers.withColumn(
        "affinity", F.lit(0.0)
    )
    candidates = union_all(
        _top_k_per_customer(df.withColumn("score", score), how_many)
        for df in candidate_sets
    )
    scored = candidates.groupBy("customer_id", "product_id", "popularity_rank").agg(
        F.max("score").alias("score")
    )
    return _top_k_per_customer(scored, how_many).select(
        "customer_id", "recommendation_rank", "product_id", "score"
    )


def _affinities(
    bought: DataFrame,
    customers: DataFrame,
    companions: DataFrame,
    popular: DataFrame,
    how_many: int,
) -> DataFrame:
    """Compute each customer's exact ``affinity`` for unpurchased companions that could be in their top ``how_many``.

    Candidates are generated from the head links, then their tail weights are added. If tail links alone could
    move another product into a customer's top results, that customer is rescored using all links.
    """
    ranks = popular.selectExpr("product_id", "int(popularity_rank) AS rank")
    with_ranks = lookup_join(companions, ranks.toDF("companion", "rank"), "companion")
    # A self-link with a negative sentinel weight marks a product as already purchased.
    links = with_ranks.selectExpr("product_id", "rank", "int(weight) AS weight").union(
        ranks.selectExpr("*", "-1")
    )
    links = materialize(links, "links")
    link_counts = materialize(
        links.groupBy("product_id").agg(F.count("*").alias("links")), "sizes"
    )
    tail_bounds = materialize(_get_max_tail_weights(links, link_counts), "ceilings")
    with_bounds = lookup_join(links, tail_bounds, "product_id", "left")
    in_tail = F.expr(f"ifnull(weight BETWEEN 0 AND ceiling AND rank > {HEAD}, false)")

    link_stats = materialize(
        link_counts.join(tail_bounds, "product_id", "left"), "reach"
    )
    purchases = lookup_join(
        lookup_join(bought, link_stats, "product_id"),
        customers.drop("products"),
        "customer_id",
        like=bought,
    )
    purchases = materialize(purchases, "purchases")
    # Products with equal sales counts share a popularity tier, so n sales yield at most sqrt(2n) rows to collect.
    tiers = sorted(
        popular.groupBy("share").agg(F.min("popularity_rank").alias("rank")).collect(),
        reverse=True,
    )
    sum_links = partial(
        best_totals,
        bonuses=[(rank, POPULARITY_WEIGHT * share) for share, rank in tiers],
        how_many=how_many,
    )

    head_purchases = purchases.withColumn(
        "links", F.expr(f"IF(ceiling IS NULL, links, {2 * HEAD + 1})")
    )
    head_totals = sum_links(
        head_purchases.fillna(0, "ceiling"),
        with_bounds.filter(~in_tail).drop("ceiling"),
        first_tail_rank=HEAD + 1,
    )
    unresolved = materialize(
        head_totals.filter("rank IS NULL").select("customer_id").distinct(), "unsettled"
    )
    candidates = head_totals.join(unresolved, "customer_id", "anti")
    tail_lookups = candidates.join(
        purchases.filter("ceiling > 0").select("customer_id", "product_id", "times"),
        "customer_id",
    )
    tail_totals = tail_lookups.join(
        with_bounds.filter(in_tail), ["product_id", "rank"]
    ).withColumn("total", F.expr("times * weight"))
    totals = [candidates, tail_totals.select(head_totals.columns)]
    if not unresolved.isEmpty():
        totals.append(
            sum_links(
                purchases.join(unresolved, "customer_id", "semi").withColumn(
                    "ceiling", F.lit(0)
                ),
                links,
            )
        )
    aggregated = (
        union_all(totals)
        .groupBy("customer_id", "purchases", "rank")
        .agg(F.sum("total").alias("total"))
    )
    exact_affinity = affinity(F.col("total"), F.col("purchases")).alias("affinity")
    return aggregated.select(
        "customer_id", F.expr("bigint(rank) AS popularity_rank"), exact_affinity
    )


def _get_max_tail_weights(links: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Return the largest weight outside the top ``HEAD`` for each product with more than ``LONG_LIST`` links."""
    long_lists = lookup_join(
        links,
        materialize(link_counts.filter(F.col("links") > LONG_LIST), "long-lists"),
        "product_id",
        "semi",
    )
    weight_rank = F.row_number().over(
        Window.partitionBy("product_id").orderBy(F.desc("weight"))
    )
    return (
        long_lists.withColumn("place", weight_rank)
        .filter(f"place = {HEAD + 1}")
        .selectExpr("product_id", "weight AS ceiling")
    )


def _top_k_per_customer(scored: DataFrame, how_many: int) -> DataFrame:
    """Return each customer's top-scoring rows. Spark applies the limit per partition before the shuffle."""
    window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "popularity_rank"
    )
    ranked = scored.withColumn("recommendation_rank", F.row_number().over(window))
    return ranked.filter(F.col("recommendation_rank") <= how_many)


def _rank_by_popularity(history: DataFrame) -> DataFrame:
    counts = history.groupBy("product_id").count()
    ranked = with_row_number(
        counts, [], [F.desc("count"), "product_id"], "popularity_rank"
    )
    share = F.col("count") / history.select(F.count("*")).scalar()
    return ranked.select("product_id", "popularity_rank", share.alias("share"))


def _compute_cooccurrence_weights(history: DataFrame) -> DataFrame:
    """Compute each pair's ``weight``: the smoothed probability that an order with the product has the companion."""
    basket_items = get_basket_items(history)
    bucket_counts = basket_items.groupBy("basket").agg(
        F.ceil(F.count("*") / ORDER_SIZE).alias("shares")
    )
    items = lookup_join(
        basket_items,
        materialize(bucket_counts.filter("shares > 1"), "bulk-orders"),
        "basket",
        "left",
    )
    # Salted join: companions hash to one bucket and products are replicated to all, so each pair matches exactly once.
    replicated = items.selectExpr(
        "basket",
        "explode(sequence(0L, ifnull(shares, 1) - 1)) AS share",
        "item AS product_id",
    )
    salted = items.selectExpr(
        "basket",
        "pmod(xxhash64(item), ifnull(shares, 1)) AS share",
        "item AS companion",
    )
    joined = replicated.join(salted, ["basket", "share"])
    by_pair = joined.filter("product_id <> companion").groupBy(
        "product_id", "companion"
    )
    pair_counts = materialize(by_pair.agg(F.count("*").alias("together")), "pairs")
    order_counts = basket_items.groupBy(F.col("item").alias("product_id")).agg(
        F.count("*").alias("orders")
    )
    weight_expr = f"together * {UNIT} div (orders + {PRODUCT_PRIOR}) AS weight"
    return lookup_join(pair_counts, order_counts, "product_id").selectExpr(
        "product_id", "companion", weight_expr
    )


def _get_best_seller_candidates(
    customers: DataFrame, popular: DataFrame, how_many: int
) -> DataFrame:
    """Return enough best sellers per customer to leave ``how_many`` after excluding purchased products.

    Ranks are split into ranges and repartitioned, so a customer with many purchases does not skew one task.
    """
    rank_ranges = customers.selectExpr(
        "customer_id",
        f"products + {how_many} AS last_rank",
        f"explode(sequence(1L, products + {how_many}, {_RANKS_PER_ROW}L)) AS first_rank",
    ).repartition("customer_id", "first_rank")
    rank_expr = f"explode(sequence(first_rank, least(first_rank + {_RANKS_PER_ROW - 1}, last_rank))) AS popularity_rank"
    candidate_ranks = rank_ranges.selectExpr("customer_id", rank_expr)
    return lookup_join(candidate_ranks, popular, "popularity_rank")
