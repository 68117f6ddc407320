"""Aggregate item-to-item link weights per customer without materializing every (customer, candidate) pair.

Work is partitioned into tiles: a hash bucket of customers (block) by a hash bucket of candidates (stripe). A product's
links are shuffled to a tile once, as arrays, regardless of its number of buyers. Each task emits only the top totals.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup_join
from tillhouse.runtime import materialize

# Weights are fixed-point integers (millionths), so their sums do not depend on aggregation order.
UNIT = 1_000_000

# Pseudo-count of purchases that smooths the scores of customers with little history.
CUSTOMER_PRIOR = 2

# Target number of links summed per tile, which also bounds the links a task holds in memory.
TILE_LINKS = 4_000_000

# Tolerance added to score bounds, well above a score's floating-point rounding error.
_MARGIN = 1e-12
_TILE = ("block", "stripes", "stripe")

Bonuses = Sequence[tuple[int, float]]


def affinity(total: Column, purchases: Column) -> Column:
    """Return the smoothed mean link weight per purchase."""
    return total / UNIT / (purchases + CUSTOMER_PRIOR)


def best_totals(
    purchases: DataFrame,
    links: DataFrame,
    bonuses: Bonuses,
    how_many: int,
    first_tail_rank: int = 1,
) -> DataFrame:
    """Return each customer's ``total`` weight for every unpurchased ``rank`` that could be in their top ``how_many``.

    The score is affinity plus a bonus; ``bonuses`` holds (first rank, bonus) pairs in descending bonus order.
    Each purchase row carries its product's link count (``links``) and an upper bound (``ceiling``) on the weight of
    pruned links, which target ranks >= ``first_tail_rank``. A null rank means pruned links alone could reach the top.
    """
    link_counts = materialize(
        purchases.groupBy("customer_id").agg(F.sum("links").alias("demand")), "demands"
    )
    num_blocks = (link_counts.agg(F.sum("demand")).first()[0] or 0) // TILE_LINKS + 1
    skewed = link_counts.selectExpr(
        "customer_id", f"ceil(demand / {TILE_LINKS}) AS stripes"
    ).filter("stripes > 1")
    bucketed = lookup_join(
        purchases.drop("links"), materialize(skewed, "heavy"), "customer_id", "left"
    ).withColumns(
        {
            "block": F.expr(f"pmod(xxhash64(customer_id), {num_blocks})"),
            "stripes": F.expr("ifnull(stripes, 1)"),
        }
    )
    product_blocks = materialize(
        bucketed.select("product_id", "stripes", "block").distinct(), "needed"
    )

    striped = lookup_join(
        links,
        materialize(product_blocks.drop("block").distinct(), "stripes"),
        "product_id",
    )
    adjacency = striped.groupBy(
        "product_id", "stripes", F.expr("pmod(xxhash64(rank), stripes) AS stripe")
    ).agg(F.expr("collect_list(struct(rank, weight)) AS links"))
    adjacency = materialize(
        adjacency.select(
            "product_id", "stripes", "stripe", "links.rank", "links.weight"
        ),
        "packed",
    )
    tile_links = lookup_join(product_blocks, adjacency, ["product_id", "stripes"])
    buyers = bucketed.withColumn("stripe", F.expr("explode(sequence(0L, stripes - 1))"))

    # This stage is compute-heavy for its input size, so repartition by tile explicitly to prevent AQE coalescing.
    num_partitions = max(
        num_blocks, purchases.sparkSession.sparkContext.defaultParallelism
    )
    buyers, tile_links = (
        df.repartition(num_partitions, *_TILE).groupBy(*_TILE)
        for df in (buyers, tile_links)
    )
    schema = "customer_id string, purchases bigint, rank int, total bigint"
    return materialize(
        buyers.cogroup(tile_links).applyInArrow(
            _make_tile_scorer(bonuses, how_many, first_tail_rank), schema
        ),
        "totals",
    )


def _make_tile_scorer(
    bonuses: Bonuses, how_many: int, first_tail_rank: int
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the per-tile scorer. The closure is pickled by value, so executors do not need Tillhouse installed."""
    first_ranks, bonus_values = np.reshape(bonuses, (-1, 2)).T

    def get_bonus(ranks: np.ndarray | int) -> np.ndarray:
        return bonus_values[np.searchsorted(first_ranks, ranks, "right") - 1]

    def score_tile(buyers: pa.Table, links: pa.Table) -> pa.Table:
        buyers = buyers.sort_by("customer_id")
        frequencies, purchases, tail_bounds = (
            buyers[name].to_numpy() for name in ("times", "purchases", "ceiling")
        )
        ranks, rank_idx = np.unique(
            pc.list_flatten(links["rank"]).to_numpy(), return_inverse=True
        )
        weights = pc.list_flatten(links["weight"]).to_numpy()
        rank_bonuses = get_bonus(ranks)
        tail_bonus = get_bonus(first_tail_rank)
        # Products with no links in this stripe map to a trailing empty list.
        lengths = np.append(pc.list_value_length(links["rank"]).to_numpy(), 0)
        list_idx = (
            pc.index_in(buyers["product_id"], links["product_id"])
            .fill_null(len(links))
            .to_numpy()
        )
        list_sizes = lengths[list_idx]
        list_ends = np.cumsum(lengths)[list_idx]
        customer_ends = pc.run_end_encode(
            buyers["customer_id"].combine_chunks()
        ).run_ends.to_pylist()

        totals, last_seen = np.zeros((2, len(ranks)), np.int64)
        row_idx, top_ranks, top_totals = [], [], []
        for start, end in pairwise([0, *customer_ends]):
            counts = list_sizes[start:end]
            positions = np.arange(counts.sum())
            link_idx = (
                np.repeat(list_ends[start:end] - np.cumsum(counts), counts) + positions
            )
            targets = rank_idx[link_idx]
            contributions = weights[link_idx] * np.repeat(
                frequencies[start:end], counts
            )
            totals[targets], last_seen[targets] = 0, positions
            np.add.at(totals, targets, contributions)
            last_seen[targets[contributions < 0]] = -1
            candidates = targets[last_seen[targets] == positions]

            divisor = purchases[start] + CUSTOMER_PRIOR
            scores = totals[candidates] / UNIT / divisor + rank_bonuses[candidates]
            threshold = (
                np.partition(scores, -how_many)[-how_many]
                if len(scores) > how_many
                else -np.inf
            )
            max_tail_gain = (
                frequencies[start:end] @ tail_bounds[start:end] / UNIT / divisor
            )
            top_idx = np.flatnonzero(scores + max_tail_gain + _MARGIN >= threshold)
            if not max_tail_gain:
                top_idx = top_idx[
                    np.lexsort((candidates[top_idx], -scores[top_idx]))[:how_many]
                ]
            is_resolved = (
                not max_tail_gain or max_tail_gain + tail_bonus + _MARGIN < threshold
            )
            top_ranks += ranks[candidates[top_idx]].tolist() if is_resolved else [None]
            top_totals += (
                totals[candidates[top_idx]].tolist() if is_resolved else [None]
            )
            row_idx += [start] * (len(top_ranks) - len(row_idx))
        result = buyers.select(["customer_id", "purchases"]).take(
            np.array(row_idx, np.int64)
        )
        result = result.append_column("rank", pa.array(top_ranks, pa.int32()))
        return result.append_column("total", pa.array(top_totals, pa.int64()))

    return score_tile
