"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup_join
from tillhouse.runtime import materialize

# The first passes order by node id, which contracts stars and cliques straight to their smallest node.
ORDERED_PASSES = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the ``(left, right)`` edges with its smallest reachable node as ``component``.

    Each pass assigns every node a representative, the lowest-ranked of itself and its neighbours, and
    contracts the edges onto those representatives. With a random ranking the graph shrinks by a constant
    factor per pass, so even a chain needs only O(log n) passes. The edges of a high-degree node are
    aggregated or salted, never collected in one task.
    """
    pass_labels: list[DataFrame] = []
    while not pass_labels or not edges.isEmpty():
        random_neighbour = F.min_by(
            "neighbour", F.xxhash64(F.lit(len(pass_labels)), "neighbour")
        )
        representative = (
            F.min("neighbour")
            if len(pass_labels) < ORDERED_PASSES
            else random_neighbour
        )
        adjacency = edges.selectExpr(
            "stack(4, left, left, left, right, right, left, right, right) AS (node, neighbour)"
        )
        representatives = materialize(
            adjacency.groupBy("node").agg(representative.alias("component")), "leaders"
        )
        pass_labels.append(representatives)
        relabelled = lookup_join(
            edges.select("left", "right"), representatives.toDF("left", "one"), "left"
        )
        relabelled = lookup_join(
            relabelled, representatives.toDF("right", "other"), "right", like=edges
        )
        contracted = relabelled.filter("one <> other").selectExpr(
            "least(one, other) AS left", "greatest(one, other) AS right"
        )
        edges = materialize(contracted.distinct(), "edges")

    labels = pass_labels[-1]
    for representatives in reversed(pass_labels[:-1]):
        joined = lookup_join(
            representatives, labels.toDF("component", "final"), "component", "left"
        )
        labels = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    if len(pass_labels) > 1:
        labels = materialize(labels, "components")
    if len(pass_labels) <= ORDERED_PASSES:
        return labels
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    return materialize(
        lookup_join(labels, min_nodes, "component").selectExpr(
            "node", "smallest AS component"
        ),
        "components",
    )
