"""Test generic operators against brute-force results, using skewed groups that span multiple partitions."""

from collections import Counter, defaultdict
from datetime import date
from functools import partial
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import sort_rows, rows, table
from tillhouse.operators import cooccurrence
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import fill_missing_periods
from tillhouse.operators.lookup import _compute_salt_factors, lookup_join
from tillhouse.operators.merge import collapse, upsert
from tillhouse.operators.ranking import (
    SortedCounts,
    with_next_non_null,
    with_row_number,
)


@pytest.fixture
def events():
    """Return (team, time, value) rows with unique times and mostly null values, skewed towards one team."""
    rng = Random(5)
    return [
        (
            rng.choice("aaaaaabc"),
            time,
            rng.randint(-20, 20) if rng.random() < 0.02 else None,
        )
        for time in rng.sample(range(-(10**15), 10**15), 600)
    ]


def test_collapse_preserves_nulls_in_first_and_last_rows(spark):
    df = table(
        spark,
        "k int, n int, a string, b int",
        [(1, 2, "y", 5), (1, 1, None, 9), (1, 3, "z", None)],
    )
    assert rows(collapse(df, ["k"], ["n"], first=["a"], last=["b"])) == [
        (1, None, None)
    ]


def test_upsert_updates_only_specified_columns(spark):
    target_df = table(
        spark,
        "k int, kept string, changed string",
        [(1, None, "old"), (2, "old", "old")],
    )
    source_df = table(
        spark,
        "k int, kept string, changed string",
        [(1, "new", None), (3, "new", "new")],
    )
    assert rows(upsert(target_df, source_df, "k", ["changed"])) == [
        (1, None, None),
        (2, "old", "old"),
        (3, "new", "new"),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_matches_native_join_and_balances_skewed_and_null_keys(
    spark, configure, how
):
    """AQE is disabled so that partition balance depends only on the operator."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    sales_df = spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS customer"
    )
    customers_df = spark.range(0, 9000, 2).selectExpr("id AS customer", "-id AS region")
    joined_df = lookup_join(sales_df, customers_df, "customer", how)
    assert rows(joined_df) == rows(sales_df.join(customers_df, "customer", how))
    partition_sizes = Counter(rows(joined_df.select(F.spark_partition_id())))
    assert max(partition_sizes.values()) < partition_sizes.total() / 3


def test_lookup_salts_skewed_keys_in_proportion_to_frequency(spark):
    sales_df = spark.range(30_000).selectExpr("IF(id < 15000, -1, id % 150) AS cell")
    salt_factors = dict(_compute_salt_factors(sales_df, F.col("cell"), partitions=1000))
    assert salt_factors == {-1: 2000} | dict.fromkeys(range(150), 14)


def test_lookup_broadcasts_small_table_without_salting(spark, capsys):
    lookup_join(
        spark.range(9000).selectExpr("id % 2 AS id"), spark.range(2), "id"
    ).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_fill_missing_periods_adds_missing_months(spark):
    months_df = table(
        spark, "month date, n int", [(date(2023, 12, 1), 1), (date(2024, 3, 1), 2)]
    )
    assert [
        n for _, n in sorted(rows(fill_missing_periods(months_df, "month", "month")))
    ] == [1, None, None, 2]


def test_row_numbers_match_sort_order(spark, events, many_partitions):
    numbered_df = with_row_number(
        table(spark, "team string, time bigint, value int", events),
        ["team"],
        ["time"],
        "place",
    )
    expected = [
        (*event, sum(other[0] == event[0] and other[1] <= event[1] for other in events))
        for event in events
    ]
    assert rows(numbered_df) == sort_rows(expected)


def test_next_non_null_fills_across_range_partitions(spark, events, many_partitions):
    def find_next_non_null(team, time):
        candidates = [
            event[1:]
            for event in events
            if event[0] == team and event[1] >= time and event[2] is not None
        ]
        return min(candidates)[1] if candidates else None

    filled_df = with_next_non_null(
        table(spark, "team string, time bigint, value int", events),
        ["team"],
        "time",
        "value",
        "next",
    )
    assert rows(filled_df) == sort_rows(
        (*event, find_next_non_null(*event[:2])) for event in events
    )


def test_order_statistics_match_full_sort(spark, events, many_partitions):
    counts = [(team, time, 1 + time % 7) for team, time, _ in events]
    sorted_counts = SortedCounts(
        table(spark, "team string, x bigint, count bigint", counts), ["team"], "x"
    )
    assert (
        sorted_counts.rows.filter("team = 'a'").select("_range").distinct().count() > 4
    )

    def get_decile_rank(decile, size):
        return F.floor((size - 1) * decile / 10) + 1

    deciles_df = sorted_counts.values_at(
        {f"at_{decile}": partial(get_decile_rank, decile) for decile in range(11)}
    )
    expected = []
    for team in "abc":
        values = sorted(
            value
            for row_team, value, count in counts
            if row_team == team
            for _ in range(count)
        )
        expected.append(
            (team, *(values[(len(values) - 1) * decile // 10] for decile in range(11)))
        )
    assert rows(deciles_df) == expected


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain = range(150)
    star = range(1000, 1300)
    cycle = [2000, 2001, 2002]
    edges = [
        *pairwise(chain),
        *((star[-1], leaf) for leaf in star[:-1]),
        *pairwise([*cycle, 2000]),
        (2001, 2000),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in rows(
        connected_components(table(spark, "left int, right int", edges))
    ):
        nodes_by_component[component].add(node)
    assert nodes_by_component == {
        nodes[0]: set(nodes) for nodes in (chain, star, cycle)
    }


@pytest.mark.parametrize("floor", [1, 3])
def test_frequent_pair_counts_are_exact_for_large_baskets(spark, monkeypatch, floor):
    monkeypatch.setattr(cooccurrence, "SMALL_BASKET", 4)
    rng = Random(floor)
    sizes = [60, 45, 45, 30, 20, 20, 20, 12, 9, 7, 5, *rng.choices([1, 2, 3, 4], k=150)]
    baskets = [rng.sample(range(60 if size > 4 else 25), size) for size in sizes]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = [
        (a, b, n)
        for (a, b), n in pair_counts.items()
        if n >= max(floor, (item_counts[a] + item_counts[b]) // 10)
    ]

    items_df = table(
        spark,
        "basket int, item int",
        [(i, item) for i, basket in enumerate(baskets) for item in basket],
    )
    pairs = cooccurrence.find_frequent_pairs(
        items_df, lambda a, b: F.greatest(F.lit(floor), F.floor((a + b) / 10))
    )
    actual = rows(pairs.spelled_out())
    assert sort_rows((*sorted(pair), n) for *pair, n in actual) == sort_rows(expected)
    assert all(item_counts[left] <= item_counts[right] for left, right, _ in actual)


def test_full_catalogue_basket_is_not_expanded_into_pairs(spark):
    """Enumerating the basket's five billion pairs would take too long for the test to finish."""
    catalogue_df = spark.range(100_000).selectExpr(
        "id AS item", "explode(array(-1, 2 * id, 2 * id + 1)) AS basket"
    )
    co_purchases_df = table(
        spark, "item bigint, basket bigint", [(7, -2), (8, -2), (7, -3), (8, -3)]
    )
    pairs = cooccurrence.find_frequent_pairs(
        catalogue_df.unionByName(co_purchases_df),
        lambda _min_count, _max_count: F.lit(3),
    )
    assert rows(pairs.spelled_out()) == [(7, 8, 3)]
