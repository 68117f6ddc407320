"""Test approximate queries and ML models for holdout accuracy, data leakage and edge-case handling."""

import math
from collections import Counter
from datetime import date, timedelta
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests import accuracy
from tests.awkward import write_edge_case_dataset
from tests.support import make_table_df, line, rows, sale, write_dataset
from tillhouse.catalog import get_dataset_queries
from tillhouse.insights import (
    baskets,
    forecast,
    link_sums,
    predictions,
    recommendations,
    segments,
)
from tillhouse.insights.queries import HISTORY_END, QUARTER_DAYS, RETURNS_SCORED_FROM
from tillhouse.modelling.sale_lines import build_sale_lines
from tillhouse.runtime import run_concurrently
from tillhouse.settings import PERIOD_RULES
from tillhouse.sources.dataset import read_lines, read_sales

QUERIES = get_dataset_queries()
APPROX_ACCURACY_SQL = {
    "approx_quartiles": accuracy.QUANTILES_SQL,
    "approx_heavy_keys": accuracy.HEAVY_HITTERS_SQL,
    "approx_geographic_counts": accuracy.GEOGRAPHIC_COUNTS_SQL,
    "approx_rolling_active_customers": accuracy.ROLLING_CUSTOMERS_SQL,
}
# Model name -> inclusive (min, max) bounds for its last output column.
MODEL_OUTPUT_BOUNDS = {
    "return_prediction": (0, 1),
    "repeat_purchase_prediction": (0, 1),
    "revenue_forecast": (0, 1e12),
    "customer_segments": (0, 4),
    "product_recommendations": (0, 3),
}


@pytest.fixture(scope="module")
def sample(samples):
    return f"{samples}/sf0.01"


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"), seed=4)


@pytest.mark.parametrize("dataset", ["sample", "awkward"])
@pytest.mark.parametrize("name", APPROX_ACCURACY_SQL)
def test_approximate_queries_stay_within_error_bounds(spark, request, name, dataset):
    dataset_dir = request.getfixturevalue(dataset)
    metrics = accuracy.score(
        QUERIES[name](spark, dataset_dir), dataset_dir, APPROX_ACCURACY_SQL[name]
    )
    assert metrics["checked"] > 0 and metrics["wrong"] == 0


def test_empty_input_returns_no_rows(spark, tmp_path):
    dataset = write_dataset(tmp_path)
    names = [*APPROX_ACCURACY_SQL, *MODEL_OUTPUT_BOUNDS]
    counts = run_concurrently(
        spark,
        (lambda name=name: QUERIES[name](spark, dataset).count() for name in names),
    )
    assert dict(zip(names, counts)) == dict.fromkeys(names, 0)


@pytest.mark.parametrize("name", MODEL_OUTPUT_BOUNDS)
def test_model_outputs_stay_in_range_on_edge_case_data(spark, awkward, name):
    lower_bound, upper_bound = MODEL_OUTPUT_BOUNDS[name]
    values = [row[-1] for row in QUERIES[name](spark, awkward).collect()]
    assert values and all(lower_bound <= value <= upper_bound for value in values)


def test_return_prediction_meets_auc_and_bias_thresholds_without_label_leakage(
    spark, sample
):
    predictions_df = QUERIES["return_prediction"](spark, sample)
    metrics = accuracy.score(predictions_df, sample, accuracy.RETURN_PREDICTION_SQL)
    assert (
        metrics["examples"] > 2000
        and metrics["auc"] >= 0.70
        and abs(metrics["bias"]) <= 0.03
    )

    masked_label = F.when(
        F.col("sale_date") < RETURNS_SCORED_FROM, F.col("return_flag")
    )
    masked_df = build_sale_lines(read_lines(spark, sample), PERIOD_RULES).withColumn(
        "return_flag", masked_label
    )
    assert dict(
        rows(predictions.predict_returns(masked_df, RETURNS_SCORED_FROM))
    ) == pytest.approx(dict(rows(predictions_df)))


def test_return_prediction_uses_smoothed_rate_for_single_class_labels(spark):
    lines = [
        line(1, date(2024, 1, 1), return_flag="No"),
        line(2, date(2024, 1, 2), return_flag="No"),
        line(3),
    ]
    sales_df = build_sale_lines(
        make_table_df(spark, "invoice_lines", lines), PERIOD_RULES
    )
    assert rows(predictions.predict_returns(sales_df, RETURNS_SCORED_FROM)) == [
        (3, 0.25)
    ]


def test_return_prediction_works_after_session_observes_metric(spark):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    returned = line(1, date(2024, 1, 1), return_flag="Yes")
    not_returned = line(2, date(2024, 1, 2), return_flag="No", product_category="Toys")
    sales_df = build_sale_lines(
        make_table_df(spark, "invoice_lines", [returned, not_returned, line(3)]),
        PERIOD_RULES,
    )
    ((line_id, probability),) = rows(
        predictions.predict_returns(sales_df, RETURNS_SCORED_FROM)
    )
    assert line_id == 3 and 0.5 < probability <= 1


def test_repeat_purchase_prediction_meets_auc_threshold_without_leakage(spark, sample):
    predictions_df = QUERIES["repeat_purchase_prediction"](spark, sample)
    metrics = accuracy.score(predictions_df, sample, accuracy.REPEAT_PURCHASE_SQL)
    assert metrics["examples"] > 500 and metrics["auc"] >= 0.80

    history_df = (
        read_sales(spark, sample)
        .filter(F.col("sale_date") <= HISTORY_END)
        .repartition(3)
    )
    assert rows(
        predictions.predict_repeat_purchases(history_df, HISTORY_END, QUARTER_DAYS)
    ) == rows(predictions_df)
    expected_features_df = history_df.groupBy("customer_id").agg(
        F.datediff(F.lit(HISTORY_END), F.max("sale_date")), F.count_distinct("order_id")
    )
    assert rows(predictions_df.drop("repeat_probability")) == rows(expected_features_df)


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample):
    metrics = accuracy.score(
        QUERIES["revenue_forecast"](spark, sample), sample, accuracy.FORECAST_SQL
    )
    assert metrics["actuals_match"] and metrics["error_against_last_week"] <= 0.9


def test_forecast_captures_weekly_seasonality_without_leakage(spark):
    days = [date(2023, 1, 2) + timedelta(offset) for offset in range(84)]
    sales = [
        sale(
            1,
            day=day,
            amount=f"{10 * day.isoweekday()}.00" if day < days[-28] else "999.00",
        )
        for day in days
    ]
    products = [
        {"product_id": "501", "category": "Toys"},
        {"product_id": "9", "category": "New"},
    ]
    result_df = forecast.forecast_revenue(
        make_table_df(spark, "fact_sales", [*sales, sale(2, "9", days[-1])]),
        make_table_df(spark, "dim_products", products),
    )
    assert sorted(rows(result_df)) == [
        ("Toys", day, 999, pytest.approx(10 * day.isoweekday())) for day in days[-28:]
    ]


def test_segments_explain_most_variance(spark, sample):
    metrics = accuracy.score(
        QUERIES["customer_segments"](spark, sample), sample, accuracy.SEGMENTS_SQL
    )
    assert metrics["segments"] == [0, 1, 2, 3, 4] and metrics["unexplained"] <= 0.35


def test_customers_with_identical_features_share_segment(spark):
    sales = [
        sale(i, customer_id=i, amount="900.00" if i % 2 else "-1.00") for i in range(8)
    ]
    segments_df = segments.segment_customers(make_table_df(spark, "fact_sales", sales))
    (_, low_spend_segment), (_, high_spend_segment) = sorted(
        set(rows(segments_df, "total_spend", "segment"))
    )
    assert low_spend_segment < high_spend_segment


def test_recommendations_outperform_popularity_baseline(spark, sample):
    metrics = accuracy.score(
        QUERIES["product_recommendations"](spark, sample),
        sample,
        accuracy.RECOMMENDATIONS_SQL,
    )
    assert (
        metrics["hits_against_best_sellers"] >= 1.1
        and metrics["already_owned"] == metrics["surplus"] == 0
    )


def test_recommendations_match_brute_force_scoring(spark, many_partitions):
    rng = Random(6)
    orders = [
        (rng.randrange(25), {int(30 * rng.random() ** 2) for _ in range(3)})
        for _ in range(150)
    ]
    orders.append((99, set(range(27))))
    sales = [
        sale(order, item, customer_id=buyer)
        for order, (buyer, items) in enumerate(orders)
        for item in items
    ]
    future_sales = [
        sale(1000 + i, 29, date(2023, 10, 1), customer_id=i) for i in range(40)
    ]
    result_df = recommendations.recommend_products(
        make_table_df(spark, "fact_sales", sales + future_sales), HISTORY_END
    )

    item_counts = Counter(item for _, items in orders for item in items)
    pair_counts = Counter(
        frozenset(pair) for _, items in orders for pair in combinations(items, 2)
    )

    def score_item(purchases, item):
        cooccurrences = (
            (purchased, pair_counts[frozenset((purchased, item))])
            for purchased in purchases
        )
        affinity = sum(
            count / (item_counts[purchased] + 5) for purchased, count in cooccurrences
        )
        return affinity / (len(purchases) + 2) + item_counts[item] / item_counts.total()

    expected = {}
    for customer in {buyer for buyer, _ in orders}:
        purchases = [
            item for buyer, items in orders if buyer == customer for item in items
        ]
        top_scores = sorted(
            (
                score_item(purchases, item)
                for item in item_counts
                if item not in purchases
            ),
            reverse=True,
        )[:10]
        expected |= {
            (str(customer), rank): score
            for rank, score in enumerate(top_scores, start=1)
        }
    assert {
        (customer, rank): score for customer, rank, _, score in rows(result_df)
    } == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize("size", [65, 200])
def test_cooccurrence_weights_include_all_pairs_in_bulk_order(spark, size):
    orders = [range(size), range(20), range(10)]
    sales = [sale(order, item) for order, items in enumerate(orders) for item in items]
    weight_rows = rows(
        recommendations._compute_cooccurrence_weights(
            make_table_df(spark, "fact_sales", sales)
        )
    )
    weights = {
        (int(product), int(related_product)): weight
        for product, related_product, weight in weight_rows
    }

    def count_orders_with(*products):
        return sum(all(product in items for product in products) for items in orders)

    assert len(weight_rows) == len(weights) == size * (size - 1)
    assert weights == {
        (a, b): count_orders_with(a, b) * 1_000_000 // (count_orders_with(a) + 5)
        for a, b in weights
    }


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_summed_weak_affinities_outrank_single_strong_affinity(
    spark, configure, broadcast_limit
):
    """Product 9 co-occurs once with each of three purchased products, which each co-occur twice with 55 others."""
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    purchases = [1, 2, 3]
    orders = [[item, *range(100 * item, 100 * item + 55)] for item in purchases] * 2 + [
        [item, 9] for item in purchases
    ]
    sales = [
        sale(order, item, customer_id=order)
        for order, items in enumerate(orders)
        for item in items
    ]
    sales += [sale(100 + item, item, customer_id=500) for item in purchases]
    result_df = recommendations.recommend_products(
        make_table_df(spark, "fact_sales", sales), HISTORY_END
    )
    ((product, score),) = rows(
        result_df.filter("customer_id = '500' AND recommendation_rank = 1"),
        "product_id",
        "score",
    )
    assert product == "9" and score == pytest.approx(
        3 / (4 + 5) / (3 + 2) + 3 / len(sales), abs=1e-5
    )


def test_tiles_emit_only_top_k_and_tiling_and_pruning_preserve_recommendations(
    spark, monkeypatch
):
    rng = Random(8)
    orders = [
        (rng.randrange(40), {int(60 * rng.random() ** 2) for _ in range(4)})
        for _ in range(120)
    ]
    orders += [(99, set(range(50))), (98, {70})]
    sales = [
        sale(order, item, customer_id=buyer)
        for order, (buyer, items) in enumerate(orders)
        for item in items
    ]
    original_affinities = recommendations._affinities
    affinity_dfs = []

    def record_affinities(*args):
        affinity_dfs.append(original_affinities(*args))
        return affinity_dfs[-1]

    monkeypatch.setattr(recommendations, "_affinities", record_affinities)
    single_tile_rows = rows(
        recommendations.recommend_products(
            make_table_df(spark, "fact_sales", sales), HISTORY_END
        )
    )
    assert max(Counter(rows(affinity_dfs[0], "customer_id")).values()) == 10

    monkeypatch.setattr(link_sums, "TILE_LINKS", 400)
    monkeypatch.setattr(recommendations, "LONG_LIST", 50)
    monkeypatch.setattr(recommendations, "HEAD", 12)
    assert (
        rows(
            recommendations.recommend_products(
                make_table_df(spark, "fact_sales", sales), HISTORY_END
            )
        )
        == single_tile_rows
    )


def test_frequent_itemsets_of_any_size_include_subsets(spark):
    """The bundle reaches the minimum support of five orders only if the full-catalogue bulk order is counted."""
    bundle_sales = [
        sale(order, product) for order in range(4) for product in range(7, 13)
    ]
    bulk_sales = [sale(4, product) for product in range(2000)]
    itemsets = rows(
        baskets.mine_frequent_itemsets(
            make_table_df(spark, "fact_sales", bundle_sales + bulk_sales)
        )
    )
    assert Counter(size for _, size, _, _ in itemsets) == {
        size: math.comb(6, size) for size in range(2, 7)
    }
    assert ("10,11,12,7,8,9", 6, 5, 1.0) in itemsets


@pytest.mark.parametrize("bulk_orders, group_size", [(3, 1), (7, 20_000)])
def test_affinity_groups_handle_bulk_orders_without_enumerating_pairs(
    spark, bulk_orders, group_size
):
    """Each product also has 40 single-item orders, so a pair needs five shared orders to be linked."""
    sales_df = spark.range(20_000).selectExpr(
        "string(id) AS product_id", "id", f"explode(sequence(-{bulk_orders}, 39))"
    )
    groups_df = baskets.find_affinity_groups(
        sales_df.selectExpr("product_id", "IF(col < 0, col, id * 40 + col) AS order_id")
    )
    assert rows(groups_df.groupBy("group_size", "link_count").count()) == [
        (group_size, group_size - 1, 20_000)
    ]


def test_co_purchased_best_seller_ranks_first_for_niche_product_buyer(spark):
    best_seller_sales = [
        sale(order, 1 + order % 2, customer_id=order) for order in range(401)
    ]
    niche_sales = [sale(500, 9, customer_id=500), sale(1, 9, customer_id=1)]
    result_df = recommendations.recommend_products(
        make_table_df(spark, "fact_sales", best_seller_sales + niche_sales), HISTORY_END
    )
    assert rows(
        result_df.filter("customer_id = '500'"), "recommendation_rank", "product_id"
    ) == [(1, "2"), (2, "1")]
