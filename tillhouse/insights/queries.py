"""Data mining and prediction queries over the sales dataset.

The prediction queries hold out the most recent data for evaluation.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.insights import baskets, forecast, predictions, recommendations, segments
from tillhouse.modelling.sale_lines import build_sale_lines
from tillhouse.settings import PERIOD_RULES
from tillhouse.sources.dataset import read_lines, read_sales, read_table

# Inclusive training cutoff for the stored sales; the following quarter is held out.
HISTORY_END = date(2023, 9, 30)
QUARTER_DAYS = 92

# The return model trains on lines before this date and scores the rest.
RETURNS_SCORED_FROM = date(2025, 1, 1)


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all sets of products that are frequently ordered together, as candidates for bundles."""
    return baskets.mine_frequent_itemsets(read_sales(spark, data_dir))


def product_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of products that sell together, for joint stocking and promotion."""
    return baskets.find_affinity_groups(read_sales(spark, data_dir))


def product_recommendations(
    spark: SparkSession, data_dir: str, history_end: date = HISTORY_END
) -> DataFrame:
    """Recommend to each customer ten products they have not yet purchased."""
    return recommendations.recommend_products(read_sales(spark, data_dir), history_end)


def return_prediction(
    spark: SparkSession, data_dir: str, scored_from: date = RETURNS_SCORED_FROM
) -> DataFrame:
    """Predict the return probability of each loadable sale line dated on or after ``scored_from``."""
    return predictions.predict_returns(
        build_sale_lines(read_lines(spark, data_dir), PERIOD_RULES), scored_from
    )


def repeat_purchase_prediction(
    spark: SparkSession, data_dir: str, history_end: date = HISTORY_END
) -> DataFrame:
    """Predict each customer's probability of a repeat purchase in the next quarter."""
    return predictions.predict_repeat_purchases(
        read_sales(spark, data_dir), history_end, QUARTER_DAYS
    )


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily revenue per category for the last four weeks."""
    return forecast.forecast_revenue(
        read_sales(spark, data_dir), read_table(spark, data_dir, "dim_products")
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(read_sales(spark, data_dir))
