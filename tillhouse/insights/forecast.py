"""Four-week forecast of daily revenue per category, reported alongside the actuals."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import sum_money, total
from tillhouse.runtime import materialize

HORIZON_DAYS = 28

# 52 weeks, so that year-over-year comparisons align by weekday.
YEAR_DAYS = 364

# Weight of a category's own recent revenue in its level. The rest comes from its annual share of store revenue.
CATEGORY_LEVEL_WEIGHT = 0.25


def forecast_revenue(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Hold out the last four weeks of sales and forecast them from the preceding history.

    The model is multiplicative: level * weekday factor * seasonal factor. Daily revenue per category
    is noisy, so both factors and most of the level are estimated from store-wide revenue.
    """
    by_product = sales.groupBy("product_id", "sale_date").agg(
        F.sum("total_sale_amount").alias("revenue")
    )
    by_category = by_product.join(products, "product_id").groupBy(
        "category", "sale_date"
    )
    daily_revenue = materialize(
        by_category.agg(sum_money("revenue").alias("revenue")), "daily-revenue"
    )

    history_end = (
        F.lit(daily_revenue.select(F.max("sale_date")).first()[0]).cast("date")
        - HORIZON_DAYS
    )
    history = daily_revenue.withColumn(
        "age", F.datediff(history_end, "sale_date")
    ).filter("age >= 0")
    recent_revenue = _sum_period_revenue(0, HORIZON_DAYS)
    annual_revenue = _sum_period_revenue(0, YEAR_DAYS)
    store = history.select(
        F.coalesce(F.max("age") + 1, F.lit(1)).alias("days"),
        recent_revenue.alias("recent"),
        annual_revenue.alias("year"),
        _sum_period_revenue(YEAR_DAYS, HORIZON_DAYS).alias("recent_last_year"),
        _sum_period_revenue(YEAR_DAYS - HORIZON_DAYS, HORIZON_DAYS).alias(
            "horizon_last_year"
        ),
        F.array(
            *(
                _sum_period_revenue(0, YEAR_DAYS, F.col("age") % 7 == offset)
                for offset in range(7)
            )
        ).alias("weekdays"),
    ).first()

    baseline = annual_revenue * (store.recent / store.year if store.year else 0.0)
    level = (
        CATEGORY_LEVEL_WEIGHT * recent_revenue + (1 - CATEGORY_LEVEL_WEIGHT) * baseline
    ) / min(store.days, HORIZON_DAYS)
    has_last_year = (
        store.days >= YEAR_DAYS + HORIZON_DAYS
        and store.recent_last_year
        and store.horizon_last_year
    )
    # Damp the seasonal ratio with a square root, since one year gives only a single observation.
    seasonal_factor = (
        math.sqrt(store.horizon_last_year / store.recent_last_year)
        if has_last_year
        else 1.0
    )
    weekday_factor = F.lit(
        _compute_weekday_factors(store.weekdays, min(store.days, YEAR_DAYS))
    )[F.pmod(-F.col("ahead"), 7)]

    levels = history.groupBy("category").agg(level.alias("level"))
    forecasts = levels.withColumn(
        "ahead", F.explode(F.sequence(F.lit(1), F.lit(HORIZON_DAYS)))
    ).select(
        "category",
        F.date_add(history_end, "ahead").alias("forecast_date"),
        (F.col("level") * weekday_factor * seasonal_factor).alias("forecast_revenue"),
    )
    actuals = daily_revenue.toDF("category", "forecast_date", "actual_revenue")
    with_actuals = forecasts.join(
        actuals, ["category", "forecast_date"], "left"
    ).fillna({"actual_revenue": 0})
    return with_actuals.select(*actuals.columns, "forecast_revenue")


def _sum_period_revenue(
    offset_days: int, num_days: int, condition: Column | bool = True
) -> Column:
    """Sum revenue over the ``num_days`` ending ``offset_days`` before the end of the history, floored at 0."""
    predicate = (
        F.col("age").between(offset_days, offset_days + num_days - 1) & condition
    )
    return F.greatest(
        total(F.when(predicate, F.col("revenue"))).cast("double"), F.lit(0.0)
    )


def _compute_weekday_factors(revenues: list[float], num_days: int) -> list[float]:
    """Return each weekday's mean revenue divided by the overall daily mean, indexed backwards from the last day."""
    daily_mean = sum(revenues) / num_days
    expected_revenues = (
        daily_mean * len(range(offset, num_days, 7)) for offset in range(7)
    )
    return [
        revenue / expected if expected else 1.0
        for revenue, expected in zip(revenues, expected_revenues)
    ]
