"""Logistic regression models for return probability and repeat purchase probability."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import strip
from tillhouse.runtime import materialize, scratch_folder

_REG_PARAM = 1e-3
_TOLERANCE = 1e-5


def predict_returns(sales: DataFrame, scored_from: date) -> DataFrame:
    """Predict the return probability of sale lines dated on or after ``scored_from``, training on earlier lines.

    The features are category, order type, price band and a discount flag. Identical examples are aggregated
    into weighted rows, so the training set stays small regardless of input size. Feature hashing needs no
    vocabulary and treats unseen values as average.
    """
    features = {
        "category": F.lower(strip(F.col("category"))),
        "order_type": F.lower(strip(F.col("order_type"))),
        "price_band": F.floor(F.log2("unit_price")).cast("string"),
        "discounted": F.col("discount_amount") > 0,
    }
    lines = sales.withColumns(features)
    labelled = lines.filter(
        (F.col("sale_date") < scored_from) & F.col("return_flag").isin("Yes", "No")
    )
    label = (F.col("return_flag") == "Yes").cast("double").alias("label")
    training_data = materialize(
        labelled.groupBy(*features, label).count(), "return-counts"
    )
    scoring_data = lines.filter(F.col("sale_date") >= scored_from)

    probability = _single_class_fallback(training_data, F.col("count"))
    if probability is None:
        hasher = FeatureHasher(
            inputCols=list(features), outputCol="features", numFeatures=1 << 13
        )
        estimator = LogisticRegression(
            weightCol="count", regParam=_REG_PARAM, tol=_TOLERANCE
        )
        # A fitted model's training summary references the session, which is not serializable once it has
        # observed a metric. Saving and reloading the model keeps the coefficients and drops the summary.
        model_path = scratch_folder(sales.sparkSession, "return-model")
        estimator.fit(hasher.transform(training_data)).save(model_path)
        scoring_data = LogisticRegressionModel.load(model_path).transform(
            hasher.transform(scoring_data)
        )
        probability = vector_to_array("probability")[1]
    return scoring_data.select("line_id", probability.alias("return_probability"))


def predict_repeat_purchases(
    sales: DataFrame, history_end: date, horizon_days: int
) -> DataFrame:
    """Predict each customer's probability of purchasing within ``horizon_days`` after ``history_end``.

    The model trains on a customer snapshot from one horizon earlier, labelled by whether the customer
    purchased again, so sales after ``history_end`` are never read.
    """
    training_cutoff = history_end - timedelta(days=horizon_days)
    history = sales.filter(F.col("sale_date") <= history_end)
    snapshots = materialize(
        _build_customer_features(history, [training_cutoff, history_end], horizon_days),
        "standings",
    )
    metric_columns = (
        "recency_days",
        "tenure_days",
        "order_count",
        "recent_orders",
        "year_orders",
    )
    features = {f"log_{name}": F.log1p(name) for name in metric_columns}
    training_data = snapshots.filter(F.col("as_of") == training_cutoff)

    probability = _single_class_fallback(training_data, F.lit(1))
    if probability is None:
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        # With so few features, Newton's method needs a tenth of the passes of a gradient-based solver.
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=_REG_PARAM, tol=_TOLERANCE
        )
        model = estimator.fit(assembler.transform(training_data.withColumns(features)))
        # Round the coefficients for reproducibility: their last digits vary with summation order.
        terms = (
            value * round(float(weight), 6)
            for value, weight in zip(features.values(), model.coefficients)
        )
        probability = 1 / (
            1 + F.exp(-sum(terms, start=F.lit(round(model.intercept, 6))))
        )
    scoring_data = snapshots.filter(F.col("as_of") == history_end)
    return scoring_data.select(
        "customer_id",
        "recency_days",
        "order_count",
        probability.alias("repeat_probability"),
    )


def _build_customer_features(
    history: DataFrame, as_of_dates: list[date], recent_days: int
) -> DataFrame:
    """Build point-in-time customer features for each date, with ``label`` 1 if the history has a later sale."""
    with_age = history.withColumn("as_of", F.explode(F.lit(as_of_dates))).withColumn(
        "age", F.datediff("as_of", "sale_date")
    )
    orders = with_age.groupBy("customer_id", "as_of", "order_id").agg(
        F.expr("min(age) FILTER (WHERE age >= 0)").alias("newest"),
        F.max("age").alias("oldest"),
        F.bool_or(F.col("age") < 0).alias("is_later"),
    )
    return (
        orders.groupBy("customer_id", "as_of")
        .agg(
            F.min("newest").alias("recency_days"),
            F.max("oldest").alias("tenure_days"),
            F.count("newest").alias("order_count"),
            F.count_if(F.col("newest") < recent_days).alias("recent_orders"),
            F.count_if(F.col("newest") < 365).alias("year_orders"),
            F.bool_or("is_later").cast("double").alias("label"),
        )
        .filter("order_count > 0")
    )


def _single_class_fallback(training_data: DataFrame, weight: Column) -> Column | None:
    """Return a Laplace-smoothed constant probability if either class is missing, or None if a model can be fit."""
    counts = dict(training_data.groupBy("label").agg(F.sum(weight)).collect())
    return (
        None
        if len(counts) == 2
        else F.lit((counts.get(1.0, 0) + 1) / (sum(counts.values()) + 2))
    )
