"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.reports.customers import rfm_metrics
from tillhouse.runtime import materialize

# K-means converges once every centroid moves by less than this many standard deviations.
TOLERANCE = 0.01


def segment_customers(
    sales: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Return each customer's RFM metrics and ``segment``, with segments numbered by ascending spend.

    The metrics are log-transformed and standardised. The model is fit on all customers, with duplicate
    points aggregated into weighted rows. Each customer is then assigned to the nearest centroid.
    """
    customers = rfm_metrics(sales)
    log_metrics = [
        F.log1p(F.greatest(name, F.lit(0)))
        for name in ("recency_days", "order_count", "total_spend")
    ]
    moments = customers.select(
        *(F.struct(F.mean(value), F.stddev_pop(value)) for value in log_metrics)
    ).first()
    if not any(stddev for _, stddev in moments):
        return customers.withColumn("segment", F.lit(0))
    features = [
        (value - mean) / (stddev or 1.0)
        for value, (mean, stddev) in zip(log_metrics, moments)
    ]

    centroids = _fit_centroids(
        customers.groupBy(F.array(*features).alias("point")).count(), num_segments, seed
    )

    distances = F.array(
        *(
            sum(
                F.pow(feature - float(coordinate), 2)
                for feature, coordinate in zip(features, centroid)
            )
            for centroid in sorted(centroids, key=lambda centroid: centroid[-1])
        )
    )
    nearest = F.expr("int(array_position(distances, array_min(distances)) - 1)")
    return customers.withColumn("distances", distances).select(
        *customers.columns, nearest.alias("segment")
    )


def _fit_centroids(
    points: DataFrame, how_many: int, seed: int
) -> list[Sequence[float]]:
    # Sort the input so that seeded initialisation is deterministic across runs.
    points = materialize(points.orderBy("point"), "points")
    # MLlib fails if initialisation finds too few distinct points. Each initialisation step adds at least one.
    if len(first_rows := points.take(how_many + 1)) <= how_many:
        return [row.point for row in first_rows]
    estimator = KMeans(
        k=how_many, initSteps=how_many - 1, seed=seed, weightCol="count", tol=TOLERANCE
    )
    return estimator.fit(
        points.withColumn("features", array_to_vector("point"))
    ).clusterCenters()
