"""Customer segmentation using k-means on order frequency and mean order value."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.loyalty import customer_metrics
from tillwise.sources.scratch import materialize

FEATURE_COLUMNS = ("frequency", "avg_ticket")
MAX_KMEANS_RUNS = 6
# Retry with a new seed if within-cluster variance exceeds this fraction of total variance.
MAX_UNEXPLAINED_VARIANCE_RATIO = 0.36


def segment_customers(orders: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Assign a ``segment`` from 0 to ``k - 1`` to each customer with a positive mean order value.

    Both features are long-tailed, so they are log-transformed and standardised; otherwise a
    few high-volume fleet customers would form their own clusters.
    """
    customers = materialize(
        customer_metrics(orders.filter(F.isnotnull("customer_id")))
        .filter(F.col("avg_ticket") > 0)
        .select("customer_id", *FEATURE_COLUMNS)
    )
    stats = customers.agg(
        *[
            F.struct(F.avg(F.log(name)), F.stddev_pop(F.log(name))).alias(name)
            for name in FEATURE_COLUMNS
        ],
        F.count("*").alias("n"),
    ).first()
    varying_features = [
        (name, *stats[name]) for name in FEATURE_COLUMNS if stats[name][1]
    ]
    if not varying_features:
        return customers.withColumn("segment", F.lit(0))

    vector = array_to_vector(
        F.array(*[(F.log(name) - mean) / sd for name, mean, sd in varying_features])
    )
    points = materialize(customers.groupBy(*FEATURE_COLUMNS).count()).withColumn(
        "features", vector
    )
    model = _fit_best_model(
        points, k, seed, total_variance=stats.n * len(varying_features)
    )
    return model.transform(customers.withColumn("features", vector)).drop("features")


def _fit_best_model(
    points: DataFrame, k: int, seed: int, total_variance: float
) -> KMeansModel:
    """Return the best of several k-means runs, stopping at a good fit with no empty clusters."""
    max_clusters = points.limit(k).count()
    k_means = KMeans(
        k=k, maxIter=50, tol=0.01, weightCol="count", predictionCol="segment"
    )
    runs = []
    for attempt in range(MAX_KMEANS_RUNS):
        model = k_means.setSeed(seed + attempt).fit(points)
        n_empty = max_clusters - sum(size > 0 for size in model.summary.clusterSizes)
        unexplained_ratio = model.summary.trainingCost / total_variance
        runs.append((n_empty, unexplained_ratio, model))
        if n_empty == 0 and unexplained_ratio <= MAX_UNEXPLAINED_VARIANCE_RATIO:
            break
    return min(runs, key=lambda run: run[:2])[2]
