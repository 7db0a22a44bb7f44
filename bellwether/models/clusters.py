"""Cluster stocks with similar returns using k-means."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bellwether.runtime import run_concurrently

NUM_KMEANS_RUNS = 3
MAX_ITERATIONS = 1000


def assign_clusters(vectors: DataFrame, num_clusters: int) -> DataFrame:
    """Add each vector's ``cluster_id`` from the best of several k-means runs. Checkpoint the vectors first.

    Each run iterates until convergence. Raises ``ArithmeticError`` if the best run reaches ``MAX_ITERATIONS``.
    """
    if vectors.isEmpty():
        return vectors.withColumn("cluster_id", F.lit(0))
    features = vectors.withColumn("features", array_to_vector("vector"))
    # The default block solver crashes when it finds fewer distinct centroids than clusters.
    k_means = partial(
        KMeans,
        k=num_clusters,
        solver="row",
        maxIter=MAX_ITERATIONS,
        predictionCol="cluster_id",
    )
    estimators = (k_means(seed=seed) for seed in range(NUM_KMEANS_RUNS))
    models = run_concurrently(
        vectors.sparkSession,
        *(partial(estimator.fit, features) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= MAX_ITERATIONS:
        raise ArithmeticError(
            f"The clusters have not converged after {MAX_ITERATIONS} iterations."
        )
    return best_model.transform(features).drop("features")


def cluster_means(assignments: DataFrame) -> DataFrame:
    """Return one row per cluster with its ``stock_count`` and centroid (``mean``)."""
    mean = vector_to_array(Summarizer.mean(array_to_vector("vector")))
    return assignments.groupBy("cluster_id").agg(
        F.expr("count(*) AS stock_count"), mean.alias("mean")
    )


def with_distance(assignments: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add each vector's Euclidean ``distance`` to its cluster centroid. Only one row per cluster is broadcast."""
    with_centroids = assignments.join(
        F.broadcast(centroids.select("cluster_id", "mean")), "cluster_id"
    )
    squared_distance = "aggregate(zip_with(vector, mean, (x, m) -> x - m), 0D, (total, gap) -> total + gap * gap)"
    return with_centroids.withColumn(
        "distance", F.expr(f"sqrt({squared_distance})")
    ).drop("mean")
