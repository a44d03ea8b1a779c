"""Unsupervised clustering of addresses by traffic volume."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, count, lit, log1p

from botsieve.session import truncate_lineage

CLUSTER_FEATURES = ("click_count", "peak_count", "url_count", "active_seconds")

_NUM_RESTARTS = 4


def _with_feature_vector(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "features", array_to_vector(array(*(log1p(name) for name in CLUSTER_FEATURES)))
    )


def _fit_best_kmeans(points: DataFrame, num_clusters: int, seed: int) -> KMeansModel:
    """Run several k-means restarts in parallel and keep the lowest-cost model, to avoid poor local optima."""

    @inheritable_thread_target(points.sparkSession)
    def fit(restart: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_clusters, maxIter=100, tol=5e-3, seed=seed * _NUM_RESTARTS + restart
        )
        return (
            kmeans.setWeightCol("addresses").setPredictionCol("cluster_id").fit(points)
        )

    with ThreadPoolExecutor(_NUM_RESTARTS) as executor:
        return min(
            executor.map(fit, range(_NUM_RESTARTS)),
            key=lambda model: model.summary.trainingCost,
        )


def assign_clusters(
    addresses: DataFrame, num_clusters: int = 6, seed: int = 0
) -> DataFrame:
    """Add ``cluster_id`` by running k-means on the log-transformed ``CLUSTER_FEATURES``.

    Many addresses have identical counts, so the model is fitted to the distinct points, weighted by frequency.
    """
    points = truncate_lineage(
        _with_feature_vector(
            addresses.groupBy(*CLUSTER_FEATURES).agg(count("*").alias("addresses"))
        )
    )
    if points.count() < 2:
        return addresses.withColumn("cluster_id", lit(0))
    return (
        _fit_best_kmeans(points, num_clusters, seed)
        .transform(_with_feature_vector(addresses))
        .drop("features")
    )


def describe_clusters(assignments: DataFrame) -> DataFrame:
    """Return each cluster's ``size`` and centroid, the mean of the log-transformed features."""
    centroid_cols = (avg(log1p(name)).alias(f"log_{name}") for name in CLUSTER_FEATURES)
    return assignments.groupBy("cluster_id").agg(
        count("*").alias("size"), *centroid_cols
    )
