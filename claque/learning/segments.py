"""Cluster accounts by posting volume and engagement received.

Most accounts are small and share a feature vector with many others, so k-means runs on the
distinct vectors, weighted by account count. MLlib ignores weights during initialization, so with a
small k it can converge far from the optimum. MLlib is therefore used to build a few dozen
micro-clusters, whose centroids are then merged into the final segments.
"""

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from claque.learning.features import log_count
from claque.learning.k_means import converged_k_means
from claque.operators.accounts import TOTAL_COLUMNS, account_totals
from claque.plans.workspace import checkpoint
from claque.sources.dataset import create_local_df
from claque.sources.tables import Table

SEGMENT_FEATURES = ("log_tweets", "log_retweets", "log_replies")

_CLUSTERS_PER_SEGMENT = 16
_K_MEANS_RESTARTS = 100
_TOLERANCE = 0.01


def segment_accounts(
    tweets: DataFrame, centroids_table: Table, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each account's features and ``segment``, numbered from 1 by ascending mean retweets.

    Overwrites ``centroids_table`` with the centroid and size of each segment.
    """
    features = (
        log_count(F.col(name)).alias(feature)
        for name, feature in zip(TOTAL_COLUMNS, SEGMENT_FEATURES, strict=True)
    )
    accounts = checkpoint(account_totals(tweets).select("username", *features))
    points = checkpoint(accounts.groupBy(*SEGMENT_FEATURES).count())
    micro_clusters = _build_micro_clusters(
        points, num_segments * _CLUSTERS_PER_SEGMENT, seed
    )
    cluster_id = _nearest_centroid_index(
        _merge_clusters(micro_clusters, num_segments, seed)
    )

    clusters = sorted(
        _compute_centroids(points, cluster_id), key=lambda row: (row.log_retweets, row)
    )
    segment_ids = {row.group: segment_id for segment_id, row in enumerate(clusters, 1)}
    schema = f"segment int, {', '.join(f'{feature} double' for feature in SEGMENT_FEATURES)}, accounts bigint"
    centroids = [(segment_ids[row.group], *row[1:]) for row in clusters]
    centroids_table.replace(create_local_df(tweets.sparkSession, centroids, schema))
    segment_lookup = F.lit(
        [segment_ids.get(index) for index in range(num_segments)]
    ).cast("array<int>")
    return accounts.withColumn("segment", F.get(segment_lookup, cluster_id))


def _compute_centroids(points: DataFrame, cluster_id: Column) -> list[Row]:
    """Collect each cluster's ID, weighted centroid and account count. Assumes few clusters."""
    total_weight = F.sum("count")
    means = (
        (F.sum(F.col(feature) * F.col("count")) / total_weight).alias(feature)
        for feature in SEGMENT_FEATURES
    )
    return points.groupBy(cluster_id.alias("group")).agg(*means, total_weight).collect()


def _build_micro_clusters(
    points: DataFrame, max_clusters: int, seed: int
) -> list[tuple]:
    """Summarize the points as at most ``max_clusters`` tuples of ``(*centroid, weight)``."""
    if points.isEmpty():
        return []
    vectors = VectorAssembler(
        inputCols=list(SEGMENT_FEATURES), outputCol="features"
    ).transform(points)
    model = converged_k_means(
        vectors, max_clusters, _TOLERANCE, seed, weightCol="count", initSteps=5
    )
    return sorted(
        row[1:]
        for row in _compute_centroids(model.transform(vectors), F.col("prediction"))
    )


def _merge_clusters(clusters: list[tuple], k: int, seed: int) -> list[list[float]]:
    """Run weighted k-means with restarts on the micro-clusters and return the best centroids."""
    if len(clusters) <= k:
        return [list(cluster[:-1]) for cluster in clusters]
    matrix = np.array(clusters)
    rng = np.random.default_rng(seed)
    return min(
        _run_weighted_k_means(matrix[:, :-1], matrix[:, -1], k, rng)
        for _ in range(_K_MEANS_RESTARTS)
    )[1]


def _run_weighted_k_means(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, list[list[float]]]:
    """Return the cost and centroids of one run with weighted k-means++ initialization."""

    def squared_distances() -> np.ndarray:
        return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    centroids = []
    while len(centroids) < k:
        sampling_weights = weights * (
            squared_distances().min(axis=1) if centroids else 1
        )
        centroids.append(
            rng.choice(points, p=sampling_weights / sampling_weights.sum())
        )
    cost = np.inf
    while (new_cost := weights @ squared_distances().min(axis=1)) < cost:
        cost, labels = new_cost, squared_distances().argmin(axis=1)
        centroids = [
            np.average(points, 0, weights * (labels == n)) for n in np.unique(labels)
        ]
    return new_cost, np.array(centroids).tolist()


def _nearest_centroid_index(centroids: list[list[float]]) -> Column:
    """Return the zero-based index of the centroid nearest to each row's feature vector."""
    squared_distances = (
        sum(
            (F.col(name) - value) ** 2
            for name, value in zip(SEGMENT_FEATURES, c, strict=True)
        )
        for c in centroids
    )
    distances = F.array(*squared_distances).cast("array<double>")
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
