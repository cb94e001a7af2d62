"""K-means with many restarts at the cost of a single run over the data."""

import json
import math

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire import workspace

CELLS_PER_CLUSTER = 12
RESTARTS = 50

_CELL_ITERATIONS = 5
_INIT_STEPS = 4
# Refinement has converged when an iteration lowers the cost by no more than this fraction.
_TOLERANCE = 1e-3


def assign_clusters(df: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Add ``cluster_no`` to rows that have an array ``point`` and a positive ``weight``.

    A single k-means run often ends in a poor local optimum. MLlib therefore first over-clusters the
    points into several times more cells than ``k``, and the restarts run locally on just the cell
    centroids. The best result is refined on the full dataset until it converges. All ``k``
    clusters are used if there are that many distinct points.
    """
    df = workspace.checkpoint(df.withColumn("features", array_to_vector("point")))
    if df.isEmpty():
        return df.withColumn("cluster_no", F.lit(0)).drop("features")
    model = KMeans(
        k=k * CELLS_PER_CLUSTER,
        weightCol="weight",
        predictionCol="cell",
        initSteps=_INIT_STEPS,
        maxIter=_CELL_ITERATIONS,
        seed=seed,
        # The block solver fails when there are fewer distinct points than cells.
        solver="row",
    ).fit(df)
    cells_df = (
        model.transform(df).groupBy("cell").agg(_weighted_centroid(), F.sum("weight"))
    )
    _, centroids, weights = zip(*sorted(cells_df.collect()))
    points = np.array([centroid.toArray() for centroid in centroids])
    rng = np.random.default_rng(seed)
    runs = (
        _run_local_kmeans(points, np.array(weights), k, rng) for _ in range(RESTARTS)
    )
    _, centroids = min(runs, key=lambda run: run[0])
    return _refine_clusters(df, [centroid.tolist() for centroid in centroids]).drop(
        "features"
    )


def _refine_clusters(df: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """Run Lloyd iterations on all rows until the cost converges or a cluster would be empty."""
    best_df, best_cost = None, math.inf
    while True:
        centroids_col = F.from_json(
            F.lit(json.dumps(centroids)), "array<array<double>>"
        )
        assigned_df = df.withColumn(
            "_nearest", F.array_min(F.transform(centroids_col, _distance_to_centroid))
        )
        clusters_df = assigned_df.groupBy("_nearest.cluster_no").agg(
            _weighted_centroid(), F.sum(F.col("weight") * F.col("_nearest.distance"))
        )
        _, means, costs = zip(*sorted(clusters_df.collect()))
        if best_df is not None and len(means) < len(centroids):
            return best_df
        best_df = assigned_df.select(*df.columns, "_nearest.cluster_no")
        if sum(costs) >= (1 - _TOLERANCE) * best_cost:
            return best_df
        centroids = [mean.toArray().tolist() for mean in means]
        best_cost = sum(costs)


def _weighted_centroid() -> Column:
    return Summarizer.mean(F.col("features"), F.col("weight").cast("double"))


def _distance_to_centroid(centre: Column, number: Column) -> Column:
    squared_diffs = F.zip_with("point", centre, lambda x, y: (x - y) * (x - y))
    distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
    return F.struct(distance.alias("distance"), number.alias("cluster_no"))


def _run_local_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, list[np.ndarray]]:
    """Run weighted k-means++ once to convergence and return the cost and centroids."""

    def squared_distances(centroids: list[np.ndarray]) -> np.ndarray:
        return ((points[:, None, :] - np.array(centroids)) ** 2).sum(axis=2)

    centroids, sampling_weights = [], weights.astype(float)
    while len(centroids) < k and sampling_weights.any():
        centroids.append(
            points[rng.choice(len(points), p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=1)
    best_cost = math.inf
    while (
        cost := weights @ (distances := squared_distances(centroids)).min(axis=1)
    ) < best_cost:
        best_cost, labels = cost, distances.argmin(axis=1)
        masks = (labels == label for label in np.unique(labels))
        centroids = [
            np.average(points[mask], axis=0, weights=weights[mask]) for mask in masks
        ]
    return float(cost), centroids
