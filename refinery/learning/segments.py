"""Segment customers with orders using k-means on recency, frequency and monetary value (RFM).

K-means needs random restarts to be reliable, and each would take many passes over the data.
Instead, Spark aggregates customers into the cells of a fixed grid, the restarts run on those cells,
and only the best result is refined on the full dataset. No step depends on partitioning,
so reruns produce the same segments.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lit

from refinery.session import materialize

N_SEGMENTS = 5
RFM_FEATURES = {
    "recency": "double(idle_days)",
    "frequency": "log1p(n_orders)",
    "spending": "log1p(greatest(amount, 0))",
}

# Each axis has `GRID_CELLS` cells within `GRID_EXTENT` standard deviations, plus an overflow cell at each end.
GRID_CELLS = 32
GRID_EXTENT = 4

RESTARTS = 20
MAX_PASSES = 50
CONVERGENCE_TOLERANCE = 0.01
# Floating-point sums vary in their last digits between runs; rounding keeps the result deterministic.
ROUNDING_DIGITS = 6

log = logging.getLogger(__name__)


def segment_customers(activity: DataFrame, n_segments: int = N_SEGMENTS) -> DataFrame:
    """Assign a `segment` to each customer with orders, numbered from 1 in descending order of mean spending."""
    buyers = materialize(
        activity.filter("last_order IS NOT NULL").select(
            "cst_id", "idle_days", "n_orders", "amount"
        )
    )
    points = _standardize_features(buyers)
    centroids = _refine_centroids(points, _initialize_centroids(points, n_segments))
    if len(centroids) < n_segments:
        # Too few grid cells are populated. Initialize from distinct points, which guarantees non-empty clusters.
        distinct_points = points.select(*RFM_FEATURES).distinct().orderBy(*RFM_FEATURES)
        centroids = _refine_centroids(
            points, np.array(distinct_points.take(n_segments))
        )
    centroids_by_spending = sorted(
        centroids.tolist(), key=lambda centroid: centroid[::-1], reverse=True
    )
    return points.select(
        *buyers.columns, _nearest_centroid(centroids_by_spending).alias("segment")
    )


def _standardize_features(buyers: DataFrame) -> DataFrame:
    stats = buyers.selectExpr(
        *(f"struct(avg({expr}), stddev_pop({expr}))" for expr in RFM_FEATURES.values())
    ).first()
    scaled = {}
    for (name, expr), (mean, stddev) in zip(RFM_FEATURES.items(), stats):
        stddev = float(f"{stddev or 0:.{ROUNDING_DIGITS}g}")
        scaled[name] = (
            (F.expr(expr) - round(mean, ROUNDING_DIGITS)) / stddev
            if stddev
            else lit(0.0)
        )
    return buyers.withColumns(scaled)


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return the 1-based index of the centroid nearest to each row."""
    distances = ", ".join(
        " + ".join(
            f"pow({name} - ({value!r}D), 2)"
            for name, value in zip(RFM_FEATURES, centroid)
        )
        for centroid in centroids
    )
    return F.expr(
        f"int(array_position(array({distances}), array_min(array({distances}))))"
        if centroids
        else "1"
    )


def _initialize_centroids(points: DataFrame, n_segments: int) -> np.ndarray:
    """Return the best centroids from seeded k-means runs on the grid, or an empty array if it has too few cells."""
    bucket_cols = [
        F.expr(f"width_bucket({name}, -{GRID_EXTENT}, {GRID_EXTENT}, {GRID_CELLS})")
        for name in RFM_FEATURES
    ]
    cells = (
        points.groupBy(bucket_cols)
        .agg(count("*").alias("n"), *_feature_means())
        .select("n", *RFM_FEATURES)
    )
    cell_stats = np.array(sorted(cells.collect()))
    if len(cell_stats) < n_segments:
        return np.empty((0, len(RFM_FEATURES)))
    rng = np.random.default_rng(0)
    runs = [
        _weighted_kmeans(cell_stats[:, 1:], cell_stats[:, 0], n_segments, rng)
        for _ in range(RESTARTS)
    ]
    return min(runs, key=lambda run: run[0])[1]


def _weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    centroids = points[
        rng.choice(len(points), k, replace=False, p=weights / weights.sum())
    ]
    for _ in range(MAX_PASSES):
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        member_weights = weights * (distances.argmin(axis=1) == np.arange(k)[:, None])
        cluster_sizes = member_weights.sum(axis=1, keepdims=True)
        previous_centroids = centroids
        centroids = np.where(
            cluster_sizes > 0,
            member_weights @ points / np.maximum(cluster_sizes, 1),
            centroids,
        )
        if np.allclose(previous_centroids, centroids):
            break
    return weights @ distances.min(axis=1), centroids


def _refine_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm to convergence and return the last centroids known to leave no cluster empty."""
    accepted = centroids[:0]
    if not len(centroids):
        return accepted
    for _ in range(MAX_PASSES):
        means = sorted(
            points.groupBy(_nearest_centroid(centroids.tolist()))
            .agg(*_feature_means())
            .collect()
        )
        if len(means) < len(centroids):
            break
        accepted = centroids
        centroids = np.array(means)[:, 1:]
        if np.abs(centroids - accepted).max() < CONVERGENCE_TOLERANCE:
            break
    else:
        log.warning(
            "The segments' centres were still moving after %d passes", MAX_PASSES
        )
    return accepted


def _feature_means() -> list[Column]:
    return [F.round(avg(name), ROUNDING_DIGITS).alias(name) for name in RFM_FEATURES]
