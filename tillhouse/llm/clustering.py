"""K-means for fitting codebooks and language centroids on bounded samples."""

from __future__ import annotations

import numpy as np


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances, subject to floating-point cancellation."""
    sq_norms, other_sq_norms = (
        np.einsum("ij,ij->i", rows, rows) for rows in (points, others)
    )
    return sq_norms[:, None] - 2 * points @ others.T + other_sq_norms


def nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid, breaking ties by lowest index."""
    blocks = np.array_split(points, len(points) // 2048 + 1)
    return np.concatenate(
        [squared_distances(block, centroids).argmin(axis=1) for block in blocks]
    )


def kmeans(points: np.ndarray, n_clusters: int, n_iterations: int = 12) -> np.ndarray:
    """Fit up to `n_clusters` centroids using Lloyd's algorithm with k-means++ initialization.

    Requires at least one point. Empty clusters are dropped.
    """
    rng = np.random.default_rng(0)
    seeds, min_distances = [], np.ones(len(points))
    while len(seeds) < n_clusters and min_distances.sum() > 0:
        seeds.append(rng.choice(len(points), p=min_distances / min_distances.sum()))
        distances = (
            squared_distances(points, points[seeds[-1:]])[:, 0].astype(float).clip(0)
        )
        min_distances = (
            np.minimum(min_distances, distances) if len(seeds) > 1 else distances
        )
    centroids = points[seeds]
    for _ in range(n_iterations):
        labels = nearest_centroids(points, centroids)
        centroids = np.stack(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return centroids
