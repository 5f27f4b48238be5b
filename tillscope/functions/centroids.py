"""NumPy routines for one k-means iteration over a block of customers.

A block is an array with one row per feature and one column per customer. Values are fixed-point
integers (hundredths), which sum exactly as doubles, so cluster means are bit-for-bit reproducible
regardless of row order or partitioning.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass, replace

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIXED_POINT_SCALE = 100


@dataclass(frozen=True, eq=False)
class FeatureScaler:
    """Scales features as `(value - origin) / span`."""

    features: tuple[str, ...]
    origins: np.ndarray
    spans: np.ndarray

    @classmethod
    def between(
        cls, features: tuple[str, ...], mins: np.ndarray, maxs: np.ndarray
    ) -> FeatureScaler:
        """Build a min-max scaler that maps `mins` to 0 and `maxs` to 1. Constant features map to 0."""
        return cls(features, mins, np.where(maxs > mins, maxs - mins, 1.0))

    def points(self, block: np.ndarray) -> np.ndarray:
        """Return the scaled features, with the same shape as `block`."""
        return (block / FIXED_POINT_SCALE - self.origins[:, None]) / self.spans[:, None]


def find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return each point's nearest centroid by squared Euclidean distance; ties go to the lowest index."""
    distances = [
        ((points - centroid[:, None]) ** 2).sum(axis=0) for centroid in centroids
    ]
    return np.argmin(distances, axis=0)


@dataclass(frozen=True, eq=False)
class KMeansState:
    """The state of Lloyd's algorithm.

    Each iteration assigns points and then updates the centroids, so `sizes` holds the cluster sizes
    under `assigned_by`, the centroids from before the last update.
    """

    scaling: FeatureScaler
    centroids: np.ndarray
    iterations: int = 0
    assigned_by: np.ndarray | None = None
    sizes: np.ndarray | None = None

    def done(self, max_iterations: int) -> bool:
        """Return whether `max_iterations` has been reached or the centroids have converged."""
        return self.iterations >= max_iterations or np.array_equal(
            self.centroids, self.assigned_by
        )

    def totals(self, block: np.ndarray) -> np.ndarray:
        """Return the block's customer count and feature sums for each cluster."""
        labels = find_nearest_centroids(self.scaling.points(block), self.centroids)
        num_clusters = len(self.centroids)
        return np.column_stack(
            [np.bincount(labels, weights, num_clusters) for weights in (None, *block)]
        )

    def moved(self, totals: np.ndarray) -> KMeansState:
        """Return the next state from `totals` over all blocks. Empty clusters keep their centroids."""
        sizes, sums = totals[:, 0], totals[:, 1:]
        means = self.scaling.points(sums.T / np.maximum(sizes, 1)).T
        return replace(
            self,
            centroids=np.where(sizes[:, None] > 0, means, self.centroids),
            iterations=self.iterations + 1,
            assigned_by=self.centroids,
            sizes=sizes.astype(np.int64),
        )

    def inertia(self, block: np.ndarray) -> float:
        """Return the sum of squared distances from the block's points to their assigned centroids."""
        points = self.scaling.points(block)
        return float(
            (
                (
                    points
                    - self.centroids[find_nearest_centroids(points, self.assigned_by)].T
                )
                ** 2
            ).sum()
        )

    def restless(self, block: np.ndarray) -> int:
        """Count the customers in the block that another iteration would reassign."""
        points = self.scaling.points(block)
        return int(
            (
                find_nearest_centroids(points, self.centroids)
                != find_nearest_centroids(points, self.assigned_by)
            ).sum()
        )
