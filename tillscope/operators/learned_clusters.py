"""K-means on all five standardised features, keeping the best of several initializations."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit, xxhash64

from tillscope.functions.centroids import KMeansState, FeatureScaler
from tillscope.operators import kmeans
from tillscope.operators.clusters import VALUE_LABELS, ClusterModel, fit_value_model
from tillscope.operators.features import compute_moments, build_standard_scaling
from tillscope.operators.rfm import FEATURES
from tillscope.session import run_concurrently

# Every initialization runs the trial iterations; the best continues in batches until it converges.
TRIAL_ITERATIONS = 10
ITERATIONS_PER_CHECK = 4
# A fit has converged once at most this fraction of customers is closer to another cluster's mean.
REASSIGNMENT_TOLERANCE = 0.002


def _to_scaled_points(
    scaler: FeatureScaler, rows: Sequence[Sequence[float]]
) -> np.ndarray:
    return scaler.points(np.array(rows).T).T


def _sample_initial_fits(
    customers: DataFrame, k: int, count: int, seed: int
) -> list[KMeansState]:
    """Sample distinct initial centroids by hash, so the result is independent of partitioning."""
    distinct_features = customers.select(kmeans.to_hundredths(FEATURES)).distinct()
    sampled = distinct_features.orderBy(xxhash64(lit(seed), *FEATURES), *FEATURES).take(
        k * count
    )
    if len(sampled) < k:
        raise ValueError(
            f"{k} clusters need at least {k} customers with different features"
        )
    scaler = build_standard_scaling(compute_moments(customers))
    points = _to_scaled_points(scaler, sampled)
    return [
        KMeansState(scaler, points[offset : offset + k])
        for offset in range(0, len(sampled) - k + 1, k)
    ]


def _reseed_empty_cluster(
    customers: DataFrame, fit: KMeansState, labels: Sequence[str]
) -> KMeansState:
    """Restart with the first empty cluster reseeded at the customer farthest from their centroid."""
    assignments = ClusterModel.final(fit, labels).assign(customers)
    farthest = assignments.orderBy(desc("squared_distance"), *FEATURES).limit(1)
    centroids = fit.centroids.copy()
    centroids[fit.sizes.argmin()] = _to_scaled_points(
        fit.scaling, farthest.select(kmeans.to_hundredths(FEATURES)).collect()
    )
    return KMeansState(fit.scaling, centroids)


def train_cluster_model(
    customers: DataFrame,
    labels: Sequence[str] = VALUE_LABELS,
    num_random_inits: int = 4,
    seed: int = 0,
) -> ClusterModel:
    """Fit one non-empty cluster per label, deterministically for the same customers and settings.

    One initialization uses the baseline value clusters. Iterations never increase inertia, so the
    result is never worse than that baseline; the `num_random_inits` others may improve on it.
    """
    random_fits, baseline_assignments = run_concurrently(
        customers.sparkSession,
        [
            lambda: _sample_initial_fits(
                customers, len(labels), num_random_inits, seed
            ),
            lambda: fit_value_model(customers, labels).assign(customers),
        ],
    )
    baseline_centroids = (
        random_fits[0]
        .moved(
            kmeans.compute_cluster_totals(baseline_assignments, FEATURES, len(labels))
        )
        .centroids
    )
    initial_fits = [
        KMeansState(random_fits[0].scaling, baseline_centroids),
        *random_fits,
    ]
    with kmeans.cached_blocks(customers, FEATURES) as blocks:
        trials = kmeans.iterate(blocks, initial_fits, TRIAL_ITERATIONS)
        fit = trials[np.argmin(kmeans.compute_inertias(blocks, trials))]
        while True:
            if not fit.sizes.all():
                fit = _reseed_empty_cluster(customers, fit, labels)
            elif (
                kmeans.compute_reassignment_rate(blocks, fit) <= REASSIGNMENT_TOLERANCE
            ):
                return ClusterModel.as_assigned(fit, labels)
            (fit,) = kmeans.iterate(
                blocks, [fit], fit.iterations + ITERATIONS_PER_CHECK
            )
