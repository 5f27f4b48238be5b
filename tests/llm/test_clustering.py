from __future__ import annotations

import hashlib

import numpy as np
import pytest

from tests.llm.corpus import table, with_conflicting_columns
from tests.rows import collect_by_key
from tillscope.llm import clustering
from tillscope.llm.clustering import fit_centroids
from tillscope.llm.integer_vectors import exact_inner_products

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def reference_kmeans(vectors, k, iterations):
    """Compute centroids and assignments one vector at a time with arbitrary-precision integers."""
    points = np.floor(256 * vectors.astype(float)).astype(int).tolist()
    init_order = sorted(
        range(len(points)), key=lambda i: hashlib.sha256(b"0:%d" % i).hexdigest()
    )
    centroids = [points[i] for i in init_order[:k]]

    def find_nearest_centroid(point):
        distances = [
            sum((x - y) ** 2 for x, y in zip(point, centroid)) for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    for _ in range(iterations):
        labels = [find_nearest_centroid(point)[0] for point in points]
        for cluster_id in set(labels):
            members = [
                point for point, label in zip(points, labels) if label == cluster_id
            ]
            centroids[cluster_id] = [
                sum(values) // len(members) for values in zip(*members)
            ]
    return dict(enumerate(centroids)), dict(
        enumerate(map(find_nearest_centroid, points))
    )


@pytest.mark.parametrize(("shards", "spread"), [(1, 0.005), (3, 1.0), (7, 3e5)])
def test_matches_reference_kmeans_for_any_shard_count(
    spark, monkeypatch, shards, spread
):
    monkeypatch.setattr(clustering, "BLOCK_VALUES", 400)
    vectors = (spread * np.random.default_rng(0).normal(size=(300, 7))).astype(
        np.float32
    )
    vectors[::3] = vectors[0]
    centroids, assignments = reference_kmeans(vectors, 12, 2)
    model = fit_centroids(
        table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA), 12, 7, 2, shards
    )
    assert collect_by_key(model.centroids, "centroid") == centroids
    assert collect_by_key(model.assignments, "cluster", "distance") == assignments


def test_ignores_invalid_vectors_and_assigns_ties_to_first_centroid(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0] * 3,
        [1.0, None],
        [1.0, np.nan],
        [1.0, np.inf],
        [1e30, 0.0],
    ]
    valid_vector_rows = [
        (20, [0.5, -0.001]),
        (20, [0.5, -0.001]),
        (21, [0.5, -0.001]),
        (None, [9.0, 9.0]),
    ]
    df = with_conflicting_columns(
        table(spark, [*enumerate(invalid_vectors), *valid_vector_rows], VECTORS_SCHEMA)
    )
    model = fit_centroids(df, k=5, dimensions=2, iterations=1)
    assert collect_by_key(model.assignments, "cluster", "distance") == {
        20: (0, 0),
        21: (0, 0),
    }
    assert sorted(model.summary().collect()) == [
        (0, [128, -1], 2, 0, 0),
        (1, [128, -1], 0, 0, 0),
    ]

    empty_model = fit_centroids(df.limit(0), k=5, dimensions=2)
    assert empty_model.assignments.collect() == empty_model.summary().collect() == []


def test_inner_products_are_exact_beyond_double_precision():
    values = np.array([[2**29 + 1, 3], [-(2**29) - 3, 1]])
    assert (
        exact_inner_products(values.astype(float), values)
        == values.astype(object) @ values.T
    ).all()
