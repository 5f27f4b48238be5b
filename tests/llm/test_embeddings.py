from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import brute_force_components, table, with_conflicting_columns
from tests.rows import collect_by_key
from tillscope.llm import crowds
from tillscope.llm.batches import matrix_to_list_array
from tillscope.llm.embeddings import find_near_duplicates
from tillscope.llm.projections import ProjectionScheme, search
from tillscope.sources.scratch import materialize

VECTORS_SCHEMA = "vec_id long, embedding array<float>"
RESULT_COLUMNS = ("n_links", "component_id", "kept")


def generate_clustered_vectors():
    """Generate singletons, near-threshold pairs, duplicates and a dense cluster.

    The cluster holds about a third of the vectors and includes both matches and near misses.
    """
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(300, 32))
    center = rng.normal(size=32)
    neighbors = base_vectors[:200] + 0.33 * rng.normal(size=(200, 32))
    dense_cluster = center + 0.22 * rng.normal(size=(300, 32))
    vectors = np.concatenate(
        [
            base_vectors,
            neighbors,
            dense_cluster,
            np.repeat(dense_cluster[:2], 30, axis=0),
        ]
    )
    return rng.permutation(vectors).astype(np.float32)


@pytest.mark.parametrize("layout", [{}, {"window": 16, "tile_side": 40}])
def test_links_and_components_match_brute_force(cluster_like, layout):
    vectors = generate_clustered_vectors()
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    roots = brute_force_components(
        range(len(unit_vectors)), lambda a, b: adjacency[a, b]
    )
    result_df = find_near_duplicates(
        table(cluster_like, enumerate(vectors.tolist()), VECTORS_SCHEMA), **layout
    )
    assert collect_by_key(result_df, *RESULT_COLUMNS) == {
        vec_id: (adjacency[vec_id].sum() - 1, root, vec_id == root)
        for vec_id, root in roots.items()
    }


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def generate_vectors_at_cosine(vectors, cosine, rng):
    """For each unit vector, generate a random unit vector with the given cosine similarity."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = unit(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def stored(spark, vectors, id_col="vec_id"):
    columns = {
        id_col: np.arange(len(vectors)),
        "embedding": matrix_to_list_array(vectors.astype(np.float32)),
    }
    return materialize(spark.createDataFrame(pa.table(columns)).repartition(4))


@pytest.mark.parametrize(("mean_cosine", "topics"), [(0.3, 1), (0.7, 1), (0.7, 4)])
def test_search_keeps_recall_and_scales_near_linearly_on_anisotropic_vectors(
    spark, mean_cosine, topics
):
    rng, entry_counts = np.random.default_rng(0), []
    for size in (5000, 10_000):
        axes = unit(rng.normal(size=(topics, 64)))[np.arange(size - 500) % topics]
        vectors = generate_vectors_at_cosine(axes, np.sqrt(mean_cosine), rng)
        vectors = np.concatenate(
            [generate_vectors_at_cosine(vectors[:500], 0.9501, rng), vectors]
        )
        result = search(
            stored(spark, vectors, "id"), size, ProjectionScheme(0.95, 32, 1e-3, seed=0)
        )
        assert result.pairs.filter("a < 500 AND b = a + 500").count() >= 495
        assert result.pairs.count() < 2 * size and result.ties.isEmpty()
        entry_counts.append(result.entries)
    assert (
        entry_counts[1] <= 2.5 * entry_counts[0]
        or topics > 1
        and entry_counts[1] <= 2.8 * entry_counts[0]
    )


def test_counts_dense_cluster_links_without_replicating_members(spark, monkeypatch):
    rng = np.random.default_rng(0)
    assignment_counts = []

    def assignment_spy(members, rings, original=crowds._seats):
        assignment_counts.append(original(members, rings).count())
        return original(members, rings)

    monkeypatch.setattr(crowds, "_seats", assignment_spy)
    axes = np.tile(unit(rng.normal(size=32)), (3000, 1))
    vectors = np.concatenate(
        [
            generate_vectors_at_cosine(axes, 0.995, rng),
            generate_vectors_at_cosine(axes[:5], 0.955, rng),
        ]
    )
    unit_vectors = unit(vectors.astype(np.float32).astype(float))
    actual = collect_by_key(
        find_near_duplicates(stored(spark, vectors), tile_side=100), "n_links"
    )
    assert actual == dict(
        enumerate((unit_vectors @ unit_vectors.T >= 0.95).sum(axis=1) - 1)
    )
    assert assignment_counts[0] < 1.1 * len(vectors)


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [1.0, np.inf],
    ] * 2
    valid_rows = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e38, 2e38]),
        (22, [1.0, 2.0, 0.0]),
    ]
    df = table(
        spark,
        [*enumerate(invalid_vectors), *valid_rows, (None, [1.0, 2.0])],
        VECTORS_SCHEMA,
    )
    expected = {vec_id: (0, vec_id, True) for vec_id in [*range(12), 22]}
    expected |= {20: (1, 20, True), 21: (1, 20, False)}
    assert (
        collect_by_key(
            find_near_duplicates(with_conflicting_columns(df)), *RESULT_COLUMNS
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(table(spark, [], VECTORS_SCHEMA)).collect() == []
