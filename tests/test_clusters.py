from __future__ import annotations

import random
from unittest import mock

import numpy as np
import pytest

from tests.rows import make_buyer, collect_by_key, collect_tuples
from tillscope.functions.centroids import KMeansState
from tillscope.operators import clusters, kmeans
from tillscope.operators.clusters import ClusterModel
from tillscope.operators.grouped_clusters import fit_clusters_by_group
from tillscope.operators.rfm import MEASURES
from tillscope.plans import models

TWO_CLUSTER_LABELS = ("High", "Low")


def generate_buyers(count, seed=3, countries=("Norland",)):
    rng = random.Random(seed)
    return [
        make_buyer(
            f"C{i:04d}",
            recency=rng.randrange(-5, 900),
            frequency=rng.randrange(1, 30),
            monetary=rng.randrange(-500, 400_000) / 100,
            country=rng.choice(countries),
        )
        for i in range(count)
    ]


@pytest.mark.parametrize(
    ("iterations", "members", "centres"),
    [
        (1, [0, 0, 1, 1], [7.5, 3]),
        (2, [0, 0, 0, 1], [7, 0]),
        (50, [0, 0, 0, 1], [7, 0]),
    ],
)
def test_ties_use_lowest_cluster_id_and_assignment_precedes_final_centroid_update(
    frames, iterations, members, centres
):
    buyers = frames.buyers(
        [make_buyer(key, monetary=value) for key, value in zip("ABCD", (8, 7, 6, 0))]
    )
    fit = clusters.fit_value_clusters(buyers, k=2, iterations=iterations)
    assignments = ClusterModel.as_assigned(fit, TWO_CLUSTER_LABELS).assign(buyers)
    assert collect_by_key(assignments, "cluster_id") == dict(zip("ABCD", members))
    assert (fit.centroids[:, 2] * 8).tolist() == centres
    assert fit.iterations == min(iterations, 3)


def test_identical_customers_are_assigned_to_first_cluster(frames):
    buyers = frames.buyers([make_buyer(key) for key in "ABCDE"])
    model = clusters.fit_value_model(buyers)
    assert collect_tuples(
        clusters.compute_silhouette_scores(model.assign(buyers), model.scaling)
    ) == [(0, "High Value", 5, 0.0)]


def test_too_few_customers_raises_in_fit_but_not_in_sweep(frames):
    buyers = frames.buyers(generate_buyers(4))
    with pytest.raises(ValueError, match="at least 5 customers"):
        clusters.fit_value_clusters(buyers)
    assert sorted(collect_by_key(clusters.sweep_cluster_counts(buyers), "inertia")) == [
        2,
        3,
        4,
    ]
    assert clusters.sweep_cluster_counts(frames.buyers([])).collect() == []


def test_fit_is_independent_of_row_order_and_partitioning(frames):
    rows = generate_buyers(300)
    single_partition_fit = clusters.fit_value_clusters(frames.buyers(rows).coalesce(1))
    multi_partition_fit = clusters.fit_value_clusters(
        frames.buyers(rows[::-1]).repartition(7)
    )
    assert np.array_equal(single_partition_fit.centroids, multi_partition_fit.centroids)


def test_fit_is_unaffected_by_cache_eviction(frames):
    buyers = frames.buyers(generate_buyers(100))
    initial_state = clusters.init_evenly_spaced(buyers).fit
    with kmeans.cached_blocks(buyers, MEASURES) as blocks:
        intermediate_states = kmeans.iterate(blocks, [initial_state], 2)
        blocks.rows.unpersist(blocking=True)
        (final_state,) = kmeans.iterate(blocks, intermediate_states, 4)
    assert np.array_equal(
        final_state.centroids,
        clusters.fit_from_init(buyers, initial_state, 4).centroids,
    )


def test_grouped_fit_matches_standalone_fits_on_skewed_groups(frames):
    rows = generate_buyers(6000, countries=["Big"] * 9 + [None])
    rows += [
        make_buyer(f"S{n}", n % 97, 1 + n % 7, n % 89, f"Isle {n % 2000}")
        for n in range(12_000)
    ]
    buyers = frames.buyers(rows + [make_buyer(key, country="Tiny") for key in "WXYZ"])
    centroid_rows = collect_tuples(
        fit_clusters_by_group(buyers, "country", iterations=4).orderBy("cluster_id")
    )
    assert len(centroid_rows) == 5 * 2002

    for country in ("Big", None, "Isle 7"):
        country_buyers = frames.buyers([row for row in rows if row[1] == country])
        expected = clusters.build_centroid_rows(
            clusters.fit_value_clusters(country_buyers, iterations=4)
        )
        assert [row[1:] for row in centroid_rows if row[0] == country] == expected


@pytest.fixture
def saved_model(spark, frames, tmp_path):
    model = ClusterModel.final(
        clusters.fit_value_clusters(frames.buyers(generate_buyers(40)))
    )
    models.save_cluster_model(spark, str(tmp_path), model)
    return model


def test_loaded_model_reproduces_cluster_assignments(
    spark, frames, tmp_path, saved_model
):
    new_buyers = frames.buyers(
        [*generate_buyers(20, seed=4), make_buyer("OUTLIER", 5000, 900, 10**7)]
    )
    loaded_model = models.load_cluster_model(spark, str(tmp_path))
    assert collect_tuples(loaded_model.assign(new_buyers)) == collect_tuples(
        saved_model.assign(new_buyers)
    )


def test_resumed_refit_matches_uninterrupted_fit(spark, frames, tmp_path, saved_model):
    new_buyers = frames.buyers(generate_buyers(300, seed=4))
    model_dir = str(tmp_path)
    uninterrupted_fit = clusters.fit_from_init(
        new_buyers, KMeansState(saved_model.scaling, saved_model.centroids)
    )
    assert uninterrupted_fit.iterations > 4

    def fail_after_four_iterations(blocks, fits, iterations, iterate=kmeans.iterate):
        if fits[0].iterations == 4:
            raise ConnectionError("made-up outage")
        return iterate(blocks, fits, iterations)

    with mock.patch.object(
        kmeans, "iterate", fail_after_four_iterations
    ), pytest.raises(ConnectionError):
        models.refit_clusters(new_buyers, model_dir, version=1, save_every=2)
    with mock.patch.object(kmeans, "iterate", wraps=kmeans.iterate) as iterate_spy:
        models.refit_clusters(new_buyers, model_dir, version=1, save_every=2)

    assert iterate_spy.call_args_list[0].args[1][0].iterations == 4
    assert np.array_equal(
        models.load_cluster_model(spark, model_dir).centroids,
        uninterrupted_fit.centroids,
    )
    assert np.array_equal(
        models.load_cluster_model(spark, model_dir, 1).centroids, saved_model.centroids
    )


def test_refit_ignores_checkpoint_from_different_input(frames, tmp_path, saved_model):
    models.refit_clusters(
        frames.buyers(generate_buyers(50, seed=5)), str(tmp_path), version=1
    )
    other_buyers = frames.buyers(generate_buyers(50, seed=6))
    refitted = models.refit_clusters(other_buyers, str(tmp_path), version=1)
    expected = clusters.fit_from_init(
        other_buyers, KMeansState(saved_model.scaling, saved_model.centroids)
    )
    assert np.array_equal(refitted.centroids, expected.centroids)
