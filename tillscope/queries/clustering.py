"""Fit, evaluate, save and reuse customer value clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillscope.functions.frames import create_small_dataframe
from tillscope.functions.numbers import cast_decimals_to_double
from tillscope.operators import (
    clusters,
    customer_table,
    features,
    grouped_clusters,
    rfm,
)
from tillscope.operators.clusters import CENTROIDS_SCHEMA, ClusterModel
from tillscope.plans import models
from tillscope.queries import cycle
from tillscope.session import run_concurrently
from tillscope.sources import scratch
from tillscope.sources.dataset import Dataset
from tillscope.sources.schemas import STRING, build_schema


def _get_clustered_buyers(data: Dataset) -> DataFrame:
    buyers = cycle.buyers(data)
    return clusters.fit_value_model(buyers).assign(buyers)


def _save_fitted_model(data: Dataset, folder: str) -> int:
    model = ClusterModel.final(clusters.fit_value_clusters(cycle.buyers(data)))
    return models.save_cluster_model(data.spark, folder, model)


def rfm_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and monetary value min-max scaled to [0, 1] for clustering."""
    return features.normalize_rfm(cycle.buyers(Dataset(spark, data_dir)))


def kmeans_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seed customer, final centroid, size and label of the five value clusters."""
    buyers = cycle.buyers(Dataset(spark, data_dir))
    init = clusters.init_evenly_spaced(buyers)
    centroid_rows = clusters.build_centroid_rows(
        clusters.fit_from_init(buyers, init.fit)
    )
    rows = [
        (*row, seed_id)
        for row, seed_id in zip(centroid_rows, init.customer_ids, strict=True)
    ]
    centroids_df = create_small_dataframe(
        spark, rows, build_schema(CENTROIDS_SCHEMA, seed_customer_id=STRING)
    )
    return centroids_df.select(
        "cluster_id", "seed_customer_id", *CENTROIDS_SCHEMA.names[1:]
    )


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value cluster id and label for each scored buyer."""
    return _get_clustered_buyers(Dataset(spark, data_dir)).select(
        "customer_id", "cluster_id", "cluster_label"
    )


def scored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide customer table for BI tools: metrics, scores, segment and value cluster."""
    buyers = rfm.materialize_scorable(cycle.compute_metrics(Dataset(spark, data_dir)))
    return cast_decimals_to_double(customer_table.build_scored_customers(buyers))


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and revenue per value cluster."""
    return cast_decimals_to_double(
        clusters.cluster_summary(_get_clustered_buyers(Dataset(spark, data_dir)))
    )


def segment_cluster_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the rule-based segments against the value clusters."""
    scored = customer_table.build_scored_customers(
        cycle.buyers(Dataset(spark, data_dir))
    )
    return cast_decimals_to_double(clusters.segment_crosstab(scored))


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean silhouette score of each value cluster."""
    buyers = cycle.buyers(Dataset(spark, data_dir))
    model = clusters.fit_value_model(buyers)
    return clusters.compute_silhouette_scores(model.assign(buyers), model.scaling)


def kmeans_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inertia and cluster size range for k from 2 to 8, to help choose k."""
    return clusters.sweep_cluster_counts(cycle.buyers(Dataset(spark, data_dir)))


def country_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit five value clusters separately for each customer country."""
    buyers = cycle.buyers(Dataset(spark, data_dir), ["country", *rfm.MEASURES])
    return grouped_clusters.fit_clusters_by_group(buyers, "country")


def assign_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign next month's customers to clusters with this month's saved model, without refitting."""
    data = Dataset(spark, data_dir)
    folder = scratch.new_path(spark, "cluster_model")
    _save_fitted_model(data, folder)
    clustered = models.load_cluster_model(spark, folder).assign(
        cycle.compute_refreshed_metrics(data)
    )
    return clustered.select(
        "customer_id", "cluster_id", "cluster_label", "squared_distance"
    )


def kmeans_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit on next month's customers from the saved centroids, preserving cluster ids."""
    data = Dataset(spark, data_dir)
    folder = scratch.new_path(spark, "cluster_model")
    version, refreshed_buyers = run_concurrently(
        spark,
        [
            lambda: _save_fitted_model(data, folder),
            lambda: rfm.materialize_scorable(cycle.compute_refreshed_metrics(data)),
        ],
    )
    centroid_rows = clusters.build_centroid_rows(
        models.refit_clusters(refreshed_buyers, folder, version)
    )
    previous_labels = models.load_cluster_model(spark, folder, version).labels
    rows = [
        (*row, label) for row, label in zip(centroid_rows, previous_labels, strict=True)
    ]
    return create_small_dataframe(
        spark, rows, build_schema(CENTROIDS_SCHEMA, previous_label=STRING)
    )
