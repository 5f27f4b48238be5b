"""Train, save and load customer models for reuse on later data.

Cut points and cluster models are small, so they are stored as versioned JSON documents. Saving a
new version never overwrites an earlier one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, xxhash64

from tillscope.functions.centroids import KMeansState
from tillscope.operators import kmeans, prediction, scoring
from tillscope.operators.clusters import ITERATIONS, VALUE_LABELS, ClusterModel
from tillscope.sources.files import VersionedJsonLog
from tillscope.sources.scratch import materialize

_FIT_ARRAYS = ("centroids", "assigned_by", "sizes")


def save_cut_points(customers: DataFrame, folder: str) -> int:
    """Compute and save the customers' quintile boundaries so that later scores stay comparable."""
    cut_points = scoring.exact_cut_points(customers)
    if not all(cut_points.values()):
        raise ValueError("cut points need at least one customer")
    return VersionedJsonLog(customers.sparkSession, folder).save(cut_points)


def load_cut_points(
    spark: SparkSession, folder: str, version: int | None = None
) -> scoring.CutPoints:
    """Load saved cut points for `scoring.with_scores`, defaulting to the latest version."""
    return VersionedJsonLog(spark, folder).load(version)


def save_cluster_model(spark: SparkSession, folder: str, model: ClusterModel) -> int:
    """Save the scaling, centroids and labels as a new version and return the version number."""
    return VersionedJsonLog(spark, folder).save(model.to_document())


def load_cluster_model(
    spark: SparkSession, folder: str, version: int | None = None
) -> ClusterModel:
    """Load a saved cluster model, defaulting to the latest version."""
    return ClusterModel.from_document(VersionedJsonLog(spark, folder).load(version))


def _fingerprint(customers: DataFrame, features: Sequence[str]) -> str:
    features_df = customers.select("customer_id", *kmeans.to_hundredths(features))
    row_count, digest = features_df.agg(
        count("*"), F.hex(bit_xor(xxhash64("*")))
    ).first()
    return f"{row_count}-{digest}"


def refit_clusters(
    customers: DataFrame,
    folder: str,
    version: int,
    labels: Sequence[str] = VALUE_LABELS,
    iterations: int = ITERATIONS,
    save_every: int = 5,
) -> KMeansState:
    """Warm-start k-means from a saved model's scaling and centroids, and save a new version.

    Cluster ids are preserved. Checkpoints are keyed by model version, iteration limit and a
    fingerprint of the customers, so a rerun only resumes the matching fit.
    """
    spark = customers.sparkSession
    model = load_cluster_model(spark, folder, version)
    features = model.scaling.features
    checkpoint_key = f"{version}-{iterations}-{_fingerprint(customers, features)}"
    checkpoint_log = VersionedJsonLog(spark, f"{folder}/_progress/{checkpoint_key}")

    state = KMeansState(model.scaling, model.centroids)
    if checkpoint_log.version():
        checkpoint = checkpoint_log.load()
        arrays = {name: np.array(checkpoint[name]) for name in _FIT_ARRAYS}
        state = replace(state, iterations=checkpoint["iterations"], **arrays)
    with kmeans.cached_blocks(customers, features) as blocks:
        while not state.done(iterations):
            (state,) = kmeans.iterate(
                blocks, [state], min(state.iterations + save_every, iterations)
            )
            arrays = {name: getattr(state, name).tolist() for name in _FIT_ARRAYS}
            checkpoint_log.save({"iterations": state.iterations, **arrays})
    save_cluster_model(spark, folder, ClusterModel.final(state, labels))
    return state


def train_predictor(
    fit: Callable[[DataFrame], PipelineModel],
    lines: DataFrame,
    customers: DataFrame,
    cutoff_date: date,
    path: str,
    horizon_days: int = prediction.HORIZON_DAYS,
) -> None:
    """Train with `prediction.fit_repurchase` or `fit_spend` at a cutoff date and save the model.

    `path` must not already exist. Training excludes lines beyond the horizon after `cutoff_date`.
    Load the model with `PipelineModel.load`.
    """
    fit(
        materialize(
            prediction.build_training_examples(
                lines, customers, cutoff_date, horizon_days
            )
        )
    ).save(path)
