"""Scheduled jobs that build derived tables, e-mail lists and models from a store's retail tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from tillscope.operators import clusters, rfm, scoring, segments
from tillscope.plans import hygiene, marts, models
from tillscope.sources import tables
from tillscope.sources.files import VersionedJsonLog
from tillscope.sources.store import Store


def compute_store_metrics(store: Store, as_of: date) -> DataFrame:
    """Compute RFM metrics for the store's buyers."""
    return rfm.rfm_metrics(
        tables.read_transactions(store), tables.read_customers(store), as_of
    )


def compute_store_segments(store: Store, as_of: date) -> DataFrame:
    """Score the store's buyers and assign their standard segments."""
    return segments.segment_customers(
        rfm.materialize_scorable(compute_store_metrics(store, as_of))
    )


def _model_folders(store: Store) -> tuple[str, str]:
    return f"{store.root}/models/cut_points", f"{store.root}/models/clusters"


def fit_models(store: Store, as_of: date) -> None:
    """Fit and save new cut points and a cluster model.

    Clustering warm-starts from the latest saved model, if any, preserving cluster ids.
    """
    cut_points_folder, cluster_folder = _model_folders(store)
    buyers = rfm.materialize_scorable(
        compute_store_metrics(store, as_of).select("customer_id", *rfm.MEASURES)
    )
    models.save_cut_points(buyers, cut_points_folder)
    if version := VersionedJsonLog(store.spark, cluster_folder).version():
        models.refit_clusters(buyers, cluster_folder, version)
    else:
        model = clusters.ClusterModel.final(clusters.fit_value_clusters(buyers))
        models.save_cluster_model(store.spark, cluster_folder, model)


def score_with_models(store: Store, as_of: date) -> None:
    """Overwrite `CUSTOMER_SCORES` using the latest `fit_models` output, so runs are comparable."""
    cut_points_folder, cluster_folder = _model_folders(store)
    buyers = compute_store_metrics(store, as_of).dropna(subset="recency_days")
    scored = scoring.with_scores(
        buyers, models.load_cut_points(store.spark, cut_points_folder)
    )
    segmented = segments.with_segments(scoring.with_score_codes(scored))
    clustered = models.load_cluster_model(store.spark, cluster_folder).assign(segmented)
    store.commit(marts.CUSTOMER_SCORES.replace(clustered))


def _run_snapshot_job(store: Store, as_of: date) -> None:
    lines = tables.read_transactions(store)
    customers = tables.read_customers(store)
    marts.backfill_snapshots(store, lines, customers, [as_of])


def _run_audiences_job(store: Store, as_of: date) -> None:
    marts.export_audiences(
        compute_store_segments(store, as_of), tables.read_customers(store), store.root
    )


def _run_cube_job(store: Store, _: date) -> None:
    marts.publish_cube(
        store, tables.read_transactions(store), tables.read_products(store)
    )


def _sketches(store: Store, _: date) -> None:
    marts.publish_sketches(store, tables.read_transactions(store))


def _run_features_job(store: Store, as_of: date) -> None:
    marts.publish_standard_features(
        store, rfm.materialize_scorable(compute_store_metrics(store, as_of))
    )


def _run_suggestions_job(store: Store, _: date) -> None:
    marts.publish_suggestions(store, *tables.read_retail(store).values())


def _run_forecast_job(store: Store, as_of: date) -> None:
    lines = tables.read_transactions(store)
    products = tables.read_products(store)
    marts.publish_forecasts(store, lines, products, as_of)


def _run_cleaning_job(store: Store, _: date) -> None:
    hygiene.clean_transactions(
        store, tables.read_transactions(store), tables.read_customers(store)
    )


JOBS: dict[str, Callable[[Store, date], None]] = {
    "models": fit_models,
    "scores": score_with_models,
    "snapshot": _run_snapshot_job,
    "audiences": _run_audiences_job,
    "cube": _run_cube_job,
    "sketches": _sketches,
    "features": _run_features_job,
    "suggestions": _run_suggestions_job,
    "forecast": _run_forecast_job,
    "clean-lines": _run_cleaning_job,
}
