"""Configure a streaming job by name, using the store's retail tables as its static inputs."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillscope.plans.publishing import compute_store_segments
from tillscope.sources import schemas, tables
from tillscope.sources.store import Store
from tillscope.streaming import cluster_tracking, feed_jobs, line_jobs
from tillscope.streaming.runner import read_inbox

Job = Callable[[DataFrame, Store, date], DataStreamWriter]


def _build_category_revenue_writer(
    feed: DataFrame, store: Store, _: date
) -> DataStreamWriter:
    return feed_jobs.track_category_revenue(feed, store, tables.read_products(store))


def _build_winback_alerts_writer(
    feed: DataFrame, store: Store, as_of: date
) -> DataStreamWriter:
    return feed_jobs.alert_on_winbacks(
        feed, store, compute_store_segments(store, as_of), since=as_of
    )


def _build_cluster_tracking_writer(
    feed: DataFrame, store: Store, as_of: date
) -> DataStreamWriter:
    if not store.changed_in(cluster_tracking.CENTRES):
        lines = tables.read_transactions(store)
        customers = tables.read_customers(store)
        cluster_tracking.start_tracking(store, lines, customers, as_of)
    return cluster_tracking.track_clusters(feed, store)


MESSAGE_JOBS: dict[str, Job] = {
    "ingest": lambda feed, store, _: feed_jobs.ingest(feed, store),
    "upsert": lambda feed, store, _: feed_jobs.upsert_transactions(feed, store),
    "quality": lambda feed, store, _: feed_jobs.monitor_quality(feed, store),
    "category-revenue": _build_category_revenue_writer,
    "winback-alerts": _build_winback_alerts_writer,
    "clusters": _build_cluster_tracking_writer,
}
LINE_JOBS: dict[str, Job] = {
    "monthly-trend": lambda lines, store, _: line_jobs.track_monthly_trend(
        lines, store
    ),
    "customer-totals": lambda lines, store, _: line_jobs.track_customer_totals(
        lines, store
    ),
}
JOBS = MESSAGE_JOBS | LINE_JOBS


def prepare_job(
    job_name: str, store: Store, inbox_path: str, as_of: date
) -> DataStreamWriter:
    """Return an unstarted writer for a job in `JOBS`, reading messages or lines from `inbox_path`."""
    schema = schemas.TRANSACTIONS if job_name in LINE_JOBS else schemas.TRANSACTION_FEED
    return JOBS[job_name](read_inbox(store.spark, inbox_path, schema), store, as_of)
