"""Readers for the user-facing results that batch and streaming jobs store, keyed by name."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from tillscope.operators.trends import estimate_activity_from_sketches
from tillscope.plans import history, hygiene, loading, marts, merging
from tillscope.sources import tables
from tillscope.sources.store import Store, Table
from tillscope.streaming import cluster_tracking, feed_jobs, line_jobs

Reader = Callable[[Store, date], DataFrame]

_DIRECT_READ_TABLES = (
    *map(tables.quarantine, tables.RETAIL),
    loading.UNPRICED_ORDER_LINES,
    merging.CUSTOMER_METRICS,
    history.CUSTOMER_HISTORY,
    hygiene.CLEAN_TRANSACTIONS,
    hygiene.DROPPED_LINES,
    hygiene.CHANGED_VALUES,
    marts.CUSTOMER_SCORES,
    marts.SEGMENT_SNAPSHOTS,
    marts.REVENUE_CUBE,
    marts.STANDARD_FEATURES,
    marts.FEATURE_MOMENTS,
    marts.SUGGESTIONS,
    marts.REVENUE_FORECASTS,
    feed_jobs.FEED_MESSAGES,
    feed_jobs.HOURLY_QUALITY,
    feed_jobs.DAILY_CATEGORY_REVENUE,
    feed_jobs.WINBACK_ALERTS,
    line_jobs.MONTHLY_TREND,
)


def _make_table_reader(table: Table) -> Reader:
    return lambda store, _: store.require(table)


def _read_active_customers(store: Store, _: date) -> DataFrame:
    return estimate_activity_from_sketches(store.require(marts.MONTHLY_SKETCHES))


def _read_live_metrics(store: Store, as_of: date) -> DataFrame:
    return line_jobs.live_metrics(store, tables.read_customers(store), as_of)


READERS: dict[str, Reader] = {
    **{table.name: _make_table_reader(table) for table in _DIRECT_READ_TABLES},
    "active_customers": _read_active_customers,
    "live_metrics": _read_live_metrics,
    "cluster_drift": lambda store, _: cluster_tracking.cluster_drift(store),
}
