"""Queries that replay recorded input through a streaming job and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillscope.functions.numbers import cast_decimals_to_double
from tillscope.operators import joins, rfm
from tillscope.queries import cycle
from tillscope.sources import tables
from tillscope.sources.dataset import Dataset
from tillscope.streaming import cluster_tracking, feed_jobs, line_jobs
from tillscope.streaming.replay import replay


def stream_ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the transaction feed, storing each message exactly once."""
    data = Dataset(spark, data_dir)
    store = cycle.trial_store(spark)
    replay(data.transaction_feed, lambda feed: feed_jobs.ingest(feed, store))
    return store.read(feed_jobs.FEED_MESSAGES)


def stream_upsert_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows the stream upserted into the fact table, flagging those that were updates."""
    data = Dataset(spark, data_dir)
    store = cycle.trial_store(spark, transactions=data.transactions)
    replay(
        data.transaction_feed, lambda feed: feed_jobs.upsert_transactions(feed, store)
    )
    merged = (
        store.read(tables.TRANSACTIONS)
        .filter(col("message_id").isNotNull())
        .drop("sent_at")
    )
    replaced = joins.semi_join(
        data.transactions, data.transaction_feed, "transaction_id"
    )
    update_flags = replaced.select("transaction_id", lit(True).alias("was_stored"))
    return merged.join(update_flags, "transaction_id", "left").fillna(
        {"was_stored": False}
    )


def stream_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly trend incrementally from streamed transactions."""
    data = Dataset(spark, data_dir)
    store = cycle.trial_store(spark)
    transactions = data.transactions.select(*rfm.LINE_COLUMNS)
    replay(transactions, lambda stream: line_jobs.track_monthly_trend(stream, store))
    return cast_decimals_to_double(store.read(line_jobs.MONTHLY_TREND))


def stream_rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's RFM metrics incrementally from streamed transactions."""
    data = Dataset(spark, data_dir)
    store = cycle.trial_store(spark)
    transactions = data.transactions.select(*rfm.LINE_COLUMNS)
    replay(transactions, lambda stream: line_jobs.track_customer_totals(stream, store))
    return cast_decimals_to_double(
        line_jobs.live_metrics(store, data.customers, cycle.AS_OF)
    )


def stream_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily revenue per category from the streaming feed, applying corrections."""
    data = Dataset(spark, data_dir)
    store = cycle.trial_store(spark)
    replay(
        data.transaction_feed,
        lambda feed: feed_jobs.track_category_revenue(feed, store, data.products),
    )
    return cast_decimals_to_double(store.read(feed_jobs.DAILY_CATEGORY_REVENUE))


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly data-quality metrics for the streaming feed."""
    data = Dataset(spark, data_dir)
    store = cycle.trial_store(spark)
    replay(data.transaction_feed, lambda feed: feed_jobs.monitor_quality(feed, store))
    return cast_decimals_to_double(store.read(feed_jobs.HOURLY_QUALITY))


def stream_winback_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for lapsed customers who buy again, so that win-back campaigns can stop."""
    data = Dataset(spark, data_dir)
    store = cycle.trial_store(spark)
    segmented = cycle.segment_buyers(data)
    replay(
        data.transaction_feed,
        lambda feed: feed_jobs.alert_on_winbacks(
            feed, store, segmented, since=cycle.AS_OF
        ),
    )
    return store.read(feed_jobs.WINBACK_ALERTS)


def stream_cluster_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the value clusters from the streaming feed and return each cluster's drift."""
    data = Dataset(spark, data_dir)
    store = cycle.trial_store(spark)
    cluster_tracking.start_tracking(
        store, data.transactions, data.customers, cycle.AS_OF
    )
    replay(
        data.transaction_feed, lambda feed: cluster_tracking.track_clusters(feed, store)
    )
    return cluster_tracking.cluster_drift(store)
