"""Streaming jobs for the transaction feed, which may contain duplicates, late data and corrections."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, window
from pyspark.sql.streaming import DataStreamWriter

from tillscope.functions.frames import sum_across_tables
from tillscope.functions.lines import is_sale, sale_revenue
from tillscope.operators import quality
from tillscope.operators.changes import deduplicate_by_key
from tillscope.operators.joins import join_dimension
from tillscope.operators.segments import LAPSED_SEGMENTS
from tillscope.plans.merging import (
    merge,
    get_replaced_rows,
    upsert,
    select_winning_messages,
)
from tillscope.sources import schemas, tables
from tillscope.sources.schemas import (
    DATE,
    DECIMAL_28_2,
    LONG,
    MONEY,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from tillscope.sources.scratch import materialize
from tillscope.sources.store import Store, Table
from tillscope.streaming.runner import Changes, build_idempotent_writer, filter_new_rows

_BY_MONTH_SENT = tables.month_partition_expr("sent_at")

FEED_MESSAGES = Table("feed_messages", schemas.TRANSACTION_FEED, _BY_MONTH_SENT)

MONITORED_MESSAGES = Table("monitored_messages", schemas.MESSAGE, _BY_MONTH_SENT)
HOURLY_QUALITY = Table(
    "hourly_quality",
    build_schema(
        build_schema(hour_start=TIMESTAMP_NTZ), quality.QUALITY_METRICS_SCHEMA
    ),
)

_COUNTED = ("product_id", "transaction_date", "quantity", "revenue")
COUNTED_LINES = tables.define_line_versions_table("category_revenue_lines", _COUNTED)
DAILY_CATEGORY_REVENUE = Table(
    "daily_category_revenue",
    build_schema(
        transaction_date=DATE,
        category=STRING,
        transactions=LONG,
        gross_revenue=DECIMAL_28_2,
    ),
)

WINBACK_ALERTS = Table(
    "winback_alerts",
    build_schema(
        customer_id=STRING,
        segment=STRING,
        message_id=LONG,
        sent_at=TIMESTAMP_NTZ,
        transaction_id=STRING,
        revenue=MONEY,
    ),
    _BY_MONTH_SENT,
)


def ingest(feed: DataFrame, store: Store) -> DataStreamWriter:
    """Append deduplicated messages to `FEED_MESSAGES`, with no cutoff for late arrivals."""

    def build_changes(batch: DataFrame) -> Changes:
        return [
            FEED_MESSAGES.append(
                filter_new_rows(store, FEED_MESSAGES, batch, ["message_id"])
            )
        ]

    return build_idempotent_writer(feed, store, "ingest", build_changes)


def upsert_transactions(feed: DataFrame, store: Store) -> DataStreamWriter:
    """Merge each batch into the fact table; a late, older message never overwrites a correction.

    Each batch scans the table's ids and rewrites the files containing corrected rows, so a few
    large batches are much cheaper than many small ones.
    """

    def build_changes(batch: DataFrame) -> Changes:
        return [merge(store, tables.TRANSACTIONS, batch)]

    return build_idempotent_writer(feed, store, "upsert_transactions", build_changes)


def monitor_quality(feed: DataFrame, store: Store) -> DataStreamWriter:
    """Incrementally update `HOURLY_QUALITY`, counting each message once in the hour it was sent."""

    def build_changes(batch: DataFrame) -> Changes:
        new_messages = materialize(
            filter_new_rows(store, MONITORED_MESSAGES, batch, ["message_id"])
        )
        # Unlike date_trunc, window does not depend on the session time zone.
        grouped_by_hour = new_messages.groupBy(
            window("sent_at", "1 hour")["start"].alias("hour_start")
        )
        partial_counts = [
            store.read(HOURLY_QUALITY),
            grouped_by_hour.agg(*quality.quality_counts()),
        ]
        counts = sum_across_tables(
            partial_counts, ["hour_start"], quality.COUNT_COLUMNS
        )
        return [
            MONITORED_MESSAGES.append(new_messages),
            HOURLY_QUALITY.replace(quality.with_return_rate(counts)),
        ]

    required_columns = [
        *schemas.MESSAGE.names,
        "customer_id",
        "transaction_date",
        "quantity",
        "unit_price",
    ]
    return build_idempotent_writer(
        feed.select(required_columns), store, "monitor_quality", build_changes
    )


def track_category_revenue(
    feed: DataFrame, store: Store, products: DataFrame
) -> DataStreamWriter:
    """Incrementally update `DAILY_CATEGORY_REVENUE`, counting only each line's latest version.

    A correction retracts the previous version's contribution, and groups left empty are removed.
    `products` must not change for the lifetime of the report.
    """
    product_categories = products.select("product_id", "category")
    signed_measures = {
        "transactions": col("sign"),
        "gross_revenue": col("sign") * sale_revenue(),
    }

    def build_changes(batch: DataFrame) -> Changes:
        latest_messages = select_winning_messages(
            store, COUNTED_LINES, batch, recall=_COUNTED
        )
        retractions = get_replaced_rows(latest_messages).withColumn("sign", lit(-1))
        signed_lines = retractions.union(
            latest_messages.select("transaction_id", *_COUNTED, lit(1))
        )
        deltas = join_dimension(
            signed_lines, product_categories, "product_id"
        ).withColumns(signed_measures)
        partial_totals = [store.read(DAILY_CATEGORY_REVENUE), deltas]
        report = sum_across_tables(
            partial_totals, ["transaction_date", "category"], list(signed_measures)
        )
        return [
            upsert(store, COUNTED_LINES, latest_messages),
            DAILY_CATEGORY_REVENUE.replace(report.filter("transactions > 0")),
        ]

    projected_feed = feed.select(COUNTED_LINES.schema.names)
    return build_idempotent_writer(
        projected_feed, store, "track_category_revenue", build_changes
    )


def alert_on_winbacks(
    feed: DataFrame, store: Store, customer_segments: DataFrame, since: date
) -> DataStreamWriter:
    """Maintain one row in `WINBACK_ALERTS` per lapsed customer with a sale on or after `since`.

    Each alert references the earliest qualifying message by send time, so it is replaced if an
    earlier message arrives late.
    """
    lapsed_customers = customer_segments.filter(col("segment").isin(*LAPSED_SEGMENTS))

    def build_changes(batch: DataFrame) -> Changes:
        first_sales = deduplicate_by_key(batch, "customer_id", earliest=True)
        alerts = first_sales.join(
            lapsed_customers.select("customer_id", "segment"), "customer_id"
        )
        return [merge(store, WINBACK_ALERTS, materialize(alerts), earliest=True)]

    sales = feed.filter(is_sale() & (col("transaction_date") >= since))
    required_columns = [
        name for name in WINBACK_ALERTS.schema.names if name in feed.columns
    ]
    return build_idempotent_writer(
        sales.select(required_columns), store, "alert_on_winbacks", build_changes
    )
