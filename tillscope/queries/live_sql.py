"""DuckDB reference SQL for the `live` queries, computed as one batch over all recorded input."""

from __future__ import annotations

from tillscope.queries.cycle_sql import (
    LINE_COLUMNS,
    SALE_REVENUE,
    latest_per_key_sql,
    customer_metrics_sql,
)
from tillscope.queries.reporting_sql import MONTHLY_TREND, QUALITY_METRICS
from tillscope.queries.segmentation_sql import RFM_SEGMENTS

_LATEST_MESSAGES = latest_per_key_sql("transaction_feed", "transaction_id")

STREAM_INGEST_FEED = "SELECT DISTINCT * FROM transaction_feed"

STREAM_UPSERT_TRANSACTIONS = f"""
    SELECT {LINE_COLUMNS}, message_id,
           transaction_id IN (SELECT transaction_id FROM retail_transactions) AS was_stored
    FROM ({_LATEST_MESSAGES})
"""

STREAM_MONTHLY_TREND = MONTHLY_TREND

STREAM_RFM_METRICS = customer_metrics_sql()

STREAM_CATEGORY_REVENUE = f"""
    SELECT transaction_date, category, count(*) AS transactions,
           {SALE_REVENUE}::DOUBLE AS gross_revenue
    FROM ({_LATEST_MESSAGES}) JOIN retail_products USING (product_id) GROUP BY 1, 2
"""

STREAM_QUALITY_MONITOR = f"""
    SELECT date_trunc('hour', sent_at) AS hour_start, {QUALITY_METRICS}
    FROM ({STREAM_INGEST_FEED}) GROUP BY 1
"""

STREAM_WINBACK_ALERTS = f"""
    SELECT customer_id, segment, message_id, sent_at, transaction_id, revenue
    FROM transaction_feed JOIN ({RFM_SEGMENTS}) USING (customer_id)
    WHERE segment IN ('At Risk', 'Cannot Lose Them', 'Hibernating', 'Lost')
      AND quantity > 0 AND transaction_date >= DATE '2025-01-01'
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sent_at, message_id) = 1
"""
