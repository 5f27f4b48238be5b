"""Shared SQL fragments for the DuckDB reference queries used in tests.

The queries deliberately use naive formulations, such as global ranks and cross joins, so that
they share no optimisations with the Spark code they validate.
"""

from __future__ import annotations

LINE_COLUMNS = (
    "transaction_id, customer_id, product_id, transaction_date, quantity, unit_price, revenue,"
    " country, channel"
)
SALE_REVENUE = "coalesce(sum(revenue) FILTER (quantity > 0), 0)"
MONTH_EXPR = "strftime(transaction_date, '%Y-%m')"
FEATURES = (
    "recency_days",
    "frequency",
    "monetary",
    "avg_order_value",
    "return_rate_pct",
)


def ratio(dividend: str, divisor: str, scale: int) -> str:
    """Build SQL for a quotient rounded half away from zero using integer arithmetic.

    The result is null if the divisor is 0.
    """
    numerator = f"(({dividend}) * 100)::HUGEINT * {10**scale}"
    denominator = f"nullif((({divisor}) * 100)::HUGEINT, 0)"
    magnitude = (
        f"(2 * abs({numerator}) + abs({denominator})) // (2 * abs({denominator}))"
    )
    return f"((sign({numerator}) * sign({denominator}) * ({magnitude}))::DOUBLE / {10**scale})"


def exact_sum(column: str) -> str:
    """Build SQL to sum a double column of two-decimal values without floating-point error."""
    return f"sum({column}::DECIMAL(28, 2))"


def customer_metrics_sql(
    transactions_table: str = "retail_transactions",
    customers_table: str = "retail_customers",
    as_of: str = "2025-01-01",
) -> str:
    """Build SQL for the RFM metrics and attributes of each registered buyer."""
    sale_count = "count(*) FILTER (quantity > 0)"
    return_count = "count(*) FILTER (quantity < 0)"
    return f"""
        SELECT customer_id, c.country, c.age_group, c.email_opt_in,
               (DATE '{as_of}' - max(transaction_date))::INTEGER AS recency_days,
               {sale_count} AS frequency,
               {SALE_REVENUE}::DOUBLE AS monetary,
               {ratio(SALE_REVENUE, sale_count, 2)} AS avg_order_value,
               {ratio(f"100 * {return_count}", "count(*)", 1)} AS return_rate_pct,
               max(transaction_date) AS last_purchase_date,
               min(transaction_date) AS first_purchase_date
        FROM {transactions_table} l JOIN {customers_table} c USING (customer_id)
        WHERE quantity <> 0
        GROUP BY 1, 2, 3, 4
        HAVING {sale_count} > 0
    """


SEGMENT_EXPR = """
    CASE WHEN least(r_score, f_score, m_score) >= 4 THEN 'Champion'
         WHEN least(r_score, f_score, m_score) >= 3 THEN 'Loyal Customer'
         WHEN r_score >= 4 AND f_score <= 2 THEN 'New Customer'
         WHEN r_score >= 3 AND least(f_score, m_score) >= 2 THEN 'Potential Loyalist'
         WHEN r_score <= 2 AND least(f_score, m_score) >= 3 THEN 'At Risk'
         WHEN greatest(r_score, f_score, m_score) <= 2 THEN 'Hibernating'
         WHEN r_score = 1 THEN 'Lost'
         ELSE 'Need Attention' END
"""


def segment_customers_sql(metrics_sql: str, within: str = "NULL") -> str:
    """Build SQL to score and segment the rows of `metrics_sql` that have a non-null recency."""

    def quintile_sql(metric: str) -> str:
        zero_based_rank = f"rank() OVER (PARTITION BY {within} ORDER BY {metric}) - 1"
        return f"(5 * ({zero_based_rank}) // count(*) OVER (PARTITION BY {within}) + 1)::INTEGER"

    return f"""
        SELECT *, {SEGMENT_EXPR} AS segment
        FROM (SELECT *, 6 - {quintile_sql("recency_days")} AS r_score,
                     {quintile_sql("frequency")} AS f_score, {quintile_sql("monetary")} AS m_score
              FROM ({metrics_sql}) WHERE recency_days IS NOT NULL)
    """


def unpivot_features_sql(metrics_sql: str, carry: str = "customer_id") -> str:
    """Build SQL to unpivot to one row per customer and feature, with values cast to double."""
    values = ", ".join(f"{name}::DOUBLE" for name in FEATURES)
    return f"""
        SELECT {carry}, unnest({list(FEATURES)}) AS feature, unnest([{values}]) AS value
        FROM ({metrics_sql})
    """


def latest_per_key_sql(feed_table: str, key: str) -> str:
    """Build SQL to select the latest message per key, breaking ties by highest message id."""
    return f"""
        SELECT * FROM {feed_table}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY sent_at DESC, message_id DESC) = 1
    """


BUYERS = f"SELECT * FROM ({customer_metrics_sql()}) WHERE recency_days IS NOT NULL"
SEGMENTED_BUYERS = segment_customers_sql(customer_metrics_sql())

MERGED_LINES = f"""
    SELECT {LINE_COLUMNS}, NULL::BIGINT AS message_id
    FROM retail_transactions ANTI JOIN transaction_feed USING (transaction_id)
    UNION ALL
    SELECT {LINE_COLUMNS}, message_id FROM ({latest_per_key_sql("transaction_feed", "transaction_id")})
"""

MERGED_CUSTOMERS = f"""
    SELECT * FROM retail_customers ANTI JOIN customer_feed USING (customer_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (message_id, sent_at, erased)
    FROM ({latest_per_key_sql("customer_feed", "customer_id")}) WHERE NOT erased
"""

REFRESHED_METRICS = customer_metrics_sql(
    f"({MERGED_LINES})", f"({MERGED_CUSTOMERS})", "2025-02-01"
)
REFRESHED_BUYERS = f"SELECT * FROM ({REFRESHED_METRICS}) WHERE recency_days IS NOT NULL"
