"""DuckDB SQL equivalents of the queries in `reporting`."""

from __future__ import annotations

from tillscope.queries.cycle_sql import (
    MONTH_EXPR,
    SALE_REVENUE,
    exact_sum,
    customer_metrics_sql,
    ratio,
)


def category_revenue_sql(
    lines: str = "retail_transactions", products: str = "retail_products"
) -> str:
    """Return SQL for the category revenue report over the given tables."""
    unit_price_sum = "sum(l.unit_price) FILTER (quantity > 0)"
    sale_count = "count(*) FILTER (quantity > 0)"
    total_revenue = f"SELECT {SALE_REVENUE} FROM {lines}"
    return f"""
        SELECT category, count(DISTINCT customer_id) AS unique_customers,
               count(*) AS total_transactions, {SALE_REVENUE}::DOUBLE AS gross_revenue,
               {ratio(unit_price_sum, sale_count, 2)} AS avg_unit_price,
               {ratio(f"100 * {SALE_REVENUE}", total_revenue, 1)} AS revenue_share_pct
        FROM {lines} l JOIN {products} p USING (product_id)
        GROUP BY category ORDER BY gross_revenue DESC, category NULLS FIRST
    """


def monthly_trend_sql(lines: str = "retail_transactions") -> str:
    """Return SQL for the monthly trend report over the given transaction lines."""
    return f"""
        SELECT {MONTH_EXPR} AS month, count(DISTINCT customer_id) AS active_customers,
               count(*) AS transactions, {SALE_REVENUE}::DOUBLE AS net_revenue,
               {ratio(SALE_REVENUE, "count(*)", 2)} AS avg_transaction_value
        FROM {lines} GROUP BY 1 ORDER BY 1 NULLS FIRST
    """


def country_summary_sql(lines: str = "retail_transactions") -> str:
    """Return SQL for the country summary report over the given transaction lines."""
    return f"""
        SELECT country, count(DISTINCT customer_id) AS customers, count(*) AS transactions,
               {SALE_REVENUE}::DOUBLE AS revenue,
               {ratio(SALE_REVENUE, "count(DISTINCT customer_id)", 2)} AS revenue_per_customer
        FROM {lines} GROUP BY country ORDER BY 4 DESC, country NULLS FIRST
    """


RFM_METRICS = f"{customer_metrics_sql()} ORDER BY monetary DESC, customer_id"
CATEGORY_REVENUE = category_revenue_sql()
MONTHLY_TREND = monthly_trend_sql()
COUNTRY_SUMMARY = country_summary_sql()

PORTFOLIO_SUMMARY = f"""
    SELECT count(*) AS customers, coalesce({exact_sum("monetary")}, 0)::DOUBLE AS total_revenue,
           {ratio(exact_sum("monetary"), "count(*)", 2)} AS avg_monetary
    FROM ({customer_metrics_sql()})
"""

CUSTOMER_VALUE_RANKING = f"""
    SELECT customer_id, row_number() OVER ranking - 1 AS pos, monetary,
           ({exact_sum("monetary")} OVER ranking)::DOUBLE AS cumulative_revenue,
           cumulative_revenue / nullif({exact_sum("monetary")} OVER (), 0) AS cumulative_share
    FROM ({customer_metrics_sql()}) WINDOW ranking AS (ORDER BY monetary DESC, customer_id)
"""

TOP_CATEGORIES = f"""
    SELECT (row_number() OVER (ORDER BY gross_revenue DESC, category NULLS FIRST))::INT AS place,
           category, gross_revenue, revenue_share_pct
    FROM ({CATEGORY_REVENUE}) QUALIFY place <= 3
"""

TOP_COUNTRIES = f"""
    SELECT (row_number() OVER (ORDER BY revenue DESC, country NULLS FIRST))::INTEGER AS place,
           country, revenue, customers, revenue_per_customer AS rev_per_customer
    FROM ({COUNTRY_SUMMARY}) QUALIFY place <= 7
"""

QUALITY_METRICS = f"""
    count(*) AS total_rows,
    count(*) FILTER (coalesce(customer_id, '') = '') AS null_customer_id,
    count(*) - count(transaction_date) AS null_dates,
    count(*) FILTER (unit_price <= 0) AS bad_prices,
    count(*) FILTER (quantity < 0) AS returns,
    {ratio("100 * count(*) FILTER (quantity < 0)", "count(*)", 1)} AS return_rate_pct
"""

DATA_QUALITY = (
    f"SELECT 'transactions' AS table_name, {QUALITY_METRICS} FROM retail_transactions"
)


def _key_status_sql(key: str, table: str) -> str:
    return f"""
        CASE WHEN {key} IN (SELECT {key} FROM {table}) THEN 'known'
             WHEN coalesce({key}, '') = '' THEN 'missing' ELSE 'unknown' END
    """


REVENUE_RECONCILIATION = f"""
    SELECT customer_status, product_status, transaction_date IS NOT NULL AS dated,
           count(*) AS line_count, {SALE_REVENUE}::DOUBLE AS sale_revenue
    FROM (SELECT *, {_key_status_sql("customer_id", "retail_customers")} AS customer_status,
                 {_key_status_sql("product_id", "retail_products")} AS product_status
          FROM retail_transactions)
    GROUP BY 1, 2, 3
"""

UNMATCHED_KEYS = " UNION ALL ".join(f"""
    SELECT '{entity}' AS key_type, {entity}_id AS key_value, count(*) AS line_count,
           {SALE_REVENUE}::DOUBLE AS sale_revenue,
           min(transaction_date) AS first_date, max(transaction_date) AS last_date
    FROM retail_transactions ANTI JOIN retail_{entity}s USING ({entity}_id)
    WHERE {entity}_id IS NOT NULL GROUP BY {entity}_id
    """ for entity in ("customer", "product"))

REPAIRABLE_CUSTOMER_IDS = f"""
    SELECT l.customer_id, min(c.customer_id) AS registered_id, count(*) AS line_count,
           {SALE_REVENUE}::DOUBLE AS sale_revenue
    FROM (FROM retail_transactions ANTI JOIN retail_customers USING (customer_id)) l
    JOIN retail_customers c ON upper(trim(l.customer_id, ' ')) = upper(trim(c.customer_id, ' '))
    WHERE trim(l.customer_id, ' ') <> ''
    GROUP BY l.customer_id HAVING count(DISTINCT c.customer_id) = 1
"""


def flag_duplicate_lines_sql(lines: str = "retail_transactions") -> str:
    """Return SQL that tags each line with the lowest transaction ID in its duplicate group.

    `likely` marks dated lines of registered customers, whose duplicates are probably errors.
    """
    return f"""
        SELECT *, min(transaction_id) OVER (
                      PARTITION BY customer_id, product_id, transaction_date, quantity, unit_price,
                                   revenue, country, channel) AS repeats_id,
               (customer_id IN (SELECT customer_id FROM retail_customers)) IS TRUE
                   AND transaction_date IS NOT NULL AS likely
        FROM {lines}
    """


DOUBLE_BOOKED_LINES = f"""
    SELECT transaction_id, repeats_id, customer_id, product_id, transaction_date,
           if(quantity > 0, revenue, 0)::DOUBLE AS excess_revenue, likely
    FROM ({flag_duplicate_lines_sql()}) WHERE transaction_id <> repeats_id
"""

MATCH_RETURNS = """
    WITH moves AS (
        SELECT *, sum(quantity) OVER (
                      PARTITION BY customer_id, product_id
                      ORDER BY transaction_date, quantity < 0, transaction_id)::BIGINT AS held
        FROM retail_transactions SEMI JOIN retail_customers USING (customer_id)
        WHERE transaction_date IS NOT NULL AND product_id <> '' AND quantity <> 0
    ), single_units AS (
        SELECT *, least(held, held - quantity) + unnest(range(abs(quantity::BIGINT))) AS unit
        FROM moves
    ), matches AS (
        SELECT transaction_id AS return_id, sale_id, count(*) AS units,
               (transaction_date - sold_on)::INTEGER AS days_to_return
        FROM (SELECT *, lag(transaction_id) OVER same AS sale_id,
                     lag(transaction_date) OVER same AS sold_on
              FROM single_units
              WINDOW same AS (PARTITION BY customer_id, product_id, unit
                              ORDER BY transaction_date, quantity < 0, transaction_id))
        WHERE quantity < 0 AND sale_id IS NOT NULL GROUP BY ALL
    )
    FROM matches
    UNION ALL
    SELECT transaction_id, NULL, (-quantity::BIGINT - coalesce(sum(units), 0))::BIGINT AS rest, NULL
    FROM retail_transactions LEFT JOIN matches ON return_id = transaction_id
    WHERE quantity < 0 GROUP BY transaction_id, quantity HAVING rest > 0
"""

BASKET_RULES = """
    WITH RECURSIVE bought AS (
        SELECT DISTINCT product_id,
               dense_rank() OVER (ORDER BY customer_id, transaction_date) AS basket
        FROM retail_transactions SEMI JOIN retail_customers USING (customer_id)
        SEMI JOIN retail_products USING (product_id)
        WHERE quantity > 0 AND transaction_date IS NOT NULL
    ), total AS (
        SELECT count(DISTINCT basket) AS n FROM bought
    ), grown AS (
        SELECT basket, [product_id] AS items FROM bought
        UNION ALL
        SELECT basket, list_append(items, product_id) FROM grown JOIN bought USING (basket)
        WHERE product_id > items[-1]
        QUALIFY count(*) OVER (PARTITION BY items, product_id) >= greatest(5, (FROM total) / 5000)
    ), sets AS (
        SELECT items, count(*) AS baskets FROM grown GROUP BY items
    )
    SELECT array_to_string(given.items, ',') AS given_products, product_id, whole.baskets,
           whole.baskets / (FROM total) AS support, whole.baskets / given.baskets AS confidence,
           confidence / (alone.baskets / (FROM total)) AS lift
    FROM (SELECT *, unnest(items) AS product_id FROM sets WHERE len(items) > 1) whole
    JOIN sets given ON given.items = [item FOR item IN whole.items IF item <> product_id]
    JOIN sets alone ON alone.items = [product_id]
"""

ENRICHED_LINES = """
    SELECT l.*, c.country AS customer_country, age_group, email_opt_in, product_name, category,
           CASE sign(quantity) WHEN 1 THEN 'sale' WHEN -1 THEN 'return' ELSE 'zero' END
               AS line_class,
           if(quantity > 0, revenue, 0)::DECIMAL(18, 2) AS sale_revenue
    FROM retail_transactions l
    JOIN retail_customers c ON l.customer_id = c.customer_id
    JOIN retail_products p ON l.product_id = p.product_id
"""


def fill_null_strings_sql(rows: str, *columns: str) -> str:
    """Return SQL that replaces nulls in `columns` with empty strings, as a CSV round trip does."""
    replacements = ", ".join(f"coalesce({name}, '') AS {name}" for name in columns)
    return f"SELECT * REPLACE ({replacements}) FROM ({rows})"


_NULLABLE_STRING_COLUMNS = (
    "country",
    "channel",
    "customer_country",
    "age_group",
    "product_name",
    "category",
)

CSV_EXPORT = fill_null_strings_sql(ENRICHED_LINES, *_NULLABLE_STRING_COLUMNS)

PARAMETER_SQL = f"""
    SELECT category, age_group, count(DISTINCT customer_id) AS customers, count(*) AS sale_lines,
           sum(revenue)::DOUBLE AS revenue
    FROM ({ENRICHED_LINES})
    WHERE line_class = 'sale' AND year(transaction_date) = 2024 AND email_opt_in = 1
    GROUP BY 1, 2
"""

NET_REVENUE_TREND = f"""
    WITH dated AS (
        SELECT *, date_trunc('month', transaction_date) AS start
        FROM retail_transactions WHERE transaction_date IS NOT NULL
    ), calendar AS (
        SELECT unnest(generate_series(min(start), max(start), INTERVAL 1 MONTH)) AS start FROM dated
    ), totals AS (
        SELECT start, {SALE_REVENUE} AS gross,
               coalesce(sum(revenue) FILTER (quantity < 0), 0) AS returned,
               (gross + returned)::DOUBLE AS net
        FROM calendar LEFT JOIN dated USING (start) GROUP BY start
    )
    SELECT strftime(t.start, '%Y-%m') AS month, t.gross::DOUBLE AS gross_revenue,
           t.returned::DOUBLE AS return_revenue, t.net AS revenue_after_returns,
           t.net / m.net - 1 AS month_growth, t.net / y.net - 1 AS year_growth
    FROM totals t
    LEFT JOIN totals m ON m.start = t.start - INTERVAL 1 MONTH AND m.net > 0
    LEFT JOIN totals y ON y.start = t.start - INTERVAL 1 YEAR AND y.net > 0
"""

REVENUE_CUBE = f"""
    SELECT coalesce(nullif(concat_ws(',',
               if(grouping(month) = 0, 'month', NULL), if(grouping(country) = 0, 'country', NULL),
               if(grouping(category) = 0, 'category', NULL),
               if(grouping(channel) = 0, 'channel', NULL)), ''), 'all') AS grouped_by,
           month, country, category, channel, count(DISTINCT customer_id) AS customers,
           count(*) AS transactions, {SALE_REVENUE}::DOUBLE AS revenue
    FROM (SELECT l.*, category, {MONTH_EXPR} AS month
          FROM retail_transactions l LEFT JOIN retail_products USING (product_id))
    GROUP BY CUBE (month, country, category, channel) HAVING count(*) > 0
"""

_DATED_SALES = """
    SELECT * FROM retail_transactions SEMI JOIN retail_customers USING (customer_id)
    WHERE quantity > 0 AND transaction_date IS NOT NULL
"""

COHORT_RETENTION = f"""
    WITH sales AS (
        SELECT *, min(transaction_date) OVER (PARTITION BY customer_id) AS first_day,
               strftime(first_day, '%Y-%m') AS cohort_month
        FROM ({_DATED_SALES})
    ), sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS size FROM sales GROUP BY 1)
    SELECT cohort_month, datediff('month', first_day, transaction_date)::INTEGER AS months_since,
           count(DISTINCT customer_id) AS active_customers, sum(revenue)::DOUBLE AS revenue,
           size AS cohort_size, count(DISTINCT customer_id) / size AS retention
    FROM sales JOIN sizes USING (cohort_month) GROUP BY 1, 2, size
"""

ROLLING_ACTIVE_CUSTOMERS = f"""
    SELECT day, count(DISTINCT customer_id) AS active_customers, count(*) AS transactions,
           {SALE_REVENUE}::DOUBLE AS revenue
    FROM (SELECT DISTINCT transaction_date AS day FROM retail_transactions)
    JOIN retail_transactions ON transaction_date BETWEEN day - 29 AND day
    GROUP BY day
"""

PURCHASE_INTERVALS = f"""
    SELECT customer_id, count(*) AS purchase_days, median(gap)::DOUBLE AS median_gap_days,
           max(gap)::INTEGER AS max_gap_days,
           (DATE '2025-01-01' - max(day))::INTEGER AS days_since_last,
           days_since_last / median_gap_days AS overdue_ratio
    FROM (SELECT *, day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap
          FROM (SELECT DISTINCT customer_id, transaction_date AS day FROM ({_DATED_SALES})))
    GROUP BY customer_id HAVING count(*) > 1
"""

RFM_AT_PURCHASE = """
    SELECT transaction_id, customer_id, transaction_date,
           row_number() OVER history - 1 AS prior_frequency,
           (sum(revenue) OVER history - revenue)::DOUBLE AS prior_monetary,
           (transaction_date - lag(transaction_date) OVER history)::INTEGER AS prior_recency_days
    FROM retail_transactions
    WHERE quantity > 0 AND transaction_date IS NOT NULL AND customer_id <> ''
    WINDOW history AS (PARTITION BY customer_id ORDER BY transaction_date, transaction_id)
"""
