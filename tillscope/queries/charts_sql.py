"""DuckDB reference queries for `charts`."""

from __future__ import annotations

from tillscope.queries.cycle_sql import SEGMENTED_BUYERS, exact_sum, ratio
from tillscope.queries.reporting_sql import (
    CATEGORY_REVENUE,
    COUNTRY_SUMMARY,
    MONTHLY_TREND,
)
from tillscope.queries.segmentation_sql import SEGMENT_SUMMARY


def _format_number(value: str) -> str:
    return rf"regexp_replace({value}::DECIMAL(28, 2)::VARCHAR, '\.?0{{1,2}}$', '')"


def _format_whole_dollars(value: str) -> str:
    return f"'$' || format('{{:,}}', round({value}::DECIMAL(28, 2))::BIGINT)"


_AT_RISK_COUNT = "count(*) FILTER (segment IN ('At Risk', 'Cannot Lose Them'))"

HEADLINE_KPIS = f"""
    SELECT coalesce({exact_sum("monetary")}, 0)::DOUBLE AS total_revenue,
           count(*) AS total_customers,
           {ratio(exact_sum("monetary"), "sum(frequency)", 2)} AS avg_order_value,
           {ratio("sum(frequency)", "count(*)", 1)} AS avg_frequency,
           {ratio("sum(recency_days)", "count(*)", 1)} AS avg_recency_days,
           count(*) FILTER (segment = 'Champion') AS champion_count,
           {_AT_RISK_COUNT} AS at_risk_count, {ratio(f"100 * {_AT_RISK_COUNT}", "count(*)", 1)} AS at_risk_pct,
           (SELECT {ratio("100 * count(*) FILTER (l.customer_id <> '')", "count(*)", 1)}
            FROM retail_transactions l) AS data_quality_score
    FROM ({SEGMENTED_BUYERS})
"""

KPI_CARDS = rf"""
    SELECT unnest([1, 2, 3, 4, 5, 6]) AS card_no,
           unnest(['total_revenue', 'total_customers', 'avg_order_value', 'avg_frequency',
                   'champion_count', 'at_risk_pct']) AS kpi,
           unnest(['Total Revenue', 'Total Customers', 'Avg Order Value', 'Avg Purchases',
                   'Champions', 'At Risk']) AS label,
           unnest([{_format_whole_dollars("total_revenue")}, format('{{:,}}', total_customers),
                   '$' || regexp_replace(format('{{:,.2f}}', avg_order_value), '\.?0{{1,2}}$', ''),
                   {_format_number("avg_frequency")} || ' orders', champion_count || ' customers',
                   {_format_number("at_risk_pct")} || '% of base']) AS display
    FROM ({HEADLINE_KPIS})
"""

SEGMENT_DETAILS = f"""
    SELECT segment,
           CASE segment WHEN 'Champion' THEN 'champion' WHEN 'Loyal Customer' THEN 'loyal'
                        WHEN 'New Customer' THEN 'new' WHEN 'At Risk' THEN 'risk'
                        ELSE 'other' END AS badge,
           format('{{:,}}', customer_count) AS customers_text,
           {_format_number("pct_of_customers")} || '%' AS pct_text, avg_recency_days, avg_frequency,
           {_format_whole_dollars("avg_monetary")} AS avg_monetary_text,
           {_format_whole_dollars("total_revenue")} AS total_revenue_text, recommendation
    FROM ({SEGMENT_SUMMARY})
"""

SCATTER_SAMPLE = f"""
    SELECT row_number() OVER (ORDER BY monetary DESC, customer_id) - 1 AS pos,
           r_score AS r, f_score AS f, m_score AS m, segment, monetary, customer_id
    FROM ({SEGMENTED_BUYERS}) QUALIFY pos % greatest(count(*) OVER () // 200, 1) = 0 ORDER BY pos
"""

BUBBLE_SERIES = f"""
    SELECT unnest(['recency', 'frequency']) AS chart, segment,
           (row_number() OVER (PARTITION BY segment ORDER BY pos) - 1)::INTEGER AS point_no,
           unnest([r, f]) AS x, m AS y, greatest(monetary / 400, 3) AS radius
    FROM ({SCATTER_SAMPLE})
"""

SEGMENT_FEED = f"""
    SELECT segment, customer_count AS count, pct_of_customers AS pct, avg_monetary, total_revenue,
           recommendation
    FROM ({SEGMENT_SUMMARY}) ORDER BY total_revenue DESC, segment
"""

MONTHLY_FEED = f"""
    SELECT month, net_revenue AS revenue, active_customers AS customers, transactions
    FROM ({MONTHLY_TREND}) ORDER BY month NULLS FIRST
"""

CATEGORY_FEED = f"""
    SELECT category, gross_revenue AS revenue, revenue_share_pct AS share_pct,
           unique_customers AS customers
    FROM ({CATEGORY_REVENUE}) ORDER BY revenue DESC, category NULLS FIRST
"""

COUNTRY_FEED = f"""
    SELECT country, revenue, customers, revenue_per_customer AS rev_per_customer
    FROM ({COUNTRY_SUMMARY}) ORDER BY revenue DESC, country NULLS FIRST
"""
