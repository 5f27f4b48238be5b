"""DuckDB SQL equivalents of the queries in `runs`."""

from __future__ import annotations

from pyspark.sql.types import StructType

from tillscope.operators.dashboard import CHART_FEEDS, KPIS_SCHEMA
from tillscope.queries import charts_sql
from tillscope.queries.clustering_sql import CLUSTER_SUMMARY, SCORED_CUSTOMERS
from tillscope.queries.cycle_sql import (
    exact_sum,
    customer_metrics_sql,
    segment_customers_sql,
)
from tillscope.queries.reporting_sql import (
    fill_null_strings_sql,
    category_revenue_sql,
    country_summary_sql,
    monthly_trend_sql,
)
from tillscope.sources.schemas import STRING

_LOADED_LINES = f"({fill_null_strings_sql('FROM retail_transactions', 'customer_id', 'product_id', 'country')})"
_LOADED_PRODUCTS = f"({fill_null_strings_sql('FROM retail_products', 'category')})"

LOADED_SEGMENTED_BUYERS = segment_customers_sql(customer_metrics_sql(_LOADED_LINES))

LOAD_AND_REPORT = f"""
    SELECT 'rfm_raw' AS report, customer_id AS row_key, NULL::BIGINT AS customers,
           frequency AS line_count, monetary AS revenue
    FROM ({customer_metrics_sql(_LOADED_LINES)})
    UNION ALL
    SELECT 'category_revenue', category, unique_customers, total_transactions, gross_revenue
    FROM ({category_revenue_sql(_LOADED_LINES, _LOADED_PRODUCTS)})
    UNION ALL
    SELECT 'monthly_trend', coalesce(month, ''), active_customers, transactions, net_revenue
    FROM ({monthly_trend_sql(_LOADED_LINES)})
    UNION ALL
    SELECT 'country_summary', country, customers, transactions, revenue FROM ({country_summary_sql(_LOADED_LINES)})
    UNION ALL
    SELECT 'data_quality', 'transactions', NULL, count(*), NULL FROM retail_transactions
"""

FULL_RUN = f"""
    WITH scored AS (
        SELECT count(*) AS customers, count(DISTINCT segment) AS segments,
               {exact_sum("monetary")}::DOUBLE AS revenue
        FROM ({LOADED_SEGMENTED_BUYERS})
    )
    SELECT report AS output, count(row_key) AS row_count,
           {exact_sum("revenue")}::DOUBLE AS revenue_total
    FROM (SELECT unnest(['rfm_raw', 'category_revenue', 'monthly_trend', 'country_summary',
                         'data_quality']) AS report)
    LEFT JOIN ({LOAD_AND_REPORT}) USING (report) GROUP BY report
    UNION ALL SELECT 'rfm_scored', customers, revenue FROM scored
    UNION ALL SELECT 'segments_summary', segments, revenue FROM scored
    UNION ALL SELECT 'feature_importance', 5, NULL
    UNION ALL SELECT 'analytics', 1, revenue FROM scored
"""

SCORE_AND_SEGMENT = fill_null_strings_sql(SCORED_CUSTOMERS, "country", "age_group")


def _bundle_section_sql(name: str, rows: str, order_by: str, schema: StructType) -> str:
    text_exprs = [
        f'"{field.name}"' if field.dataType == STRING else "NULL" for field in schema
    ]
    number_exprs = [
        "NULL" if field.dataType == STRING else f'"{field.name}"' for field in schema
    ]
    return f"""
        SELECT '{name}' AS section, (row_number() OVER (ORDER BY {order_by}) - 1)::INTEGER AS item,
               unnest({schema.names}) AS field,
               unnest([{", ".join(text_exprs)}]::VARCHAR[]) AS text_value,
               unnest([{", ".join(number_exprs)}]::DOUBLE[]) AS number_value
        FROM ({rows})
    """


def _get_revenue_query_and_order(rows: str, key: str) -> tuple[str, str]:
    query = fill_null_strings_sql(f"SELECT *, {key} AS original FROM ({rows})", key)
    return query, "revenue DESC, original NULLS FIRST"


_SECTION_QUERIES = {
    "segments": (charts_sql.SEGMENT_FEED, "total_revenue DESC, segment"),
    "rfm_scatter": (charts_sql.SCATTER_SAMPLE, "pos"),
    "monthly_trend": (fill_null_strings_sql(charts_sql.MONTHLY_FEED, "month"), "month"),
    "category": _get_revenue_query_and_order(charts_sql.CATEGORY_FEED, "category"),
    "country": _get_revenue_query_and_order(charts_sql.COUNTRY_FEED, "country"),
    "clusters": (CLUSTER_SUMMARY, "revenue DESC, cluster"),
}

ANALYTICS_BUNDLE = " UNION ALL ".join(
    [
        _bundle_section_sql(
            "kpis", charts_sql.HEADLINE_KPIS, "total_revenue", KPIS_SCHEMA
        )
    ]
    + [
        _bundle_section_sql(name, *_SECTION_QUERIES[name], feed.schema)
        for name, feed in CHART_FEEDS.items()
    ]
)
