"""DuckDB SQL equivalents of the queries in `segmentation`."""

from __future__ import annotations

from tillscope.queries.cycle_sql import (
    BUYERS,
    MERGED_CUSTOMERS,
    REFRESHED_BUYERS,
    SALE_REVENUE,
    SEGMENT_EXPR,
    SEGMENTED_BUYERS,
    exact_sum,
    unpivot_features_sql,
    customer_metrics_sql,
    ratio,
    segment_customers_sql,
)

# The recommended action for each standard segment.
_RECOMMENDATION_EXPR = """
    CASE segment
        WHEN 'Champion' THEN 'Reward with loyalty perks; ask for reviews/referrals'
        WHEN 'Loyal Customer' THEN 'Upsell premium products; offer early access'
        WHEN 'New Customer' THEN 'Onboarding emails; guide to best-sellers'
        WHEN 'Potential Loyalist' THEN 'Membership offers; personalised recommendations'
        WHEN 'At Risk' THEN 'Win-back campaigns; survey on satisfaction'
        WHEN 'Cannot Lose Them' THEN 'Urgent reactivation; personal outreach'
        WHEN 'Hibernating' THEN 'Low-cost email nudge; product updates'
        WHEN 'Lost' THEN 'Last-chance deep discount; or remove from list'
        WHEN 'Need Attention' THEN 'Targeted discount; limited-time offer'
    END AS recommendation
"""

RFM_SCORES = f"""
    SELECT customer_id, r_score, f_score, m_score,
           concat(r_score, f_score, m_score)::INTEGER AS rfm_score,
           {ratio("r_score + f_score + m_score", "3", 2)} AS rfm_combined
    FROM ({SEGMENTED_BUYERS})
"""

RFM_SEGMENTS = (
    f"SELECT customer_id, r_score, f_score, m_score, segment FROM ({SEGMENTED_BUYERS})"
)


def segment_summary_sql(customers_sql: str) -> str:
    """Return SQL for the segment summary over a query of segmented customers."""
    return f"""
        SELECT segment, count(*) AS customer_count,
               {ratio("100 * count(*)", "sum(count(*)) OVER ()", 1)} AS pct_of_customers,
               {ratio("sum(recency_days)", "count(*)", 1)} AS avg_recency_days,
               {ratio("sum(frequency)", "count(*)", 1)} AS avg_frequency,
               {ratio(exact_sum("monetary"), "count(*)", 2)} AS avg_monetary,
               {exact_sum("monetary")}::DOUBLE AS total_revenue, {_RECOMMENDATION_EXPR}
        FROM ({customers_sql}) GROUP BY segment ORDER BY total_revenue DESC, segment
    """


SEGMENT_SUMMARY = segment_summary_sql(SEGMENTED_BUYERS)

SEGMENTS_CUSTOM_RULES = f"""
    SELECT *, {_RECOMMENDATION_EXPR}
    FROM (SELECT customer_id,
                 if(s.segment = 'At Risk' AND least(f_score, m_score) >= 4,
                    'Cannot Lose Them', s.segment) AS segment,
                 s.segment AS default_segment
          FROM ({SEGMENTED_BUYERS}) s)
"""

COUNTRY_SEGMENTS = f"""
    SELECT customer_id, country, r_score, f_score, m_score, segment, global_segment
    FROM ({segment_customers_sql(customer_metrics_sql(), within="country")})
    JOIN (SELECT customer_id, segment AS global_segment FROM ({SEGMENTED_BUYERS})) USING (customer_id)
"""


def _saved_quintile_score_sql(measure: str) -> str:
    return f"""
        (SELECT 1 + count(*)
         FROM (SELECT {measure} AS cut, row_number() OVER (ORDER BY {measure}) AS place,
                      count(*) OVER () AS n FROM frozen)
         JOIN range(1, 5) steps(j) ON place = (j * n + 4) // 5
         WHERE cut < refreshed.{measure})::INTEGER
    """


SCORE_WITH_SAVED_CUT_POINTS = f"""
    WITH frozen AS ({BUYERS})
    SELECT *, {SEGMENT_EXPR} AS segment
    FROM (SELECT customer_id, 6 - {_saved_quintile_score_sql("recency_days")} AS r_score,
                 {_saved_quintile_score_sql("frequency")} AS f_score,
                 {_saved_quintile_score_sql("monetary")} AS m_score
          FROM ({REFRESHED_BUYERS}) refreshed)
"""

_WAREHOUSE_BUYERS = f"""
    SELECT c_custkey, (DATE '2001-08-02' - max(o_orderdate)::DATE)::INTEGER AS recency_days,
           count(*) FILTER (quantity > 0) AS frequency, {SALE_REVENUE}::DOUBLE AS monetary
    FROM (SELECT l_orderkey, if(l_returnflag = 'R', -1, 1) AS direction,
                 direction * l_quantity AS quantity,
                 direction * try_cast(l_extendedprice AS DECIMAL(18, 2)) AS revenue
          FROM lineitem WHERE isfinite(l_quantity) AND isfinite(l_extendedprice))
    JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey
    WHERE quantity <> 0 GROUP BY c_custkey HAVING frequency > 0
"""

ORDER_WAREHOUSE_SEGMENTS = segment_customers_sql(_WAREHOUSE_BUYERS)

RFM_SCORE_GRID = f"""
    SELECT r_score, f_score, m_score, {SEGMENT_EXPR} AS segment, count(customer_id) AS customers,
           coalesce({exact_sum("monetary")}, 0)::DOUBLE AS revenue,
           avg(recency_days) AS avg_recency_days
    FROM (SELECT (i // 25 + 1)::INTEGER AS r_score, (i // 5 % 5 + 1)::INTEGER AS f_score,
                 (i % 5 + 1)::INTEGER AS m_score FROM range(125) cells(i))
    LEFT JOIN ({SEGMENTED_BUYERS}) USING (r_score, f_score, m_score)
    GROUP BY 1, 2, 3
"""


def _segment_snapshot_sql(as_of: str) -> str:
    prior_lines_sql = (
        f"(SELECT * FROM retail_transactions WHERE transaction_date < DATE '{as_of}')"
    )
    return segment_customers_sql(customer_metrics_sql(prior_lines_sql, as_of=as_of))


_QUARTER_START_DATES = [
    f"{year}-{month:02d}-01" for year in (2023, 2024) for month in (1, 4, 7, 10)
]

SEGMENT_HISTORY = " UNION ALL ".join(f"""
    SELECT DATE '{as_of}' AS as_of, segment, count(*) AS customers,
           {exact_sum("monetary")}::DOUBLE AS total_revenue
    FROM ({_segment_snapshot_sql(as_of)}) GROUP BY segment
    """ for as_of in (*_QUARTER_START_DATES, "2025-01-01"))

SEGMENT_MIGRATION = f"""
    SELECT *, customers / sum(customers) OVER (PARTITION BY from_segment) AS share_of_from
    FROM (SELECT coalesce(e.segment, 'Not Yet Buying') AS from_segment, l.segment AS to_segment,
                 count(*) AS customers,
                 ({exact_sum("l.monetary")} - coalesce({exact_sum("e.monetary")}, 0))::DOUBLE
                     AS revenue_gained
          FROM ({_segment_snapshot_sql("2025-01-01")}) l
          LEFT JOIN ({_segment_snapshot_sql("2024-01-01")}) e USING (customer_id)
          GROUP BY 1, 2)
"""

SEGMENT_FEATURE_VARIANCE = f"""
    WITH deviations AS (
        SELECT *, avg(value) OVER (PARTITION BY feature) AS overall,
               avg(value) OVER (PARTITION BY feature, segment) AS own
        FROM ({unpivot_features_sql(SEGMENTED_BUYERS, carry="segment")})
    ), explained AS (
        SELECT feature,
               if(min(value) < max(value),
                  sum((own - overall) ** 2) / sum((value - overall) ** 2), NULL) AS explained_share
        FROM deviations GROUP BY feature
    )
    SELECT segment, feature, count(*) AS customers, avg(value) AS mean, var_pop(value) AS variance,
           explained_share
    FROM deviations JOIN explained USING (feature) GROUP BY segment, feature, explained_share
"""

SEGMENT_DEMOGRAPHICS = f"""
    SELECT *, customers / sum(customers) OVER (PARTITION BY segment, attribute) AS share,
           share / (sum(customers) OVER (PARTITION BY attribute, value)
                    / sum(customers) OVER (PARTITION BY attribute)) AS lift
    FROM (SELECT segment, attribute, value, count(*) AS customers
          FROM (SELECT segment,
                       unnest(['country', 'age_group', 'gender', 'email_opt_in']) AS attribute,
                       unnest([country, age_group, gender, email_opt_in::VARCHAR]) AS value
                FROM ({RFM_SEGMENTS}) JOIN retail_customers USING (customer_id))
          GROUP BY 1, 2, 3)
"""

_SEGMENT_LINES = f"""
    retail_transactions JOIN ({RFM_SEGMENTS}) USING (customer_id)
    JOIN retail_products USING (product_id)
"""

SEGMENT_CATEGORY_MIX = f"""
    SELECT segment, category, count(*) FILTER (quantity > 0) AS sale_lines,
           count(*) FILTER (quantity < 0) AS return_lines,
           count(DISTINCT customer_id) FILTER (quantity > 0) AS buyers,
           {SALE_REVENUE}::DOUBLE AS revenue,
           {SALE_REVENUE}::DOUBLE / nullif(sum({SALE_REVENUE}) OVER (PARTITION BY segment), 0)
               AS revenue_share
    FROM {_SEGMENT_LINES} WHERE quantity <> 0 GROUP BY segment, category
"""

SEGMENT_BEST_SELLERS = f"""
    SELECT segment,
           (row_number() OVER (PARTITION BY segment ORDER BY units DESC, revenue DESC, product_id))
               ::INTEGER AS place,
           * EXCLUDE (segment)
    FROM (SELECT segment, product_id, product_name, sum(quantity)::BIGINT AS units,
                 sum(revenue)::DOUBLE AS revenue, count(DISTINCT customer_id) AS buyers
          FROM {_SEGMENT_LINES} WHERE quantity > 0 GROUP BY 1, 2, 3)
    QUALIFY place <= 10
"""

CAMPAIGN_AUDIENCES = f"""
    SELECT customer_id, segment, {_RECOMMENDATION_EXPR}, c.country, monetary,
           row_number() OVER (PARTITION BY segment ORDER BY monetary DESC, customer_id) AS priority
    FROM ({SEGMENTED_BUYERS}) s JOIN ({MERGED_CUSTOMERS}) c USING (customer_id)
    WHERE c.email_opt_in = 1
"""
