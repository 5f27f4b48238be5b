"""DuckDB reference SQL for the `learning` queries that have exact, deterministic results."""

from __future__ import annotations

from tillscope.queries.cycle_sql import (
    BUYERS,
    FEATURES,
    REFRESHED_BUYERS,
    exact_sum,
    unpivot_features_sql,
    ratio,
)

FEATURE_PROFILE = f"""
    SELECT feature, {ratio(exact_sum("value"), "count(value)", 3)} AS mean,
           round(stddev_pop(value), 3) AS std_dev, min(value) AS min, max(value) AS max,
           'Yes' AS use_in_ml, 'Normalise before model training' AS notes
    FROM (SELECT unnest({list(FEATURES)}) AS feature)
    LEFT JOIN ({unpivot_features_sql(BUYERS)}) USING (feature)
    GROUP BY feature ORDER BY list_position({list(FEATURES)}, feature)
"""

_Z_SCORE_NAMES = (
    "recency_z",
    "frequency_z",
    "monetary_z",
    "order_value_z",
    "return_rate_z",
)
_Z_SCORE_COLUMNS = ", ".join(
    f"if(min({feature}) OVER () = max({feature}) OVER (), 0,"
    f" ({feature} - avg({feature}) OVER ()) / stddev_pop({feature}) OVER ()) AS {alias}"
    for feature, alias in zip(FEATURES, _Z_SCORE_NAMES, strict=True)
)

STANDARDIZED_FEATURES = f"SELECT customer_id, {_Z_SCORE_COLUMNS} FROM ({BUYERS})"

FEATURE_DRIFT = f"""
    WITH sides AS MATERIALIZED (
        SELECT feature, value, true AS old FROM ({unpivot_features_sql(BUYERS)})
        UNION ALL SELECT feature, value, false FROM ({unpivot_features_sql(REFRESHED_BUYERS)})
    ),
    sizes AS (
        SELECT feature, count(*) FILTER (old) AS n_old, count(*) FILTER (NOT old) AS n_new,
               favg(value) FILTER (old) AS old_mean, favg(value) FILTER (NOT old) AS new_mean,
               quantile_disc(value, [0.2, 0.4, 0.6, 0.8]) FILTER (old) AS cuts
        FROM (SELECT unnest({list(FEATURES)}) AS feature) LEFT JOIN sides USING (feature)
        GROUP BY feature
    ),
    placed AS (
        SELECT feature, old, len([cut FOR cut IN cuts IF cut < value]) AS bin,
               abs(sum(old::INT) OVER so_far / n_old - sum(1 - old::INT) OVER so_far / n_new) AS gap
        FROM sides JOIN sizes USING (feature) WHERE least(n_old, n_new) > 0
        WINDOW so_far AS (PARTITION BY feature ORDER BY value)
    ),
    shares AS (
        SELECT feature, max(gap) AS gap,
               (count(*) FILTER (bin = number AND old) + 0.5) / (n_old + 2.5) AS old_share,
               (count(*) FILTER (bin = number AND NOT old) + 0.5) / (n_new + 2.5) AS new_share
        FROM placed JOIN sizes USING (feature), range(5) AS bins(number)
        GROUP BY feature, number, n_old, n_new
    )
    SELECT feature, n_old AS baseline_customers, n_new AS current_customers,
           old_mean AS baseline_mean, new_mean AS current_mean, max(gap) AS ks_distance,
           sum((new_share - old_share) * ln(new_share / old_share)) AS psi
    FROM sizes LEFT JOIN shares USING (feature) GROUP BY ALL
"""
