"""Tests for revenue forecasting and feature drift, using sample tables and synthetic rows."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import timedelta
from pathlib import Path

import pytest

from tests.comparison import connect
from tests.rows import make_buyer, collect_by_key, line, product
from tillscope.operators.drift import compute_feature_drift
from tillscope.operators.forecasting import forecast_revenue
from tillscope.queries import learning
from tillscope.queries.learning import TEST_CUT

WEEKLY_REVENUE_SQL = """
    SELECT category, date_trunc('week', transaction_date)::DATE, sum(revenue)::DOUBLE
    FROM retail_transactions JOIN retail_products USING (product_id) WHERE quantity > 0 GROUP BY ALL
"""


def test_forecast_outperforms_trailing_mean_and_seasonal_naive_baselines(
    spark, medium_dir
):
    folder = str(Path(medium_dir).with_name("sf0.1"))
    weekly_rows = connect(folder).execute(WEEKLY_REVENUE_SQL).fetchall()
    sales = defaultdict(
        float, {(category, week): revenue for category, week, revenue in weekly_rows}
    )
    rows, errors = learning.revenue_forecast(spark, folder).collect(), [0, 0, 0]
    assert len(rows) == 26 * len(
        {category for category, week in sales if week and week < TEST_CUT}
    )
    for category, week, actual, forecast in rows:
        assert actual == sales[category, week] and 0 <= forecast < math.inf
        mean = (
            sum(
                sales[category, TEST_CUT - timedelta(weeks=lag)] for lag in range(1, 27)
            )
            / 26
        )
        predictions = forecast, mean, sales[category, week - timedelta(weeks=52)]
        errors = [
            error + abs(pred - actual)
            for error, pred in zip(errors, predictions, strict=True)
        ]
    assert errors[0] < 0.8 * min(errors[1:])


def make_weekly_lines(weeks, revenue_fn):
    return [
        line(
            f"{item}{week}",
            on=TEST_CUT + timedelta(weeks=week),
            product=item,
            revenue=amount,
        )
        for week in weeks
        for item, amount in revenue_fn(week).items()
    ]


def collect_forecasts(frames, transactions):
    products = frames.products(
        map(product, ["SKI", "SUN", "NEW"], ["Winter", None, ""])
    )
    rows = forecast_revenue(frames.lines(transactions), products, TEST_CUT).collect()
    return {
        (name, (week - TEST_CUT).days // 7): round(value, 6)
        for name, week, value in rows
    }


def test_forecast_captures_category_seasonality_and_ignores_future_data(frames):
    def get_seasonal_revenue(week):
        return {"SKI": 90, "SUN": 10} if week % 52 >= 13 else {"SKI": 10, "SUN": 90}

    future_rows = make_weekly_lines(range(26), lambda _: {"SKI": 10**6, "NEW": 5})
    result = collect_forecasts(
        frames, make_weekly_lines(range(-104, 0), get_seasonal_revenue) + future_rows
    )
    assert len(result) == 2 * 26
    assert [result[name, week] for name in ("Winter", None) for week in (5, 20)] == [
        10,
        90,
        90,
        10,
    ]


def test_forecast_uses_trailing_mean_for_short_history_and_is_empty_without_history(
    frames,
):
    result = collect_forecasts(
        frames, make_weekly_lines(range(-13, 0), lambda _: {"SKI": 8, "SUN": -3})
    )
    assert {(name, value) for (name, _), value in result.items()} == {
        ("Winter", 4),
        (None, 0),
    }
    assert collect_forecasts(frames, []) == {}


def test_drift_metrics_for_identical_disjoint_and_empty_samples(frames):
    baseline_df = frames.buyers(
        [make_buyer(f"C{i}", recency=i, frequency=i % 2 + 1) for i in range(10)]
    )
    current_df = baseline_df.withColumn("recency_days", baseline_df.recency_days + 100)
    drift = collect_by_key(
        compute_feature_drift(baseline_df, current_df), "ks_distance", "psi"
    )
    assert drift["frequency"] == drift["monetary"] == (0, 0)
    expected_psi = 4 * (0.04 - 0.2) * math.log(0.04 / 0.2) + (0.84 - 0.2) * math.log(
        0.84 / 0.2
    )
    assert drift["recency_days"] == pytest.approx((1, expected_psi))
    (no_baseline_row,) = compute_feature_drift(
        baseline_df.limit(0), current_df, ["recency_days"]
    ).collect()
    assert no_baseline_row == ("recency_days", 0, 10, None, 104.5, None, None)
