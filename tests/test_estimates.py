"""Check that approximate results stay within their stated error bounds."""

from __future__ import annotations

import numpy as np
import pytest

from tests.comparison import connect
from tests.rows import collect_by_key, line
from tillscope.operators import trends
from tillscope.operators.rfm import FEATURES
from tillscope.plans import marts
from tillscope.queries import learning, reporting, segmentation
from tillscope.queries.cycle_sql import BUYERS


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_scores_are_monotonic_and_within_one_percent_rank_error(
    cluster_like, folder
):
    scores = segmentation.approx_rfm_scores(cluster_like, folder).toPandas()
    assert sorted(scores.customer_id) == sorted(
        connect(folder).sql(BUYERS).df().customer_id
    )
    quintiles = {
        "recency_days": 6 - scores.r_score,
        "frequency": scores.f_score,
        "monetary": scores.m_score,
    }
    for measure, quintile in quintiles.items():
        relative_rank = (scores[measure].rank(method="min") - 1) / len(scores)
        assert quintile.between(
            5 * (relative_rank - 0.01) // 1 + 1, 5 * (relative_rank + 0.01) // 1 + 1
        ).all()
        quintiles_by_value = quintile.groupby(scores[measure])
        assert (
            quintiles_by_value.nunique() == 1
        ).all() and quintiles_by_value.first().is_monotonic_increasing


def test_approx_percentiles_are_observed_values_within_rank_tolerance(
    cluster_like, folder
):
    exact = connect(folder).sql(BUYERS).df()
    estimates = learning.approx_feature_quantiles(cluster_like, folder).collect()
    assert len(estimates) == 7 * len(FEATURES)
    rank_tolerance = 0.002 * len(exact) + 1
    for feature, percentile, customer_count, value in estimates:
        values = exact[feature].to_numpy()
        target_rank = len(exact) * percentile / 100
        assert customer_count == len(exact) and value in values
        assert np.sum(values < value) <= target_rank + rank_tolerance
        assert np.sum(values <= value) >= target_rank - rank_tolerance


def test_sketches_estimate_distinct_customers_per_period(spark, folder):
    exact = connect(folder).sql("""
        SELECT period, count(*), count(DISTINCT customer_id)
        FROM (SELECT customer_id, transaction_date AS d,
                     unnest([strftime(d, '%Y-%m'), year(d) || '-Q' || quarter(d),
                             strftime(d, '%Y'), 'all']) AS period
              FROM retail_transactions WHERE d IS NOT NULL)
        GROUP BY period
    """).fetchall()
    estimates = {
        row.period: row
        for row in reporting.approx_active_customers(spark, folder).collect()
    }
    assert len(estimates) == len(exact)
    for period, transaction_count, customer_count in exact:
        assert estimates[period].transactions == transaction_count
        assert (
            abs(estimates[period].active_customers - customer_count)
            <= 0.03 * customer_count
        )


def test_monthly_sketch_is_rebuilt_without_transactions_from_other_months(
    frames, store
):
    initial_lines = [line("T1", "A", "2024-01-05"), line("T2", "B", "2024-02-05")]
    marts.publish_sketches(store, frames.lines(initial_lines))
    restated_lines = [line("T2", "A", "2024-02-05"), line("T3", None, "2024-02-06")]
    marts.publish_sketches(store, frames.lines(restated_lines), months=["2024-02"])
    periods = trends.estimate_activity_from_sketches(store.read(marts.MONTHLY_SKETCHES))
    assert tuple(periods.where("grain = 'quarter'").first()) == (
        "quarter",
        "2024-Q1",
        3,
        1,
    )


def test_month_with_no_remaining_transactions_is_dropped_from_every_grain(
    frames, store
):
    lines = [line("T1", "A", "2023-01-05"), line("T2", "B", "2024-02-05")]
    marts.publish_sketches(store, frames.lines(lines))
    marts.publish_sketches(store, frames.lines(lines[1:]))
    periods = trends.estimate_activity_from_sketches(
        store.read(marts.MONTHLY_SKETCHES)
    ).drop("grain")
    assert collect_by_key(periods, "transactions") == {
        "2024-02": 1,
        "2024-Q1": 1,
        "2024": 1,
        "all": 1,
    }
