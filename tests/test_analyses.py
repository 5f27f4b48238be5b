"""Compare every exact analysis with its DuckDB reference query."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from tests.awkward import CLUSTER_LIKE_CONF
from tests.comparison import assert_matches_sql
from tillscope.queries.catalogue import ANALYSES

# Approximate and ML results, covered by test_estimates, test_learning and test_streaming.
ANALYSES_WITHOUT_SQL = {
    "approx_active_customers",
    "approx_feature_quantiles",
    "approx_rfm_scores",
    "future_spend_model",
    "learned_value_clusters",
    "product_recommendations",
    "repurchase_model",
    "revenue_forecast",
    "stream_cluster_updates",
}
ORDERED_ANALYSES = {
    "category_feed",
    "category_revenue",
    "cluster_summary",
    "country_feed",
    "country_summary",
    "feature_profile",
    "monthly_feed",
    "monthly_trend",
    "rfm_metrics",
    "scatter_sample",
    "segment_feed",
    "segment_summary",
}
EXACT_ANALYSES = [name for name in ANALYSES if name not in ANALYSES_WITHOUT_SQL]


def assert_scalable_plan(rows):
    plan = rows._jdf.queryExecution().sparkPlan().toString()
    for unscalable_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert unscalable_operator not in plan


def checked_writer(writer, rows, create=DataFrameWriter.__init__):
    """Check the plan at write time, as it is no longer visible once the result is read back."""
    assert_scalable_plan(rows)
    create(writer, rows)


def check(spark, name, folder):
    analysis = ANALYSES[name]
    reference_sql = getattr(import_module(f"{analysis.__module__}_sql"), name.upper())
    result = analysis(spark, folder)
    assert_matches_sql(result, folder, reference_sql, ordered=name in ORDERED_ANALYSES)
    assert_scalable_plan(result)


@pytest.fixture(scope="module")
def checks(request, spark, small_dir, awkward_dir):
    """Run the selected checks concurrently, since each uses only one core on tables this small."""
    no_broadcast_session = spark.newSession()
    for conf_key, value in CLUSTER_LIKE_CONF.items():
        no_broadcast_session.conf.set(conf_key, value)
    setups = {
        "sample": (spark, small_dir),
        "awkward": (no_broadcast_session, awkward_dir),
    }

    pool = ThreadPoolExecutor(max_workers=4)
    futures = {}
    with mock.patch.object(DataFrameWriter, "__init__", checked_writer):
        for item in request.session.items:
            if item.module is request.module:
                name, dataset = (
                    item.callspec.params["name"],
                    item.callspec.params["dataset"],
                )
                session, folder = setups[dataset]
                futures[name, dataset] = pool.submit(check, session, name, folder)
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_ANALYSES)
@pytest.mark.parametrize("dataset", ["sample", "awkward"])
def test_analysis_matches_reference_sql(checks, name, dataset):
    checks[name, dataset].result()
