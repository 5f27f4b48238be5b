"""Wide customer table for BI tools: metrics, scores, segment and value cluster."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillscope.operators.clusters import ITERATIONS, VALUE_LABELS, fit_value_model
from tillscope.operators.scoring import with_score_codes, with_scores
from tillscope.operators.segments import STANDARD_RULES, SegmentRule, with_segments
from tillscope.session import run_concurrently
from tillscope.sources.schemas import DOUBLE, INT, RFM_METRICS, STRING, build_schema

SCORED_CUSTOMERS_SCHEMA = build_schema(
    RFM_METRICS,
    r_score=INT,
    f_score=INT,
    m_score=INT,
    rfm_score=INT,
    rfm_combined=DOUBLE,
    segment=STRING,
    cluster_id=INT,
    cluster_label=STRING,
)


def build_scored_customers(
    customers: DataFrame,
    rules: Sequence[SegmentRule] = STANDARD_RULES,
    labels: Sequence[str] = VALUE_LABELS,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Add scores, segment and cluster to customers from `rfm.materialize_scorable`.

    The result matches `SCORED_CUSTOMERS_SCHEMA`. Cut points and centroids are computed
    concurrently, then applied in a single projection with no join.
    """
    scored, model = run_concurrently(
        customers.sparkSession,
        [
            lambda: with_scores(customers),
            lambda: fit_value_model(customers, labels, iterations),
        ],
    )
    return model.assign(with_segments(with_score_codes(scored), rules)).drop(
        "squared_distance"
    )
