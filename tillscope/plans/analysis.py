"""The three-stage analysis pipeline, from CSV inputs to the dashboard's JSON bundle.

Stages share data only through saved files and overwrite their own outputs, so each can run
independently and a failed run can resume from the stage that failed.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import dashboard, quality, reports, rfm
from tillscope.operators.clusters import cluster_summary
from tillscope.operators.customer_table import build_scored_customers
from tillscope.operators.features import feature_profile
from tillscope.operators.ranking import customer_value_order
from tillscope.operators.segments import (
    RECOMMENDATIONS,
    STANDARD_RULES,
    SegmentRule,
    segment_summary,
)
from tillscope.plans.loading import load_csv_inputs
from tillscope.plans.outputs import OutputFolder
from tillscope.sources import scratch, tables

log = logging.getLogger(__name__)

STAGES = ("load_and_report", "score_and_segment", "analytics_bundle")

# Columns of the scored customer table that the bundle needs.
_SCORES = ("r_score", "f_score", "m_score")
_CHARTED = ("customer_id", *rfm.MEASURES, *_SCORES, "segment", "cluster_label")


class StageFailedError(RuntimeError):
    """Raised when a stage fails. Later stages are not run; `stage` is the one to resume from."""

    def __init__(self, stage: str, cause: Exception) -> None:
        super().__init__(f"stage {stage} failed: {cause}")
        self.stage = stage


def build_line_reports(
    transactions: DataFrame, products: DataFrame
) -> dict[str, DataFrame]:
    """Build the four reports over all transaction lines, keyed by output name."""
    return {
        "category_revenue": reports.category_revenue(transactions, products),
        "monthly_trend": reports.monthly_trend(transactions),
        "country_summary": reports.country_summary(transactions),
        "data_quality": quality.data_quality(transactions),
    }


def load_and_report(input_dir: str, outputs: OutputFolder, as_of: date) -> None:
    """Load the three CSV inputs into stored tables and write the five business reports."""
    store = outputs.store()
    load_csv_inputs(store, input_dir)
    retail_tables = tables.read_retail(store)
    metrics = rfm.rfm_metrics(
        retail_tables["transactions"], retail_tables["customers"], as_of
    )
    outputs.write(
        rfm_raw=metrics.orderBy(customer_value_order()),
        **build_line_reports(retail_tables["transactions"], retail_tables["products"]),
    )


def score_and_segment(
    outputs: OutputFolder,
    rules: Sequence[SegmentRule] = STANDARD_RULES,
    recommendations: Mapping[str, str] = RECOMMENDATIONS,
) -> None:
    """Score customers from the saved metrics, then write the scored table and its two summaries."""
    customers = rfm.materialize_scorable(outputs.read("rfm_raw"))
    scored = build_scored_customers(customers, rules)
    outputs.write(rfm_scored=scored.orderBy(customer_value_order()))
    outputs.write(
        segments_summary=segment_summary(scored, recommendations),
        feature_importance=feature_profile(customers),
    )


def analytics_bundle(outputs: OutputFolder) -> None:
    """Write the dashboard's JSON bundle from six saved reports."""
    report_by_feed = {
        "segments": "segments_summary",
        "monthly_trend": "monthly_trend",
        "category": "category_revenue",
        "country": "country_summary",
    }
    saved_reports = outputs.read_all(
        ["rfm_scored", "data_quality", *report_by_feed.values()]
    )
    scored = scratch.materialize(saved_reports["rfm_scored"].select(*_CHARTED))
    chart_feeds = {
        feed: saved_reports[report] for feed, report in report_by_feed.items()
    }
    chart_feeds.update(
        rfm_scatter=dashboard.scatter_sample(scored), clusters=cluster_summary(scored)
    )
    kpis = dashboard.compute_headline_kpis(scored, saved_reports["data_quality"])
    outputs.write_bundle(dashboard.build_bundle(kpis, chart_feeds))


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    as_of: date,
    *,
    start_at: str = STAGES[0],
    stop_after: str = STAGES[-1],
    rules: Sequence[SegmentRule] = STANDARD_RULES,
    recommendations: Mapping[str, str] = RECOMMENDATIONS,
) -> OutputFolder:
    """Run `STAGES` from `start_at` to `stop_after`; raise `StageFailedError` on the first failure."""
    outputs = OutputFolder(spark, output_dir)
    stage_runners = {
        "load_and_report": lambda: load_and_report(input_dir, outputs, as_of),
        "score_and_segment": lambda: score_and_segment(outputs, rules, recommendations),
        "analytics_bundle": lambda: analytics_bundle(outputs),
    }
    selected_stages = STAGES[STAGES.index(start_at) : STAGES.index(stop_after) + 1]
    if not selected_stages:
        raise ValueError(f"stage {start_at} comes after {stop_after}")
    for stage in selected_stages:
        log.info("starting stage %s", stage)
        try:
            with scratch.scope(spark):
                stage_runners[stage]()
        except Exception as error:
            raise StageFailedError(stage, error) from error
    return outputs
