"""Queries that run the CSV analysis pipeline, in full or by stage, and read back its outputs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillscope.functions.numbers import cast_decimals_to_double
from tillscope.operators import dashboard, rfm
from tillscope.operators.customer_table import build_scored_customers
from tillscope.operators.segments import segment_summary
from tillscope.plans import analysis
from tillscope.plans.outputs import OutputFolder
from tillscope.queries import cycle
from tillscope.session import run_concurrently
from tillscope.sources import scratch
from tillscope.sources.dataset import Dataset


def _create_scratch_outputs(spark: SparkSession) -> OutputFolder:
    return OutputFolder(spark, scratch.new_path(spark, "outputs"))


def _run_on_export(data: Dataset, stop_after: str) -> OutputFolder:
    input_dir, output_dir = (
        scratch.new_path(data.spark, name) for name in ("inputs", "outputs")
    )
    data.export_csv(input_dir)
    return analysis.run(
        data.spark, input_dir, output_dir, cycle.AS_OF, stop_after=stop_after
    )


def full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full analysis and return the row count and revenue of each of its nine outputs."""
    return cast_decimals_to_double(
        _run_on_export(Dataset(spark, data_dir), analysis.STAGES[-1]).inventory()
    )


def load_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the first stage and return the key metrics of every row in its five business reports."""
    return cast_decimals_to_double(
        _run_on_export(Dataset(spark, data_dir), "load_and_report").business_digest()
    )


def score_and_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the second stage and return its scored, segmented and clustered customer table."""
    outputs = _create_scratch_outputs(spark)
    outputs.write(rfm_raw=cycle.compute_metrics(Dataset(spark, data_dir)))
    analysis.score_and_segment(outputs)
    return cast_decimals_to_double(outputs.read("rfm_scored"))


def analytics_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the third stage and return its dashboard document, flattened to one row per field."""
    data = Dataset(spark, data_dir)
    outputs = _create_scratch_outputs(spark)

    def write_customer_reports() -> None:
        scored_df = build_scored_customers(
            rfm.materialize_scorable(cycle.compute_metrics(data))
        )
        outputs.write(rfm_scored=scored_df, segments_summary=segment_summary(scored_df))

    line_reports = analysis.build_line_reports(data.transactions, data.products)
    run_concurrently(
        spark, [write_customer_reports, partial(outputs.write, **line_reports)]
    )
    analysis.analytics_bundle(outputs)
    return dashboard.flatten_bundle(outputs.read_bundle())
