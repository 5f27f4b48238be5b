"""Queries for the dashboard's KPIs, cards, tables and chart feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillscope.functions.numbers import cast_decimals_to_double
from tillscope.operators import dashboard, quality, segments
from tillscope.queries import cycle, reporting, segmentation
from tillscope.sources.dataset import Dataset


def _compute_kpis(data: Dataset) -> DataFrame:
    return dashboard.compute_headline_kpis(
        cycle.segment_buyers(data), quality.data_quality(data.transactions)
    )


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine headline KPIs."""
    return cast_decimals_to_double(_compute_kpis(Dataset(spark, data_dir)))


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return six of the headline KPIs as labelled, formatted cards."""
    return dashboard.build_kpi_cards(_compute_kpis(Dataset(spark, data_dir)))


def segment_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segment table with badges, formatted metrics and recommendations."""
    summary = segments.segment_summary(cycle.segment_buyers(Dataset(spark, data_dir)))
    return cast_decimals_to_double(dashboard.build_segment_details(summary))


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample about 200 customers, evenly spaced by monetary rank, for the scatter charts."""
    return cast_decimals_to_double(
        dashboard.scatter_sample(cycle.segment_buyers(Dataset(spark, data_dir)))
    )


def bubble_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scatter sample as per-segment point series for the two bubble charts."""
    return dashboard.build_bubble_series(scatter_sample(spark, data_dir))


def segment_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the segment chart."""
    return dashboard.CHART_FEEDS["segments"].rows(
        segmentation.segment_summary(spark, data_dir)
    )


def monthly_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the monthly revenue chart."""
    return dashboard.CHART_FEEDS["monthly_trend"].rows(
        reporting.monthly_trend(spark, data_dir)
    )


def category_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the category chart."""
    return dashboard.CHART_FEEDS["category"].rows(
        reporting.category_revenue(spark, data_dir)
    )


def country_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the country chart."""
    return dashboard.CHART_FEEDS["country"].rows(
        reporting.country_summary(spark, data_dir)
    )
