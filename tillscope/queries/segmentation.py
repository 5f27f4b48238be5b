"""Queries for RFM scores, marketing segments and segment profiles."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillscope.functions.numbers import cast_decimals_to_double
from tillscope.operators import (
    changes,
    features,
    rfm,
    scoring,
    segment_profiles,
    segments,
    snapshots,
    warehouse,
)
from tillscope.operators.scoring import SCORE_COLUMNS
from tillscope.plans import marts, models
from tillscope.queries import cycle
from tillscope.sources import scratch
from tillscope.sources.dataset import Dataset

HISTORY_START = date(2023, 1, 1)
YEAR_BEFORE = date(2024, 1, 1)
# The day after the order warehouse's last order.
WAREHOUSE_AS_OF = date(2001, 8, 2)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's exact quintile scores, three-digit RFM code and mean score."""
    scored_df = scoring.with_score_codes(
        scoring.with_scores(cycle.buyers(Dataset(spark, data_dir)))
    )
    return scored_df.select("customer_id", *SCORE_COLUMNS, "rfm_score", "rfm_combined")


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's RFM scores and marketing segment."""
    return cycle.segment_buyers(Dataset(spark, data_dir)).select(
        "customer_id", *SCORE_COLUMNS, "segment"
    )


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each segment's size, revenue and recommended action."""
    return cast_decimals_to_double(
        segments.segment_summary(cycle.segment_buyers(Dataset(spark, data_dir)))
    )


def segments_custom_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the standard segment rules with ones that prioritise high-value lapsed customers."""
    rules = segments.prioritize_segment(
        segments.STANDARD_RULES, "Cannot Lose Them", ahead_of="At Risk"
    )
    scored_df = scoring.with_scores(cycle.buyers(Dataset(spark, data_dir)))
    return segments.compare_rules(scored_df, rules, segments.RECOMMENDATIONS)


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and segment buyers using approximate quintile cut points computed in a single pass."""
    buyers_df = cycle.buyers(Dataset(spark, data_dir))
    scored_df = scoring.with_scores(
        buyers_df, scoring.approximate_cut_points(buyers_df)
    )
    segmented_df = segments.with_segments(scored_df)
    return cast_decimals_to_double(
        segmented_df.select("customer_id", *rfm.MEASURES, *SCORE_COLUMNS, "segment")
    )


def country_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and segment buyers within each country, keeping the global segment for comparison."""
    global_segments_df = cycle.segment_buyers(
        Dataset(spark, data_dir), ["country", *rfm.MEASURES]
    )
    country_scores_df = scoring.with_scores_by_group(
        global_segments_df.withColumnRenamed("segment", "global_segment"), "country"
    )
    return segments.with_segments(country_scores_df).select(
        "customer_id", "country", *SCORE_COLUMNS, "segment", "global_segment"
    )


def score_with_saved_cut_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score next month's customers using the cut points saved this month."""
    data = Dataset(spark, data_dir)
    cut_points_dir = scratch.new_path(spark, "cut_points")
    models.save_cut_points(cycle.buyers(data), cut_points_dir)
    cut_points = models.load_cut_points(spark, cut_points_dir)
    scored_df = scoring.with_scores(cycle.compute_refreshed_metrics(data), cut_points)
    return segments.with_segments(scored_df).select(
        "customer_id", *SCORE_COLUMNS, "segment"
    )


def order_warehouse_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and segment customers from a warehouse's `lineitem`, `orders` and `customer` tables."""
    data = Dataset(spark, data_dir)
    totals_df = warehouse.customer_totals(
        *map(data.read, ("lineitem", "orders", "customer"))
    )
    metrics_df = rfm.with_features(totals_df, WAREHOUSE_AS_OF).select(
        "customer_id", *rfm.MEASURES
    )
    segmented_df = segments.segment_customers(rfm.materialize_scorable(metrics_df))
    return cast_decimals_to_double(
        segmented_df.withColumnRenamed("customer_id", "c_custkey")
    )


def rfm_score_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all 125 score combinations with their segment, customer count and revenue."""
    scored_df = scoring.with_scores(cycle.buyers(Dataset(spark, data_dir)))
    return cast_decimals_to_double(segments.build_score_grid(scored_df))


def segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill quarterly customer snapshots and return the segment sizes at each snapshot date."""
    data = Dataset(spark, data_dir)
    store = cycle.trial_store(spark)
    dates = snapshots.quarter_starts(HISTORY_START, cycle.AS_OF)
    marts.backfill_snapshots(store, data.transactions, data.customers, dates)
    return cast_decimals_to_double(
        snapshots.segment_sizes(store.read(marts.SEGMENT_SNAPSHOTS))
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and revenue gained for each segment transition over one year."""
    data = Dataset(spark, data_dir)
    dates = (YEAR_BEFORE, cycle.AS_OF)
    snapshots_df = snapshots.segment_snapshots(data.transactions, data.customers, dates)
    return cast_decimals_to_double(
        snapshots.compute_segment_migration(snapshots_df, *dates)
    )


def segment_feature_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's per-segment mean and variance, and the share of variance explained."""
    return features.variance_by_segment(
        cycle.segment_buyers(Dataset(spark, data_dir), rfm.FEATURES)
    )


def segment_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each segment against all buyers by country, age group, gender and email opt-in."""
    data = Dataset(spark, data_dir)
    return segment_profiles.profile_demographics(
        cycle.segment_buyers(data), data.customers
    )


def segment_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and returns by segment and product category."""
    data = Dataset(spark, data_dir)
    mix_df = segment_profiles.category_mix(
        cycle.segment_buyers(data), data.transactions, data.products
    )
    return cast_decimals_to_double(mix_df)


def segment_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's ten best-selling products, for onboarding and upsell emails."""
    data = Dataset(spark, data_dir)
    best_sellers_df = segment_profiles.rank_best_sellers(
        cycle.segment_buyers(data), data.transactions, data.products
    )
    return cast_decimals_to_double(best_sellers_df)


def campaign_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one email list per segment after applying the latest consent changes and erasures."""
    data = Dataset(spark, data_dir)
    output_dir = scratch.new_path(spark, "audiences")
    customers_df = changes.apply_customer_feed(data.customers, data.customer_feed)
    return cast_decimals_to_double(
        marts.export_audiences(cycle.segment_buyers(data), customers_df, output_dir)
    )
