"""Derived tables and exports for BI tools, campaigns and model training."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillscope.functions.frames import create_small_dataframe
from tillscope.functions.lines import month_label
from tillscope.operators import (
    cube,
    features,
    forecasting,
    snapshots,
    suggestions,
    trends,
)
from tillscope.operators.customer_table import SCORED_CUSTOMERS_SCHEMA
from tillscope.operators.segment_profiles import audiences
from tillscope.operators.segments import STANDARD_RULES, SegmentRule
from tillscope.sources.schemas import DOUBLE, STRING, build_schema
from tillscope.sources.store import Store, Table
from tillscope.sources.text_formats import write_csv

LISTS = "lists"

CUSTOMER_SCORES = Table("customer_scores", SCORED_CUSTOMERS_SCHEMA)
REVENUE_CUBE = Table("revenue_cube", cube.REVENUE_CUBE_SCHEMA)
SEGMENT_SNAPSHOTS = Table(
    "segment_snapshots", snapshots.SNAPSHOTS_SCHEMA, partition="string(as_of)"
)
MONTHLY_SKETCHES = Table("monthly_sketches", trends.MONTHLY_SKETCHES_SCHEMA)
SUGGESTIONS = Table("product_suggestions", suggestions.SUGGESTIONS_SCHEMA)
REVENUE_FORECASTS = Table("revenue_forecasts", forecasting.FORECASTS_SCHEMA)
STANDARD_FEATURES = Table(
    "standard_features",
    build_schema(customer_id=STRING, **dict.fromkeys(features.Z_SCORE_COLUMNS, DOUBLE)),
)
FEATURE_MOMENTS = Table(
    "feature_moments", build_schema(feature=STRING, mean=DOUBLE, std_dev=DOUBLE)
)


def publish_cube(store: Store, lines: DataFrame, products: DataFrame) -> None:
    """Rebuild and overwrite the revenue cube."""
    store.commit(REVENUE_CUBE.replace(cube.revenue_cube(lines, products)))


def backfill_snapshots(
    store: Store,
    lines: DataFrame,
    customers: DataFrame,
    dates: Collection[date],
    rules: Sequence[SegmentRule] = STANDARD_RULES,
) -> None:
    """Write customer scores and segments for `dates`, overwriting only those partitions."""
    snapshots_df = snapshots.segment_snapshots(lines, customers, dates, rules)
    store.commit(
        SEGMENT_SNAPSHOTS.replace(snapshots_df, [day.isoformat() for day in dates])
    )


def publish_sketches(
    store: Store, lines: DataFrame, months: Collection[str] | None = None
) -> None:
    """Overwrite the sketches for `months` (`YYYY-MM`), or for all months by default.

    A selected month with no transaction lines is deleted.
    """
    sketches = trends.monthly_sketches(lines)
    if months is not None:
        in_months = month_label("month").isin(list(months))
        sketches = (
            store.read(MONTHLY_SKETCHES)
            .filter(~in_months)
            .unionByName(sketches.filter(in_months))
        )
    store.commit(MONTHLY_SKETCHES.replace(sketches))


def publish_standard_features(store: Store, customers: DataFrame) -> None:
    """Overwrite the standardised features and the means and standard deviations used for them."""
    moments = features.compute_moments(customers)
    z_scores = features.scaled_feature_columns(
        features.build_standard_scaling(moments), features.Z_SCORE_COLUMNS
    )
    moment_rows = [(name, *stats) for name, stats in moments.items()]
    store.commit(
        STANDARD_FEATURES.replace(customers.select("customer_id", *z_scores)),
        FEATURE_MOMENTS.replace(
            create_small_dataframe(store.spark, moment_rows, FEATURE_MOMENTS.schema)
        ),
    )


def publish_suggestions(
    store: Store,
    lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    count: int = 5,
) -> None:
    """Recompute per-customer product suggestions from `lines` and overwrite the table."""
    purchases = suggestions.get_purchased_products(lines, customers, products)
    store.commit(
        SUGGESTIONS.replace(suggestions.suggest_products(purchases, products, count))
    )


def publish_forecasts(
    store: Store, lines: DataFrame, products: DataFrame, start: date
) -> None:
    """Forecast weekly revenue for the six months from `start` and overwrite the table."""
    store.commit(
        REVENUE_FORECASTS.replace(forecasting.forecast_revenue(lines, products, start))
    )


def export_audiences(
    segmented_customers: DataFrame, customers: DataFrame, folder: str
) -> DataFrame:
    """Write an e-mail list per segment to `<folder>/lists/list=<segment>` and return the rows.

    All existing partitions are overwritten, so a segment that is now empty cannot leave behind a
    stale list with customers who withdrew consent.
    """
    audiences_df = audiences(segmented_customers, customers)
    email_lists = audiences_df.withColumn("list", col("segment")).orderBy(
        "list", "priority"
    )
    write_csv(email_lists, f"{folder}/{LISTS}", split_by="list")
    return audiences_df
