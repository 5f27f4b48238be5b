"""Per-customer purchase history: purchase intervals and point-in-time RFM metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lag, lit, median

from tillscope.functions.lines import has_transaction_date, is_sale
from tillscope.operators.joins import prevent_oversized_broadcast, salt_bucket_count
from tillscope.operators.ranking import (
    with_preceding_aggregates_in_window,
    with_preceding_aggregates,
)


def compute_purchase_intervals(
    lines: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """Compute the median and maximum gap for registered customers with two or more purchase days.

    `overdue_ratio` is the time since the last purchase divided by the median gap. Lines are first
    deduplicated by customer and day, which bounds each window partition by the number of days.
    """
    purchase_days = (
        lines.filter(is_sale() & has_transaction_date())
        .select("customer_id", col("transaction_date").alias("day"))
        .distinct()
        .join(
            prevent_oversized_broadcast(customers.select("customer_id"), "customer_id"),
            "customer_id",
        )
    )
    previous_day = lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    interval_stats = (
        purchase_days.withColumn("gap", datediff("day", previous_day))
        .groupBy("customer_id")
        .agg(
            count("*").alias("purchase_days"),
            median("gap").alias("median_gap_days"),
            F.max("gap").alias("max_gap_days"),
            datediff(lit(as_of), F.max("day")).alias("days_since_last"),
        )
        .filter("purchase_days > 1")
    )
    return interval_stats.withColumn(
        "overdue_ratio", col("days_since_last") / col("median_gap_days")
    )


def compute_rfm_at_purchase(lines: DataFrame) -> DataFrame:
    """Compute the buyer's prior recency, frequency and spend for each dated sale with a customer id.

    Non-skewed ids use a single window. Hot keys, such as a shared walk-in id, are split into
    slices instead, even if all their lines fall on a single day.
    """
    sales = lines.filter(
        is_sale() & has_transaction_date() & (col("customer_id") != "")
    ).select("transaction_id", "customer_id", "transaction_date", "revenue")
    agg_kwargs = {
        "by": ["customer_id"],
        "order": ["transaction_date", "transaction_id"],
        "sums": {"prior_frequency": lit(1), "prior_monetary": col("revenue")},
        "maxima": {"previous_date": col("transaction_date")},
    }
    is_hot_key = salt_bucket_count(sales, "customer_id") > 1
    non_skewed = with_preceding_aggregates_in_window(
        sales.filter(~is_hot_key), **agg_kwargs
    )
    return non_skewed.unionByName(
        with_preceding_aggregates(sales.filter(is_hot_key), **agg_kwargs)
    ).select(
        "transaction_id",
        "customer_id",
        "transaction_date",
        "prior_frequency",
        "prior_monetary",
        datediff("transaction_date", "previous_date").alias("prior_recency_days"),
    )
