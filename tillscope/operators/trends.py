"""Revenue and customer activity over time.

Lines are first aggregated to one row per period, or per customer and period, so no window partition
has more than one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    concat,
    count,
    date_format,
    date_from_unix_date,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    lit,
    months_between,
    sequence,
    unix_date,
    when,
)
from pyspark.sql.types import BinaryType

from tillscope.functions.lines import (
    has_transaction_date,
    is_return,
    is_sale,
    month_label,
    month_start,
    sale_revenue,
)
from tillscope.functions.numbers import share, total
from tillscope.operators.joins import prevent_oversized_broadcast
from tillscope.sources.schemas import DATE, LONG, build_schema

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
SKETCH_PRECISION = 14

MONTHLY_SKETCHES_SCHEMA = build_schema(
    month=DATE, transactions=LONG, customers=BinaryType()
)


def net_revenue_trend(lines: DataFrame) -> DataFrame:
    """Compute net revenue for every calendar month in range, with monthly and yearly growth."""
    monthly_revenue = (
        lines.filter(has_transaction_date())
        .groupBy(month_start().alias("traded"))
        .agg(
            F.sum(sale_revenue()).alias("gross_revenue"),
            total(when(is_return(), col("revenue"))).alias("return_revenue"),
        )
    )
    # Fill gaps: each month with data also generates rows for the empty months that follow it.
    gap_end = add_months(lead("traded").over(Window.orderBy("traded")), -1)
    calendar = monthly_revenue.withColumn(
        "gap_end", coalesce(gap_end, "traded")
    ).withColumn(
        "start", explode(sequence("traded", "gap_end", expr("INTERVAL 1 MONTH")))
    )
    gross_revenue, return_revenue = (
        when(col("start") == col("traded"), col(name)).otherwise(0)
        for name in ("gross_revenue", "return_revenue")
    )
    net_revenue = gross_revenue + return_revenue

    def growth_rate(lag_months: int) -> Column:
        baseline = lag(net_revenue, lag_months).over(Window.orderBy("start"))
        return when(baseline > 0, share(net_revenue - baseline, baseline))

    return calendar.select(
        month_label("start").alias("month"),
        gross_revenue.alias("gross_revenue"),
        return_revenue.alias("return_revenue"),
        net_revenue.alias("revenue_after_returns"),
        growth_rate(1).alias("month_growth"),
        growth_rate(12).alias("year_growth"),
    )


def compute_cohort_retention(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute monthly retention of registered customers, in cohorts by month of first purchase."""
    customer_months = (
        lines.filter(is_sale() & has_transaction_date())
        .groupBy("customer_id", month_start().alias("month"))
        .agg(F.sum("revenue").alias("revenue"))
        .join(
            prevent_oversized_broadcast(customers.select("customer_id"), "customer_id"),
            "customer_id",
        )
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    )
    cohort_activity = customer_months.groupBy("cohort", "month").agg(
        count("*").alias("active_customers"), F.sum("revenue").alias("revenue")
    )
    # The whole cohort is active in its first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return cohort_activity.select(
        month_label("cohort").alias("cohort_month"),
        months_between("month", "cohort").cast("int").alias("months_since"),
        "active_customers",
        "revenue",
        cohort_size.alias("cohort_size"),
        share("active_customers", cohort_size).alias("retention"),
    )


def compute_rolling_activity(lines: DataFrame, window_days: int = 30) -> DataFrame:
    """Compute rolling exact distinct customers, line count and revenue for each day with data.

    Visits are sessionized, with a gap of more than `window_days` starting a new session. A customer
    enters the count on a session's first visit and exits `window_days` after its last. A running sum
    of entries and exits avoids exploding every visit into each window that contains it.
    """
    visits = (
        lines.filter(has_transaction_date())
        .groupBy("customer_id", unix_date("transaction_date").alias("day"))
        .agg(count("*").alias("lines"), F.sum(sale_revenue()).alias("revenue"))
    )
    day = col("day")
    customer_window = Window.partitionBy("customer_id").orderBy("day")

    def flag_session_boundary(adjacent_day: Column) -> Column:
        has_gap = coalesce(
            F.abs(adjacent_day.over(customer_window) - day) > window_days, lit(True)
        )
        return (has_gap & col("customer_id").isNotNull()).cast("int")

    flagged = visits.withColumns(
        {
            "entries": flag_session_boundary(lag("day")),
            "exits": flag_session_boundary(lead("day")),
        }
    )
    daily_totals = flagged.groupBy("day").agg(
        *[F.sum(name).alias(name) for name in ("entries", "exits", "lines", "revenue")]
    )
    running_window = Window.orderBy("day")
    trailing_window = running_window.rangeBetween(1 - window_days, 0)
    expired_window = running_window.rangeBetween(
        Window.unboundedPreceding, -window_days
    )
    active_count = F.sum("entries").over(running_window) - coalesce(
        F.sum("exits").over(expired_window), lit(0)
    )
    return daily_totals.select(
        date_from_unix_date("day").alias("day"),
        active_count.alias("active_customers"),
        F.sum("lines").over(trailing_window).alias("transactions"),
        F.sum("revenue").over(trailing_window).alias("revenue"),
    )


def monthly_sketches(lines: DataFrame) -> DataFrame:
    """Return each month's line count and a HyperLogLog sketch of its customer ids."""
    # Prefix the ids because the sketch ignores empty strings, which are valid ids here.
    prefixed_id = concat(lit("#"), "customer_id")
    return (
        lines.filter(has_transaction_date())
        .groupBy(month_start().alias("month"))
        .agg(
            count("*").alias("transactions"),
            hll_sketch_agg(prefixed_id, SKETCH_PRECISION).alias("customers"),
        )
    )


def estimate_activity_from_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up line counts and estimated distinct customers by month, quarter, year and overall."""
    periods = {
        "month": month_label("month"),
        "quarter": date_format("month", "yyyy-'Q'Q"),
        "year": date_format("month", "yyyy"),
        "all": lit("all"),
    }
    return (
        sketches.withColumns(periods)
        .unpivot(["transactions", "customers"], list(periods), "grain", "period")
        .groupBy("grain", "period")
        .agg(
            F.sum("transactions").alias("transactions"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("active_customers"),
        )
    )
