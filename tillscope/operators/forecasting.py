"""Forecast weekly revenue per product category, up to a year ahead.

A single category's weekly revenue is too noisy to estimate seasonality, so the baseline is the
shop-wide revenue a year earlier, smoothed, scaled by year-over-year growth and allocated by
category share. Each category's residuals from the shop-wide pattern are added back to the extent
that they recur between years. Lines are aggregated once; later steps work at category-week grain.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    floor,
    greatest,
    lag,
    least,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tillscope.functions.lines import has_transaction_date, is_sale
from tillscope.operators.joins import join_dimension
from tillscope.sources.schemas import DATE, DOUBLE, STRING, build_schema
from tillscope.sources.scratch import materialize

WEEKS_PER_YEAR = 52
RECENT_WEEKS = 26

FORECASTS_SCHEMA = build_schema(
    category=STRING, week_start=DATE, forecast_revenue=DOUBLE
)


def _weekly_revenue(lines: DataFrame, products: DataFrame, start: date) -> DataFrame:
    """Sum sales `revenue` by category and `week`, where week 0 begins on `start`."""
    week = floor(datediff("transaction_date", lit(start)) / 7).cast("int").alias("week")
    sales = lines.filter(is_sale() & has_transaction_date()).select(
        week, "product_id", "revenue"
    )
    categorized = join_dimension(
        sales, products.select("product_id", "category"), "product_id"
    )
    return categorized.groupBy("category", "week").agg(
        F.sum("revenue").cast("double").alias("revenue")
    )


def _week_start(start: date) -> Column:
    return date_add(lit(start), 7 * col("week")).alias("week_start")


def _smoothed_prior_year(column: str) -> Column:
    window = Window.partitionBy("category").orderBy("week")
    prev_week, same_week, next_week = (
        lag(column, WEEKS_PER_YEAR + offset).over(window) for offset in (1, 0, -1)
    )
    return (prev_week + 2 * same_week + next_week) / 4


def forecast_revenue(
    lines: DataFrame,
    products: DataFrame,
    start: date,
    horizon_weeks: int = RECENT_WEEKS,
) -> DataFrame:
    """Forecast `horizon_weeks` from `start` for each category with a sale before that date.

    The result follows `FORECASTS_SCHEMA`. Lines on or after `start` are ignored. Weeks with no
    shop-wide sales a year earlier fall back to the category's recent mean.
    """
    if not 0 < horizon_weeks < WEEKS_PER_YEAR:
        raise ValueError(f"the horizon must be from 1 to {WEEKS_PER_YEAR - 1} weeks")
    history = _weekly_revenue(
        lines.filter(col("transaction_date") < start), products, start
    )
    history = materialize(history)
    calendar = f"explode(sequence({-2 * WEEKS_PER_YEAR}, {horizon_weeks - 1})) AS week"
    week_spine = (
        history.select("category")
        .distinct()
        .selectExpr("category", calendar, "0D AS revenue")
    )
    grouped = week_spine.union(
        history.filter(col("week") >= -2 * WEEKS_PER_YEAR)
    ).groupBy("category", "week")
    shop_revenue = F.sum("own").over(Window.partitionBy("week"))
    series = grouped.agg(F.sum("revenue").alias("own")).withColumn("shop", shop_revenue)

    def sum_recent(value: Column, lookback_weeks: int) -> Column:
        recent_value = when(col("week").between(-lookback_weeks, -1), value)
        return F.sum(recent_value).over(Window.partitionBy("category"))

    category_revenue, shop_revenue, baseline, prior_residual = map(
        col, ("own", "shop", "season", "habit")
    )
    share = zeroifnull(
        try_divide(
            sum_recent(category_revenue, WEEKS_PER_YEAR),
            sum_recent(shop_revenue, WEEKS_PER_YEAR),
        )
    )
    series = series.withColumns(
        {"share": share, "departure": category_revenue - share * shop_revenue}
    )
    prior_year_columns = {
        "season": _smoothed_prior_year("shop"),
        "habit": _smoothed_prior_year("departure"),
    }
    series = series.withColumns(prior_year_columns)
    recent_total, prior_total = (
        sum_recent(when(baseline > 0, value), RECENT_WEEKS)
        for value in (shop_revenue, baseline)
    )
    slope = try_divide(
        sum_recent(col("departure") * prior_residual, WEEKS_PER_YEAR),
        sum_recent(prior_residual * prior_residual, WEEKS_PER_YEAR),
    )
    residual_weight = least(greatest(slope, lit(0)), lit(1))
    seasonal = coalesce(recent_total / prior_total, lit(1)) * (
        col("share") * baseline + residual_weight * prior_residual
    )
    forecast = when(baseline > 0, seasonal).otherwise(
        sum_recent(category_revenue, RECENT_WEEKS) / RECENT_WEEKS
    )
    predicted = series.withColumn("forecast_revenue", greatest(forecast, lit(0.0)))
    return predicted.filter("week >= 0").select(
        "category", _week_start(start), "forecast_revenue"
    )


def with_actual_revenue(
    forecasts: DataFrame, lines: DataFrame, products: DataFrame, start: date
) -> DataFrame:
    """Add `actual_revenue` to the forecasts from `start` onward, using 0 for weeks with no sales."""
    weekly_revenue = _weekly_revenue(
        lines.filter(col("transaction_date") >= start), products, start
    )
    actuals = weekly_revenue.select(
        struct("category", _week_start(start)).alias("cell"), "revenue"
    )
    joined = forecasts.join(
        actuals, struct("category", "week_start") == col("cell"), "left"
    )
    actual_revenue = zeroifnull("revenue").alias("actual_revenue")
    return joined.select("category", "week_start", actual_revenue, "forecast_revenue")
