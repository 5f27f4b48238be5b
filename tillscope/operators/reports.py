"""Revenue reports by category, month and country.

Returns and zero-quantity lines count towards transactions and active customers, but only sales add
revenue. Customer counts are exact. Spark shuffles them by (group, customer) after a partial
aggregate, so neither a skewed group nor a skewed customer overloads a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, when

from tillscope.functions.lines import is_sale, month_label, month_start, sale_revenue
from tillscope.functions.numbers import mean, percent, ratio
from tillscope.operators.joins import join_dimension
from tillscope.operators.ranking import descending_order, top_n
from tillscope.sources.schemas import (
    DECIMAL_28_2,
    LONG,
    DECIMAL_28_1,
    STRING,
    build_schema,
)

CATEGORY_REVENUE_SCHEMA = build_schema(
    category=STRING,
    unique_customers=LONG,
    total_transactions=LONG,
    gross_revenue=DECIMAL_28_2,
    avg_unit_price=DECIMAL_28_2,
    revenue_share_pct=DECIMAL_28_1,
)
MONTHLY_TREND_SCHEMA = build_schema(
    month=STRING,
    active_customers=LONG,
    transactions=LONG,
    net_revenue=DECIMAL_28_2,
    avg_transaction_value=DECIMAL_28_2,
)
COUNTRY_SUMMARY_SCHEMA = build_schema(
    country=STRING,
    customers=LONG,
    transactions=LONG,
    revenue=DECIMAL_28_2,
    revenue_per_customer=DECIMAL_28_2,
)


def _activity_aggregates(
    customers_alias: str, lines_alias: str, revenue_alias: str
) -> list[Column]:
    return [
        count_distinct("customer_id").alias(customers_alias),
        F.count("*").alias(lines_alias),
        F.sum(sale_revenue()).alias(revenue_alias),
    ]


def category_revenue(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate customers, lines, revenue, mean sale price and revenue share per category.

    Shares are relative to all sales revenue, so they sum to less than 100 when products are missing
    from the catalogue. Unmatched lines form an extra group, so the total needs no second scan.
    """
    catalogue = products.select("product_id", "category", lit(True).alias("listed"))
    category_totals = (
        join_dimension(lines, catalogue, "product_id", "left")
        .groupBy("listed", "category")
        .agg(
            *_activity_aggregates(
                "unique_customers", "total_transactions", "gross_revenue"
            ),
            mean(when(is_sale(), col("unit_price")), 2).alias("avg_unit_price"),
        )
    )
    total_revenue = F.sum("gross_revenue").over(Window.partitionBy())
    summary = category_totals.withColumn(
        "revenue_share_pct", percent("gross_revenue", total_revenue)
    )
    return (
        summary.filter("listed")
        .drop("listed")
        .orderBy(descending_order("gross_revenue", "category"))
    )


def with_avg_transaction_value(monthly_totals: DataFrame) -> DataFrame:
    """Add `avg_transaction_value`: the month's revenue divided by its total line count."""
    return monthly_totals.withColumn(
        "avg_transaction_value", ratio("net_revenue", "transactions", 2)
    )


def monthly_trend(lines: DataFrame) -> DataFrame:
    """Aggregate active customers, lines and revenue for each month present in `lines`.

    Undated lines are grouped under a null month. `net_revenue` includes sales only. For revenue
    after returns, see `trends.net_revenue_trend`.
    """
    monthly_totals = lines.groupBy(month_start().alias("month")).agg(
        *_activity_aggregates("active_customers", "transactions", "net_revenue")
    )
    return (
        with_avg_transaction_value(monthly_totals)
        .withColumn("month", month_label("month"))
        .orderBy("month")
    )


def country_summary(lines: DataFrame) -> DataFrame:
    """Aggregate customers, lines, revenue and revenue per customer by country of sale."""
    country_totals = lines.groupBy("country").agg(
        *_activity_aggregates("customers", "transactions", "revenue")
    )
    summary = country_totals.withColumn(
        "revenue_per_customer", ratio("revenue", "customers", 2)
    )
    return summary.orderBy(descending_order("revenue", "country"))


def top_categories(categories: DataFrame, count: int = 3) -> DataFrame:
    """Return the top `count` rows of `category_revenue` by gross revenue."""
    top_rows = top_n(categories, descending_order("gross_revenue", "category"), count)
    return top_rows.select("place", "category", "gross_revenue", "revenue_share_pct")


def top_countries(countries: DataFrame, count: int = 7) -> DataFrame:
    """Return the top `count` rows of `country_summary` by revenue."""
    top_rows = top_n(countries, descending_order("revenue", "country"), count)
    revenue_per_customer = col("revenue_per_customer").alias("rev_per_customer")
    return top_rows.select(
        "place", "country", "revenue", "customers", revenue_per_customer
    )
