"""Customer metrics, revenue reports, trends and data-quality checks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillscope.functions.lines import sale_revenue
from tillscope.functions.numbers import cast_decimals_to_double
from tillscope.operators import (
    baskets,
    facts,
    purchases,
    quality,
    reports,
    returns,
    rfm,
    trends,
)
from tillscope.operators.ranking import customer_value_order
from tillscope.plans import adhoc, marts
from tillscope.queries import cycle
from tillscope.sources import scratch
from tillscope.sources.dataset import Dataset
from tillscope.sources.text_formats import read_csv, write_csv

# Pre-aggregate by customer so that a skewed key contributes only a few rows to the customer join.
SALES_BY_CATEGORY_AND_AGE = """
    WITH bought AS (
        SELECT customer_id, category, count(*) AS sale_lines, sum(revenue) AS revenue
        FROM transactions JOIN products USING (product_id)
        WHERE quantity > 0 AND transaction_date BETWEEN ? AND ?
        GROUP BY customer_id, category
    )
    SELECT category, age_group,
           count(*) AS customers, sum(sale_lines) AS sale_lines, sum(revenue) AS revenue
    FROM bought JOIN customers USING (customer_id)
    WHERE email_opt_in = ?
    GROUP BY category, age_group
"""


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency, monetary value, average order value and return rate per buyer."""
    return cast_decimals_to_double(
        cycle.compute_metrics(Dataset(spark, data_dir)).orderBy(customer_value_order())
    )


def portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of buyers, their total revenue and their mean monetary value."""
    return cast_decimals_to_double(
        rfm.portfolio_summary(cycle.compute_metrics(Dataset(spark, data_dir)))
    )


def customer_value_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all buyers by value to show revenue concentration."""
    return cast_decimals_to_double(
        rfm.rank_by_value(cycle.compute_metrics(Dataset(spark, data_dir)))
    )


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer and line counts, revenue, mean price and revenue share per category."""
    data = Dataset(spark, data_dir)
    return cast_decimals_to_double(
        reports.category_revenue(data.transactions, data.products)
    )


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active customers, line count, revenue and mean line value per month."""
    return cast_decimals_to_double(
        reports.monthly_trend(Dataset(spark, data_dir).transactions)
    )


def country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer and line counts, revenue and revenue per customer by country of sale."""
    return cast_decimals_to_double(
        reports.country_summary(Dataset(spark, data_dir).transactions)
    )


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three categories by revenue, with their revenue shares."""
    return reports.top_categories(category_revenue(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top seven countries by revenue."""
    return reports.top_countries(country_summary(spark, data_dir))


def data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing customers, missing dates, invalid prices and returns."""
    return cast_decimals_to_double(
        quality.data_quality(Dataset(spark, data_dir).transactions)
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile revenue totals across the customer, category and monthly reports."""
    data = Dataset(spark, data_dir)
    reconciliation = quality.reconcile_revenue(
        data.transactions, data.customers, data.products
    )
    return cast_decimals_to_double(reconciliation)


def unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched customer and product ids that reports drop, with the affected revenue."""
    data = Dataset(spark, data_dir)
    return cast_decimals_to_double(
        quality.unmatched_keys(data.transactions, data.customers, data.products)
    )


def repairable_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map customer ids with padding or case errors to their registered ids."""
    data = Dataset(spark, data_dir)
    return cast_decimals_to_double(
        quality.find_repairable_customer_ids(data.transactions, data.customers)
    )


def double_booked_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suspected duplicate lines with different ids, and the revenue each overstates."""
    data = Dataset(spark, data_dir)
    duplicates = quality.find_duplicate_transactions(data.transactions, data.customers)
    columns = [
        "transaction_id",
        "repeats_id",
        "customer_id",
        "product_id",
        "transaction_date",
    ]
    return cast_decimals_to_double(
        duplicates.select(*columns, sale_revenue().alias("excess_revenue"), "likely")
    )


def match_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match returns to their original sales, reporting time to return and unmatched units."""
    data = Dataset(spark, data_dir)
    return returns.match_returns(data.transactions, data.customers)


def basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules for upselling from products bought together."""
    data = Dataset(spark, data_dir)
    baskets_df = baskets.build_baskets(data.transactions, data.customers, data.products)
    return baskets.mine_association_rules(baskets_df)


def enriched_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add customer and product attributes to each line and classify it as sale, return or zero."""
    data = Dataset(spark, data_dir)
    return facts.enriched_lines(data.transactions, data.customers, data.products)


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the enriched lines to CSV and read them back as a BI tool would."""
    path = scratch.new_path(spark, "enriched_lines")
    write_csv(enriched_lines(spark, data_dir), path)
    return read_csv(spark, path, facts.ENRICHED_LINES_SCHEMA)


def parameter_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run parameterised SQL for 2024 sales to email opt-in customers by category and age group."""
    retail_tables = Dataset(spark, data_dir).retail_tables()
    parameters = [date(2024, 1, 1), date(2024, 12, 31), 1]
    return cast_decimals_to_double(
        adhoc.run_sql(spark, retail_tables, SALES_BY_CATEGORY_AND_AGE, parameters)
    )


def net_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly revenue net of returns, with MoM and YoY growth."""
    return cast_decimals_to_double(
        trends.net_revenue_trend(Dataset(spark, data_dir).transactions)
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a revenue cube over month, country, category and channel for BI tools."""
    data = Dataset(spark, data_dir)
    store = cycle.trial_store(spark)
    marts.publish_cube(store, data.transactions, data.products)
    return cast_decimals_to_double(store.read(marts.REVENUE_CUBE))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention for buyer cohorts defined by month of first purchase."""
    data = Dataset(spark, data_dir)
    return cast_decimals_to_double(
        trends.compute_cohort_retention(data.transactions, data.customers)
    )


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing 30-day active customers, line count and revenue for each day."""
    return cast_decimals_to_double(
        trends.compute_rolling_activity(Dataset(spark, data_dir).transactions)
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active customers per month, quarter, year and overall from stored sketches."""
    store = cycle.trial_store(spark)
    marts.publish_sketches(store, Dataset(spark, data_dir).transactions)
    return trends.estimate_activity_from_sketches(store.read(marts.MONTHLY_SKETCHES))


def purchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repeat buyer's typical purchase interval and how overdue the next purchase is."""
    data = Dataset(spark, data_dir)
    return purchases.compute_purchase_intervals(
        data.transactions, data.customers, cycle.AS_OF
    )


def rfm_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with the buyer's point-in-time RFM metrics from just before it."""
    return cast_decimals_to_double(
        purchases.compute_rfm_at_purchase(Dataset(spark, data_dir).transactions)
    )
