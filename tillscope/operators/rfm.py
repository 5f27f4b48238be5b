"""Recency, frequency and monetary value (RFM) per customer.

The computation has two stages. *Totals* are counts, sums and min/max dates, which can be merged
across batches or periods and don't depend on the as-of date. *Metrics* are derived from them for a
given as-of date. Lines are aggregated before joining the customer dimension to avoid skew: even a
customer with a third of all lines reaches the join as a single row.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit

from tillscope.functions.lines import is_return, is_sale, sale_revenue
from tillscope.functions.numbers import mean, percent, ratio, share, total
from tillscope.operators.joins import prevent_oversized_broadcast
from tillscope.operators.ranking import customer_value_order, with_preceding_aggregates
from tillscope.sources.schemas import RFM_METRICS
from tillscope.sources.scratch import materialize

# The only line columns required to compute the totals.
LINE_COLUMNS = ("customer_id", "transaction_date", "quantity", "revenue")

ADDITIVE_COLUMNS = ("frequency", "returns", "monetary")
MEASURES = ("recency_days", "frequency", "monetary")
FEATURES = (*MEASURES, "avg_order_value", "return_rate_pct")


def line_total_aggregates() -> list[Column]:
    """Return aggregate expressions for sale count, return count and sales revenue."""
    return [
        count_if(is_sale()).alias("frequency"),
        count_if(is_return()).alias("returns"),
        F.sum(sale_revenue()).alias("monetary"),
    ]


def customer_totals(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate totals per customer ID, including unregistered customers.

    Returns count as activity; zero-quantity lines don't.
    """
    return (
        lines.filter(col("quantity") != 0)
        .groupBy("customer_id", *by)
        .agg(
            *line_total_aggregates(),
            F.max("transaction_date").alias("last_purchase_date"),
            F.min("transaction_date").alias("first_purchase_date"),
        )
    )


def combine_totals(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge partial totals from disjoint sets of lines into one row per customer and `by` group."""
    return totals.groupBy("customer_id", *by).agg(
        *[F.sum(name).alias(name) for name in ADDITIVE_COLUMNS],
        F.max("last_purchase_date").alias("last_purchase_date"),
        F.min("first_purchase_date").alias("first_purchase_date"),
    )


def with_features(totals: DataFrame, as_of: date | Column) -> DataFrame:
    """Filter to customers with at least one sale and add the derived `FEATURES` columns."""
    return totals.filter(col("frequency") > 0).withColumns(
        {
            "recency_days": datediff(lit(as_of), "last_purchase_date"),
            "avg_order_value": ratio("monetary", "frequency", 2),
            "return_rate_pct": percent("returns", col("frequency") + col("returns")),
        }
    )


def metrics_from_totals(
    totals: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """Compute metrics for the registered buyers in `totals`, taking country from `customers`."""
    customer_dim = prevent_oversized_broadcast(customers, "customer_id")
    return (
        with_features(totals, as_of)
        .join(customer_dim, "customer_id")
        .select(RFM_METRICS.names)
    )


def rfm_metrics(lines: DataFrame, customers: DataFrame, as_of: date) -> DataFrame:
    """Return one row of RFM metrics per registered customer with at least one sale.

    `frequency` counts sale lines and `monetary` sums their revenue without subtracting returns.
    `recency_days` runs from the last sale or return to `as_of`, and is null if none is dated.
    """
    return metrics_from_totals(customer_totals(lines), customers, as_of)


def materialize_scorable(metrics: DataFrame) -> DataFrame:
    """Materialize customers with non-null recency for reuse in scoring and clustering passes."""
    return materialize(metrics.dropna(subset="recency_days"))


def portfolio_summary(metrics: DataFrame) -> DataFrame:
    """Return a single row with the buyer count, total revenue and mean monetary value."""
    return metrics.agg(
        count("*").alias("customers"),
        total("monetary").alias("total_revenue"),
        mean("monetary", 2).alias("avg_monetary"),
    )


def rank_by_value(metrics: DataFrame) -> DataFrame:
    """Rank buyers from 0 by descending monetary value, with cumulative revenue and share."""
    buyers = materialize(metrics.select("customer_id", "monetary"))
    ranked = with_preceding_aggregates(
        buyers,
        (),
        customer_value_order(),
        sums={"pos": lit(1), "ahead": col("monetary")},
    )
    cumulative_revenue = col("ahead") + col("monetary")
    return ranked.select(
        "customer_id",
        "pos",
        "monetary",
        cumulative_revenue.alias("cumulative_revenue"),
        share(cumulative_revenue, buyers.agg(F.sum("monetary")).scalar()).alias(
            "cumulative_share"
        ),
    )
