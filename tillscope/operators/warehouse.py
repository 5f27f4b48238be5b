"""Purchase totals from an order warehouse with TPC-H column names, in place of the fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillscope.operators import rfm
from tillscope.sources.schemas import DECIMAL_28_2


def _is_finite(column: str) -> Column:
    # Spark orders NaN above infinity, so this one comparison rules out both.
    return F.abs(column) < float("inf")


def customer_totals(
    lineitem: DataFrame, orders: DataFrame, customer: DataFrame
) -> DataFrame:
    """Compute purchase totals per warehouse customer, in the format of `rfm.customer_totals`.

    A line flagged `R` is a return; discount and tax are ignored. Lines are pre-aggregated per order,
    so each order contributes one row to the join regardless of its size.
    """
    sign = when(col("l_returnflag") == "R", -1).otherwise(1)
    lines = lineitem.filter(
        _is_finite("l_quantity") & _is_finite("l_extendedprice")
    ).select(
        col("l_orderkey").alias("o_orderkey"),
        (col("l_quantity") * sign).alias("quantity"),
        (col("l_extendedprice") * sign).cast(DECIMAL_28_2).alias("revenue"),
    )
    order_totals = (
        lines.filter(col("quantity") != 0)
        .groupBy("o_orderkey")
        .agg(*rfm.line_total_aggregates())
    )
    order_date = col("o_orderdate").cast("date")
    dated_totals = order_totals.join(orders, "o_orderkey").withColumns(
        {
            "customer_id": col("o_custkey"),
            "last_purchase_date": order_date,
            "first_purchase_date": order_date,
        }
    )
    customer_ids = customer.select(col("c_custkey").alias("customer_id"))
    return rfm.combine_totals(dated_totals).join(
        customer_ids, "customer_id", "left_semi"
    )
