"""Demographics, purchase profiles and campaign audiences per segment."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, desc, row_number

from tillscope.functions.lines import is_sale
from tillscope.functions.numbers import share
from tillscope.operators.joins import join_dimension
from tillscope.operators.ranking import customer_value_order, with_position
from tillscope.operators.rfm import line_total_aggregates
from tillscope.operators.segments import RECOMMENDATIONS, recommendation_expr

ATTRIBUTES = ("country", "age_group", "gender", "email_opt_in")


def _with_segment(rows: DataFrame, segmented: DataFrame) -> DataFrame:
    return rows.join(segmented.select("customer_id", "segment"), "customer_id")


def profile_demographics(
    segmented: DataFrame, customers: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Compute each attribute value's share of a segment and its `lift` over the overall share."""
    string_columns = [col(name).cast("string") for name in attributes]
    counts = (
        _with_segment(customers.select("customer_id", *string_columns), segmented)
        .unpivot("segment", list(attributes), "attribute", "value")
        .groupBy("segment", "attribute", "value")
        .agg(F.count("*").alias("customers"))
    )
    # This window and each partition of the window below hold only one row per segment.
    segment_sizes = segmented.groupBy("segment").agg(
        F.count("*").alias("size"),
        F.sum(F.count("*")).over(Window.partitionBy()).alias("everyone"),
    )
    overall_value_count = F.sum("customers").over(
        Window.partitionBy("attribute", "value")
    )
    segment_share = share("customers", "size")
    return counts.join(broadcast(segment_sizes), "segment").select(
        *counts.columns,
        segment_share.alias("share"),
        (segment_share / share(overall_value_count, "everyone")).alias("lift"),
    )


def category_mix(
    segmented: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate sales, returns, buyers and revenue per segment and category.

    Lines are pre-aggregated per customer and category, so high-volume buyers don't skew the
    segment join and buyers can be counted without a distinct count.
    """
    nonzero_lines = lines.filter(col("quantity") != 0)
    per_customer = (
        join_dimension(
            nonzero_lines, products.select("product_id", "category"), "product_id"
        )
        .groupBy("customer_id", "category")
        .agg(*line_total_aggregates())
    )
    category_totals = (
        _with_segment(per_customer, segmented)
        .groupBy("segment", "category")
        .agg(
            F.sum("frequency").alias("sale_lines"),
            F.sum("returns").alias("return_lines"),
            count_if(col("frequency") > 0).alias("buyers"),
            F.sum("monetary").alias("revenue"),
        )
    )
    segment_revenue = F.sum("revenue").over(Window.partitionBy("segment"))
    return category_totals.withColumn(
        "revenue_share", share("revenue", segment_revenue)
    )


def rank_best_sellers(
    segmented: DataFrame, lines: DataFrame, products: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top `count` catalogue products per segment, by units sold and then revenue."""
    sales = join_dimension(
        lines.filter(is_sale()), products.select("product_id"), "product_id"
    )
    per_customer = sales.groupBy("customer_id", "product_id").agg(
        F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue")
    )
    product_totals = (
        _with_segment(per_customer, segmented)
        .groupBy("segment", "product_id")
        .agg(
            F.sum("units").alias("units"),
            F.sum("revenue").alias("revenue"),
            F.count("*").alias("buyers"),
        )
    )
    window = Window.partitionBy("segment").orderBy(
        desc("units"), desc("revenue"), "product_id"
    )
    top_products = product_totals.withColumn("place", row_number().over(window)).filter(
        col("place") <= count
    )
    return top_products.join(products, "product_id").select(
        "segment", "place", "product_id", "product_name", "units", "revenue", "buyers"
    )


def audiences(
    segmented: DataFrame,
    customers: DataFrame,
    recommendations: Mapping[str, str] = RECOMMENDATIONS,
) -> DataFrame:
    """Return buyers with an email opt-in in `customers`, ranked by value within each segment."""
    opted_in = customers.filter(col("email_opt_in") == 1).select(
        "customer_id", "country"
    )
    recipients = segmented.select("customer_id", "segment", "monetary").join(
        opted_in, "customer_id"
    )
    return with_position(recipients, customer_value_order(), by=["segment"]).select(
        "customer_id",
        "segment",
        recommendation_expr(recommendations),
        "country",
        "monetary",
        (col("pos") + 1).alias("priority"),
    )
