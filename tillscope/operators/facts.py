"""Build fact rows from order lines and enrich them with customer and product attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, greatest, length, lit, lpad, when

from tillscope.functions.lines import line_class, sale_revenue
from tillscope.operators.joins import join_dimension
from tillscope.sources.schemas import INT, MONEY, STRING, TRANSACTIONS, build_schema
from tillscope.sources.scratch import materialize

ORDER_DIGITS = 10

ENRICHED_LINES_SCHEMA = build_schema(
    TRANSACTIONS,
    customer_country=STRING,
    age_group=STRING,
    email_opt_in=INT,
    product_name=STRING,
    category=STRING,
    line_class=STRING,
    sale_revenue=MONEY,
)


def _is_priced() -> Column:
    return col("units").isNotNull() & col("price").isNotNull()


def _transaction_id() -> Column:
    order_id = col("order_id").cast("string")
    # lpad truncates strings longer than the target width.
    padded = lpad(order_id, greatest(length(order_id), lit(ORDER_DIGITS)), "0")
    return concat(lit("T"), padded, lit("-"), col("line_no").cast("string"))


def find_unpriced_lines(order_lines: DataFrame) -> DataFrame:
    """Return the distinct order lines with null units or a null price."""
    return order_lines.filter(~_is_priced()).distinct()


def build_fact_rows(order_lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Build one fact row per priced order line, dropping exact duplicates.

    Quantity and revenue are negative for returns, and revenue is computed from the unrounded price.
    Country comes from the customer dimension; unmatched lines are kept with a null country.
    """
    quantity = when(col("is_return"), -col("units")).otherwise(col("units"))
    # Materialize because joining a large dimension scans the facts twice, first to find hot keys.
    priced = materialize(order_lines.filter(_is_priced()).distinct())
    countries = customers.select("customer_id", "country")
    with_country = join_dimension(
        priced, countries, "customer_id", "left", spread_by=["order_id", "line_no"]
    )
    return with_country.withColumns(
        {
            "transaction_id": _transaction_id(),
            "transaction_date": col("ordered_at").cast("date"),
            "quantity": quantity,
            "unit_price": F.round("price", 2).cast(MONEY),
            "revenue": F.round(quantity * col("price"), 2).cast(MONEY),
        }
    ).select(TRANSACTIONS.names)


def enriched_lines(
    lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Inner join lines to customers and products, producing `ENRICHED_LINES_SCHEMA` rows."""
    customer_dim = customers.select(
        "customer_id",
        col("country").alias("customer_country"),
        "age_group",
        "email_opt_in",
    )
    product_dim = products.select("product_id", "product_name", "category")
    # Join customers first to keep the long product names out of any shuffle that join needs.
    joined = join_dimension(
        join_dimension(lines, customer_dim, "customer_id"), product_dim, "product_id"
    )
    classified = joined.withColumns(
        {"line_class": line_class(), "sale_revenue": sale_revenue()}
    )
    return classified.select(ENRICHED_LINES_SCHEMA.names)
