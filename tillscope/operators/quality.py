"""Data quality checks on the stored fact table. They report findings and never fail a job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    struct,
    trim,
    upper,
    when,
    xxhash64,
)

from tillscope.functions.lines import (
    is_blank,
    has_transaction_date,
    is_return,
    month_label,
    month_start,
    sale_revenue,
)
from tillscope.functions.numbers import percent
from tillscope.operators.joins import (
    prevent_oversized_broadcast,
    join_dimension,
    semi_join,
    estimate_num_partitions,
)
from tillscope.sources.schemas import LONG, DECIMAL_28_1, STRING, build_schema
from tillscope.sources.scratch import materialize

COUNT_COLUMNS = (
    "total_rows",
    "null_customer_id",
    "null_dates",
    "bad_prices",
    "returns",
)
QUALITY_METRICS_SCHEMA = build_schema(
    **dict.fromkeys(COUNT_COLUMNS, LONG), return_rate_pct=DECIMAL_28_1
)
DATA_QUALITY_SCHEMA = build_schema(
    build_schema(table_name=STRING), QUALITY_METRICS_SCHEMA
)


def quality_counts() -> list[Column]:
    """Return the aggregates for `COUNT_COLUMNS`: total lines and lines flagged by each check."""
    return [
        count("*").alias("total_rows"),
        count_if(is_blank("customer_id")).alias("null_customer_id"),
        count_if(~has_transaction_date()).alias("null_dates"),
        count_if(col("unit_price") <= 0).alias("bad_prices"),
        count_if(is_return()).alias("returns"),
    ]


def with_return_rate(counts: DataFrame) -> DataFrame:
    """Add returns as a percentage of all lines to rows of `quality_counts`."""
    return counts.withColumn("return_rate_pct", percent("returns", "total_rows"))


def data_quality(lines: DataFrame) -> DataFrame:
    """Return one row counting missing customers, missing dates, non-positive prices and returns."""
    return with_return_rate(
        lines.agg(lit("transactions").alias("table_name"), *quality_counts())
    )


def _with_match_status(rows: DataFrame, key: str, status_col: str) -> DataFrame:
    match_status = (
        when(col("known"), "known").when(is_blank(key), "missing").otherwise("unknown")
    )
    return rows.withColumn(status_col, match_status).drop("known")


def reconcile_revenue(
    lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate line counts and sale revenue by whether the customer, product and date are known.

    The monthly and country reports cover every row of the result, the category report only those
    with a known product, and the customer metrics only those with a known customer.
    """
    match_flag = lit(True).alias("known")
    with_products = join_dimension(
        lines, products.select("product_id", match_flag), "product_id", "left"
    )
    per_customer = (
        _with_match_status(with_products, "product_id", "product_status")
        .groupBy("customer_id", "product_status", has_transaction_date().alias("dated"))
        .agg(count("*").alias("lines"), F.sum(sale_revenue()).alias("revenue"))
    )
    with_customers = per_customer.join(
        customers.select("customer_id", match_flag), "customer_id", "left"
    )
    return (
        _with_match_status(with_customers, "customer_id", "customer_status")
        .groupBy("customer_status", "product_status", "dated")
        .agg(F.sum("lines").alias("line_count"), F.sum("revenue").alias("sale_revenue"))
    )


def _filter_unmatched_totals(
    totals: DataFrame, dimension: DataFrame, *join_keys: str
) -> DataFrame:
    """Return `totals` not in `dimension`. Spark would push an anti join below the aggregation."""
    flagged_keys = dimension.select(*join_keys, lit(True).alias("known"))
    return (
        totals.join(flagged_keys, list(join_keys), "left")
        .filter("known IS NULL")
        .drop("known")
    )


def unmatched_keys(
    lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return customer and product ids with no dimension match, with line counts and revenue."""
    measures = ["transaction_date", "quantity", "revenue"]
    key_totals = (
        lines.withColumnsRenamed({"customer_id": "customer", "product_id": "product"})
        .unpivot(measures, ["customer", "product"], "key_type", "key_value")
        .dropna(subset="key_value")
        .groupBy("key_type", "key_value")
        .agg(
            count("*").alias("line_count"),
            F.sum(sale_revenue()).alias("sale_revenue"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
    )
    dimension_keys = (
        customers.select(lit("customer"), "customer_id")
        .union(products.select(lit("product"), "product_id"))
        .toDF("key_type", "key_value")
    )
    return _filter_unmatched_totals(
        key_totals,
        prevent_oversized_broadcast(dimension_keys, "key_value"),
        "key_type",
        "key_value",
    )


def with_registered_id(ids: DataFrame, customers: DataFrame) -> DataFrame:
    """Return unknown ids that match exactly one `registered_id` after trimming and uppercasing."""
    normalized_id = upper(trim("customer_id")).alias("tidied")
    customer_dim = prevent_oversized_broadcast(customers, "customer_id")
    unmatched = _filter_unmatched_totals(ids, customer_dim, "customer_id").select(
        "*", normalized_id
    )
    unambiguous = (
        customer_dim.groupBy(normalized_id)
        .agg(F.min("customer_id").alias("registered_id"), count("*").alias("matches"))
        .filter("matches = 1 AND tidied != ''")
    )
    return unmatched.join(unambiguous, "tidied").select(*ids.columns, "registered_id")


def find_repairable_customer_ids(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Return malformed ids that `with_registered_id` can resolve, with line counts and revenue."""
    customer_totals = lines.groupBy("customer_id").agg(
        count("*").alias("line_count"), F.sum(sale_revenue()).alias("sale_revenue")
    )
    return with_registered_id(customer_totals, customers).select(
        "customer_id", "registered_id", "line_count", "sale_revenue"
    )


def find_duplicate_transactions(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Return lines that match a lower-id line on every other column, with the original line's id.

    A duplicate is a `likely` double entry if it has a date and a registered customer; lines with
    the walk-in id or no customer may belong to different people. Candidates are first identified
    by hash, so only their full rows are shuffled.
    """
    key, *value_cols = lines.columns
    hashed = lines.withColumn("hash", xxhash64(*value_cols))
    # Hashes are mostly unique, so map-side aggregation would hold a whole input split's hashes.
    num_partitions = estimate_num_partitions(lines.sparkSession, lines.count())
    hash_counts = (
        hashed.select("hash")
        .repartition(num_partitions, "hash")
        .groupBy("hash")
        .count()
    )
    duplicate_hashes = materialize(hash_counts.filter("count > 1").select("hash"))
    dedup_key = struct(*value_cols).alias("booking")
    candidates = materialize(
        semi_join(hashed, duplicate_hashes, "hash").select(key, dedup_key)
    )
    originals = materialize(
        candidates.groupBy("booking").agg(F.min(key).alias("repeats_id"))
    )
    duplicates = join_dimension(candidates, originals, "booking").filter(
        col(key) != col("repeats_id")
    )
    customer_dim = customers.select("customer_id", lit(True).alias("known"))
    with_customers = join_dimension(
        duplicates.select(key, "booking.*", "repeats_id"),
        customer_dim,
        "customer_id",
        "left",
    )
    return with_customers.withColumn(
        "likely", isnotnull("known") & has_transaction_date()
    ).drop("known")


def compute_control_totals(lines: DataFrame) -> DataFrame:
    """Compute monthly row counts, signed sums and id ranges for reconciling a load."""
    monthly_totals = lines.groupBy(month_start().alias("month")).agg(
        count("*").alias("row_count"),
        F.sum("quantity").alias("quantity_sum"),
        F.sum("revenue").alias("revenue_sum"),
        F.min("transaction_id").alias("first_id"),
        F.max("transaction_id").alias("last_id"),
    )
    return monthly_totals.withColumn("month", month_label("month"))
