"""Cube of customer counts, line counts and revenue by month, country, category and channel."""

from __future__ import annotations

from collections.abc import Collection
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_if,
    lag,
    split,
    struct,
    when,
    xxhash64,
)

from tillscope.functions.lines import month_label, month_start, sale_revenue
from tillscope.operators.joins import join_dimension, salt_bucket_count
from tillscope.sources.schemas import DECIMAL_28_2, LONG, STRING, build_schema

DIMENSIONS = ("month", "country", "category", "channel")

# A minimal set of sort orders such that every grouping set is a prefix of one of them.
_SORT_ORDERS = (
    ("month", "country", "category", "channel"),
    ("country", "category", "channel"),
    ("category", "channel", "month"),
    ("channel", "month", "country"),
    ("month", "category"),
    ("country", "channel"),
)

REVENUE_CUBE_SCHEMA = build_schema(
    grouped_by=STRING,
    **dict.fromkeys(DIMENSIONS, STRING),
    customers=LONG,
    transactions=LONG,
    revenue=DECIMAL_28_2,
)


def _grouping_sets() -> list[tuple[str, ...]]:
    sizes = range(len(DIMENSIONS) + 1)
    return [dims for size in sizes for dims in combinations(DIMENSIONS, size)]


def _distinct_flag_name(grouping_set: Collection[str]) -> str:
    return "_".join(["credit", *sorted(grouping_set)])


def _distinct_flag_sql(grouping_set: Collection[str]) -> str:
    conditions = [
        "previous IS NULL",
        *(f"NOT previous.{name} <=> {name}" for name in grouping_set),
    ]
    return f"spread IS NULL AND ({' OR '.join(conditions)}) AS {_distinct_flag_name(grouping_set)}"


def _with_distinct_flags(cells: DataFrame) -> DataFrame:
    """For each grouping set, flag exactly one cell per customer and group, skipping salted rows."""
    customer_window = Window.partitionBy("customer_id", "spread")
    for sort_order in _SORT_ORDERS:
        prefixes = (sort_order[:size] for size in range(len(sort_order) + 1))
        flags = [
            _distinct_flag_sql(prefix)
            for prefix in prefixes
            if _distinct_flag_name(prefix) not in cells.columns
        ]
        previous = lag(struct(*sort_order)).over(customer_window.orderBy(*sort_order))
        cells = (
            cells.withColumn("previous", previous)
            .selectExpr("*", *flags)
            .drop("previous")
        )
    return cells


def revenue_cube(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate over every grouping set of `DIMENSIONS`, with exact distinct customer counts.

    `cube` with a distinct count would shuffle sixteen copies of every customer's rows. Instead, one
    cell is flagged per customer and group, which makes the counts additive, and only the small
    table of cell totals is exploded. Cells with a hot or null customer id are salted across all
    tasks and never flagged; the few hot customers are counted separately by id.
    """
    with_category = join_dimension(
        lines, products.select("product_id", "category"), "product_id", "left"
    )
    is_hot_key = salt_bucket_count(lines, "customer_id") > 1
    salt = when(is_hot_key | col("customer_id").isNull(), xxhash64(*DIMENSIONS))
    customer_cells = (
        with_category.withColumn("month", month_start())
        .groupBy("customer_id", *DIMENSIONS)
        .agg(count("*").alias("transactions"), F.sum(sale_revenue()).alias("revenue"))
        .withColumns({"spread": salt, "named": when(is_hot_key, col("customer_id"))})
    )
    sums = [F.sum(name).alias(name) for name in ("transactions", "revenue")]
    labels_by_flag = {
        _distinct_flag_name(dims): ",".join(dims) or "all" for dims in _grouping_sets()
    }
    flag_counts = [count_if(flag).alias(flag) for flag in labels_by_flag]
    cells = (
        _with_distinct_flags(customer_cells)
        .groupBy(*DIMENSIONS, "named")
        .agg(*sums, *flag_counts)
    )

    map_entries_sql = ", ".join(
        f"'{label}', {flag}" for flag, label in labels_by_flag.items()
    )
    exploded = cells.withColumn("month", month_label("month")).selectExpr(
        "*", f"explode(map({map_entries_sql})) AS (grouped_by, credits)"
    )
    grouped_dims = split("grouped_by", ",")
    keys = [
        when(array_contains(grouped_dims, name), col(name)).alias(name)
        for name in DIMENSIONS
    ]
    flag_total = F.sum("credits").alias("credits")
    by_hot_key = exploded.groupBy("grouped_by", *keys, "named").agg(flag_total, *sums)
    customer_count = (F.sum("credits") + count("named")).alias("customers")
    return by_hot_key.groupBy("grouped_by", *DIMENSIONS).agg(customer_count, *sums)
