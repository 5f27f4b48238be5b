"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, min_by, struct, to_json, xxhash64

from tillscope.operators.joins import StagedTable


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def pack_row_struct(rows: DataFrame) -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with temporary columns."""
    return struct(*[column(name) for name in rows.columns]).alias("row")


def deduplicate_by_id(rows: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null `key` and keep one row per key.

    The choice among rows that share a key is deterministic and depends only on their content.
    The initial check for duplicates reads only the key column.
    """
    non_null = rows.filter(col(key).isNotNull())
    duplicate_keys = (
        non_null.select(key).groupBy(key).count().filter("count > 1").select(key)
    )
    if duplicate_keys.isEmpty():
        return non_null
    packed = non_null.select(key, pack_row_struct(non_null))
    duplicate_keys = StagedTable(duplicate_keys).for_join()
    canonical_row = min_by("row", xxhash64(to_json("row"))).alias("row")
    deduplicated = (
        packed.join(duplicate_keys, key, "left_semi").groupBy(key).agg(canonical_row)
    )
    return (
        packed.join(duplicate_keys, key, "left_anti")
        .unionByName(deduplicated)
        .select("row.*")
    )


def assign_blocks(df: DataFrame, weight_expr: str, capacity: int) -> DataFrame:
    """Add a `block` column, limiting each block's total weight to roughly `capacity`.

    `weight_expr` is a SQL expression for the weight of a row. Rows that share an `anchor` are
    hash-partitioned by `id` into as many `parts` as needed.
    """
    n_parts = expr(f"ceil(sum({weight_expr}) / {capacity}) AS parts")
    oversized = StagedTable(df.groupBy("anchor").agg(n_parts).filter("parts > 1"))
    with_parts = df.join(oversized.for_join(), "anchor", "left").fillna({"parts": 1})
    return with_parts.selectExpr(
        "*", "xxhash64(anchor, pmod(xxhash64(id), parts)) AS block"
    )
