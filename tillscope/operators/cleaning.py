"""Repair customer ids and standardise spellings in the fact table."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    lit,
    min_by,
    struct,
    trim,
    when,
)

from tillscope.operators.joins import join_dimension
from tillscope.operators.quality import find_repairable_customer_ids
from tillscope.sources.schemas import STRING
from tillscope.sources.scratch import materialize

FREE_TEXT_COLUMNS = ("country", "channel")


def find_canonical_spellings(lines: DataFrame) -> DataFrame:
    """Map each spelling variant to its most frequent equivalent, as `column, value, usual` rows.

    Spellings are equivalent if they differ only in surrounding spaces, case or Unicode form. Ties
    are broken by code point order. Spark has no built-in Unicode normalisation, so a UDF is applied
    to the distinct values only.
    """

    @arrow_udf(STRING)
    def normalise_text(values: pa.Array) -> pa.Array:
        lowercased = (value.strip(" ").lower() for value in values.to_pylist())
        return pa.array(
            [unicodedata.normalize("NFC", value) for value in lowercased], pa.string()
        )

    unpivoted = (
        lines.select(*FREE_TEXT_COLUMNS).unpivot([], None, "column", "value").dropna()
    )
    value_counts = unpivoted.groupBy("column", "value").count()
    spellings = materialize(value_counts.withColumn("form", normalise_text("value")))
    canonical = min_by("value", struct(-col("count"), "value")).alias("usual")
    joined = spellings.join(
        spellings.groupBy("column", "form").agg(canonical), ["column", "form"]
    )
    return materialize(
        joined.filter("value != usual").select("column", "value", "usual")
    )


def clean_transaction_lines(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Repair customer ids, apply canonical spellings and replace blank free text with null.

    `changes` lists each modified value's `column`, `old_value` and `new_value`, in column order.
    """
    repairs = find_repairable_customer_ids(lines, customers).select(
        "customer_id", "registered_id"
    )
    joined = join_dimension(
        lines, materialize(repairs), "customer_id", "left", sparse=True
    )
    cleaned_cols = {"customer_id": coalesce("registered_id", "customer_id")}
    spellings = find_canonical_spellings(lines)
    for name in FREE_TEXT_COLUMNS:
        lookup = (
            spellings.filter(col("column") == name)
            .drop("column")
            .toDF(name, f"usual_{name}")
        )
        joined = join_dimension(joined, lookup, name, "left")
        cleaned_cols[name] = when(trim(name) != "", coalesce(f"usual_{name}", name))
    changes = [
        when(~value.eqNullSafe(col(name)), struct(lit(name), name, value)).cast(
            "struct<column string, old_value string, new_value string>"
        )
        for name, value in cleaned_cols.items()
    ]
    result = joined.withColumns(
        cleaned_cols | {"changes": array_compact(array(*changes))}
    )
    return result.select(*lines.columns, "changes")
