"""Helpers for creating and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillscope.functions.numbers import total


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame, e.g. of model parameters. Uses Arrow to avoid a Python stage."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def sum_across_tables(
    dfs: Iterable[DataFrame], group_cols: Sequence[str], metric_cols: Sequence[str]
) -> DataFrame:
    """Union the DataFrames and sum `metric_cols` per group, treating missing metrics as 0."""
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    return union_df.groupBy(*group_cols).agg(
        *[total(name).alias(name) for name in metric_cols]
    )


def union_with_label(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union tables with the same schema, prepending `label_col` with each row's source table name."""
    labeled_dfs = (
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, labeled_dfs)
