"""Ad hoc SQL queries over the retail tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillscope.session import FORCE_SKEW_JOIN_KEY, set_default_if_unset


def run_sql(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    statement: str,
    parameters: Sequence[Any] = (),
) -> DataFrame:
    """Register `tables` as temporary views and run `statement`.

    `parameters` are bound to `?` placeholders in order, which prevents SQL injection through them.
    Unless already configured on the session, skew join optimization is forced, even if it adds a
    shuffle. The setting persists for the rest of the session.
    """
    set_default_if_unset(spark, FORCE_SKEW_JOIN_KEY)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement, args=list(parameters))
