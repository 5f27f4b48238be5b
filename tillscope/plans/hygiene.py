"""Clean the fact table for reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, inline, lit, nullif

from tillscope.operators import quality
from tillscope.operators.cleaning import clean_transaction_lines
from tillscope.operators.joins import anti_join
from tillscope.sources import schemas, tables
from tillscope.sources.schemas import STRING, build_schema
from tillscope.sources.scratch import materialize
from tillscope.sources.store import Store, Table

CLEAN_TRANSACTIONS = Table(
    "clean_transactions",
    build_schema(schemas.TRANSACTIONS, changed_columns=STRING),
    tables.TRANSACTIONS.partition,
    rebalance=True,
)
DROPPED_LINES = Table(
    "dropped_lines", build_schema(schemas.TRANSACTIONS, repeats_id=STRING)
)
CHANGED_VALUES = Table(
    "changed_values",
    build_schema(
        transaction_id=STRING, column=STRING, old_value=STRING, new_value=STRING
    ),
)


def clean_transactions(store: Store, lines: DataFrame, customers: DataFrame) -> None:
    """Clean values, drop likely duplicates, and overwrite the cleaned table and its audit tables."""
    key = "transaction_id"
    cleaned = materialize(clean_transaction_lines(lines, customers))
    duplicate_candidates = quality.find_duplicate_transactions(
        cleaned.drop("changes"), customers
    )
    likely_duplicates = materialize(duplicate_candidates.filter("likely"))
    changed_columns = nullif(array_join("changes.column", ","), lit(""))
    deduplicated = anti_join(cleaned, likely_duplicates, key).withColumn(
        "changed_columns", changed_columns
    )
    store.commit(
        CLEAN_TRANSACTIONS.replace(deduplicated),
        DROPPED_LINES.replace(likely_duplicates),
        CHANGED_VALUES.replace(cleaned.select(key, inline("changes"))),
    )
