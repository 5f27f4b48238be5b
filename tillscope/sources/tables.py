"""Storage definitions and readers for the three retail tables.

Rows ingested from a feed keep their message ID and timestamp, so a merge can distinguish a correction
from a stale, late-arriving message. An erased customer leaves only a tombstone with this metadata,
in a separate partition.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillscope.sources import schemas
from tillscope.sources.schemas import BOOLEAN, LONG, MESSAGE, STRING, build_schema
from tillscope.sources.store import Change, Store, Table


def month_partition_expr(column: str) -> str:
    """Return a SQL partition expression that yields `YYYY-MM`, or `undated` for null dates."""
    return f"coalesce(date_format({column}, 'yyyy-MM'), 'undated')"


TRANSACTIONS = Table(
    "transactions",
    build_schema(schemas.TRANSACTIONS, MESSAGE),
    month_partition_expr("transaction_date"),
    rebalance=True,
)
CUSTOMERS = Table(
    "customers",
    build_schema(schemas.CUSTOMERS, MESSAGE, erased=BOOLEAN),
    "if(erased, 'erased', 'registered')",
)
PRODUCTS = Table("products", schemas.PRODUCTS)

RETAIL = {table.name: table for table in (TRANSACTIONS, CUSTOMERS, PRODUCTS)}


def define_line_versions_table(name: str, columns: Collection[str]) -> Table:
    """Define a job's state table of current transaction line versions, with only the columns it needs."""
    fields = {column: schemas.TRANSACTIONS[column].dataType for column in columns}
    schema = build_schema(build_schema(transaction_id=STRING, **fields), MESSAGE)
    return Table(name, schema, TRANSACTIONS.partition, rebalance=True)


def quarantine(name: str) -> Table:
    """Define the table of raw records rejected by a retail table's latest load, with the reasons."""
    fields = schemas.to_string_schema(schemas.RETAIL_SCHEMAS[name])
    audit_columns = {
        "reason": STRING,
        "source_rows": LONG,
        schemas.RAW_RECORD_COLUMN: STRING,
    }
    return Table(f"{name}_quarantine", build_schema(fields, **audit_columns))


def copies(name: str) -> Table:
    """Define the table of keys whose identical rows were deduplicated by the latest tolerant load."""
    return Table(
        f"{name}_copies",
        build_schema(schemas.RETAIL_SCHEMAS[name][:1], source_rows=LONG),
    )


def loaded(
    name: str,
    rows: DataFrame,
    partitions: Collection[str] | None = None,
    in_place: bool = False,
) -> Change:
    """Return a change that overwrites a retail table, or the given partitions, with bulk-loaded rows.

    With `in_place` the shuffle is skipped, and each task writes a file per partition in its input.
    """
    table = replace(RETAIL[name], rebalance=False) if in_place else RETAIL[name]
    feed_fields = [
        field
        for field in table.schema
        if field not in schemas.RETAIL_SCHEMAS[name].fields
    ]
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in feed_fields
    ]
    return table.replace(
        rows.select(*schemas.RETAIL_SCHEMAS[name].names, *null_columns), partitions
    )


def read_transactions(store: Store, months: Collection[str] | None = None) -> DataFrame:
    """Read transaction lines, pruning partitions to `months` (`YYYY-MM` or `undated`) if given."""
    return store.require(TRANSACTIONS, months).select(schemas.TRANSACTIONS.names)


def read_customers(store: Store) -> DataFrame:
    """Read the customers table, excluding erased customers."""
    return store.require(CUSTOMERS, ["registered"]).select(schemas.CUSTOMERS.names)


def read_products(store: Store) -> DataFrame:
    """Read the products table."""
    return store.require(PRODUCTS)


def read_retail(store: Store) -> dict[str, DataFrame]:
    """Read the transactions, customers and products tables, keyed by table name."""
    return {
        "transactions": read_transactions(store),
        "customers": read_customers(store),
        "products": read_products(store),
    }
