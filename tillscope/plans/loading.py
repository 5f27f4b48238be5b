"""Load extracts, snapshots and order lines into the store."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, substring, when

from tillscope.functions.parsing import COLUMN_DIGIT_LIMITS, parse
from tillscope.operators import facts, validation
from tillscope.operators.joins import join_dimension, semi_join
from tillscope.session import run_concurrently
from tillscope.sources import schemas, tables
from tillscope.sources.scratch import materialize
from tillscope.sources.store import Store, Table
from tillscope.sources.text_formats import read_raw_csv

UNPRICED_ORDER_LINES = Table("unpriced_order_lines", schemas.ORDER_LINES)


class AuditResult(NamedTuple):
    """Validation counts for one table."""

    total_rows: int = 0
    bad_number_rows: int = 0
    repeated_keys: int = 0

    @property
    def clean(self) -> bool:
        return not (self.bad_number_rows or self.repeated_keys)


class LoadValidationError(ValueError):
    """Raised when an all-or-nothing load fails validation. The stored tables are unchanged."""

    def __init__(self, audits: Mapping[str, AuditResult]) -> None:
        messages = [
            f"{name} has {audit.bad_number_rows} rows with a blank or unreadable number"
            f" and {audit.repeated_keys} repeated keys"
            for name, audit in audits.items()
            if not audit.clean
        ]
        super().__init__("; ".join(messages))
        self.audits = dict(audits)


def _audit_or_raise(typed_tables: Mapping[str, DataFrame]) -> dict[str, AuditResult]:
    results = {
        name: AuditResult(*counts)
        for name, *counts in validation.audit(typed_tables).collect()
    }
    audits = {name: results.get(name, AuditResult()) for name in typed_tables}
    if not all(audit.clean for audit in audits.values()):
        raise LoadValidationError(audits)
    return audits


def seed(store: Store, **typed_tables: DataFrame) -> None:
    """Write the named retail tables, assuming their keys and numeric values are already valid."""
    store.commit(*[tables.loaded(name, df) for name, df in typed_tables.items()])


def full_refresh(store: Store, **typed_tables: DataFrame) -> dict[str, AuditResult]:
    """Overwrite retail tables with typed snapshots, or raise `LoadValidationError`."""
    audits = _audit_or_raise(typed_tables)
    seed(store, **typed_tables)
    return audits


def load_strictly(
    store: Store, extracts: Mapping[str, DataFrame]
) -> dict[str, AuditResult]:
    """Overwrite tables with all-string extracts, or raise `LoadValidationError` if any is invalid.

    An unparseable date does not fail validation; it is stored as null.
    """
    typed_tables = {
        name: validation.cast_to_schema(raw, schemas.RETAIL_SCHEMAS[name])
        for name, raw in extracts.items()
    }
    return full_refresh(store, **typed_tables)


def read_extracts(
    spark: SparkSession,
    folder: str,
    names: Collection[str] = tuple(schemas.RETAIL_SCHEMAS),
    tolerant: bool = False,
) -> dict[str, DataFrame]:
    """Read each file or folder `<folder>/<name>.csv` as an all-string extract of that retail table."""
    read_tasks = [
        partial(
            read_raw_csv,
            spark,
            f"{folder}/{name}.csv",
            schemas.RETAIL_SCHEMAS[name],
            tolerant,
        )
        for name in names
    ]
    return dict(zip(names, run_concurrently(spark, read_tasks), strict=True))


def load_csv_inputs(store: Store, folder: str) -> dict[str, AuditResult]:
    """Replace all three tables from `transactions.csv`, `customers.csv` and `products.csv`.

    The text is parsed only once: it is written to the store unpublished, audited there, and made
    visible if it is faultless. Otherwise `LoadRefused` is raised. Lines are stored by the task that
    parses them, so a month gets a file from each split of the input that has lines in it.
    """
    typed_tables = {
        name: validation.cast_to_schema(
            raw, schemas.RETAIL_SCHEMAS[name], COLUMN_DIGIT_LIMITS
        )
        for name, raw in read_extracts(store.spark, folder).items()
    }
    changes = [
        tables.loaded(name, df, in_place=True) for name, df in typed_tables.items()
    ]
    staged = store.stage(*changes)
    audits = _audit_or_raise(
        {change.table.name: store.preview(change) for change in staged}
    )
    store.publish(staged)
    return audits


def _classify_extracts(
    store: Store, extracts: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    classify_tasks = [
        partial(validation.classify, raw, schemas.RETAIL_SCHEMAS[name])
        for name, raw in extracts.items()
    ]
    return dict(
        zip(extracts, run_concurrently(store.spark, classify_tasks), strict=True)
    )


def quarantine_rejects(store: Store, extracts: Mapping[str, DataFrame]) -> None:
    """Overwrite each quarantine table with the records a load would reject, without loading any."""
    changes = [
        tables.quarantine(name).replace(validation.get_rejected_records(records))
        for name, records in _classify_extracts(store, extracts).items()
    ]
    store.commit(*changes)


def load_tolerantly(store: Store, extracts: Mapping[str, DataFrame]) -> None:
    """Overwrite tables with their extracts' valid records and quarantine the rest, in one commit."""
    changes = []
    for name, records in _classify_extracts(store, extracts).items():
        changes.append(
            tables.loaded(
                name,
                validation.get_accepted_records(records, schemas.RETAIL_SCHEMAS[name]),
            )
        )
        changes.append(
            tables.quarantine(name).replace(validation.get_rejected_records(records))
        )
        exact_duplicates = records.filter("reason IS NULL AND source_rows > 1")
        changes.append(tables.copies(name).replace(exact_duplicates))
    store.commit(*changes)


def load_csv_tolerantly(
    store: Store, folder: str, names: Collection[str] = tuple(schemas.RETAIL_SCHEMAS)
) -> None:
    """Run `load_tolerantly` on hand-edited files at `<folder>/<name>.csv`."""
    load_tolerantly(store, read_extracts(store.spark, folder, names, tolerant=True))


def get_load_outcomes(store: Store, name: str) -> DataFrame:
    """Return each key's `outcome`, `source_rows` and `stored` row for the latest tolerant load."""
    key = schemas.RETAIL_SCHEMAS[name].names[0]
    duplicate_counts = store.require(tables.copies(name))
    loaded = (
        store.require(tables.RETAIL[name])
        .join(duplicate_counts, key, "left")
        .select(
            col(key).alias("record_key"),
            lit("loaded").alias("outcome"),
            coalesce("source_rows", lit(1)).alias("source_rows"),
            struct(schemas.RETAIL_SCHEMAS[name].names).alias("stored"),
        )
    )
    rejects = validation.summarize_rejects(store.read(tables.quarantine(name))).drop(
        "records"
    )
    quarantined = rejects.withColumnRenamed("reason", "outcome")
    return loaded.unionByName(quarantined, allowMissingColumns=True)


def restate_months(store: Store, extract: DataFrame, months: Collection[str]) -> None:
    """Overwrite the given month partitions (`YYYY-MM`) with the lines in an extract.

    Other partitions are untouched. In addition to the usual rejects, records are quarantined if
    they are `undated` or `outside_period`, or if their id is `stored_elsewhere`.
    """
    months = {f"{datetime.strptime(month, '%Y-%m'):%Y-%m}" for month in months}
    schema = schemas.TRANSACTIONS
    key = tables.TRANSACTIONS.key
    date_reject_reason = when(
        parse(schema["transaction_date"]).isNull(), "undated"
    ).when(~substring("transaction_date", 1, 7).isin(months), "outside_period")
    records = validation.classify(extract, schema)

    retained_lines = tables.read_transactions(
        store, store.layout(tables.TRANSACTIONS).keys() - months
    )
    valid_records = records.filter(col("reason").isNull())
    key_conflicts = semi_join(retained_lines, valid_records, key).select(
        key, lit("stored_elsewhere").alias("clash")
    )
    classified = join_dimension(
        records, materialize(key_conflicts), key, "left", spread_by=schema.names
    ).withColumn("reason", coalesce("reason", date_reject_reason, "clash"))
    store.commit(
        tables.loaded(
            "transactions", validation.get_accepted_records(classified, schema), months
        ),
        tables.quarantine("transactions").replace(
            validation.get_rejected_records(classified)
        ),
    )


def load_order_lines(
    store: Store, order_lines: DataFrame, customers: DataFrame
) -> None:
    """Overwrite the fact table with rows built from order lines, storing unpriced lines separately."""
    store.commit(
        tables.loaded("transactions", facts.build_fact_rows(order_lines, customers)),
        UNPRICED_ORDER_LINES.replace(facts.find_unpriced_lines(order_lines)),
    )
