"""Queries that load extracts or apply change feeds and return the resulting tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillscope.functions.frames import create_small_dataframe, union_with_label
from tillscope.functions.numbers import cast_decimals_to_double
from tillscope.operators import quality, validation
from tillscope.plans import erasure, history, hygiene, loading, merging
from tillscope.queries import cycle
from tillscope.session import run_concurrently
from tillscope.sources import schemas, tables
from tillscope.sources.dataset import Dataset
from tillscope.sources.schemas import BOOLEAN, LONG, STRING, build_schema
from tillscope.sources.scratch import materialize
from tillscope.sources.store import Store

# The period that the transaction extract restates.
RESTATED_MONTHS = ("2024-11", "2024-12")
RESTATED_DAYS = (date(2024, 11, 1), date(2024, 12, 31))

LOAD_OUTCOME = build_schema(
    table_name=STRING,
    **dict.fromkeys(loading.AuditResult._fields, LONG),
    loaded=BOOLEAN,
    stored_rows=LONG,
)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all primary-key violations in the three extracts."""
    violations = {
        name: validation.find_duplicate_keys(extract, schemas.RETAIL_SCHEMAS[name])
        for name, extract in Dataset(spark, data_dir).extracts().items()
    }
    return union_with_label(violations, "table_name")


def strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt an all-or-nothing overwrite of the three tables and return the audit results."""
    data = Dataset(spark, data_dir)
    store = cycle.trial_store(spark, **data.retail_tables())
    try:
        audits, loaded = loading.load_strictly(store, data.extracts()), True
    except loading.LoadValidationError as exc:
        audits, loaded = exc.audits, False
    stored_tables = tables.read_retail(store)
    counts = run_concurrently(spark, [stored_tables[name].count for name in audits])
    rows = [
        (name, *audits[name], loaded, count)
        for name, count in zip(audits, counts, strict=True)
    ]
    return create_small_dataframe(spark, rows, LOAD_OUTCOME)


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the quarantined records of the three extracts by key and rejection reason."""
    store = cycle.trial_store(spark)
    loading.quarantine_rejects(store, Dataset(spark, data_dir).extracts())
    summaries = {
        name: validation.summarize_rejects(store.read(tables.quarantine(name)))
        for name in schemas.RETAIL_SCHEMAS
    }
    return union_with_label(summaries, "table_name")


def _load_into_store(spark: SparkSession, data_dir: str, name: str) -> Store:
    store = cycle.trial_store(spark)
    loading.load_tolerantly(store, {name: Dataset(spark, data_dir).extract(name)})
    return store


def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the transaction extract into a typed fact table, quarantining invalid records."""
    return tables.read_transactions(_load_into_store(spark, data_dir, "transactions"))


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer extract into a typed dimension table, quarantining invalid records."""
    return tables.read_customers(_load_into_store(spark, data_dir, "customers"))


def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product extract into a typed dimension table, quarantining invalid records."""
    return tables.read_products(_load_into_store(spark, data_dir, "products"))


def build_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from raw order lines."""
    data = Dataset(spark, data_dir)
    store = cycle.trial_store(spark)
    loading.load_order_lines(store, data.order_lines, data.customers)
    return tables.read_transactions(store)


def extract_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows the restated extract would insert, update or delete in the fact table."""
    data = Dataset(spark, data_dir)
    records = validation.classify(data.extract("transactions"), schemas.TRANSACTIONS)
    accepted = materialize(
        validation.get_accepted_records(records, schemas.TRANSACTIONS)
    )
    return cast_decimals_to_double(
        validation.diff_restatement(accepted, data.transactions, *RESTATED_DAYS)
    )


def restate_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the two restated months and return the fact table's monthly control totals."""
    data = Dataset(spark, data_dir)
    store = cycle.trial_store(spark, transactions=data.transactions)
    loading.restate_months(store, data.extract("transactions"), RESTATED_MONTHS)
    totals = quality.compute_control_totals(tables.read_transactions(store))
    return cast_decimals_to_double(totals.drop("first_id", "last_id"))


def upsert_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed and return the fact table with each row's source message id."""
    data = Dataset(spark, data_dir)
    store = cycle.trial_store(spark, transactions=data.transactions)
    merging.upsert_transactions(store, data.transaction_feed)
    return store.read(tables.TRANSACTIONS).drop("sent_at")


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed's inserts, updates and deletes into the customer dimension."""
    data = Dataset(spark, data_dir)
    store = cycle.trial_store(spark, customers=data.customers)
    merging.upsert_customers(store, data.customer_feed)
    return tables.read_customers(store)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 customer history after merging the feed."""
    data = Dataset(spark, data_dir)
    store = cycle.trial_store(spark)
    history.initialize_history(store, data.customers)
    history.merge_history(store, data.customer_feed)
    return store.read(history.CUSTOMER_HISTORY)


def incremental_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the stored customer metrics from both feeds."""
    data = Dataset(spark, data_dir)
    store = cycle.trial_store(spark)
    merging.save_results(store, data.transactions, data.customers, cycle.AS_OF)
    feeds = (data.transaction_feed, data.customer_feed)
    merging.refresh_metrics(
        store, data.transactions, data.customers, *feeds, cycle.REFRESHED_AS_OF
    )
    return cast_decimals_to_double(store.read(merging.CUSTOMER_METRICS))


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair customer ids, standardise spellings and deduplicate the fact table."""
    data = Dataset(spark, data_dir)
    store = cycle.trial_store(spark)
    hygiene.clean_transactions(store, data.transactions, data.customers)
    return store.read(hygiene.CLEAN_TRANSACTIONS)


def erase_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed's erasure requests across the store and return the fact table."""
    data = Dataset(spark, data_dir)
    store = cycle.trial_store(
        spark, transactions=data.transactions, customers=data.customers
    )
    merging.save_results(store, data.transactions, data.customers, cycle.AS_OF)
    erasure.erase_customers(store, data.customer_feed)
    return tables.read_transactions(store)
