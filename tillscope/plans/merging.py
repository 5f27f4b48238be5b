"""Merge change feeds into stored tables and incrementally update the saved customer metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, struct, when

from tillscope.operators import rfm
from tillscope.operators.changes import (
    MESSAGE_ORDER,
    compute_changed_totals,
    update_metrics,
    deduplicate_by_key,
    upsert_rows,
    apply_customer_feed,
)
from tillscope.operators.joins import (
    broadcast_if_small,
    is_within_broadcast_limit,
    semi_join,
    split_by_bloom_filter,
)
from tillscope.sources import schemas, tables
from tillscope.sources.scratch import materialize
from tillscope.sources.store import Change, Store, Table

CUSTOMER_TOTALS = Table("customer_totals", schemas.CUSTOMER_TOTALS)
CUSTOMER_METRICS = Table("customer_metrics", schemas.RFM_METRICS)


def select_winning_messages(
    store: Store,
    table: Table,
    messages: DataFrame,
    earliest: bool = False,
    recall: Sequence[str] = (),
) -> DataFrame:
    """Return the latest (or earliest) message per key, if it is new or supersedes the stored row.

    `stored_in` is the file containing the replaced row, and `replaced` holds that row's key and
    `recall` columns; both are null for a new key. Only the key, version and `recall` columns are
    read from the table.
    """
    candidates = deduplicate_by_key(messages, table.key, earliest=earliest)
    version = struct(*MESSAGE_ORDER)
    existing_rows = semi_join(store.read_located(table), messages, table.key).select(
        table.key,
        "stored_in",
        version.alias("stored_version"),
        struct(table.key, *recall).alias("replaced"),
    )
    # A bulk-loaded row has null version fields, so it sorts before any message.
    stored_version = col("stored_version")
    should_apply = stored_version.isNull() | (
        version < stored_version if earliest else version > stored_version
    )
    return materialize(
        candidates.join(existing_rows, table.key, "left").filter(should_apply)
    )


def get_replaced_rows(updates: DataFrame) -> DataFrame:
    """Extract the replaced rows' key and `recall` columns from `select_winning_messages` output."""
    return updates.filter("replaced IS NOT NULL").select("replaced.*")


def _build_copy_on_write_change(
    store: Store, table: Table, rows: DataFrame, deletes: DataFrame, key: str
) -> Change:
    """Build a change that adds `rows` and drops the keys in `deletes` from their `stored_in` files."""
    key_size = F.sum(octet_length(col(key).cast("string"))).alias("size")
    file_stats = (
        deletes.groupBy("stored_in").agg(count("*").alias("rows"), key_size).collect()
    )
    files = [stats.stored_in for stats in file_stats]
    key_count = sum(stats.rows for stats in file_stats)
    key_bytes = sum(stats.size for stats in file_stats)
    existing_rows = store.read_files(table, files)
    delete_keys = deletes.select(key)
    if is_within_broadcast_limit(key_count, key_bytes):
        retained_rows = existing_rows.join(
            broadcast_if_small(delete_keys, key_count, key_bytes), key, "left_anti"
        )
        return table.patch(rows, files, retained_rows)
    possible_matches, retained_rows = split_by_bloom_filter(
        existing_rows, delete_keys, key, key_count
    )
    # The join shuffles the few Bloom filter false positives, so lay them out again with the new rows.
    false_positives = possible_matches.join(delete_keys.hint("merge"), key, "left_anti")
    return table.patch(
        rows.select(false_positives.columns).union(false_positives),
        files,
        retained_rows,
    )


def upsert(store: Store, table: Table, updates: DataFrame) -> Change:
    """Build a change that upserts the output of `select_winning_messages`.

    Only files containing a replaced row are rewritten.
    """
    return _build_copy_on_write_change(
        store, table, updates, updates.dropna(subset="stored_in"), table.key
    )


def put(store: Store, table: Table, rows: DataFrame) -> Change:
    """Build a change that upserts `rows` by key without comparing versions."""
    return remove(store, table, rows, table.key, adding=rows)


def remove(
    store: Store,
    table: Table,
    delete_keys: DataFrame,
    column: str,
    adding: DataFrame | None = None,
) -> Change:
    """Build a change that deletes rows matching `delete_keys` on `column` and inserts `adding`."""
    deletes = semi_join(store.read_located(table), delete_keys, column).select(
        column, "stored_in"
    )
    inserts = store.read(table, partitions=()) if adding is None else adding
    return _build_copy_on_write_change(
        store, table, inserts, materialize(deletes), column
    )


def merge(
    store: Store, table: Table, messages: DataFrame, earliest: bool = False
) -> Change:
    """Build a change that merges messages into a table by key. The merge is idempotent."""
    return upsert(
        store, table, select_winning_messages(store, table, messages, earliest)
    )


def upsert_transactions(store: Store, feed: DataFrame) -> None:
    """Merge new, late-arriving and corrected transaction lines into the fact table."""
    store.commit(merge(store, tables.TRANSACTIONS, feed))


def upsert_customers(store: Store, feed: DataFrame) -> None:
    """Merge inserts, updates and erasures into the customer table. Erasures null all attributes."""
    attributes = schemas.CUSTOMERS.names[1:]
    redacted_feed = feed.withColumns(
        {name: when(~col("erased"), col(name)) for name in attributes}
    )
    store.commit(merge(store, tables.CUSTOMERS, redacted_feed))


def save_results(
    store: Store, lines: DataFrame, customers: DataFrame, as_of: date
) -> None:
    """Recompute and save the customer totals and metrics.

    Totals include unregistered ids, since a customer who registers later may already have lines.
    """
    totals = rfm.customer_totals(lines.dropna(subset="customer_id"))
    (staged_totals,) = store.stage(CUSTOMER_TOTALS.replace(totals))
    metrics = rfm.metrics_from_totals(store.preview(staged_totals), customers, as_of)
    store.commit(staged_totals, CUSTOMER_METRICS.replace(metrics))


def refresh_metrics(
    store: Store,
    lines: DataFrame,
    customers: DataFrame,
    transaction_feed: DataFrame,
    customer_feed: DataFrame,
    as_of: date,
) -> None:
    """Incrementally refresh the saved metrics for retail tables kept outside the store.

    `lines` and `customers` must be the inputs passed to `save_results`, and the feeds must contain
    all messages since then. The saved totals are not modified, so the refresh is idempotent.
    """
    key = "transaction_id"
    saved_totals = store.require(CUSTOMER_TOTALS)
    messages = transaction_feed.select(key, *rfm.LINE_COLUMNS, *MESSAGE_ORDER)
    updates = materialize(deduplicate_by_key(messages, key))
    replaced_lines = materialize(
        semi_join(lines.select(key, *rfm.LINE_COLUMNS), updates, key)
    )
    changed_totals = compute_changed_totals(
        saved_totals, lines, replaced_lines, updates
    )
    metrics = update_metrics(
        store.read(CUSTOMER_METRICS),
        upsert_rows(saved_totals, changed_totals, "customer_id"),
        apply_customer_feed(customers, customer_feed),
        changed_totals.unionByName(customer_feed, allowMissingColumns=True),
        as_of,
    )
    store.commit(CUSTOMER_METRICS.replace(metrics))


def apply_feeds(
    store: Store, transaction_feed: DataFrame, customer_feed: DataFrame, as_of: date
) -> None:
    """Merge both feeds into the store's retail tables and update the saved totals and metrics.

    Transactions, totals and metrics are committed atomically, so they are consistent on a retry.
    If transactions or customers have changed since that commit, the results are rebuilt first.
    """
    lines = tables.read_transactions(store)
    source_tables = (tables.TRANSACTIONS, tables.CUSTOMERS)
    result_tables = (CUSTOMER_TOTALS, CUSTOMER_METRICS)
    if min(map(store.changed_in, result_tables)) < max(
        map(store.changed_in, source_tables)
    ):
        save_results(store, lines, tables.read_customers(store), as_of)
    upsert_customers(store, customer_feed)
    line_columns = rfm.LINE_COLUMNS
    updates = select_winning_messages(
        store, tables.TRANSACTIONS, transaction_feed, recall=line_columns
    )
    saved_totals = store.read(CUSTOMER_TOTALS)
    changed_totals = compute_changed_totals(
        saved_totals, lines, get_replaced_rows(updates), updates
    )
    metrics = update_metrics(
        store.read(CUSTOMER_METRICS),
        upsert_rows(saved_totals, changed_totals, "customer_id"),
        tables.read_customers(store),
        changed_totals.unionByName(customer_feed, allowMissingColumns=True),
        as_of,
    )
    store.commit(
        upsert(store, tables.TRANSACTIONS, updates),
        put(store, CUSTOMER_TOTALS, changed_totals),
        CUSTOMER_METRICS.replace(metrics),
    )
