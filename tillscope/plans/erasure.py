"""Erase customers from a store and track the files that still contain their ids.

An erasure rewrites the files that contain an erased id, leaving the old versions on disk. The
library only deletes files written by the same run, so the commit that updates the tables also
records every such file as pending removal. The erasure is complete once none of them exists, which
any run can verify.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillscope.functions.frames import create_small_dataframe
from tillscope.operators.changes import deduplicate_by_key
from tillscope.operators.joins import join_dimension
from tillscope.operators.quality import with_registered_id
from tillscope.plans import history, hygiene, loading, marts, merging
from tillscope.sources import tables
from tillscope.sources.files import Folder
from tillscope.sources.schemas import STRING, build_schema
from tillscope.sources.scratch import materialize
from tillscope.sources.store import Change, Store, Table
from tillscope.sources.text_formats import CSV_OPTIONS
from tillscope.streaming import cluster_tracking, feed_jobs, line_jobs

KEY = "customer_id"
PENDING_REMOVALS = Table("pending_removals", build_schema(path=STRING))


class CustomerIdColumn(NamedTuple):
    """A column of customer ids. Erasure deletes matching rows, or nulls the id if `detach` is set."""

    table: Table
    column: str = KEY
    detach: bool = False


CUSTOMER_ID_COLUMNS = (
    CustomerIdColumn(tables.TRANSACTIONS, detach=True),
    CustomerIdColumn(hygiene.CLEAN_TRANSACTIONS, detach=True),
    CustomerIdColumn(feed_jobs.FEED_MESSAGES, detach=True),
    CustomerIdColumn(cluster_tracking.LINES, detach=True),
    CustomerIdColumn(tables.CUSTOMERS),
    CustomerIdColumn(tables.copies("customers")),
    CustomerIdColumn(tables.quarantine("customers")),
    CustomerIdColumn(tables.quarantine("transactions")),
    CustomerIdColumn(loading.UNPRICED_ORDER_LINES),
    CustomerIdColumn(merging.CUSTOMER_TOTALS),
    CustomerIdColumn(merging.CUSTOMER_METRICS),
    CustomerIdColumn(history.CUSTOMER_RECORDS),
    CustomerIdColumn(history.CUSTOMER_HISTORY),
    CustomerIdColumn(marts.CUSTOMER_SCORES),
    CustomerIdColumn(marts.SEGMENT_SNAPSHOTS),
    CustomerIdColumn(marts.STANDARD_FEATURES),
    CustomerIdColumn(marts.SUGGESTIONS),
    CustomerIdColumn(hygiene.DROPPED_LINES),
    CustomerIdColumn(hygiene.CHANGED_VALUES, "old_value"),
    CustomerIdColumn(feed_jobs.WINBACK_ALERTS),
    CustomerIdColumn(line_jobs.MONTHLY_CUSTOMERS),
    CustomerIdColumn(line_jobs.LIVE_TOTALS),
    CustomerIdColumn(cluster_tracking.MEMBERS),
)


class ErasureIncompleteError(RuntimeError):
    """Raised when erased ids are gone from the tables but remain in the files at `paths`."""

    def __init__(self, paths: list[str]) -> None:
        super().__init__(
            f"erased ids remain in {len(paths)} places; remove them and run again"
        )
        self.paths = paths


def _scan_ids_on_disk(store: Store) -> DataFrame:
    """Return the ids in every fully written file in the store, active or not, with its `path`."""
    spark = store.spark
    root = Folder(store.spark, store.root)
    id_dfs = [
        create_small_dataframe(spark, [], build_schema(customer_id=STRING, path=STRING))
    ]
    for table, column, _ in CUSTOMER_ID_COLUMNS:
        if root.has(table.name):
            reader = spark.read.schema(f"{column} string").option(
                "recursiveFileLookup", True
            )
            df = reader.parquet(f"{store.root}/{table.name}")
            id_dfs.append(
                df.selectExpr(column, "substring_index(_metadata.file_path, '/', -4)")
            )
    if Folder(spark, lists_dir := f"{store.root}/{marts.LISTS}").names():
        df = spark.read.options(multiLine=True, **CSV_OPTIONS).csv(lists_dir)
        path_expr = "url_decode(replace(substring_index(_metadata.file_path, '/', -3), '+', '%2B'))"
        id_dfs.append(df.selectExpr(KEY, path_expr))
    return reduce(DataFrame.union, id_dfs)


def _find_erased_ids(
    store: Store, feed: DataFrame, ids_on_disk: DataFrame
) -> DataFrame:
    """Return ids whose latest message is an erasure, including their whitespace and case variants."""
    erased_ids = deduplicate_by_key(feed, KEY).filter("erased").select(KEY)
    id_mapping = with_registered_id(
        ids_on_disk.select(KEY).distinct(), store.require(tables.CUSTOMERS)
    )
    variants = id_mapping.join(
        erased_ids.toDF("registered_id"), "registered_id"
    ).select(KEY)
    return materialize(erased_ids.union(variants).distinct())


def _build_erasure_change(
    store: Store, target: CustomerIdColumn, ids: DataFrame
) -> Change:
    if not target.detach:
        return merging.remove(
            store, target.table, ids.toDF(target.column), target.column
        )
    matched = join_dimension(store.read_located(target.table), ids, KEY, sparse=True)
    detached = materialize(matched.withColumn(KEY, lit(None).cast(STRING)))
    return merging.upsert(store, target.table, detached)


def pending_removals(store: Store) -> list[str]:
    """List the files and folders still pending removal, relative to the store's root."""
    root = Folder(store.spark, store.root)
    return sorted(
        path for (path,) in store.read(PENDING_REMOVALS).collect() if root.has(path)
    )


def erase_customers(store: Store, feed: DataFrame) -> None:
    """Erase the customers whose latest message in `feed` is an erasure, in one commit.

    Customer-level rows are deleted from both batch and streaming tables. Transaction lines are kept
    with a null customer id, so sales totals are unchanged. Earlier versions written by this `store`
    are purged. Raises `ErasureIncompleteError` listing any other file that still contains an id
    erased by this or an earlier call, such as an old version, an e-mail list or a failed write.
    """
    ids_on_disk = _scan_ids_on_disk(store)
    ids = _find_erased_ids(store, feed, ids_on_disk)
    matched_files = (
        join_dimension(ids_on_disk, ids, KEY, spread_by=["path"], sparse=True)
        .select("path")
        .distinct()
    )
    paths_to_remove = {path for (path,) in matched_files.collect()}
    table_names = {path.partition("/")[0] for path in paths_to_remove}
    targets = [
        target
        for target in CUSTOMER_ID_COLUMNS
        if target.table.name in table_names and store.layout(target.table)
    ]
    changes = [_build_erasure_change(store, target, ids) for target in targets]
    if CustomerIdColumn(cluster_tracking.MEMBERS) in targets:
        changes.append(cluster_tracking.remove_customers_from_centroids(store, ids))

    if not ids.isEmpty():
        paths_to_remove.update(
            *(store.unfinished(target.table) for target in CUSTOMER_ID_COLUMNS)
        )
    path_rows = [(path,) for path in paths_to_remove.union(pending_removals(store))]
    pending_df = create_small_dataframe(store.spark, path_rows, PENDING_REMOVALS.schema)
    store.commit(*changes, PENDING_REMOVALS.replace(pending_df))
    store.purge()
    if remaining_paths := pending_removals(store):
        raise ErasureIncompleteError(
            [f"{store.root}/{path}" for path in remaining_paths]
        )
