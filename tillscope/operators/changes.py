"""Apply change feed messages to keyed tables.

Messages for a key are ordered by `sent_at`, then `message_id`, never by arrival. Replaying a feed,
or receiving it in batches in any order, therefore produces the same table.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, lit, max_by, min_by, struct

from tillscope.operators import rfm
from tillscope.operators.joins import (
    StagedTable,
    fits_broadcast,
    join_dimension,
    semi_join,
    anti_join,
)
from tillscope.sources.scratch import materialize

MESSAGE_ORDER = ("sent_at", "message_id")


def deduplicate_by_key(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str] = MESSAGE_ORDER,
    earliest: bool = False,
) -> DataFrame:
    """Keep the latest (or earliest) row per key, using partial aggregation before the shuffle."""
    agg_func = min_by if earliest else max_by
    fields = struct([name for name in rows.columns if name != key])
    deduplicated = rows.groupBy(key).agg(
        agg_func(fields, struct(*order_by)).alias("winner")
    )
    return deduplicated.select(key, "winner.*")


def upsert_rows(
    rows: DataFrame, updates: DataFrame, key: str, matched_keys: DataFrame | None = None
) -> DataFrame:
    """Upsert `updates` into `rows` by `key`.

    If the keys present in both are already known, pass them as `matched_keys` for a smaller join.
    """
    unchanged = anti_join(rows, updates if matched_keys is None else matched_keys, key)
    return unchanged.unionByName(updates.select(rows.columns))


def apply_transaction_feed(lines: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert the latest message for each transaction into the fact table."""
    key = "transaction_id"
    latest = deduplicate_by_key(feed, key)
    if fits_broadcast(latest.select(key)):
        return upsert_rows(lines, latest, key)
    # Most messages are inserts, so the matched keys may still be small enough to broadcast.
    matched_keys = materialize(semi_join(lines.select(key), feed, key))
    return upsert_rows(lines, latest, key, matched_keys)


def apply_customer_feed(customers: DataFrame, feed: DataFrame) -> DataFrame:
    """Apply customer upserts and deletes. An upsert after a delete restores the row."""
    existing = customers.withColumn("erased", lit(False))
    merged = upsert_rows(
        existing, deduplicate_by_key(feed, "customer_id"), "customer_id"
    )
    return merged.filter(~col("erased")).drop("erased")


def compute_changed_totals(
    totals: DataFrame, lines: DataFrame, replaced: DataFrame, updates: DataFrame
) -> DataFrame:
    """Incrementally compute `rfm.customer_totals` for only the customers affected by `updates`.

    `totals` aggregates `lines`, and `replaced` holds the lines superseded by `updates`. Updates are
    added and replaced lines subtracted. Min and max dates cannot be subtracted, so `lines` is
    rescanned if a replaced line falls on a customer's first or last purchase date. Customers with
    no remaining lines get zero totals.
    """
    key = "customer_id"
    required_cols = ["transaction_id", *rfm.LINE_COLUMNS]
    replaced, added = (
        df.select(required_cols).dropna(subset=key) for df in (replaced, updates)
    )
    replaced_totals = rfm.customer_totals(replaced)
    saved_totals = materialize(
        semi_join(totals.select(replaced_totals.columns), replaced.union(added), key)
    )
    on_boundary_date = (
        "lost.first_purchase_date = saved.first_purchase_date"
        " OR lost.last_purchase_date = saved.last_purchase_date"
    )
    joined = replaced_totals.alias("lost").join(saved_totals.alias("saved"), key)
    recompute_ids = StagedTable(joined.filter(on_boundary_date).select(key))

    retractions = replaced_totals.select(
        key, *[(-col(name)).alias(name) for name in rfm.ADDITIVE_COLUMNS]
    )
    base_totals = saved_totals.unionByName(retractions, allowMissingColumns=True)
    if recompute_ids.count:
        zeroed = recompute_ids.rows.withColumns(
            dict.fromkeys(rfm.ADDITIVE_COLUMNS, lit(0))
        )
        base_totals = base_totals.join(zeroed, key, "left_anti").unionByName(
            zeroed, allowMissingColumns=True
        )
        # Avoid an anti join: Spark would push it below the lookup and shuffle all customers' lines.
        tombstones = replaced.select("transaction_id", lit(True).alias("gone"))
        customer_lines = join_dimension(
            lines.select(required_cols), recompute_ids.rows, key, sparse=True
        )
        history = customer_lines.join(tombstones, required_cols[0], "left")
        added = added.union(history.filter(col("gone").isNull()).select(required_cols))
    return materialize(
        rfm.combine_totals(base_totals.unionByName(rfm.customer_totals(added)))
    )


def update_metrics(
    metrics: DataFrame,
    totals: DataFrame,
    customers: DataFrame,
    affected: DataFrame,
    as_of: date,
) -> DataFrame:
    """Recompute `metrics` for the `affected` customers and refresh only recency for the rest."""
    key = "customer_id"
    staged_ids = StagedTable(
        affected.select(key).distinct(), measure=f"octet_length({key})"
    )
    affected_ids = staged_ids.for_join(extra_bytes=staged_ids.total)
    affected_totals, affected_customers = (
        df.join(affected_ids, key, "left_semi") for df in (totals, customers)
    )
    refreshed = metrics.withColumn(
        "recency_days", datediff(lit(as_of), "last_purchase_date")
    )
    recomputed = rfm.metrics_from_totals(affected_totals, affected_customers, as_of)
    return refreshed.join(affected_ids, key, "left_anti").unionByName(recomputed)
