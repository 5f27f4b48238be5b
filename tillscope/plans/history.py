"""Customer history as a type 2 slowly changing dimension (SCD), maintained from the customer feed.

A late-arriving message can fall between two identical records, turning the second into a change.
The history table alone is therefore not enough for incremental updates, so its source records are
stored as well.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when

from tillscope.operators.changes import MESSAGE_ORDER
from tillscope.operators.joins import join_dimension, semi_join
from tillscope.operators.ranking import with_position, with_preceding_aggregates
from tillscope.plans.merging import remove
from tillscope.sources import schemas
from tillscope.sources.schemas import INT, LONG, TIMESTAMP_NTZ, build_schema
from tillscope.sources.scratch import materialize
from tillscope.sources.store import Store, Table

KEY, *ATTRIBUTES = schemas.CUSTOMERS.names

# Each customer's latest erasure (a tombstone) and the latest record per timestamp since then.
CUSTOMER_RECORDS = Table("customer_records", schemas.CUSTOMER_FEED)
CUSTOMER_HISTORY = Table(
    "customer_history",
    build_schema(
        schemas.CUSTOMERS, version=INT, valid_from=TIMESTAMP_NTZ, valid_to=TIMESTAMP_NTZ
    ),
)


def _deduplicate_versions(records: DataFrame) -> DataFrame:
    sort_key = struct(*MESSAGE_ORDER)
    latest_erasures = materialize(
        records.filter("erased").groupBy(KEY).agg(F.max(sort_key).alias("erasure"))
    )
    with_erasure = join_dimension(records, latest_erasures, KEY, "left")
    since_erasure = with_erasure.filter(
        isnull("erasure") | (sort_key >= col("erasure"))
    )
    masked_attributes = [
        when(~col("erased"), col(name)).alias(name) for name in ATTRIBUTES
    ]
    by_timestamp = since_erasure.groupBy(KEY, "sent_at", "erased")
    latest = by_timestamp.agg(
        F.max(struct("message_id", *masked_attributes)).alias("last")
    )
    return latest.select(KEY, "sent_at", "erased", "last.*")


def _versions(records: DataFrame) -> DataFrame:
    state = struct(*ATTRIBUTES)
    previous = {"previous": struct("sent_at", state.alias("state"))}
    with_previous = with_preceding_aggregates(
        records.filter("NOT erased"), [KEY], ["sent_at"], {}, previous
    )
    changes = with_previous.filter(~state.eqNullSafe(col("previous.state")))
    numbered = with_position(
        changes.select(KEY, *ATTRIBUTES, "sent_at"), ["sent_at"], [KEY]
    )
    next_versions = numbered.selectExpr(KEY, "pos - 1 AS pos", "sent_at AS valid_to")
    return numbered.join(next_versions, [KEY, "pos"], "left").selectExpr(
        KEY, *ATTRIBUTES, "int(pos + 1) AS version", "sent_at AS valid_from", "valid_to"
    )


def initialize_history(store: Store, customers: DataFrame) -> None:
    """Reset the history to one version per registered customer, with an unbounded validity period."""
    null_timestamp = lit(None).cast(TIMESTAMP_NTZ)
    message_defaults = {
        "message_id": lit(None).cast(LONG),
        "sent_at": null_timestamp,
        "erased": lit(False),
    }
    initial_version = {
        "version": lit(1),
        "valid_from": null_timestamp,
        "valid_to": null_timestamp,
    }
    store.commit(
        CUSTOMER_RECORDS.replace(customers.withColumns(message_defaults)),
        CUSTOMER_HISTORY.replace(customers.withColumns(initial_version)),
    )


def merge_history(store: Store, feed: DataFrame) -> None:
    """Rebuild the history of the customers in `feed`, handling duplicate and out-of-order messages.

    An erasure drops all earlier versions. Messages with the same timestamp are deduplicated to the
    last one, and a message that changes no attribute creates no version.
    """
    existing = semi_join(store.require(CUSTOMER_RECORDS), feed, KEY)
    records = materialize(
        _deduplicate_versions(
            feed.select(CUSTOMER_RECORDS.schema.names).unionByName(existing)
        )
    )
    store.commit(
        remove(store, CUSTOMER_RECORDS, feed, KEY, adding=records),
        remove(store, CUSTOMER_HISTORY, feed, KEY, adding=_versions(records)),
    )


def get_customers_as_of(store: Store, as_of: datetime) -> DataFrame:
    """Return the customer dimension as of a UTC timestamp, excluding customers erased since."""
    timestamp = lit(as_of.isoformat()).cast(TIMESTAMP_NTZ)
    has_started = isnull("valid_from") | (col("valid_from") <= timestamp)
    not_expired = isnull("valid_to") | (timestamp < col("valid_to"))
    return (
        store.require(CUSTOMER_HISTORY)
        .filter(has_started & not_expired)
        .select(KEY, *ATTRIBUTES)
    )
