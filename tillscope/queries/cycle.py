"""Dates of the standard reporting cycle and the base customer tables shared by most analyses."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import changes, rfm
from tillscope.operators.segments import segment_customers
from tillscope.plans.loading import seed
from tillscope.sources import scratch
from tillscope.sources.dataset import Dataset
from tillscope.sources.store import Store

# The day after the last date in the stored tables, and the day after the month the feeds cover.
AS_OF = date(2025, 1, 1)
REFRESHED_AS_OF = date(2025, 2, 1)


def compute_metrics(data: Dataset) -> DataFrame:
    """Compute each buyer's RFM metrics as of `AS_OF`."""
    return rfm.rfm_metrics(data.transactions, data.customers, AS_OF)


def buyers(data: Dataset, columns: Sequence[str] = rfm.MEASURES) -> DataFrame:
    """Materialize the buyers who can be scored as of `AS_OF`, with only their id and `columns`."""
    return rfm.materialize_scorable(
        compute_metrics(data).select("customer_id", *columns)
    )


def segment_buyers(data: Dataset, columns: Sequence[str] = rfm.MEASURES) -> DataFrame:
    """Return `buyers` with their scores and standard segment."""
    return segment_customers(buyers(data, columns))


def compute_refreshed_metrics(data: Dataset) -> DataFrame:
    """Apply both feeds and compute metrics as of `REFRESHED_AS_OF`, dropping null-recency rows."""
    lines = changes.apply_transaction_feed(data.transactions, data.transaction_feed)
    customers = changes.apply_customer_feed(data.customers, data.customer_feed)
    return rfm.rfm_metrics(lines, customers, REFRESHED_AS_OF).dropna(
        subset="recency_days"
    )


def trial_store(spark: SparkSession, **retail_tables: DataFrame) -> Store:
    """Create a store in scratch space, seeded with any retail tables passed by name."""
    store = Store(spark, scratch.new_path(spark, "store"))
    if retail_tables:
        seed(store, **retail_tables)
    return store
