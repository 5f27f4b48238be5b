"""Streaming jobs for transaction lines that arrive exactly once, possibly out of order."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from tillscope.functions.frames import sum_across_tables
from tillscope.functions.lines import month_label, sale_revenue
from tillscope.operators import reports, rfm
from tillscope.operators.joins import semi_join
from tillscope.plans.merging import put
from tillscope.sources import schemas
from tillscope.sources.schemas import STRING, build_schema
from tillscope.sources.scratch import materialize
from tillscope.sources.store import Store, Table
from tillscope.streaming.runner import Changes, build_idempotent_writer, filter_new_rows

MONTHLY_TREND = Table("monthly_trend", reports.MONTHLY_TREND_SCHEMA)
MONTHLY_CUSTOMERS = Table(
    "monthly_customers",
    build_schema(customer_id=STRING, month=STRING),
    "coalesce(month, 'undated')",
    rebalance=True,
)

LIVE_TOTALS = Table("live_customer_totals", schemas.CUSTOMER_TOTALS)


def track_monthly_trend(lines: DataFrame, store: Store) -> DataStreamWriter:
    """Incrementally update `MONTHLY_TREND` to match `reports.monthly_trend` over all lines so far.

    Exact distinct customer counts require tracking the customers already seen in each month. This
    state is stored in `MONTHLY_CUSTOMERS`.
    """

    def build_changes(batch: DataFrame) -> Changes:
        lines_with_month = batch.withColumn("month", month_label("transaction_date"))
        customer_months = lines_with_month.select("customer_id", "month").dropna(
            subset="customer_id"
        )
        new_customer_months = filter_new_rows(
            store, MONTHLY_CUSTOMERS, customer_months, customer_months.columns
        )
        (staged_customers,) = store.stage(MONTHLY_CUSTOMERS.append(new_customer_months))
        partial_totals = [
            store.read(MONTHLY_TREND),
            store.preview(staged_customers).withColumn("active_customers", lit(1)),
            lines_with_month.withColumns(
                {"transactions": lit(1), "net_revenue": sale_revenue()}
            ),
        ]
        trend = sum_across_tables(
            partial_totals,
            ["month"],
            ["active_customers", "transactions", "net_revenue"],
        )
        return [
            staged_customers,
            MONTHLY_TREND.replace(reports.with_avg_transaction_value(trend)),
        ]

    return build_idempotent_writer(
        lines.select(*rfm.LINE_COLUMNS), store, "track_monthly_trend", build_changes
    )


def track_customer_totals(lines: DataFrame, store: Store) -> DataStreamWriter:
    """Incrementally update per-customer totals in `LIVE_TOTALS`; see `live_metrics`.

    The table is the job's only state, so no customer ids are stored in checkpoints, where data
    erasure could not remove them. Each batch upserts the rows for the customers it contains.
    """

    def build_changes(batch: DataFrame) -> Changes:
        batch_totals = materialize(
            rfm.customer_totals(batch.dropna(subset="customer_id"))
        )
        partial_totals = semi_join(
            store.read(LIVE_TOTALS), batch_totals, "customer_id"
        ).unionByName(batch_totals)
        return [
            put(store, LIVE_TOTALS, materialize(rfm.combine_totals(partial_totals)))
        ]

    return build_idempotent_writer(
        lines.select(*rfm.LINE_COLUMNS), store, "track_customer_totals", build_changes
    )


def live_metrics(store: Store, customers: DataFrame, as_of: date) -> DataFrame:
    """Return `rfm.rfm_metrics` over all lines streamed so far, for any as-of date."""
    return rfm.metrics_from_totals(store.read(LIVE_TOTALS), customers, as_of)
