"""Point-in-time snapshots of scores and segments, and customer migration between segments."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, when

from tillscope.functions.numbers import share
from tillscope.operators import rfm
from tillscope.operators.joins import (
    prevent_oversized_broadcast,
    estimate_num_partitions,
)
from tillscope.operators.scoring import with_scores_by_group
from tillscope.operators.segments import STANDARD_RULES, SegmentRule, with_segments
from tillscope.sources.schemas import (
    DATE,
    DECIMAL_28_2,
    INT,
    LONG,
    STRING,
    build_schema,
)
from tillscope.sources.scratch import materialize

NEWCOMER_SEGMENT = "Not Yet Buying"

SNAPSHOTS_SCHEMA = build_schema(
    customer_id=STRING,
    as_of=DATE,
    recency_days=INT,
    frequency=LONG,
    monetary=DECIMAL_28_2,
    r_score=INT,
    f_score=INT,
    m_score=INT,
    segment=STRING,
)


def quarter_starts(start_date: date, end_date: date) -> list[date]:
    """Return the quarter start dates between `start_date` and `end_date`, inclusive."""
    years = range(start_date.year, end_date.year + 1)
    candidates = (date(year, month, 1) for year in years for month in (1, 4, 7, 10))
    return [
        candidate for candidate in candidates if start_date <= candidate <= end_date
    ]


def segment_snapshots(
    lines: DataFrame,
    customers: DataFrame,
    dates: Collection[date],
    rules: Sequence[SegmentRule] = STANDARD_RULES,
) -> DataFrame:
    """Return a `SNAPSHOTS_SCHEMA` row per as-of date and buyer, using strictly earlier lines.

    Lines are scanned once regardless of the number of dates: each is aggregated into the first
    snapshot that includes it, and those totals are carried forward to later snapshots.
    """
    snapshot_dates = sorted(set(dates))
    line_date = col("transaction_date")
    first_snapshot_index = coalesce(
        *[
            when(line_date < as_of, index)
            for index, as_of in enumerate(snapshot_dates, 1)
        ]
    )
    eligible_lines = lines.filter(line_date < snapshot_dates[-1]).withColumn(
        "first_seen", first_snapshot_index
    )
    period_totals = rfm.customer_totals(eligible_lines, by=["first_seen"])
    # Size partitions for the exploded totals, which can then be aggregated without another shuffle.
    num_partitions = estimate_num_partitions(
        lines.sparkSession, customers.count() * len(snapshot_dates)
    )
    customer_ids = prevent_oversized_broadcast(
        customers.select("customer_id"), "customer_id"
    )
    registered_totals = period_totals.repartition(num_partitions, "customer_id").join(
        customer_ids, "customer_id"
    )
    applicable_dates = F.slice(
        lit(snapshot_dates), col("first_seen"), len(snapshot_dates)
    )
    totals = rfm.combine_totals(
        registered_totals.withColumn("as_of", explode(applicable_dates)), by=["as_of"]
    )
    buyers = rfm.with_features(totals, col("as_of")).select(
        "customer_id", "as_of", *rfm.MEASURES
    )
    return with_segments(with_scores_by_group(materialize(buyers), "as_of"), rules)


def segment_sizes(snapshots: DataFrame) -> DataFrame:
    """Return the customer count and revenue to date per as-of date and segment."""
    return snapshots.groupBy("as_of", "segment").agg(
        count("*").alias("customers"), F.sum("monetary").alias("total_revenue")
    )


def compute_segment_migration(
    snapshots: DataFrame, from_date: date, to_date: date
) -> DataFrame:
    """Count customers at `to_date` by segment transition, with their spend since `from_date`."""

    def select_snapshot(as_of: date, prefix: str) -> DataFrame:
        return snapshots.filter(col("as_of") == as_of).select(
            "customer_id",
            col("segment").alias(f"{prefix}_segment"),
            col("monetary").alias(f"{prefix}_monetary"),
        )

    joined = select_snapshot(to_date, "to").join(
        select_snapshot(from_date, "from"), "customer_id", "left"
    )
    transitions = (
        joined.fillna({"from_segment": NEWCOMER_SEGMENT, "from_monetary": 0})
        .groupBy("from_segment", "to_segment")
        .agg(
            count("*").alias("customers"),
            F.sum(col("to_monetary") - col("from_monetary")).alias("revenue_gained"),
        )
    )
    from_segment_size = F.sum("customers").over(Window.partitionBy("from_segment"))
    return transitions.withColumn(
        "share_of_from", share("customers", from_segment_size)
    )
