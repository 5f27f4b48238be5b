"""Exact row positions and running totals over groups too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tillscope.session import get_shuffle_partitions
from tillscope.sources.scratch import materialize


def descending_order(measure: str, key: str) -> list[Column]:
    """Return the standard ranking order: `measure` descending, then `key` with nulls first."""
    return [desc(measure), asc(key)]


def customer_value_order() -> list[Column]:
    """Return the sort order that ranks customers by descending monetary value."""
    return descending_order("monetary", "customer_id")


def top_n(rows: DataFrame, order: Sequence[Column], count: int) -> DataFrame:
    """Return the top `count` rows with a 1-based `place`. The limit applies before the window."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(count).select(row_number.alias("place"), "*")


def with_preceding_aggregates_in_window(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute `with_preceding_aggregates` with a single window, for groups that fit in one task."""
    window = (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return rows.withColumns(
        {
            name: coalesce(F.sum(value).over(window), lit(0))
            for name, value in sums.items()
        }
        | {name: F.max(value).over(window) for name, value in (maxima or {}).items()}
    )


def with_preceding_aggregates(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima within each `by` group, excluding the current row.

    Rows are range-partitioned evenly regardless of group skew, and the window runs on each
    partition independently. Groups that span partitions are then combined with their aggregates
    from earlier partitions. `order` must be unique within a group.
    """
    maxima = maxima or {}
    agg_names = [*sums, *maxima]
    range_partitioned = rows.repartitionByRange(*by, *order).withColumn(
        "slice", spark_partition_id()
    )
    # Otherwise the window would hash-partition on `slice`, sending several ranges to some tasks.
    partitioned = range_partitioned.repartitionById(
        get_shuffle_partitions(rows.sparkSession), "slice"
    )
    # Range boundaries are resampled on every run, so materialize the partitions before reuse.
    local_aggs = materialize(
        with_preceding_aggregates_in_window(
            partitioned, ["slice", *by], order, sums, maxima
        )
    )

    partition_aggs = local_aggs.groupBy("slice", *by).agg(
        *[F.sum(value).alias(name) for name, value in sums.items()],
        *[F.max(value).alias(name) for name, value in maxima.items()],
    )
    preceding_aggs = with_preceding_aggregates_in_window(
        partition_aggs,
        by,
        ["slice"],
        sums={"earlier_slices": lit(1)} | {name: col(name) for name in sums},
        maxima={name: col(name) for name in maxima},
    )
    # Only a partition's first group can start earlier, so at most one row per partition remains.
    join_key = struct("slice", *by).alias("part")
    carryover = preceding_aggs.filter("earlier_slices > 0").select(
        join_key, struct(agg_names).alias("carry")
    )

    joined = local_aggs.select("*", join_key).join(broadcast(carryover), "part", "left")
    return joined.withColumns(
        {name: col(name) + coalesce(f"carry.{name}", lit(0)) for name in sums}
        | {name: greatest(name, f"carry.{name}") for name in maxima}
    ).select(*rows.columns, *agg_names)


def with_position(
    rows: DataFrame, order: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add `pos`, the exact 0-based row number in the whole table or within each `by` group.

    After one distributed sort, each partition numbers its own rows and offsets them by the row
    counts of the preceding partitions. `order` must be unique within a group.
    """
    sorted_rows = rows.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    id_columns = {
        "slice": spark_partition_id(),
        "serial": monotonically_increasing_id(),
    }
    numbered = materialize(sorted_rows.withColumns(id_columns))

    partition_stats = numbered.groupBy("slice", *by).agg(
        F.count("*").alias("size"), F.min("serial").alias("start")
    )
    join_key = struct("slice", *by).alias("part")
    offsets = with_preceding_aggregates_in_window(
        partition_stats, by, ["slice"], {"before": col("size")}
    ).select(join_key, (col("before") - col("start")).alias("shift"))
    # Broadcast ungrouped offsets (one per partition). Otherwise let Spark choose by measured size.
    offsets = materialize(offsets) if by else broadcast(offsets)
    joined = numbered.select("*", join_key).join(offsets, "part")
    return joined.select(*rows.columns, (col("serial") + col("shift")).alias("pos"))
