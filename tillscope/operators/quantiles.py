"""Distributed exact quantiles that never collect a column on a single node.

The quantile at fraction `q` of `n` values is the i-th smallest, where `i` is `q * n` rounded up.
Spark's `percentile_disc` gives the same result, but holds every distinct value in a single buffer.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillscope.functions.numbers import double_sql
from tillscope.operators.ranking import with_preceding_aggregates_in_window

# Log-scale bins per factor of e in the first pass. A few thousand bins cover any amount.
LOG_BINS = 64
# Later passes split each bin that contains a quantile into this many equal-width bins.
LINEAR_BINS = 4096

_COARSE_BIN = f"floor(signum(value) * log1p(abs(value)) * {LOG_BINS})"


class _QuantileSearch(NamedTuple):
    """Search state for the `rank`-th smallest value of `measure` between `low` and `high`."""

    measure: str
    low: float
    high: float
    rank: int

    def narrowed(self, bins: Sequence[Row]) -> _QuantileSearch:
        rank = self.rank
        for bin_row in bins:
            if bin_row.measure == self.measure and self.low <= bin_row.low <= self.high:
                if rank <= bin_row.rows:
                    return _QuantileSearch(
                        self.measure, bin_row.low, bin_row.high, rank
                    )
                rank -= bin_row.rows
        return self


def _unpivot_measures(
    rows: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    doubles = rows.select(*by, *[col(name).cast("double") for name in measures])
    return doubles.unpivot(list(by), list(measures), "measure", "value").dropna(
        subset="value"
    )


def _collect_histogram(values: DataFrame, bin_sql: str) -> list[Row]:
    binned = values.withColumn("bin", expr(bin_sql)).dropna(subset="bin")
    bins = binned.groupBy("measure", "bin").agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count("*").alias("rows"),
    )
    return sorted(bins.collect(), key=lambda bin_row: bin_row.low)


def _refined_bin_sql(searches: Sequence[_QuantileSearch]) -> str:
    cases = []
    for index, search in enumerate(searches):
        low = double_sql(search.low)
        high = double_sql(search.high)
        cases.append(
            f"WHEN value BETWEEN {low} AND {high} AND measure = '{search.measure}'"
            f" THEN {index * (LINEAR_BINS + 1)} + width_bucket(value, {low}, {high}, {LINEAR_BINS})"
        )
    return f"CASE {' '.join(cases)} END"


def exact_quantiles(
    rows: DataFrame, measures: Sequence[str], fractions: Sequence[Fraction]
) -> dict[str, list[float]]:
    """Return the exact quantiles of each measure, or an empty list if it has no values.

    A histogram locates the bin containing each quantile, and only that bin is refined until it
    contains a single distinct value. Two passes usually suffice. The data is never sorted, and
    tasks emit only per-bin aggregates.
    """
    values = _unpivot_measures(rows, measures)
    bins = _collect_histogram(values, _COARSE_BIN)
    counts = {
        name: sum(bin_row.rows for bin_row in bins if bin_row.measure == name)
        for name in measures
    }
    searches = [
        _QuantileSearch(
            name, -math.inf, math.inf, math.ceil(fraction * count)
        ).narrowed(bins)
        for name, count in counts.items()
        for fraction in fractions
        if count
    ]
    while unresolved := [search for search in searches if search.low < search.high]:
        bins = _collect_histogram(values, _refined_bin_sql(unresolved))
        searches = [search.narrowed(bins) for search in searches]
    return {
        name: [search.low for search in searches if search.measure == name]
        for name in measures
    }


def exact_quantiles_by(
    rows: DataFrame,
    group_col: str,
    measures: Sequence[str],
    fractions: Sequence[Fraction],
) -> DataFrame:
    """Return a `<measure>_quantiles` array for each measure, per non-null `group_col` value.

    Runs the histogram search in DataFrames so that it scales to any number of groups of any size.
    One window runs over a group's bins and another over the distinct values of a selected bin. For
    days, counts and cents, both windows stay small regardless of the group's row count.
    """
    group_keys = [group_col, "measure"]
    value_counts = (
        _unpivot_measures(rows, measures, [group_col])
        .groupBy(*group_keys, "value")
        .count()
    )
    binned = value_counts.withColumn("bin", expr(_COARSE_BIN))
    bins = binned.groupBy(*group_keys, "bin").agg(F.sum("count").alias("in_bin"))
    bin_offsets = with_preceding_aggregates_in_window(
        bins, group_keys, ["bin"], {"before_bin": col("in_bin")}
    )
    bin_stats = bin_offsets.withColumn(
        "size", F.sum("in_bin").over(Window.partitionBy(group_keys))
    )

    def below_rank_sql(count_sql: str, fraction: Fraction) -> str:
        return f"({count_sql}) * {fraction.denominator} < size * {fraction.numerator}"

    contains_quantile = " OR ".join(
        f"{below_rank_sql('before_bin', q)} AND NOT {below_rank_sql('before_bin + in_bin', q)}"
        for q in fractions
    )
    candidates = binned.join(bin_stats.filter(contains_quantile), [*group_keys, "bin"])
    ranked = with_preceding_aggregates_in_window(
        candidates, [*group_keys, "bin"], ["value"], {"below": col("count")}
    )

    def quantile_array_sql(name: str) -> str:
        quantile_exprs = [
            f"max(value) FILTER (WHERE measure = '{name}' AND {below_rank_sql('before_bin + below', q)})"
            for q in fractions
        ]
        return f"array({', '.join(quantile_exprs)}) AS {name}_quantiles"

    return ranked.groupBy(group_col).agg(
        *[expr(quantile_array_sql(name)) for name in measures]
    )
