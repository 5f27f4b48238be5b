"""Measure customer feature drift between two populations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, expr, lit, ln, try_divide

from tillscope.functions.frames import create_small_dataframe, union_with_label
from tillscope.operators.ranking import with_preceding_aggregates
from tillscope.operators.rfm import FEATURES
from tillscope.operators.scoring import SCORE_LEVELS
from tillscope.sources.schemas import DECIMAL_28_2, STRING, build_schema
from tillscope.sources.scratch import materialize

DATASET_LABELS = ("baseline", "current")
# Added to every bin's count to avoid log(0) on empty bins.
SMOOTHING = 0.5


def _value_counts(
    baseline: DataFrame, current: DataFrame, features: Sequence[str]
) -> DataFrame:
    decimals = [col(name).cast(DECIMAL_28_2) for name in features]
    combined = union_with_label(
        {"baseline": baseline.select(decimals), "current": current.select(decimals)},
        "side",
    )
    values = combined.unpivot("side", list(features), "feature", "value").dropna(
        subset="value"
    )
    counts = [count_if(col("side") == label).alias(label) for label in DATASET_LABELS]
    return materialize(values.groupBy("feature", "value").agg(*counts))


def _psi_term(*counts: Column) -> Column:
    """Compute a bin's population stability index term from its baseline and current `counts`."""
    baseline_share, current_share = (
        (count + SMOOTHING) / (col(f"{label}_customers") + SCORE_LEVELS * SMOOTHING)
        for label, count in zip(DATASET_LABELS, counts, strict=True)
    )
    return (current_share - baseline_share) * ln(current_share / baseline_share)


def compute_feature_drift(
    baseline: DataFrame, current: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute `ks_distance`, `psi` and each dataset's customer count and mean, per feature.

    The Kolmogorov-Smirnov distance is the maximum difference between the two CDFs. The population
    stability index compares the datasets' shares in each baseline quintile; above about 0.2, cut
    points and models are usually refitted. Both metrics are exact, come from one distributed
    running count over the distinct values, and are null if either dataset is empty.
    """
    counts = _value_counts(baseline, current, features)
    sizes = [F.sum(label).alias(f"{label}_customers") for label in DATASET_LABELS]
    sums = {
        label: F.sum(col("value") * col(label)).cast("double")
        for label in DATASET_LABELS
    }
    means = [
        try_divide(sums[label], F.sum(label)).alias(f"{label}_mean")
        for label in DATASET_LABELS
    ]
    totals = materialize(counts.groupBy("feature").agg(*sizes, *means))

    running_counts = {f"{label}_below": col(label) for label in DATASET_LABELS}
    non_empty_totals = broadcast(
        totals.filter("least(baseline_customers, current_customers) > 0")
    )
    ranked = with_preceding_aggregates(
        counts, ["feature"], ["value"], running_counts
    ).join(non_empty_totals, "feature")
    baseline_cdf, current_cdf = (
        expr(f"({label}_below + {label}) / {label}_customers")
        for label in DATASET_LABELS
    )
    quintile = expr(
        f"least({SCORE_LEVELS} * baseline_below div baseline_customers, {SCORE_LEVELS - 1})"
    )
    group_cols = ["feature", "baseline_customers", "current_customers"]
    bins = ranked.groupBy(*group_cols, quintile).agg(
        F.max(F.abs(baseline_cdf - current_cdf)).alias("gap"),
        _psi_term(*map(F.sum, DATASET_LABELS)).alias("term"),
    )
    empty_bins_psi = (SCORE_LEVELS - F.count("*")) * _psi_term(lit(0), lit(0))
    distances = bins.groupBy(group_cols).agg(
        F.max("gap").alias("ks_distance"), (F.sum("term") + empty_bins_psi).alias("psi")
    )

    feature_names = create_small_dataframe(
        baseline.sparkSession, zip(features), build_schema(feature=STRING)
    )
    drift_metrics = totals.join(distances, group_cols, "left")
    return feature_names.join(drift_metrics, "feature", "left").fillna(
        0, group_cols[1:]
    )
