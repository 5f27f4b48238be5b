"""Profile and scale customer features for clustering and model training."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
)

from tillscope.functions.centroids import FeatureScaler
from tillscope.functions.numbers import mean
from tillscope.operators.rfm import FEATURES, MEASURES
from tillscope.sources.schemas import STRING, DECIMAL_28_3, build_schema

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
NORMALIZED_COLUMNS = ("r_norm", "f_norm", "m_norm")
Z_SCORE_COLUMNS = (
    "recency_z",
    "frequency_z",
    "monetary_z",
    "order_value_z",
    "return_rate_z",
)

# Constant advice columns appended to every row of the feature profile.
PROFILE_ADVICE = {"use_in_ml": "Yes", "notes": "Normalise before model training"}

FEATURE_PROFILE_SCHEMA = build_schema(
    feature=STRING,
    **dict.fromkeys(("mean", "std_dev", "min", "max"), DECIMAL_28_3),
    **dict.fromkeys(PROFILE_ADVICE, STRING),
)


def _compute_statistics(
    customers: DataFrame, features: Sequence[str], *agg_funcs: str
) -> np.ndarray:
    """Return one row per SQL aggregate and one column per feature, all zeros for empty input."""
    agg_exprs = [
        f"{agg_func}(double({name}))" for agg_func in agg_funcs for name in features
    ]
    values = [value or 0.0 for value in customers.selectExpr(*agg_exprs).first()]
    return np.reshape(values, (len(agg_funcs), len(features)))


def fit_min_max_scaling(
    customers: DataFrame, features: Sequence[str] = MEASURES
) -> FeatureScaler:
    """Fit a scaler that maps each feature to [0, 1]. Unlike `MinMaxScaler`, constants map to 0."""
    return FeatureScaler.between(
        tuple(features), *_compute_statistics(customers, features, "min", "max")
    )


def compute_moments(
    customers: DataFrame, features: Sequence[str] = FEATURES
) -> dict[str, tuple[float, float]]:
    """Compute each feature's mean and population stddev, without floating-point error on constants."""
    statistics = _compute_statistics(
        customers, features, "min", "max", "avg", "stddev_pop"
    )
    return {
        name: (avg, stddev) if max_value > min_value else (min_value, 0.0)
        for name, (min_value, max_value, avg, stddev) in zip(
            features, statistics.T.tolist(), strict=True
        )
    }


def build_standard_scaling(
    feature_moments: dict[str, tuple[float, float]],
) -> FeatureScaler:
    """Build a z-score scaler from the output of `compute_moments`. Constant features map to 0."""
    means, stddevs = np.array(list(feature_moments.values())).T
    return FeatureScaler(
        tuple(feature_moments), means, np.where(stddevs > 0, stddevs, 1.0)
    )


def scaled_feature_columns(
    scaler: FeatureScaler, output_cols: Sequence[str]
) -> list[Column]:
    """Return the scaled feature expressions, aliased to `output_cols`."""
    params = zip(
        scaler.features, scaler.origins.tolist(), scaler.spans.tolist(), strict=True
    )
    scaled = [
        (col(feature).cast("double") - origin) / span
        for feature, origin, span in params
    ]
    return [
        column.alias(name) for column, name in zip(scaled, output_cols, strict=True)
    ]


def normalize_rfm(customers: DataFrame) -> DataFrame:
    """Min-max scale the raw RFM measures to [0, 1], the feature space used for value clustering."""
    return customers.select(
        "customer_id",
        *scaled_feature_columns(fit_min_max_scaling(customers), NORMALIZED_COLUMNS),
    )


def feature_profile(
    customers: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute each feature's mean, population stddev, min and max to three decimal places."""

    def build_profile(name: str) -> Column:
        stats = {
            "mean": mean(name, 3),
            "std_dev": stddev_pop(name),
            "min": F.min(name),
            "max": F.max(name),
        }
        rounded = [
            value.cast(DECIMAL_28_3).alias(label) for label, value in stats.items()
        ]
        return struct(lit(name).alias("feature"), *rounded)

    profiles = customers.agg(array(*map(build_profile, features)).alias("profiles"))
    advice = [lit(text).alias(name) for name, text in PROFILE_ADVICE.items()]
    return profiles.select(inline("profiles"), *advice)


def approximate_percentiles(
    customers: DataFrame,
    features: Sequence[str] = FEATURES,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate each feature's percentiles in one pass, with rank error at most `n / accuracy`."""
    fractions = lit([percentile / 100 for percentile in percentiles])
    quantiles = customers.agg(
        count("*").alias("customers"),
        *[
            percentile_approx(col(name).cast("double"), fractions, accuracy).alias(name)
            for name in features
        ],
    )
    values = quantiles.unpivot("customers", list(features), "feature", "values").select(
        "feature", "customers", posexplode("values").alias("index", "value")
    )
    percentile = get(lit(list(percentiles)), "index").alias("percentile")
    return values.select("feature", percentile, "customers", "value")


def variance_by_segment(
    segmented: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute each feature's per-segment mean and variance, and between-segment variance share."""
    values = segmented.select(
        "segment", *[col(name).cast("double") for name in features]
    )
    min_value = F.min("value")
    max_value = F.max("value")
    segment_stats = (
        values.unpivot("segment", list(features), "feature", "value")
        .groupBy("segment", "feature")
        .agg(
            count("*").alias("customers"),
            when(min_value < max_value, F.avg("value"))
            .otherwise(min_value)
            .alias("mean"),
            when(min_value < max_value, var_pop("value"))
            .otherwise(0.0)
            .alias("variance"),
        )
    )
    feature_window = Window.partitionBy("feature")

    def weighted_sum(value: Column) -> Column:
        return F.sum(col("customers") * value).over(feature_window)

    # Subtract the minimum mean first so that a constant feature has a variance of exactly 0.
    shifted = segment_stats.withColumn(
        "offset", col("mean") - F.min("mean").over(feature_window)
    )
    centred = shifted.withColumn(
        "offset", col("offset") - weighted_sum(col("offset")) / weighted_sum(lit(1))
    )
    ss_between = weighted_sum(col("offset") ** 2)
    ss_within = weighted_sum(col("variance"))
    explained_share = try_divide(ss_between, ss_between + ss_within)
    return centred.select(
        *segment_stats.columns, explained_share.alias("explained_share")
    )
