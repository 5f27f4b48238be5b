"""Predict repurchase probability and future spend from the five customer features."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, zeroifnull

from tillscope.functions.lines import is_sale
from tillscope.operators import rfm

HORIZON_DAYS = 180

# Recency weight: 1 on the day of a purchase, decaying exponentially over about a quarter.
_RECENCY_DECAY = "exp(-recency_days / 90)"

# Repurchase odds decay over time and grow with purchase volume at a diminishing rate.
REPURCHASE_TERMS = (
    _RECENCY_DECAY,
    "exp(-recency_days / 360)",
    "ln(frequency)",
    f"{_RECENCY_DECAY} * ln(frequency)",
    "log1p(greatest(monetary, 0))",
    "log1p(greatest(avg_order_value, 0))",
    "return_rate_pct / 100",
)

# Future spend is proportional to past purchase volume, weighted by recency.
SPEND_TERMS = (
    _RECENCY_DECAY,
    f"{_RECENCY_DECAY} * frequency",
    f"{_RECENCY_DECAY} * greatest(monetary, 0)",
    f"{_RECENCY_DECAY} * greatest(avg_order_value, 0)",
    "return_rate_pct / 100",
)


def build_training_examples(
    lines: DataFrame,
    customers: DataFrame,
    cutoff: date,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Build each buyer's features from lines before `cutoff` and labels from subsequent sales.

    `repurchased` and `actual_spend` cover the `horizon_days` starting on `cutoff`.
    """
    transaction_date = col("transaction_date")
    features = rfm.rfm_metrics(
        lines.filter(transaction_date < cutoff), customers, cutoff
    )
    horizon_sales = lines.filter(
        is_sale()
        & transaction_date.between(cutoff, cutoff + timedelta(days=horizon_days - 1))
    )
    spend = horizon_sales.groupBy("customer_id").agg(F.sum("revenue").alias("spend"))
    return features.join(spend, "customer_id", "left").select(
        "customer_id",
        *[col(name).cast("double") for name in rfm.FEATURES],
        col("spend").isNotNull().alias("repurchased"),
        zeroifnull("spend").cast("double").alias("actual_spend"),
    )


def _fit_pipeline(
    training: DataFrame, label_col: str, terms: Sequence[str], estimator: Estimator
) -> PipelineModel:
    """Fit a pipeline that derives `terms` itself, so a saved model needs only the five features."""
    if training.isEmpty():
        raise ValueError("there are no buyers before the training cut")
    term_cols = [f"term_{index}" for index in range(len(terms))]
    terms_sql = ", ".join(
        f"{term} AS {name}" for term, name in zip(terms, term_cols, strict=True)
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {terms_sql} FROM __THIS__"),
        VectorAssembler(inputCols=term_cols, outputCol="features"),
        estimator,
    ]
    return Pipeline(stages=stages).fit(
        training.withColumn("label", col(label_col).cast("double"))
    )


def fit_repurchase(training: DataFrame) -> PipelineModel:
    """Fit a logistic regression of `repurchased` on `REPURCHASE_TERMS`."""
    estimator = LogisticRegression(family="binomial", regParam=1e-3, tol=1e-4)
    return _fit_pipeline(training, "repurchased", REPURCHASE_TERMS, estimator)


def fit_spend(training: DataFrame) -> PipelineModel:
    """Fit a ridge regression of `actual_spend` on `SPEND_TERMS`, solved in a single pass."""
    estimator = LinearRegression(solver="normal", regParam=1e-3)
    return _fit_pipeline(training, "actual_spend", SPEND_TERMS, estimator)


def with_repurchase_probability(features: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the `probability` of a repurchase within the model's horizon."""
    probability = vector_to_array(col("probability"))[1].alias("probability")
    return model.transform(features).select(*features.columns, probability)


def with_predicted_spend(features: DataFrame, model: PipelineModel) -> DataFrame:
    """Add `predicted_spend` over the model's horizon, floored at zero."""
    predicted = greatest("prediction", lit(0.0)).alias("predicted_spend")
    return model.transform(features).select(*features.columns, predicted)
