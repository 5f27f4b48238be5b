"""Feature engineering and out-of-time model evaluation queries."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillscope.functions.numbers import cast_decimals_to_double
from tillscope.operators import drift, features, forecasting, prediction, suggestions
from tillscope.operators.learned_clusters import train_cluster_model
from tillscope.operators.rfm import FEATURES
from tillscope.plans import marts, models
from tillscope.queries import cycle
from tillscope.sources import scratch
from tillscope.sources.dataset import Dataset

# The training label window ends before the test cutoff, which prevents label leakage.
TRAINING_CUT = date(2024, 1, 1)
TEST_CUT = date(2024, 7, 1)


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, standard deviation and range of the five customer features."""
    buyers = cycle.compute_metrics(Dataset(spark, data_dir)).dropna(
        subset="recency_days"
    )
    return cast_decimals_to_double(features.feature_profile(buyers))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of the five features to reveal skew and outliers."""
    buyers = cycle.compute_metrics(Dataset(spark, data_dir)).dropna(
        subset="recency_days"
    )
    return features.approximate_percentiles(buyers)


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the five features scaled to zero mean and unit variance."""
    store = cycle.trial_store(spark)
    marts.publish_standard_features(
        store, cycle.buyers(Dataset(spark, data_dir), FEATURES)
    )
    return store.read(marts.STANDARD_FEATURES)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift over the month covered by the feeds, to decide when to retrain."""
    data = Dataset(spark, data_dir)
    baseline = cycle.compute_metrics(data).dropna(subset="recency_days")
    return drift.compute_feature_drift(baseline, cycle.compute_refreshed_metrics(data))


def learned_value_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign buyers to clusters using a saved model trained on all five standardised features."""
    buyers = cycle.buyers(Dataset(spark, data_dir), FEATURES)
    model_path = scratch.new_path(spark, "model")
    models.save_cluster_model(spark, model_path, train_cluster_model(buyers))
    assignments = models.load_cluster_model(spark, model_path).assign(buyers)
    return assignments.select("customer_id", "cluster_id", "cluster_label")


def _backtest(
    data: Dataset, fit: Callable[[DataFrame], PipelineModel]
) -> tuple[DataFrame, PipelineModel]:
    model_path = scratch.new_path(data.spark, "model")
    models.train_predictor(
        fit, data.transactions, data.customers, TRAINING_CUT, model_path
    )
    test_set = prediction.build_training_examples(
        data.transactions, data.customers, TEST_CUT
    )
    return test_set, PipelineModel.load(model_path)


def repurchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's predicted 180-day repurchase probability and actual outcome."""
    test_set, model = _backtest(Dataset(spark, data_dir), prediction.fit_repurchase)
    predictions = prediction.with_repurchase_probability(test_set, model)
    return predictions.select("customer_id", "repurchased", "probability")


def future_spend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's predicted and actual spend over the next 180 days."""
    test_set, model = _backtest(Dataset(spark, data_dir), prediction.fit_spend)
    predictions = prediction.with_predicted_spend(test_set, model)
    return predictions.select("customer_id", "actual_spend", "predicted_spend")


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish five recommendations per customer and flag those bought in the holdout period."""
    data = Dataset(spark, data_dir)
    store = cycle.trial_store(spark)
    is_training = col("transaction_date") < TEST_CUT
    history = data.transactions.filter(is_training)
    holdout = data.transactions.filter(~is_training)
    marts.publish_suggestions(store, history, data.customers, data.products)
    return suggestions.with_purchase_outcome(store.read(marts.SUGGESTIONS), holdout)


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a six-month weekly revenue forecast per category and return it with actuals."""
    data = Dataset(spark, data_dir)
    store = cycle.trial_store(spark)
    marts.publish_forecasts(store, data.transactions, data.products, TEST_CUT)
    forecasts = store.read(marts.REVENUE_FORECASTS)
    return forecasting.with_actual_revenue(
        forecasts, data.transactions, data.products, TEST_CUT
    )
