"""Tests for the ML models, evaluated on held-out months and against brute-force references."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.comparison import connect
from tests.rows import make_buyer, collect_by_key, customer, line, product
from tillscope.operators import prediction, suggestions
from tillscope.operators.clusters import VALUE_LABELS
from tillscope.operators.learned_clusters import train_cluster_model
from tillscope.queries import learning
from tillscope.queries.clustering_sql import CUSTOMER_CLUSTERS
from tillscope.queries.learning import TEST_CUT, TRAINING_CUT
from tillscope.queries.learning_sql import STANDARDIZED_FEATURES
from tillscope.sources.dataset import Dataset
from tillscope.sources.schemas import STRING


@pytest.mark.parametrize("dataset", ["medium_dir", "awkward_dir"])
def test_learned_clusters_converge_with_inertia_at_most_baseline(
    spark, request, dataset
):
    folder = request.getfixturevalue(dataset)
    points = connect(folder).sql(STANDARDIZED_FEATURES).df().set_index("customer_id")
    baseline = connect(folder).sql(CUSTOMER_CLUSTERS).df().set_index("customer_id")
    learned = (
        learning.learned_value_clusters(spark, folder)
        .toPandas()
        .set_index("customer_id")
    )

    def compute_inertia(clusters):
        return (
            ((points - points.groupby(clusters.cluster_id).transform("mean")) ** 2)
            .sum()
            .sum()
        )

    assert len(learned) == len(points) and compute_inertia(learned) <= compute_inertia(
        baseline
    )
    centroids = (
        points.groupby(learned.cluster_label)
        .mean()
        .sort_values("monetary_z", ascending=False)
    )
    assert tuple(centroids.index) == VALUE_LABELS
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    nearest_labels = centroids.index[distances.argmin(axis=1)]
    assert np.mean(nearest_labels == learned.cluster_label[points.index]) >= 0.98


def test_five_distinct_points_among_duplicates_get_separate_clusters(frames):
    rows = [make_buyer(f"COPY{n}") for n in range(60)]
    rows += [make_buyer(f"C{n}", returns=n) for n in (1, 2, 3, 50)]
    assignments = [
        collect_by_key(train_cluster_model(buyers).assign(buyers), "cluster_id")
        for buyers in (frames.buyers(rows), frames.buyers(rows[::-1]).repartition(5))
    ]
    assert assignments[0] == assignments[1]
    assert sorted(Counter(assignments[0].values()).values()) == [1, 1, 1, 1, 60]
    with pytest.raises(ValueError, match="different features"):
        train_cluster_model(frames.buyers(rows[:-1]))


def test_feature_window_ends_and_label_window_starts_at_cutoff(frames):
    transactions = [
        *[line(f"{key}0", key, "2023-12-31") for key in "ABCD"],
        line("A1", "A", "2024-01-01", revenue=7),
        line("B1", "B", "2024-01-10", revenue=0),
        line("C1", "C", "2024-01-11"),
        line("D1", "D", "2024-01-05", quantity=-1),
        line("D2", "D", None),
        line("E1", "E", "2024-01-05"),
    ]
    customers = frames.customers([customer(key) for key in "ABCDE"])
    examples = prediction.build_training_examples(
        frames.lines(transactions), customers, date(2024, 1, 1), horizon_days=10
    )
    assert collect_by_key(
        examples, "recency_days", "frequency", "repurchased", "actual_spend"
    ) == {
        "A": (1, 1, True, 7),
        "B": (1, 1, True, 0),
        "C": (1, 1, False, 0),
        "D": (1, 1, False, 0),
    }


@pytest.fixture(scope="module")
def examples(spark, medium_dir):
    data = Dataset(spark, medium_dir)
    return {
        cutoff: prediction.build_training_examples(
            data.transactions, data.customers, cutoff
        ).toPandas()
        for cutoff in (TRAINING_CUT, TEST_CUT)
    }


def area_under_curve(labels, scores):
    positives = labels.sum()
    rank_sum = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return rank_sum / positives / (len(labels) - positives)


def test_repurchase_model_outperforms_recency_and_base_rate(
    spark, medium_dir, examples
):
    result = learning.repurchase_model(spark, medium_dir).toPandas()
    holdout = examples[TEST_CUT]
    assert len(result) == len(holdout) and result.probability.between(0, 1).all()
    recency_auc = area_under_curve(holdout.repurchased, -holdout.recency_days)
    assert area_under_curve(result.repurchased, result.probability) > recency_auc
    baseline_mse = (
        (result.repurchased - examples[TRAINING_CUT].repurchased.mean()) ** 2
    ).mean()
    assert ((result.repurchased - result.probability) ** 2).mean() < 0.8 * baseline_mse


def test_spend_model_outperforms_training_mean(spark, medium_dir, examples):
    result = learning.future_spend_model(spark, medium_dir).toPandas()
    assert (
        len(result) == len(examples[TEST_CUT]) and (result.predicted_spend >= 0).all()
    )
    baseline_mse = (
        (result.actual_spend - examples[TRAINING_CUT].actual_spend.mean()) ** 2
    ).mean()
    assert (
        (result.actual_spend - result.predicted_spend) ** 2
    ).mean() < 0.85 * baseline_mse


@pytest.mark.parametrize(
    ("analysis", "outcome"),
    [
        (learning.repurchase_model, "repurchased"),
        (learning.future_spend_model, "actual_spend"),
        (learning.product_recommendations, "bought_later"),
    ],
)
def test_holdout_transactions_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, analysis, outcome
):
    retail = Dataset(spark, awkward_dir).retail_tables()
    retail["transactions"] = retail["transactions"].where(
        col("transaction_date") < TEST_CUT
    )
    for name, df in retail.items():
        df.write.parquet(str(tmp_path / f"retail_{name}.parquet"))
    full, truncated = (
        sorted(analysis(spark, folder).drop(outcome).collect())
        for folder in (awkward_dir, str(tmp_path))
    )
    assert full and [tuple(row) for row in full] == [
        pytest.approx(tuple(row)) for row in truncated
    ]


def test_models_handle_training_data_with_no_repurchases(frames):
    transactions = frames.lines([line(key, key, "2023-06-01") for key in "AB"])
    train_df = prediction.build_training_examples(
        transactions, frames.customers(map(customer, "AB")), TRAINING_CUT
    )
    repurchase_df = prediction.with_repurchase_probability(
        train_df, prediction.fit_repurchase(train_df)
    )
    spend_df = prediction.with_predicted_spend(train_df, prediction.fit_spend(train_df))
    assert (
        collect_by_key(repurchase_df, "probability")
        == collect_by_key(spend_df, "predicted_spend")
        == {"A": 0, "B": 0}
    )
    with pytest.raises(ValueError, match="no buyers"):
        prediction.fit_spend(train_df.limit(0))


def test_recommendations_match_brute_force_scoring(cluster_like, frames):
    rng = random.Random(2)
    categories = {
        f"P{n:02d}": rng.choice(["Kitchen", "Garden", "", None]) for n in range(30)
    }
    sold_ids = list(categories)[:-3]
    purchases = {
        f"C{n}": set(rng.sample(sold_ids[: rng.randint(8, 27)], 6)) for n in range(40)
    }
    purchases |= {"ALMOST_ALL": set(sold_ids), "ONE": {"P00"}}
    buyers = Counter(key for keys in purchases.values() for key in keys)
    category_buyers = Counter(categories[key] for key in buyers.elements())

    def score(purchased, key):
        affinity = sum(categories[other] == categories[key] for other in purchased)
        category_share = buyers[key] / category_buyers[categories[key]]
        return affinity * category_share + suggestions.PRIOR_WEIGHT * (
            buyers[key] / buyers.total()
        )

    def get_top_five(purchased):
        return sorted(
            categories.keys() - purchased, key=lambda key: (-score(purchased, key), key)
        )[:5]

    expected = [
        (customer_id, *rec)
        for customer_id in purchases
        for rec in enumerate(get_top_five(purchases[customer_id]), 1)
    ]
    pairs = [
        (customer_id, key) for customer_id, keys in purchases.items() for key in keys
    ]
    recommendations = suggestions.suggest_products(
        frames.of(pairs, customer_id=STRING, product_id=STRING),
        frames.products([product(*entry) for entry in categories.items()]),
    )
    assert sorted(recommendations.collect()) == sorted(expected)


def test_recommendations_outperform_best_seller_baseline(spark, medium_dir):
    [(best_seller_hits,)] = connect(medium_dir).sql("""
        WITH sales AS (
            SELECT DISTINCT customer_id, product_id, transaction_date < DATE '2024-07-01' AS earlier
            FROM retail_transactions SEMI JOIN retail_customers USING (customer_id)
            SEMI JOIN retail_products USING (product_id) WHERE quantity > 0
        ), history AS (FROM sales WHERE earlier)
        SELECT count(*) FROM (
            SELECT * FROM (SELECT DISTINCT customer_id FROM history)
            JOIN (SELECT product_id, count(*) AS buyers FROM history GROUP BY 1) ON true
            ANTI JOIN history USING (customer_id, product_id)
            QUALIFY row_number()
                OVER (PARTITION BY customer_id ORDER BY buyers DESC, product_id) <= 5
        ) SEMI JOIN (FROM sales WHERE NOT earlier) USING (customer_id, product_id)
    """).fetchall()
    hits = (
        learning.product_recommendations(spark, medium_dir)
        .where("bought_later")
        .count()
    )
    assert hits > 1.15 * best_seller_hits
