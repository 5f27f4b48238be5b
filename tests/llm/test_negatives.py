from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import table, with_conflicting_columns
from tests.rows import collect_tuples
from tillscope.llm import negatives
from tillscope.llm.negatives import mine_hard_negatives

VECTORS_SCHEMA = "vec_id long, label string, embedding array<float>"


def brute_force_hard_negatives(rows, anchors):
    quantized = {
        vec_id: [int(np.floor(256 * x)) for x in vector] for vec_id, _, vector in rows
    }
    labels = {vec_id: label for vec_id, label, _ in rows}
    triplets = []
    for anchor in anchors:
        scores = {
            vec_id: sum(x * y for x, y in zip(quantized[anchor], quantized[vec_id]))
            for vec_id in quantized
        }
        ranked_ids = sorted(
            quantized.keys() - {anchor}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        negative_ids = [
            vec_id for vec_id in ranked_ids if labels[vec_id] != labels[anchor]
        ]
        for positive in [
            vec_id for vec_id in ranked_ids if labels[vec_id] == labels[anchor]
        ][:5]:
            positive_score = scores[positive]
            candidate_ids = [
                vec_id
                for vec_id in negative_ids
                if 30 * positive_score <= 100 * scores[vec_id] <= 90 * positive_score
            ]
            for rank, vec_id in enumerate(candidate_ids[:10], 1):
                triplets.append(
                    (anchor, positive, rank, vec_id, positive_score, scores[vec_id])
                )
    return sorted(triplets)


@pytest.mark.parametrize(
    ("block_values", "spread"), [(2**22, 0.01), (60, 0.01), (300, 3e5)]
)
def test_hard_negatives_match_brute_force_for_any_block_size(
    cluster_like, monkeypatch, block_values, spread
):
    monkeypatch.setattr(negatives, "BLOCK_VALUES", block_values)
    rng = np.random.default_rng(0)
    vectors = (spread * rng.normal(size=(400, 6))).astype(np.float32)
    vectors[::3], vectors[10] = vectors[0], 0
    labels = rng.choice(list("aaaabbc"), 400).tolist()
    labels[20], labels[40], labels[41] = "alone", "pair", "pair"
    rows = list(zip(range(-200, 200), labels, vectors.tolist()))
    result_df = mine_hard_negatives(
        table(cluster_like, rows, VECTORS_SCHEMA), col("vec_id") % 10 == 0
    )
    assert sorted(collect_tuples(result_df)) == brute_force_hard_negatives(
        rows, range(-200, 200, 10)
    )


def test_score_bounds_are_inclusive_and_invalid_rows_are_ignored(spark):
    rows = [
        (0, "a", [1.0, 0.0]),
        (1, "a", [100.0, 5.0]),
        (2, "a", [-100.0]),
        (3, "a", []),
    ]
    rows += [(score, "b", [float(score)]) for score in (91, 90, 90, 30, 29, -50)]
    rows += [
        (-1, "b", [0.0, 7.0, 7.0]),
        (None, "b", [50.0]),
        (50, None, [50.0]),
        (51, "b", None),
    ]
    rows += [
        (52 + i, "b", [50.0, x]) for i, x in enumerate([None, np.nan, -np.inf, 1e30])
    ]
    vectors_df = with_conflicting_columns(table(spark, rows, VECTORS_SCHEMA))
    assert sorted(
        collect_tuples(mine_hard_negatives(vectors_df, col("vec_id") == 0, scale=1))
    ) == [
        (0, 1, 1, 90, 100, 90),
        (0, 1, 2, 30, 100, 30),
        (0, 3, 1, -1, 0, 0),
    ]
    assert mine_hard_negatives(vectors_df, lit(False)).collect() == []
    assert mine_hard_negatives(vectors_df.limit(0), lit(True)).collect() == []
