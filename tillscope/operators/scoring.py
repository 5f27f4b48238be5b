"""Quintile scores from 1 to 5 for recency, frequency and monetary value.

A value's quintile is `5 * below // n + 1`, where `below` of the `n` customers have a strictly
smaller value. Unlike `ntile`, ties share a score, so groups are uneven and a score can be skipped.
The quintile equals one plus the number of quintile boundaries below the value, so scoring needs
only four cut points per measure and avoids ranking the customers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from tillscope.functions.numbers import double_sql
from tillscope.operators.joins import join_dimension
from tillscope.operators.quantiles import exact_quantiles, exact_quantiles_by
from tillscope.operators.rfm import MEASURES
from tillscope.sources.scratch import materialize

SCORE_LEVELS = 5
QUINTILE_FRACTIONS = tuple(
    Fraction(step, SCORE_LEVELS) for step in range(1, SCORE_LEVELS)
)
SCORE_COLUMNS = ("r_score", "f_score", "m_score")

CutPoints = Mapping[str, Sequence[float]]


def exact_cut_points(customers: DataFrame) -> dict[str, list[float]]:
    """Return the four quintile boundaries of each measure, or empty lists for empty input."""
    return exact_quantiles(customers, MEASURES, QUINTILE_FRACTIONS)


def approximate_cut_points(
    customers: DataFrame, relative_error: float = 0.002
) -> dict[str, list[float]]:
    """Estimate quintile boundaries in one pass, with rank error at most `relative_error * n`."""
    quantiles = customers.approxQuantile(
        list(MEASURES), [float(q) for q in QUINTILE_FRACTIONS], relative_error
    )
    return dict(zip(MEASURES, quantiles, strict=True))


def _apply_cut_points(
    customers: DataFrame, cut_point_sql: Mapping[str, Sequence[str]]
) -> DataFrame:
    recency, frequency, monetary = (
        expr(
            " + ".join(
                [
                    "1",
                    *(
                        f"int(double({name}) > {cut_point})"
                        for cut_point in cut_point_sql[name]
                    ),
                ]
            )
        )
        for name in MEASURES
    )
    # Lower recency is better, so invert its quintile.
    return customers.withColumns(
        {
            "r_score": SCORE_LEVELS + 1 - recency,
            "f_score": frequency,
            "m_score": monetary,
        }
    )


def with_scores(customers: DataFrame, cut_points: CutPoints | None = None) -> DataFrame:
    """Add `SCORE_COLUMNS` using `cut_points`, defaulting to the exact quintiles of `customers`."""
    if cut_points is None:
        cut_points = exact_cut_points(customers)
    return _apply_cut_points(
        customers, {name: list(map(double_sql, cut_points[name])) for name in MEASURES}
    )


def with_scores_by_group(customers: DataFrame, group_col: str) -> DataFrame:
    """Add `SCORE_COLUMNS` using separate cut points for each `group_col` value."""
    # Wrap the join key in a struct to make the join null-safe.
    keyed = customers.withColumn("peers", struct(group_col))
    boundaries = materialize(
        exact_quantiles_by(keyed, "peers", MEASURES, QUINTILE_FRACTIONS)
    )
    indices = range(len(QUINTILE_FRACTIONS))
    cut_point_sql = {
        name: [f"{name}_quantiles[{index}]" for index in indices] for name in MEASURES
    }
    return _apply_cut_points(
        join_dimension(keyed, boundaries, "peers"), cut_point_sql
    ).drop(*boundaries.columns)


def with_score_codes(scored: DataFrame) -> DataFrame:
    """Add `rfm_score` (the scores as a three-digit code) and `rfm_combined` (their mean)."""
    recency, frequency, monetary = map(col, SCORE_COLUMNS)
    return scored.withColumns(
        {
            "rfm_score": 100 * recency + 10 * frequency + monetary,
            "rfm_combined": F.round((recency + frequency + monetary) / 3, 2),
        }
    )
