"""Assign marketing segments by applying ordered rules to RFM scores."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, get, lit

from tillscope.functions.formatting import translate
from tillscope.functions.frames import create_small_dataframe
from tillscope.functions.numbers import mean, percent, total
from tillscope.operators.ranking import descending_order
from tillscope.operators.scoring import SCORE_LEVELS, SCORE_COLUMNS, with_scores
from tillscope.sources.schemas import (
    DECIMAL_28_2,
    INT,
    LONG,
    DECIMAL_28_1,
    STRING,
    build_schema,
)

FULL_SCORE_RANGE = (1, SCORE_LEVELS)

_SCORE_COMBINATIONS = tuple(
    product(range(1, SCORE_LEVELS + 1), repeat=len(SCORE_COLUMNS))
)


@dataclass(frozen=True)
class SegmentRule:
    """A segment name and the inclusive (min, max) score bounds that define it."""

    segment: str
    recency: tuple[int, int] = FULL_SCORE_RANGE
    frequency: tuple[int, int] = FULL_SCORE_RANGE
    monetary: tuple[int, int] = FULL_SCORE_RANGE

    def __post_init__(self) -> None:
        for lower, upper in (self.recency, self.frequency, self.monetary):
            if not 1 <= lower <= upper <= SCORE_LEVELS:
                raise ValueError(
                    f"{self.segment}: {lower} to {upper} is not a range of scores"
                )

    def covers(self, scores: Sequence[int]) -> bool:
        """Return whether all three scores are within their bounds."""
        bounds = zip(scores, (self.recency, self.frequency, self.monetary), strict=True)
        return all(lower <= score <= upper for score, (lower, upper) in bounds)


# The standard segments; the first match wins. In this order, "At Risk" shadows "Cannot Lose Them"
# entirely; see `prioritize_segment`.
STANDARD_RULES = (
    SegmentRule("Champion", recency=(4, 5), frequency=(4, 5), monetary=(4, 5)),
    SegmentRule("Loyal Customer", recency=(3, 5), frequency=(3, 5), monetary=(3, 5)),
    SegmentRule("New Customer", recency=(4, 5), frequency=(1, 2)),
    SegmentRule(
        "Potential Loyalist", recency=(3, 5), frequency=(2, 5), monetary=(2, 5)
    ),
    SegmentRule("At Risk", recency=(1, 2), frequency=(3, 5), monetary=(3, 5)),
    SegmentRule("Cannot Lose Them", recency=(1, 2), frequency=(4, 5), monetary=(4, 5)),
    SegmentRule("Hibernating", recency=(1, 2), frequency=(1, 2), monetary=(1, 2)),
    SegmentRule("Lost", recency=(1, 1)),
)
FALLBACK_SEGMENT = "Need Attention"

# The recommended marketing action for each segment, with a fallback for unlisted segments.
RECOMMENDATIONS = {
    "Champion": "Reward with loyalty perks; ask for reviews/referrals",
    "Loyal Customer": "Upsell premium products; offer early access",
    "New Customer": "Onboarding emails; guide to best-sellers",
    "Potential Loyalist": "Membership offers; personalised recommendations",
    "At Risk": "Win-back campaigns; survey on satisfaction",
    "Cannot Lose Them": "Urgent reactivation; personal outreach",
    "Need Attention": "Targeted discount; limited-time offer",
    "Hibernating": "Low-cost email nudge; product updates",
    "Lost": "Last-chance deep discount; or remove from list",
}
FALLBACK_RECOMMENDATION = "Monitor and engage"

AT_RISK_SEGMENTS = ("At Risk", "Cannot Lose Them")
LAPSED_SEGMENTS = (*AT_RISK_SEGMENTS, "Hibernating", "Lost")

SEGMENT_SUMMARY_SCHEMA = build_schema(
    segment=STRING,
    customer_count=LONG,
    pct_of_customers=DECIMAL_28_1,
    avg_recency_days=DECIMAL_28_1,
    avg_frequency=DECIMAL_28_1,
    avg_monetary=DECIMAL_28_2,
    total_revenue=DECIMAL_28_2,
    recommendation=STRING,
)


def prioritize_segment(
    rules: Sequence[SegmentRule], segment: str, ahead_of: str
) -> tuple[SegmentRule, ...]:
    """Return `rules` with those for `segment` moved just before the first rule for `ahead_of`."""
    prioritized = [rule for rule in rules if rule.segment == segment]
    other_rules = [rule for rule in rules if rule.segment != segment]
    insert_index = [rule.segment for rule in other_rules].index(ahead_of)
    return (*other_rules[:insert_index], *prioritized, *other_rules[insert_index:])


def segment_expr(rules: Sequence[SegmentRule] = STANDARD_RULES) -> Column:
    """Build an expression for the segment of the first matching rule.

    Matches are precomputed for every score combination, so each row costs one array lookup
    regardless of the number of rules. End `rules` with a catch-all rule to override the fallback.
    """
    all_rules = [*rules, SegmentRule(FALLBACK_SEGMENT)]
    rule_lookup = [
        next(str(index) for index, rule in enumerate(all_rules) if rule.covers(scores))
        for scores in _SCORE_COMBINATIONS
    ]
    lookup_index_sql = (
        f"((r_score - 1) * {SCORE_LEVELS} + f_score - 1) * {SCORE_LEVELS} + m_score - 1"
    )
    rule_index = expr(f"array({', '.join(rule_lookup)})[{lookup_index_sql}]")
    return get(lit([rule.segment for rule in all_rules]), rule_index)


def recommendation_expr(recommendations: Mapping[str, str] = RECOMMENDATIONS) -> Column:
    """Build an expression that maps `segment` to its recommended action."""
    return translate("segment", recommendations, FALLBACK_RECOMMENDATION).alias(
        "recommendation"
    )


def with_segments(
    scored: DataFrame, rules: Sequence[SegmentRule] = STANDARD_RULES
) -> DataFrame:
    """Add `segment` based on the three RFM score columns."""
    return scored.withColumn("segment", segment_expr(rules))


def segment_customers(
    customers: DataFrame, rules: Sequence[SegmentRule] = STANDARD_RULES
) -> DataFrame:
    """Score and segment customers from `rfm.materialize_scorable` using their own quintiles."""
    return with_segments(with_scores(customers), rules)


def compare_rules(
    scored: DataFrame,
    rules: Sequence[SegmentRule],
    recommendations: Mapping[str, str] = RECOMMENDATIONS,
) -> DataFrame:
    """Return each customer's segment and recommendation under `rules`, plus the default segment."""
    return with_segments(scored, rules).select(
        "customer_id",
        "segment",
        segment_expr().alias("default_segment"),
        recommendation_expr(recommendations),
    )


def segment_summary(
    segmented: DataFrame, recommendations: Mapping[str, str] = RECOMMENDATIONS
) -> DataFrame:
    """Return each segment's size, RFM means, revenue and recommendation, highest revenue first."""
    customer_count = count("*")
    # The unpartitioned window processes only one row per segment.
    total_customers = F.sum(customer_count).over(Window.partitionBy())
    summary = segmented.groupBy("segment").agg(
        customer_count.alias("customer_count"),
        percent(customer_count, total_customers).alias("pct_of_customers"),
        mean("recency_days", 1).alias("avg_recency_days"),
        mean("frequency", 1).alias("avg_frequency"),
        mean("monetary", 2).alias("avg_monetary"),
        F.sum("monetary").alias("total_revenue"),
    )
    with_recommendations = summary.select("*", recommendation_expr(recommendations))
    return with_recommendations.orderBy(descending_order("total_revenue", "segment"))


def build_score_grid(
    scored: DataFrame, rules: Sequence[SegmentRule] = STANDARD_RULES
) -> DataFrame:
    """Return the segment, customer count and revenue of every score combination, even if empty."""
    grid = create_small_dataframe(
        scored.sparkSession,
        _SCORE_COMBINATIONS,
        build_schema(**dict.fromkeys(SCORE_COLUMNS, INT)),
    )
    # Grid rows have null measures, so they preserve empty combinations without being counted.
    combined = scored.unionByName(grid, allowMissingColumns=True)
    return combined.groupBy(*SCORE_COLUMNS).agg(
        segment_expr(rules).alias("segment"),
        count("monetary").alias("customers"),
        total("monetary").alias("revenue"),
        avg("recency_days").alias("avg_recency_days"),
    )
