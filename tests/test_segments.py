from __future__ import annotations

import csv
from collections import Counter
from datetime import date

import pytest

from tests.rows import make_buyer, collect_by_key, customer, line, collect_tuples
from tillscope.functions.numbers import cast_decimals_to_double
from tillscope.operators import dashboard, features, scoring, segments
from tillscope.operators.segments import STANDARD_RULES, SegmentRule
from tillscope.plans import marts, models
from tillscope.sources.schemas import INT


def make_buyers_with_equal_rfm(frames, values):
    return frames.buyers(
        [make_buyer(f"C{n:03d}", value, value, value) for n, value in enumerate(values)]
    )


@pytest.mark.parametrize(
    ("values", "quintiles"),
    [
        ([1, 1, 1, 1, 2, 2, 3, 4, 5, 9], [1, 1, 1, 1, 3, 3, 4, 4, 5, 5]),
        ([1, 2, 3], [1, 2, 4]),
        ([7, 7, 7], [1, 1, 1]),
        (list(range(1, 16)), [1, 1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 4, 5, 5, 5]),
    ],
)
def test_tied_values_share_lowest_quintile(frames, values, quintiles):
    scored = scoring.with_scores(make_buyers_with_equal_rfm(frames, values)).orderBy(
        "customer_id"
    )
    assert collect_tuples(scored.select(*scoring.SCORE_COLUMNS)) == [
        (6 - q, q, q) for q in quintiles
    ]


def test_single_customer_group_scores_r5_f1_m1(frames):
    rows = [
        make_buyer("A", country=None),
        make_buyer("B", country=""),
        make_buyer("C"),
        make_buyer("D", 20, 2, 20),
    ]
    scored = scoring.with_scores_by_group(frames.buyers(rows), "country")
    assert collect_by_key(scored, *scoring.SCORE_COLUMNS) == dict.fromkeys(
        "ABC", (5, 1, 1)
    ) | {"D": (3, 3, 3)}


def test_saved_cut_points_reproduce_scores_and_apply_to_new_values(
    spark, frames, tmp_path
):
    original = make_buyers_with_equal_rfm(frames, [1, 1, 1, 1, 2, 2, 3, 4, 5, 9])
    models.save_cut_points(original, str(tmp_path))
    cut_points = models.load_cut_points(spark, str(tmp_path))
    assert cut_points["monetary"] == [1, 1, 2, 4]
    assert collect_tuples(scoring.with_scores(original, cut_points)) == collect_tuples(
        scoring.with_scores(original)
    )
    new_buyer = scoring.with_scores(
        frames.buyers([make_buyer("N", -5, 99, 3)]), cut_points
    )
    assert collect_by_key(new_buyer, *scoring.SCORE_COLUMNS) == {"N": (5, 5, 4)}


def test_save_cut_points_rejects_empty_input(spark, frames, tmp_path):
    with pytest.raises(ValueError, match="at least one customer"):
        models.save_cut_points(frames.buyers([]), str(tmp_path))
    with pytest.raises(FileNotFoundError):
        models.load_cut_points(spark, str(tmp_path))


def count_cells_per_segment(frames, rules):
    grid = segments.build_score_grid(scoring.with_scores(frames.buyers([])), rules)
    return Counter(cell.segment for cell in grid.collect())


def test_standard_rules_cover_all_score_combinations(frames):
    assert count_cells_per_segment(frames, STANDARD_RULES) == {
        "Champion": 8,
        "Loyal Customer": 19,
        "New Customer": 20,
        "Potential Loyalist": 13,
        "At Risk": 18,
        "Hibernating": 8,
        "Lost": 12,
        "Need Attention": 27,
    }


def test_prioritize_segment_reassigns_cells_only_from_outranked_rule(frames):
    standard_counts = count_cells_per_segment(frames, STANDARD_RULES)
    rules = segments.prioritize_segment(
        STANDARD_RULES, "Cannot Lose Them", ahead_of="At Risk"
    )
    assert count_cells_per_segment(frames, rules) == {
        **standard_counts,
        "At Risk": 10,
        "Cannot Lose Them": 8,
    }


def test_custom_rules_and_recommendations(frames):
    scored = scoring.with_scores(make_buyers_with_equal_rfm(frames, [1, 2, 3, 4, 5]))
    rules = [SegmentRule("Whale", monetary=(5, 5)), SegmentRule("Everyone's else")]
    comparison = segments.compare_rules(scored, rules, {"Whale": "Call them"})
    assert Counter(collect_tuples(comparison.select("segment", "recommendation"))) == {
        ("Whale", "Call them"): 1,
        ("Everyone's else", segments.FALLBACK_RECOMMENDATION): 4,
    }


def test_segment_rule_rejects_invalid_score_range():
    with pytest.raises(ValueError, match="not a range"):
        SegmentRule("Nobody", recency=(4, 2))


@pytest.mark.parametrize(
    ("size", "points"), [(150, 150), (399, 399), (400, 200), (601, 201)]
)
def test_scatter_sample_target_sets_stride_not_row_limit(frames, size, points):
    segmented = segments.segment_customers(
        make_buyers_with_equal_rfm(frames, [1] * size)
    )
    sample = dashboard.scatter_sample(segmented).collect()
    assert len(sample) == points
    assert all(row.customer_id == f"C{row.pos:03d}" for row in sample)


def test_feature_profile_includes_zeros_and_uses_population_stddev(frames):
    profile = features.feature_profile(
        frames.of([(0,), (0,), (3,)], visits=INT), ["visits"]
    )
    assert collect_tuples(cast_decimals_to_double(profile))[0][:5] == (
        "visits",
        1.0,
        1.414,
        0.0,
        3.0,
    )


def test_constant_feature_scales_to_zero_and_has_null_explained_share(frames, store):
    buyers = frames.buyers(
        [make_buyer(f"C{n}", n, 1, "0.10") for n in (2, 4, 10)]
    ).repartition(3)
    points = collect_by_key(features.normalize_rfm(buyers), "r_norm", "m_norm")
    assert points == {"C2": (0, 0), "C4": (0.25, 0), "C10": (1, 0)}

    marts.publish_standard_features(store, buyers)
    assert set(
        collect_by_key(store.read(marts.STANDARD_FEATURES), "monetary_z").values()
    ) == {0}
    assert collect_by_key(store.read(marts.FEATURE_MOMENTS), "mean", "std_dev")[
        "monetary"
    ] == (0.1, 0)

    variances = features.variance_by_segment(
        segments.segment_customers(buyers), ["monetary"]
    )
    assert set(collect_tuples(variances.select("variance", "explained_share"))) == {
        (0, None)
    }


def test_backfill_rerun_overwrites_only_requested_snapshot(frames, store):
    customers = frames.customers([customer("C1"), customer("C2")])
    april_as_of = date(2024, 4, 1)
    july_as_of = date(2024, 7, 1)
    lines = [
        line("T1", "C1", "2024-03-31"),
        line("T2", "C2", "2024-04-01"),
        line("T3", "C2", None),
    ]
    marts.backfill_snapshots(
        store, frames.lines(lines), customers, [april_as_of, july_as_of]
    )
    layout_before = store.layout(marts.SEGMENT_SNAPSHOTS)

    marts.backfill_snapshots(store, frames.lines(lines[1:]), customers, [july_as_of])
    assert (
        store.layout(marts.SEGMENT_SNAPSHOTS)["2024-04-01"]
        == layout_before["2024-04-01"]
    )
    snapshots = store.read(marts.SEGMENT_SNAPSHOTS).select(
        "as_of", "customer_id", "frequency"
    )
    assert sorted(collect_tuples(snapshots)) == [
        (april_as_of, "C1", 1),
        (july_as_of, "C2", 1),
    ]


def test_export_overwrites_all_audience_lists_when_consent_is_withdrawn(
    frames, tmp_path
):
    def read_exported_rows():
        files = sorted(tmp_path.glob("lists/*/*.csv"))
        rows = [
            row
            for path in files
            for row in csv.DictReader(path.read_text().splitlines())
        ]
        return [(row["segment"], row["priority"], row["customer_id"]) for row in rows]

    rules = [SegmentRule("Big", monetary=(4, 5)), SegmentRule("Small")]
    segmented = segments.segment_customers(
        make_buyers_with_equal_rfm(frames, [1, 2, 3, 4, 5]), rules
    )
    customers = [
        customer("C000"),
        customer("C001", opt_in=None),
        customer("C003"),
        customer("C004"),
    ]
    marts.export_audiences(segmented, frames.customers(customers), str(tmp_path))
    assert read_exported_rows() == [
        ("Big", "1", "C004"),
        ("Big", "2", "C003"),
        ("Small", "1", "C000"),
    ]

    marts.export_audiences(
        segmented, frames.customers([customer("C003")]), str(tmp_path)
    )
    assert read_exported_rows() == [("Big", "1", "C003")]
