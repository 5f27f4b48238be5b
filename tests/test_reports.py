"""Tests for metrics, reports and trends against hand-calculated results."""

from __future__ import annotations

from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.rows import AS_OF, collect_by_key, customer, line, product, collect_tuples
from tillscope.functions.numbers import cast_decimals_to_double
from tillscope.operators import (
    dashboard,
    features,
    purchases,
    quality,
    reports,
    rfm,
    trends,
)
from tillscope.operators.ranking import customer_value_order
from tillscope.operators.segments import segment_customers, segment_summary


@pytest.fixture(scope="module")
def lines(frames):
    return frames.lines(
        [
            line("T1", "C1", "2024-10-05", 2, 10, "P1", 5, "UK"),
            line("T2", "C1", "2024-10-05", 1, 21, "P2", 21, "UK"),
            line("T3", "C1", "2024-12-30", -1, -20, "P2", 20, "UK"),
            line("T4", "C2", "2024-12-01", 4, 19, "P1", 4.75, "Spain"),
            line("T5", "C2", "2024-12-31", 0, 0, "P1", 0, "France"),
            line("T6", "C3", "2024-12-10", -2, -40, "P2", 20, "France"),
            line("T7", "", "2024-10-20", 1, 5.25, "P1", 5.25, "UK"),
            line("T8", "C2", "2024-10-11", 3, 30, "P9", 10, "France"),
        ]
    )


@pytest.fixture(scope="module")
def customers(frames):
    return frames.customers(
        [
            customer("C1", "UK"),
            customer("C2", "France", opt_in=0),
            customer("C3"),
            customer("C4"),
        ]
    )


def collect_report_values(report):
    return collect_tuples(cast_decimals_to_double(report))


def test_recency_includes_returns_but_ignores_zero_quantity_lines(lines, customers):
    assert collect_report_values(
        rfm.rfm_metrics(lines, customers, AS_OF).orderBy(customer_value_order())
    ) == [
        (
            "C2",
            "France",
            "25-34",
            0,
            31,
            2,
            49.0,
            24.5,
            0.0,
            date(2024, 12, 1),
            date(2024, 10, 11),
        ),
        (
            "C1",
            "UK",
            "25-34",
            1,
            2,
            2,
            31.0,
            15.5,
            33.3,
            date(2024, 12, 30),
            date(2024, 10, 5),
        ),
    ]


def test_category_share_denominator_includes_unknown_products(frames, lines):
    products = frames.products([product("P1", "Kitchen"), product("P2", "Decor")])
    assert collect_report_values(reports.category_revenue(lines, products)) == [
        ("Kitchen", 3, 4, 34.25, 5.0, 40.2),
        ("Decor", 2, 3, 21.0, 21.0, 24.6),
    ]


def test_monthly_trend_skips_empty_months_and_averages_revenue_over_all_lines(lines):
    assert collect_report_values(reports.monthly_trend(lines)) == [
        ("2024-10", 3, 4, 66.25, 16.56),
        ("2024-12", 3, 4, 19.0, 4.75),
    ]


def test_country_summary_groups_by_transaction_country(lines):
    assert collect_report_values(reports.country_summary(lines)) == [
        ("UK", 2, 4, 36.25, 18.13),
        ("France", 2, 3, 30.0, 15.0),
        ("Spain", 1, 1, 19.0, 19.0),
    ]


def test_data_quality_counts_line_under_every_matching_check(lines):
    assert collect_report_values(quality.data_quality(lines)) == [
        ("transactions", 8, 1, 0, 1, 2, 25.0)
    ]


def test_net_trend_fills_empty_months_and_has_null_growth_from_zero(lines):
    assert collect_report_values(trends.net_revenue_trend(lines).orderBy("month")) == [
        ("2024-10", 66.25, 0.0, 66.25, None, None),
        ("2024-11", 0.0, 0.0, 0.0, -1.0, None),
        ("2024-12", 19.0, -60.0, -41.0, None, None),
    ]


def test_rolling_activity_drops_customer_after_exactly_window_days(frames):
    visits = [("A", 1), ("A", 4), ("A", 8), ("B", 1), (None, 3), (None, 7), (None, 11)]
    lines = frames.lines(
        [
            line(f"{customer_id}{day}", customer_id, date(2024, 1, day))
            for customer_id, day in visits
        ]
    )
    active = collect_by_key(
        trends.compute_rolling_activity(lines, window_days=3), "active_customers"
    )
    assert {window_end.day: count for window_end, count in active.items()} == {
        1: 2,
        3: 2,
        4: 1,
        7: 0,
        8: 1,
        11: 0,
    }


def test_purchase_intervals_count_days_rather_than_lines(frames, customers):
    days = ["2024-12-01", "2024-12-01", "2024-12-03", "2024-12-08"]
    lines = frames.lines(
        [line(f"T{n}", "C1", day) for n, day in enumerate(days)] + [line("T9", "C2")]
    )
    assert collect_tuples(
        purchases.compute_purchase_intervals(lines, customers, AS_OF)
    ) == [("C1", 3, 3.5, 5, 24, 24 / 3.5)]


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["C1", "C2", "C3"]),
            st.dates(date(2023, 11, 1), date(2025, 2, 1)),
            st.integers(-2, 5),
            st.decimals(-50, 5000, places=2),
            st.sampled_from(["P1", "P2"]),
        ),
        min_size=5,
    )
)
def test_revenue_reconciles_across_reports_when_all_ids_match(
    frames, customers, entries
):
    lines = frames.lines(
        [line(f"T{number}", *entry) for number, entry in enumerate(entries)]
    )
    products = frames.products([product("P1", None), product("P2", "")])
    buyers = rfm.materialize_scorable(rfm.rfm_metrics(lines, customers, AS_OF))
    revenues = [
        collect_by_key(reports.category_revenue(lines, products), "gross_revenue"),
        collect_by_key(reports.monthly_trend(lines), "net_revenue"),
        collect_by_key(reports.country_summary(lines), "revenue"),
        collect_by_key(segment_summary(segment_customers(buyers)), "total_revenue"),
    ]
    expected_revenue = sum(
        revenue for _, _, quantity, revenue, _ in entries if quantity > 0
    )
    assert {sum(report.values()) for report in revenues} == {expected_revenue}


def test_empty_input_returns_empty_reports_and_null_ratios(frames, customers):
    lines = frames.lines([])
    buyers = rfm.materialize_scorable(rfm.rfm_metrics(lines, customers, AS_OF))
    segmented = segment_customers(buyers)
    quality_report = quality.data_quality(lines)
    kpis = dashboard.compute_headline_kpis(segmented, quality_report)

    assert collect_report_values(quality_report) == [
        ("transactions", 0, 0, 0, 0, 0, None)
    ]
    assert collect_report_values(rfm.portfolio_summary(buyers)) == [(0, 0.0, None)]
    assert collect_report_values(kpis) == [(0.0, 0, None, None, None, 0, 0, None, None)]
    displays = [card.display for card in dashboard.build_kpi_cards(kpis).collect()]
    assert displays == ["$0", "0", None, None, "0 customers", None]
    assert set(collect_by_key(features.feature_profile(buyers), "mean").items()) == {
        (name, None) for name in rfm.FEATURES
    }
    for df in (
        segment_summary(segmented),
        dashboard.scatter_sample(segmented),
        features.normalize_rfm(buyers),
        features.approximate_percentiles(buyers),
        trends.net_revenue_trend(lines),
        purchases.compute_rfm_at_purchase(lines),
    ):
        assert df.collect() == []
