"""Tests for matching returns to sales, using synthetic transaction lines."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.rows import customer, line, collect_tuples
from tillscope.operators import returns
from tillscope.sources import scratch


def reference_match_returns(lines):
    stacks, expected = defaultdict(list), Counter()
    sorted_lines = sorted(lines, key=lambda row: (row[3], row[4] < 0, row[0]))
    for transaction_id, customer_id, product_id, day, quantity, *_ in sorted_lines:
        stack = stacks[customer_id, product_id]
        unmatched_units = -quantity
        if quantity > 0:
            stack.append([transaction_id, day, quantity])
        while unmatched_units > 0 and stack:
            units = min(unmatched_units, stack[-1][2])
            expected[
                transaction_id, stack[-1][0], units, (day - stack[-1][1]).days
            ] += 1
            unmatched_units, stack[-1][2] = (
                unmatched_units - units,
                stack[-1][2] - units,
            )
            if not stack[-1][2]:
                stack.pop()
        if unmatched_units > 0:
            expected[transaction_id, None, unmatched_units, None] += 1
    return expected


def collect_matched_returns(frames, lines):
    customers = frames.customers(map(customer, {row[1] for row in lines}))
    return Counter(
        collect_tuples(returns.match_returns(frames.lines(lines), customers))
    )


def make_daily_lines(quantities):
    days = (
        date(2010, 1, 1) + timedelta(days=offset) for offset in range(len(quantities))
    )
    return [
        line(f"T{day}", "A", day, quantity) for day, quantity in zip(days, quantities)
    ]


@pytest.mark.parametrize("slice_lines", [7, returns.SLICE_LINES])
def test_returns_match_sales_in_lifo_order(frames, monkeypatch, slice_lines):
    monkeypatch.setattr(returns, "SLICE_LINES", slice_lines)
    rng = random.Random(3)
    lines = [
        line(f"T{n:03d}", rng.choice("AAB"), f"2024-01-{rng.randint(10, 28)}", quantity)
        for n, quantity in enumerate(
            rng.choices([1, 2, 9, -1, -3, -8, 10**9, -(10**9)], k=300)
        )
    ]
    assert collect_matched_returns(frames, lines) == reference_match_returns(lines)


def test_returns_match_across_slices_of_one_customer_product_pair(frames):
    lines = make_daily_lines([-2, *[3] * 200, *[-7] * 90])
    assert collect_matched_returns(frames, lines) == reference_match_returns(lines)


def test_composite_keys_with_same_concatenation_do_not_collide(frames):
    lines = [line("T1", "A", product="BC"), line("T2", "AB", quantity=-1, product="C")]
    assert collect_matched_returns(frames, lines) == {("T2", None, 1, None): 1}
    assert collect_matched_returns(frames, []) == {}


def test_bulk_returns_and_repurchases_keep_intermediate_row_count_linear(spark, frames):
    lines = make_daily_lines([1] * 1000 + [-1000, 1000] * 500)
    with scratch.scope(spark):
        assert collect_matched_returns(frames, lines) == reference_match_returns(lines)
        scratch_dir = Path(
            scratch.new_path(spark, "unused").removeprefix("file:")
        ).parent
        row_count = sum(
            pq.read_metadata(file).num_rows for file in scratch_dir.rglob("*.parquet")
        )
    assert len(lines) < row_count < 3 * len(lines)
