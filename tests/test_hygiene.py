"""Tests for fact table cleaning, using synthetic transactions."""

from __future__ import annotations

from tests.rows import collect_by_key, customer, line, collect_tuples
from tillscope.operators import quality
from tillscope.plans import hygiene


def test_transaction_recorded_three_times_reports_both_duplicates(frames):
    lines = [
        *map(line, ["T1", "T2", "T3"]),
        line("W1", "WALK-IN"),
        line("W2", "WALK-IN"),
    ]
    duplicates = quality.find_duplicate_transactions(
        frames.lines(lines), frames.customers([customer("C1")])
    )
    assert collect_by_key(duplicates, "repeats_id", "likely") == {
        "T2": ("T1", True),
        "T3": ("T1", True),
        "W2": ("W1", False),
    }


def test_cleaning_audits_changes_and_is_idempotent(frames, store):
    customers = frames.customers([customer("C1")])
    lines = [
        line("T1", country="Ré"),
        line("T2", " c1", country="RE\u0301 "),
        line("T3", country="Ré", channel=" "),
    ]
    hygiene.clean_transactions(store, frames.lines(lines), customers)
    cleaned = store.read(hygiene.CLEAN_TRANSACTIONS)
    assert collect_by_key(cleaned, "changed_columns") == {"T1": None, "T3": "channel"}
    assert collect_by_key(store.read(hygiene.DROPPED_LINES), "repeats_id") == {
        "T2": "T1"
    }
    assert sorted(collect_tuples(store.read(hygiene.CHANGED_VALUES))) == [
        ("T2", "country", "RE\u0301 ", "Ré"),
        ("T2", "customer_id", " c1", "C1"),
        ("T3", "channel", " ", None),
    ]
    hygiene.clean_transactions(store, cleaned.drop("changed_columns"), customers)
    assert store.read(hygiene.CHANGED_VALUES).isEmpty()
    assert store.read(hygiene.DROPPED_LINES).isEmpty()
