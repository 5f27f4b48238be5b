"""Tests for the customer history (SCD Type 2) table, using synthetic feed messages."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.rows import collect_by_key, customer, erasure, make_feed_row, collect_tuples
from tillscope.plans import history


def moved(message_id, minute, customer_id, country):
    return make_feed_row(message_id, minute, (*customer(customer_id, country), False))


def timestamp_at_minute(minute):
    return datetime(2025, 1, 1, 0, minute)


EARLY = [
    moved(1, 10, "A", "Abroad"),
    moved(2, 10, "B", "Abroad"),
    moved(6, 30, "C", "Overruled"),
]
LATE = [
    moved(3, 20, "A", "Norland"),
    make_feed_row(4, 20, erasure("B")),
    moved(7, 30, "C", None),
]


@pytest.mark.parametrize("deliveries", [[EARLY + LATE + EARLY], [LATE, EARLY, LATE]])
def test_history_is_independent_of_message_order_batching_and_redelivery(
    frames, store, deliveries
):
    history.initialize_history(store, frames.customers(map(customer, "ABD")))
    for messages in deliveries:
        history.merge_history(store, frames.customer_feed(messages))

    columns = "customer_id", "version", "country", "valid_from", "valid_to"
    assert sorted(
        collect_tuples(store.read(history.CUSTOMER_HISTORY).select(*columns))
    ) == [
        ("A", 1, "Norland", None, timestamp_at_minute(10)),
        ("A", 2, "Abroad", timestamp_at_minute(10), timestamp_at_minute(20)),
        ("A", 3, "Norland", timestamp_at_minute(20), None),
        ("C", 1, None, timestamp_at_minute(30), None),
        ("D", 1, "Norland", None, None),
    ]
    snapshot = collect_by_key(
        history.get_customers_as_of(store, timestamp_at_minute(10)), "country"
    )
    assert snapshot == {"A": "Abroad", "D": "Norland"}
