"""Tests for table loads and merges. All invalid records are synthetic."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from unittest import mock

import pytest

from tests.awkward import write_table
from tests.comparison import assert_same_rows
from tests.rows import (
    AS_OF,
    collect_by_key,
    customer,
    erasure,
    line,
    make_feed_row,
    to_money,
    product,
    collect_tuples,
)
from tillscope.functions.frames import create_small_dataframe
from tillscope.operators import changes, rfm
from tillscope.plans import adhoc, loading, merging
from tillscope.sources import schemas, tables
from tillscope.sources.dataset import Dataset
from tillscope.sources.store import Store


@pytest.fixture
def stocked(frames, store):
    loading.seed(
        store,
        transactions=frames.lines(
            [
                line("OCT", "C1", "2024-10-31"),
                line("NOV", "C2", "2024-11-01"),
                line("DEC", "C1", "2024-12-31"),
                line("UNDATED", "C3", None),
            ]
        ),
        customers=frames.customers([customer("C1"), customer("C2")]),
        products=frames.products([product("P1")]),
    )
    return store


def get_stored_keys(store):
    retail = tables.read_retail(store)
    return {name: sorted(row[0] for row in df.collect()) for name, df in retail.items()}


def extracts(frames, products):
    invalid_date_row = ("NEW", "C1", "P1", "soon", "1", "10", "10", "Norland", "Web")
    return {
        "transactions": frames.extract("transactions", [invalid_date_row]),
        "customers": frames.extract("customers", []),
        "products": frames.extract("products", products),
    }


def test_strict_load_overwrites_all_tables_and_tolerates_invalid_dates(frames, stocked):
    audits = loading.load_strictly(stocked, extracts(frames, [product("P2")]))
    assert get_stored_keys(stocked) == {
        "transactions": ["NEW"],
        "customers": [],
        "products": ["P2"],
    }
    assert audits["customers"] == (0, 0, 0)
    assert list(stocked.layout(tables.TRANSACTIONS)) == ["undated"]


@pytest.mark.parametrize(
    ("products", "audit"),
    [
        ([product("P2"), product("P2")], (2, 0, 1)),
        ([product(None), product("")], (2, 0, 1)),
        (
            [("P2", "Mug", "Kitchen", None), ("P3", "Mug", "Kitchen", "12,50")],
            (2, 2, 0),
        ),
    ],
)
def test_any_validation_error_aborts_entire_strict_load(
    frames, stocked, products, audit
):
    before = get_stored_keys(stocked)
    with pytest.raises(loading.LoadValidationError, match="products has") as exc_info:
        loading.load_strictly(stocked, extracts(frames, products))
    assert exc_info.value.audits["products"] == audit
    assert get_stored_keys(stocked) == before


def test_full_refresh_replaces_all_rows_and_rejects_duplicate_keys(frames, stocked):
    snapshot = [line("T1", on="2020-01-01", country=None)]
    for _ in range(2):
        loading.full_refresh(stocked, transactions=frames.lines(snapshot))
    with pytest.raises(loading.LoadValidationError):
        loading.full_refresh(
            stocked, transactions=frames.lines([line("T2"), line("T2")])
        )
    assert collect_tuples(tables.read_transactions(stocked)) == snapshot


def test_extreme_values_round_trip_through_csv(spark, store, tmp_path):
    max_amount = "9999999999999999.99"
    rows = {
        "transactions": [
            line(
                "",
                on="0001-01-01",
                quantity=2**31 - 1,
                revenue=max_amount,
                price=f"-{max_amount}",
            ),
            line("#1", on="9999-12-31", quantity=-(2**31), country="a\rb", channel='"'),
        ],
        "customers": [],
        "products": [product("P1", name="long" * 20_000)],
    }
    for name, schema in schemas.RETAIL_SCHEMAS.items():
        write_table(tmp_path, f"retail_{name}", rows[name], schema)
    Dataset(spark, str(tmp_path)).export_csv(str(tmp_path / "csv"))
    loading.load_csv_inputs(store, str(tmp_path / "csv"))
    assert {
        name: sorted(collect_tuples(df))
        for name, df in tables.read_retail(store).items()
    } == rows


def test_tolerant_load_loads_or_quarantines_every_record(frames, store):
    rows = [
        *[("P1", None, " Kitchen ", " +4.505 "), ("P1", "", " Kitchen ", " +4.505 ")],
        *[("P2", "Mug", "Kitchen", "5"), ("P2", "Mug", "Kitchen", "five")],
        *[(None, "Mug", "Kitchen", "n/a")] * 3,
    ]
    loading.load_tolerantly(store, {"products": frames.extract("products", rows)})
    assert collect_tuples(store.read(tables.PRODUCTS)) == [
        ("P1", "", " Kitchen ", to_money("4.51"))
    ]
    assert sorted(collect_tuples(store.read(tables.quarantine("products")))) == [
        ("", "Mug", "Kitchen", "n/a", "missing_key", 3, None),
        ("P2", "Mug", "Kitchen", "5", "repeated_key", 1, None),
        ("P2", "Mug", "Kitchen", "five", "bad_number", 1, None),
    ]


def test_record_with_extra_fields_is_quarantined_without_affecting_others(
    store, tmp_path
):
    records = [",".join(schemas.PRODUCTS.names), 'P1,"a\r\nb",Kitchen,5', "P1,Mug,,12,"]
    (tmp_path / "products.csv").write_bytes(
        "\r\n".join([*records, records[1]]).encode()
    )
    loading.load_csv_tolerantly(store, str(tmp_path), ["products"])
    assert collect_tuples(store.read(tables.PRODUCTS)) == [product("P1", name="a\r\nb")]
    quarantined = collect_by_key(
        store.read(tables.quarantine("products")), "reason", "raw_record"
    )
    assert quarantined == {"P1": ("too_many_fields", records[2])}
    outcomes = loading.get_load_outcomes(store, "products").select(
        "outcome", "source_rows"
    )
    assert collect_by_key(outcomes, "source_rows") == {
        "loaded": 2,
        "too_many_fields": 1,
    }


def test_restatement_overwrites_only_target_months_and_is_idempotent(frames, stocked):
    before = stocked.layout(tables.TRANSACTIONS)
    rows = [
        line("DEC", on="2024-11-30", revenue=99),
        line("OCT", on="2024-11-02"),
        line("UNDATED", on="2024-11-02"),
        line("EARLY", on="2024-10-31"),
        line("VAGUE", on=None),
    ]
    for _ in range(2):
        loading.restate_months(
            stocked, frames.extract("transactions", rows), ["2024-11", "2024-12"]
        )

    after = stocked.layout(tables.TRANSACTIONS)
    assert sorted(after) == ["2024-10", "2024-11", "undated"]
    assert (after["2024-10"], after["undated"]) == (
        before["2024-10"],
        before["undated"],
    )
    revenue = collect_by_key(tables.read_transactions(stocked), "revenue")
    assert revenue == {"OCT": 10, "DEC": 99, "UNDATED": 10}
    assert collect_by_key(
        stocked.read(tables.quarantine("transactions")), "reason"
    ) == {
        "OCT": "stored_elsewhere",
        "UNDATED": "stored_elsewhere",
        "EARLY": "outside_period",
        "VAGUE": "undated",
    }


def test_order_lines_load_as_signed_facts_and_unpriced_rows_are_quarantined(
    spark, frames, store
):
    month_end = datetime(2024, 2, 29, 23, 59)
    returned = (7, 1, "C1", "P1", month_end, 3, Decimal("1.005"), True, "Web")
    marketplace = (123_456_789_012, 2, "GUEST", "P1", None, 1, Decimal(2), None, "Web")
    unpriced = (8, 1, "C1", "P1", month_end, 3, None, False, "Web")
    df = create_small_dataframe(
        spark, [returned, marketplace, unpriced] * 2, schemas.ORDER_LINES
    )
    loading.load_order_lines(store, df, frames.customers([customer("C1")]))

    assert sorted(collect_tuples(tables.read_transactions(store))) == [
        line("T0000000007-1", "C1", "2024-02-29", -3, revenue="-3.02", price="1.01"),
        line("T123456789012-2", "GUEST", None, 1, revenue=2, price=2, country=None),
    ]
    assert collect_tuples(store.read(loading.UNPRICED_ORDER_LINES)) == [unpriced]


def test_upsert_rewrites_only_partitions_with_replaced_rows(frames, stocked):
    before = stocked.layout(tables.TRANSACTIONS)
    feed = [
        make_feed_row(1, 0, line("NOV", on="2025-01-05")),
        make_feed_row(2, 0, line("LATE", on="2024-10-01")),
    ]
    merging.upsert_transactions(stocked, frames.feed(feed))

    after = stocked.layout(tables.TRANSACTIONS)
    assert "2024-11" not in after and after["2024-12"] == before["2024-12"]
    assert after["2024-10"][:1] == before["2024-10"] and len(after["2024-10"]) == 2
    assert get_stored_keys(stocked)["transactions"] == [
        "DEC",
        "LATE",
        "NOV",
        "OCT",
        "UNDATED",
    ]


def test_upsert_ignores_stale_and_replayed_messages(frames, stocked):
    updates = [
        make_feed_row(5, 9, line("DEC", revenue=3)),
        make_feed_row(4, 9, line("DEC", revenue=2)),
    ]
    merging.upsert_transactions(stocked, frames.feed(updates))
    layout = stocked.layout(tables.TRANSACTIONS)
    merging.upsert_transactions(
        stocked, frames.feed([make_feed_row(6, 8, line("DEC", revenue=1)), *updates])
    )
    assert collect_by_key(stocked.read(tables.TRANSACTIONS), "revenue", "message_id")[
        "DEC"
    ] == (3, 5)
    assert stocked.layout(tables.TRANSACTIONS) == layout


def test_upsert_can_be_retried_after_publish_failure(frames, stocked):
    feed = frames.feed(
        [make_feed_row(1, 0, line("DEC", revenue=3)), make_feed_row(2, 0, line("NEW"))]
    )
    before = get_stored_keys(stocked)["transactions"]
    with mock.patch.object(Store, "publish", side_effect=OSError), pytest.raises(
        OSError
    ):
        merging.upsert_transactions(stocked, feed)
    assert get_stored_keys(stocked)["transactions"] == before
    merging.upsert_transactions(stocked, feed)
    assert get_stored_keys(stocked)["transactions"] == sorted([*before, "NEW"])


def test_tombstone_blocks_older_updates_but_not_newer_ones(frames, stocked):
    def upsert_and_collect(*messages):
        merging.upsert_customers(stocked, frames.customer_feed(messages))
        return collect_by_key(tables.read_customers(stocked), "country")

    assert upsert_and_collect(
        make_feed_row(1, 5, (*customer("C1"), True)), make_feed_row(2, 5, erasure("C9"))
    ) == {"C2": "Norland"}
    assert collect_by_key(stocked.read(tables.CUSTOMERS, ["erased"]), "country") == {
        "C1": None,
        "C9": None,
    }
    assert upsert_and_collect(make_feed_row(3, 4, (*customer("C1", "Old"), False))) == {
        "C2": "Norland"
    }
    assert upsert_and_collect(make_feed_row(4, 6, (*customer("C1", "New"), False))) == {
        "C1": "New",
        "C2": "Norland",
    }


def assert_metrics_are_current(store):
    expected = rfm.rfm_metrics(
        tables.read_transactions(store), tables.read_customers(store), AS_OF
    )
    assert_same_rows(store.read(merging.CUSTOMER_METRICS).collect(), expected.collect())


def test_incremental_metrics_match_full_recompute(frames, stocked):
    reassignment = frames.feed(
        [make_feed_row(1, 0, line("DEC", "C2", "2024-12-01", -1, -10))]
    )
    sign_up = frames.customer_feed([make_feed_row(1, 0, (*customer("C3"), False))])
    for _ in range(2):
        merging.apply_feeds(stocked, reassignment, sign_up, AS_OF)
        assert_metrics_are_current(stocked)
    recency = collect_by_key(stocked.read(merging.CUSTOMER_METRICS), "recency_days")
    assert recency == {"C1": 62, "C2": 31, "C3": None}

    loading.full_refresh(
        stocked, transactions=frames.lines([line("ONLY", "C1", revenue=77)])
    )
    merging.apply_feeds(stocked, frames.feed([]), frames.customer_feed([]), AS_OF)
    assert collect_by_key(stocked.read(merging.CUSTOMER_METRICS), "monetary") == {
        "C1": 77
    }


def test_totals_are_recomputed_only_when_first_or_last_transaction_is_replaced(frames):
    def make_history(revenue):
        dates = {"1": "2024-01-01", "2": "2024-02-01", "3": "2024-03-01"}
        return frames.lines(
            [
                line(key + n, key, day, 1, revenue)
                for key in "ABCD"
                for n, day in dates.items()
            ]
        )

    # The stored totals deliberately differ from the transactions to expose recomputed customers.
    stored_totals = rfm.customer_totals(make_history(revenue=1000))
    updates = [
        line("B4", "B", revenue=1),
        line("C2", "C", revenue=1),
        line("D3", "D", revenue=1),
    ]
    transactions = make_history(revenue=10)
    replaced_df = transactions.filter("transaction_id IN ('C2', 'D3')")
    changed_df = changes.compute_changed_totals(
        stored_totals, transactions, replaced_df, frames.lines(updates)
    )
    assert collect_by_key(changed_df, "monetary") == {"B": 3001, "C": 2991, "D": 21}


def test_parameter_binding_prevents_sql_injection(spark, stocked):
    def count_matches(key):
        query = "SELECT count(*) AS found FROM customers WHERE customer_id = ?"
        return (
            adhoc.run_sql(spark, tables.read_retail(stocked), query, [key])
            .first()
            .found
        )

    # Synthetic SQL injection payloads.
    assert [
        count_matches(key) for key in ("C1", "x' OR '1'='1", "\\' OR true --", None)
    ] == [1, 0, 0, 0]
