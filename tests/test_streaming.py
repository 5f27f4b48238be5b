"""Tests for the streaming jobs, driven one input file at a time."""

from __future__ import annotations

import random
from datetime import date, datetime
from pathlib import Path
from unittest import mock

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import write_table
from tests.comparison import assert_same_rows
from tests.rows import (
    AS_OF,
    collect_by_key,
    customer,
    line,
    make_feed_row,
    product,
    collect_tuples,
)
from tillscope.operators import changes, clusters, features, rfm
from tillscope.plans.loading import seed
from tillscope.queries import live
from tillscope.sources import schemas, tables
from tillscope.sources.dataset import Dataset
from tillscope.sources.store import Store
from tillscope.streaming import cluster_tracking, feed_jobs, launch, line_jobs
from tillscope.streaming.runner import run_available_now, read_inbox


class StreamingJobHarness:
    """Writes one input file at a time and restarts the job for each, simulating scheduled runs."""

    def __init__(self, job: str, store: Store) -> None:
        self.job, self.store = job, store
        self.inbox = Path(store.root).parent / "inbox"

    def run(self) -> None:
        reopened = Store(self.store.spark, self.store.root)
        run_available_now(
            launch.prepare_job(self.job, reopened, str(self.inbox), AS_OF)
        )

    def deliver(self, *rows: tuple) -> None:
        schema = (
            schemas.TRANSACTIONS
            if self.job in launch.LINE_JOBS
            else schemas.TRANSACTION_FEED
        )
        write_table(
            self.inbox, f"delivery{len(list(self.inbox.glob('*')))}", rows, schema
        )
        self.run()


def test_ingest_deduplicates_messages_regardless_of_arrival_delay(store):
    old = make_feed_row(1, -500_000, line("T1", country=None))
    new = make_feed_row(2, 0, line("T1"))
    harness = StreamingJobHarness("ingest", store)
    harness.deliver(new, new)
    harness.deliver(old)
    harness.deliver(new, old)
    assert sorted(collect_tuples(store.read(feed_jobs.FEED_MESSAGES))) == [old, new]


def test_backlog_is_processed_in_multiple_micro_batches(spark, store, tmp_path):
    for number in range(3):
        rows = [make_feed_row(number, 0, line("T1")), make_feed_row(9, 0, line("T1"))]
        write_table(tmp_path / "inbox", f"file{number}", rows, schemas.TRANSACTION_FEED)
    feed = read_inbox(
        spark, str(tmp_path / "inbox"), schemas.TRANSACTION_FEED, batch_bytes=1
    )
    run_available_now(feed_jobs.ingest(feed, store))
    assert store.last_batch("ingest") == 2
    assert store.read(feed_jobs.FEED_MESSAGES).count() == 4


def test_job_fails_to_start_when_checkpoint_is_missing(store):
    store.commit(batch=("ingest", 7))
    with pytest.raises(FileNotFoundError, match="checkpoint is gone"):
        StreamingJobHarness("ingest", store).deliver(make_feed_row(1, 0, line("T1")))


def test_out_of_order_message_does_not_overwrite_correction(frames, store):
    seed(store, transactions=frames.lines([line("T1"), line("UNTOUCHED")]))
    harness = StreamingJobHarness("upsert", store)
    harness.deliver(make_feed_row(2, 5, line("T1", on="2025-01-01", revenue=2)))
    harness.deliver(
        make_feed_row(3, 4, line("T1", revenue=3)),
        make_feed_row(1, 5, line("T1", revenue=1)),
    )
    assert collect_by_key(tables.read_transactions(store), "revenue") == {
        "T1": 2,
        "UNTOUCHED": 10,
    }


def test_correction_retracts_revenue_and_removes_empty_group(frames, store):
    seed(
        store, products=frames.products([product("P1", "Kitchen"), product("P2", None)])
    )
    harness = StreamingJobHarness("category-revenue", store)

    def deliver_and_read_report(*messages):
        harness.deliver(*messages)
        return collect_tuples(store.read(feed_jobs.DAILY_CATEGORY_REVENUE))

    original = make_feed_row(1, 0, line("T1", on="2025-01-02", product="P1"))
    assert deliver_and_read_report(original) == [(date(2025, 1, 2), "Kitchen", 1, 10)]
    assert deliver_and_read_report(
        make_feed_row(2, 1, line("T1", on=None, product="P2"))
    ) == [(None, None, 1, 10)]
    assert (
        deliver_and_read_report(
            original, make_feed_row(3, 1, line("T1", product="UNLISTED"))
        )
        == []
    )


def test_late_message_is_counted_once_in_its_event_time_hour(store):
    harness = StreamingJobHarness("quality", store)
    return_message = make_feed_row(1, 59, line("T1", customer="", quantity=-1))
    harness.deliver(return_message, make_feed_row(2, 60, line("T2")))
    harness.deliver(return_message, make_feed_row(3, 0, line("T1", on=None, price=0)))
    assert sorted(collect_tuples(store.read(feed_jobs.HOURLY_QUALITY))) == [
        (datetime(2025, 1, 1, 0), 2, 1, 1, 1, 1, 50),
        (datetime(2025, 1, 1, 1), 1, 0, 0, 0, 0, 0),
    ]


def test_winback_alert_uses_earliest_sent_sale_and_persists_after_corrections(
    frames, store
):
    history = [line(f"T{n}", f"C{n}", f"2024-0{n}-01") for n in range(1, 6)]
    customers = [customer(f"C{n}") for n in range(1, 6)]
    seed(
        store, transactions=frames.lines(history), customers=frames.customers(customers)
    )
    harness = StreamingJobHarness("winback-alerts", store)
    harness.deliver(
        make_feed_row(5, 50, line("A", "C1", "2025-01-01")),
        make_feed_row(6, 1, line("ACTIVE", "C5", "2025-01-01")),
        make_feed_row(7, 1, line("LATE", "C2", "2024-12-31")),
    )
    harness.deliver(make_feed_row(8, -40, line("B", "C1", "2025-01-02")))
    harness.deliver(make_feed_row(9, 60, line("B", "C1", "2025-01-02", quantity=0)))
    alerts = collect_by_key(
        store.read(feed_jobs.WINBACK_ALERTS), "segment", "message_id"
    )
    assert alerts == {"C1": ("Hibernating", 8)}


@pytest.mark.parametrize("job", ["monthly-trend", "customer-totals"])
@pytest.mark.parametrize("published", [False, True])
def test_lines_are_counted_exactly_once_on_crash_before_or_after_commit(
    store, job, published
):
    def failing_publish(self, staged, batch, publish=Store.publish):
        if published:
            publish(self, staged, batch)
        raise OSError("made-up crash")

    harness = StreamingJobHarness(job, store)
    with mock.patch.object(Store, "publish", failing_publish), pytest.raises(
        StreamingQueryException
    ):
        harness.deliver(line("T1"), line("T2"))
    harness.deliver(line("T3"))

    if job == "monthly-trend":
        assert collect_tuples(store.read(line_jobs.MONTHLY_TREND)) == [
            ("2024-06", 1, 3, 30, 10)
        ]
    else:
        assert collect_by_key(
            store.read(line_jobs.LIVE_TOTALS), "frequency", "monetary"
        ) == {"C1": (3, 30)}


def test_live_metrics_retain_early_return_with_one_state_row_per_customer(
    frames, store
):
    customers = frames.customers([customer("C1"), customer("C2")])
    batches = [
        [line("T1", "C1", "2024-12-01", quantity=-1), line("T2", "C2")],
        [line("T3", "C1", "2024-11-01")],
        [line("T4", "C1", "2022-01-01")],
    ]
    harness = StreamingJobHarness("customer-totals", store)
    processed_rows = []
    for rows in batches:
        harness.deliver(*rows)
        processed_rows += rows
        expected = rfm.rfm_metrics(
            frames.lines(processed_rows), customers, AS_OF
        ).collect()
        assert_same_rows(
            line_jobs.live_metrics(store, customers, AS_OF).collect(), expected
        )
        assert store.read(line_jobs.LIVE_TOTALS).count() == 2


def test_monthly_trend_counts_distinct_customers_across_batches(store):
    harness = StreamingJobHarness("monthly-trend", store)
    for number, customer_id in enumerate(["A", "B", "A"]):
        harness.deliver(line(f"T{number}", customer_id, on=None))
    assert collect_tuples(store.read(line_jobs.MONTHLY_TREND)) == [(None, 2, 3, 30, 10)]


def test_tracked_centroids_equal_mean_of_current_members(frames, store):
    rng = random.Random(8)
    sales = [
        (date(2024, rng.randint(1, 12), 9), 1, rng.randrange(90)) for _ in range(60)
    ]
    history = frames.lines(
        [line(f"T{n}", f"C{n % 20}", *sale) for n, sale in enumerate(sales)]
    )
    customers = frames.customers([customer(f"C{n}") for n in range(22)])
    seed(store, transactions=history, customers=customers)
    initial_metrics = rfm.materialize_scorable(
        rfm.rfm_metrics(history, customers, AS_OF)
    )
    model = clusters.fit_value_model(initial_metrics)
    first_batch = [
        make_feed_row(1, 0, line("F1", "C0", "2025-01-03", revenue=900)),
        make_feed_row(2, 0, line("F2", "C20", "2025-01-04")),
        make_feed_row(3, 0, line("F3", "C21", "2025-01-04")),
        make_feed_row(4, 0, line("F4", "UNREGISTERED", "2025-01-04")),
        make_feed_row(6, 0, line("LATE", "C2", "2023-02-02")),
        make_feed_row(7, 0, line("UNDATED", "C3", None)),
        make_feed_row(8, 0, line("T4", "C4", "2025-01-02")),
    ]
    second_batch = [
        first_batch[0],
        make_feed_row(5, 1, line("F3", "C1", "2025-01-09", revenue=40)),
        *[make_feed_row(n, 1, line(f"T{n}", "C6", "2022-03-03")) for n in (15, 35, 55)],
    ]
    harness = StreamingJobHarness("clusters", store)
    harness.deliver(*first_batch)
    harness.deliver(*second_batch)

    expected_metrics = rfm.rfm_metrics(
        changes.apply_transaction_feed(
            history, frames.feed(first_batch + second_batch)
        ),
        customers,
        AS_OF,
    )
    members = store.read(cluster_tracking.MEMBERS).dropna(subset="cluster_id")
    assert collect_by_key(members, *rfm.MEASURES) == collect_by_key(
        expected_metrics, *rfm.MEASURES
    )

    before = collect_by_key(model.assign(initial_metrics), "cluster_id")
    after = collect_by_key(members, "cluster_id")
    affected_ids = {f"C{n}" for n in (0, 1, 2, 3, 4, 6, 20)}
    assert {key for key in after if after[key] != before.get(key)} <= affected_ids
    assert model.labels[after["C0"]] == "High Value"

    points = members.select(
        "cluster_id", *features.scaled_feature_columns(model.scaling, "xyz")
    ).collect()
    for cluster in cluster_tracking.cluster_drift(store).collect():
        cluster_points = [
            point[1:] for point in points if point.cluster_id == cluster.cluster_id
        ]
        assert cluster.customers == len(cluster_points)
        assert np.allclose(
            np.mean(cluster_points, axis=0), cluster[1:4], rtol=0, atol=1e-12
        )


def test_one_month_feed_updates_all_members_with_small_centroid_drift(
    spark, store, medium_dir
):
    with mock.patch.object(live.cycle, "trial_store", return_value=store):
        drifts = collect_by_key(live.stream_cluster_updates(spark, medium_dir), "drift")
    assert sorted(drifts) == [0, 1, 2, 3, 4]
    assert 0 < max(drifts.values()) < 0.1

    data = Dataset(spark, medium_dir)
    merged = changes.apply_transaction_feed(data.transactions, data.transaction_feed)
    expected = collect_by_key(
        rfm.rfm_metrics(merged, data.customers, AS_OF), *rfm.MEASURES
    )
    buyers = store.read(cluster_tracking.MEMBERS).filter("frequency > 0")
    assert collect_by_key(buyers, *rfm.MEASURES) == expected
