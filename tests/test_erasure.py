"""Tests for erasing synthetic customers from single-run and multi-run stores."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.awkward import write_table
from tests.rows import (
    AS_OF,
    collect_by_key,
    customer,
    erasure,
    line,
    make_feed_row,
    product,
)
from tillscope import cli
from tillscope.operators import kmeans, rfm
from tillscope.plans import history, hygiene, loading, marts, merging, publishing
from tillscope.plans.erasure import (
    CUSTOMER_ID_COLUMNS,
    ErasureIncompleteError,
    erase_customers,
    pending_removals,
)
from tillscope.session import run_concurrently
from tillscope.sources import schemas, tables
from tillscope.sources.store import Store, Table
from tillscope.streaming import cluster_tracking, feed_jobs, launch, line_jobs
from tillscope.streaming.runner import run_available_now

LINES = [line("T1", "GONE"), line("T2", "gone ", "2024-07-01"), line("T3", "C1")]
FEED = [
    make_feed_row(1, 0, erasure("GONE")),
    make_feed_row(2, 0, erasure("C1")),
    make_feed_row(3, 1, (*customer("C1"), False)),
]


def find_files_with_erased_customer(store):
    def read_content(file):
        return (
            pq.read_table(file).to_pylist()
            if file.suffix == ".parquet"
            else file.read_bytes()
        )

    files = filter(Path.is_file, Path(store.root).rglob("*"))
    return sorted(
        str(file) for file in files if "gone" in str(read_content(file)).lower()
    )


@pytest.fixture
def stocked(frames, store):
    lines = frames.lines(LINES)
    customers = frames.customers([customer("GONE"), customer("C1")])
    loading.seed(store, transactions=lines, customers=customers)
    merging.save_results(store, lines, customers, AS_OF)
    return store


def test_erasure_removes_customer_id_from_all_files_and_keeps_transactions(
    frames, stocked
):
    for _ in range(2):
        erase_customers(stocked, frames.customer_feed(FEED))
    customer_by_transaction = collect_by_key(
        tables.read_transactions(stocked), "customer_id"
    )
    assert customer_by_transaction == {"T1": None, "T2": None, "T3": "C1"}
    assert set(collect_by_key(stocked.read(merging.CUSTOMER_METRICS), "monetary")) == {
        "C1"
    }
    assert find_files_with_erased_customer(stocked) == pending_removals(stocked) == []


def test_erasure_interrupted_before_purge_fails_on_rerun_until_files_are_removed(
    spark, frames, stocked, tmp_path, monkeypatch, capsys
):
    def raise_interrupt(_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(Store, "purge", raise_interrupt)
        erase_customers(stocked, frames.customer_feed(FEED))

    write_table(tmp_path / "feed", "all", FEED, schemas.CUSTOMER_FEED)
    command = ["erase", "--store", stocked.root, "--customers", str(tmp_path / "feed")]
    assert cli.main(command) == 1
    reported_paths = capsys.readouterr().out.splitlines()
    assert reported_paths == find_files_with_erased_customer(stocked)

    # The tables no longer link this unnormalized ID to the erased customer.
    (unnormalized_id_path,) = (
        path for path in reported_paths if "part=2024-07" in path
    )
    for path in set(reported_paths) - {unnormalized_id_path}:
        Path(path).unlink()
    with pytest.raises(ErasureIncompleteError) as exc_info:
        erase_customers(Store(spark, stocked.root), frames.customer_feed([]))
    assert exc_info.value.paths == [unnormalized_id_path]

    Path(unnormalized_id_path).unlink()
    assert cli.main(command) == 0
    assert tables.read_transactions(stocked).count() == len(LINES)


def test_audience_exports_and_orphaned_files_block_erasure(spark, frames, stocked):
    publishing.JOBS["audiences"](stocked, AS_OF)
    Store(spark, stocked.root).stage(
        tables.loaded("transactions", frames.lines(LINES[:1]))
    )
    orphaned_dir = Path(stocked.root, "customers", "crashed", "_temporary")
    orphaned_dir.mkdir(parents=True)
    with pytest.raises(ErasureIncompleteError) as exc_info:
        erase_customers(stocked, frames.customer_feed(FEED))
    assert exc_info.value.paths == [
        str(orphaned_dir),
        *find_files_with_erased_customer(stocked),
    ]
    assert [Path(path).suffix for path in exc_info.value.paths] == [
        "",
        ".csv",
        ".parquet",
    ]


def test_erasure_removes_customer_from_streaming_state_and_jobs_resume(
    spark, frames, store, tmp_path
):
    other_ids = [f"C{i}" for i in range(1, 9)]
    lines = [line(f"G{i}", "GONE", "2022-01-01", revenue=900) for i in range(3)]
    lines += [
        line(f"T{key}", key, f"2024-0{key[1]}-01", revenue=key[1]) for key in other_ids
    ]
    customers = frames.customers(map(customer, ["GONE", *other_ids]))
    products = frames.products([product("P1")])
    loading.seed(
        store, transactions=frames.lines(lines), customers=customers, products=products
    )
    history.initialize_history(store, customers)
    new_lines = [
        line("N1", "GONE", "2025-01-02"),
        line("N2", " Gone", "2025-01-02"),
        line("N3", "C1"),
    ]
    messages = [make_feed_row(i, i, row) for i, row in enumerate(new_lines)]
    write_table(tmp_path / "inbox", "first", messages, schemas.TRANSACTION_FEED)

    def run_job(job):
        run_available_now(
            launch.prepare_job(job, store, str(tmp_path / "inbox"), AS_OF)
        )

    jobs = ("ingest", "winback-alerts", "clusters", "monthly-trend", "customer-totals")
    run_concurrently(spark, [lambda job=job: run_job(job) for job in jobs])
    assert set(collect_by_key(store.read(feed_jobs.WINBACK_ALERTS), "segment")) == {
        "GONE"
    }
    erase_customers(store, frames.customer_feed(FEED[:1]))

    assert find_files_with_erased_customer(store) == []
    assert collect_by_key(store.read(feed_jobs.FEED_MESSAGES), "customer_id") == {
        0: None,
        1: None,
        2: "C1",
    }
    tracked_totals = [
        row.totals for row in sorted(store.read(cluster_tracking.CENTRES).collect())
    ]
    members = store.read(cluster_tracking.MEMBERS)
    assert np.array_equal(
        tracked_totals,
        kmeans.compute_cluster_totals(members, rfm.MEASURES, len(tracked_totals)),
    )

    next_batch = [make_feed_row(9, 9, line("N4", "C1"))]
    write_table(tmp_path / "inbox", "second", next_batch, schemas.TRANSACTION_FEED)
    run_job("customer-totals")
    assert collect_by_key(store.read(line_jobs.LIVE_TOTALS), "frequency") == {"C1": 2}


def test_erasure_covers_every_table_with_customer_id():
    modules = [tables, loading, merging, marts, hygiene, history]
    modules += [feed_jobs, line_jobs, cluster_tracking]
    values = [value for module in modules for value in vars(module).values()]
    declared_tables = [value for value in values if isinstance(value, Table)]
    pii_table_names = {
        table.name for table in declared_tables if "customer_id" in table.schema.names
    }
    assert pii_table_names <= {
        id_column.table.name for id_column in CUSTOMER_ID_COLUMNS
    }
