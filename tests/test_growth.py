"""Tests for memory and shuffle behaviour on tables too large for a broadcast or a single task."""

from __future__ import annotations

import random
from collections import Counter
from contextlib import contextmanager
from datetime import date
from itertools import combinations
from unittest import mock

import pytest
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, from_csv, lit, raise_error

from tests.rows import (
    AS_OF,
    collect_by_key,
    erasure,
    make_feed_row,
    product,
    collect_tuples,
)
from tests.test_plans import plan, shuffles
from tillscope import session
from tillscope.operators import (
    baskets,
    changes,
    cleaning,
    facts,
    joins,
    purchases,
    quality,
    rfm,
    snapshots,
    suggestions,
    trends,
    validation,
)
from tillscope.plans import loading, merging
from tillscope.plans.erasure import erase_customers
from tillscope.queries import segmentation
from tillscope.sources import schemas, tables
from tillscope.sources.scratch import materialize
from tillscope.sources.text_formats import read_raw_csv, write_csv


@pytest.fixture
def cramped(spark, monkeypatch):
    """Return the session with the broadcast threshold lowered to about 200 rows."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 20_000)
    return spark


@pytest.fixture(scope="module")
def register(spark):
    """Return 2,000 synthetic customers, backed by files that Spark estimates to be small."""
    df = spark.range(2000).selectExpr(
        "concat('C', id)", "'Norland'", "DATE '2021-01-01'", "'25-34'", "'F'", "1"
    )
    return materialize(df.toDF(*schemas.CUSTOMERS.names))


@pytest.fixture(scope="module")
def lines(spark):
    """Return synthetic sales for 4,000 customers (half registered) on three dates 40 days apart."""
    df = spark.range(12_000).selectExpr(
        "concat('T', id)",
        "concat('C', id % 4000)",
        "'P1'",
        "date_add(DATE '2024-01-01', int(id div 4000) * 40)",
        "1",
        "10.00",
        "10.00",
        "'Norland'",
        "'Web'",
    )
    return materialize(df.toDF(*schemas.TRANSACTIONS.names).to(schemas.TRANSACTIONS))


def test_mining_prunes_items_outside_frequent_pairs_without_losing_rules(spark):
    rng = random.Random(3)
    base_baskets = [rng.sample("ABCDEFGH", rng.randint(1, 4)) for _ in range(120)]
    # X and Y are frequent only if the two large baskets at the end are counted.
    base_baskets += [["X", "Y"]] * 5
    rows = [([*items, f"rare{i}"],) for i, items in enumerate(base_baskets)]
    for i in (-1, -2):
        rows[i][0].extend(f"filler{i}.{j}" for j in range(40))
    itemset_counts = Counter(
        itemset
        for items in base_baskets
        for n in (2, 3, 4)
        for itemset in combinations(sorted(items), n)
    )
    expected = [
        (",".join(other for other in itemset if other != item), item, count)
        for itemset, count in itemset_counts.items()
        for item in itemset
        if count >= 5
    ]
    with mock.patch.object(
        FPGrowth, "fit", autospec=True, side_effect=FPGrowth.fit
    ) as fit_spy:
        rules = baskets.mine_association_rules(
            spark.createDataFrame(rows, "items array<string>")
        )
    assert sorted(rule[:3] for rule in rules.collect()) == sorted(expected)
    mined_items = {
        item for (items,) in fit_spy.call_args.args[1].collect() for item in items
    }
    assert sum(item.startswith("rare") for item in mined_items) == 2


def test_single_large_basket_produces_no_rules(spark):
    rows = [([f"P{i}" for i in range(200)],), *[(["P1"],)] * 9]
    assert baskets.mine_association_rules(
        spark.createDataFrame(rows, "items array<string>")
    ).isEmpty()


def test_baskets_do_not_broadcast_large_customer_table(
    cramped, frames, lines, register
):
    baskets_df = baskets.build_baskets(
        lines, register, frames.products([product("P1")])
    )
    assert "BroadcastExchange" not in plan(baskets_df)
    assert baskets_df.count() == 6000


@contextmanager
def each_write(inspect):
    """Collect the result of calling `inspect` on each DataFrame written inside the block."""
    results = []
    original_init = DataFrameWriter.__init__

    def spy(writer, rows):
        results.append(inspect(rows))
        original_init(writer, rows)

    with mock.patch.object(DataFrameWriter, "__init__", spy):
        yield results


def test_snapshot_partitions_scale_with_customer_count(
    cramped, monkeypatch, lines, register
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    with each_write(lambda rows: (plan(rows), rows.rdd.getNumPartitions())) as writes:
        snapshots_df = snapshots.segment_snapshots(
            lines, register, [date(2024, 2, 1), date(2024, 4, 1)]
        )
    query_plan, num_partitions = writes[0]
    assert "BroadcastExchange" not in query_plan and num_partitions >= 40
    assert collect_by_key(snapshots_df.groupBy("frequency").count(), "count") == {
        1: 2000,
        3: 2000,
    }


def largest_shuffle(rows) -> int:
    return max((count for _, count, _ in shuffles(rows)), default=0)


def every(step: int, rows, key: str):
    return rows.filter(f"int(substring({key}, 2)) % {step} = 0")


def test_large_upsert_shuffles_little_more_than_updated_rows(cramped, store, lines):
    loading.seed(store, transactions=lines)
    updates = every(12, lines, "transaction_id").withColumn("quantity", lit(2))
    batch = updates.selectExpr(
        "1L AS message_id", "TIMESTAMP_NTZ '2025-01-01' AS sent_at", "*"
    )
    with each_write(largest_shuffle) as shuffle_row_counts:
        merging.upsert_transactions(store, batch)
    assert max(shuffle_row_counts) < 1200
    expected = {f"T{i}": 1 if i % 12 else 2 for i in range(12_000)}
    assert collect_by_key(tables.read_transactions(store), "quantity") == expected


def test_semi_join_keeps_all_matches_when_filter_is_saturated(cramped):
    df = cramped.range(90_000).selectExpr("int(id) AS id")
    matched = joins.semi_join(df, cramped.range(0, 90_000, 3), "id")
    assert sorted(key for (key,) in matched.collect()) == list(range(0, 90_000, 3))


def test_recomputing_many_customer_totals_avoids_full_shuffle(cramped, lines):
    totals = materialize(rfm.customer_totals(lines))
    old_versions = every(10, lines, "customer_id").filter(
        "transaction_date = '2024-01-01'"
    )
    new_versions = old_versions.withColumn("transaction_date", lit(date(2024, 3, 1)))
    with each_write(largest_shuffle) as shuffle_row_counts:
        changed_totals = changes.compute_changed_totals(
            totals, lines, old_versions, new_versions
        )
    assert max(shuffle_row_counts) < 1500
    expected = {f"C{i}": (3, date(2024, 2, 10)) for i in range(0, 4000, 10)}
    assert (
        collect_by_key(changed_totals, "frequency", "first_purchase_date") == expected
    )


def test_suggestion_partitions_scale_with_candidate_count(
    frames, monkeypatch, register
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 250)
    purchased = register.select("customer_id", lit("P0").alias("product_id"))
    products = frames.products([product(f"P{i}") for i in range(8)])
    suggestions_df = suggestions.suggest_products(purchased, products)
    assert suggestions_df.rdd.getNumPartitions() >= 40
    suggestion_counts = Counter(
        (row.place, row.product_id) for row in suggestions_df.collect()
    )
    assert suggestion_counts == {(rank, f"P{rank}"): 2000 for rank in range(1, 6)}


def test_transaction_write_uses_bypass_merge_shuffle_and_concurrent_writers(
    spark, store, lines
):
    spark.conf.unset(session.MAX_FILE_WRITERS_KEY)
    with each_write(shuffles) as writes:
        loading.seed(store, transactions=lines)
    [[(_, count, partition_sizes)]] = writes
    bypass_threshold = spark.sparkContext.getConf().get(
        "spark.shuffle.sort.bypassMergeThreshold", "200"
    )
    assert count == 12_000 and len(partition_sizes) <= int(bypass_threshold)
    assert int(spark.conf.get(session.MAX_FILE_WRITERS_KEY)) > 1


def test_task_writes_more_month_partitions_than_open_file_limit(store, lines):
    month = expr(
        "add_months(DATE '2020-01-01', int(substring(transaction_id, 2)) % 40)"
    )
    multi_month_lines = lines.withColumn("transaction_date", month)
    loading.seed(store, transactions=multi_month_lines)
    stored = tables.read_transactions(store)
    assert len(stored.inputFiles()) == 40
    assert sorted(stored.collect()) == sorted(multi_month_lines.collect())


@pytest.mark.parametrize("tolerant", [False, True])
def test_unquoted_records_bypass_csv_parser_with_identical_results(
    spark, tmp_path, tolerant
):
    # Synthetic edge-case records.
    records = [
        "1,2,3",
        ",,",
        " x , ,\t",
        "#x,\\,é🛒",
        "short",
        "a\rb,'c',\\n",
        "  ",
        "\0,null,",
    ]
    path = tmp_path / "plain.csv"
    schema = schemas.build_schema(**dict.fromkeys("abc", schemas.STRING))
    path.write_bytes("\n".join(["a,b,c", *records]).encode())
    raw_df = spark.createDataFrame([(record,) for record in records], "record string")
    expected = raw_df.select(
        from_csv("record", schema.simpleString()).alias("row")
    ).select("row.*")

    def fail_on_parse(record, schema_ddl, options):
        return raise_error(record).cast(f"struct<{schema_ddl}>")

    with mock.patch.object(F, "from_csv", fail_on_parse):
        actual = read_raw_csv(spark, str(path), schema, tolerant)
    assert collect_tuples(actual.select(schema.names)) == collect_tuples(expected)


def test_bulk_erasure_avoids_full_transaction_shuffle(
    cramped, frames, store, lines, register
):
    loading.seed(store, transactions=lines, customers=register)
    feed = frames.customer_feed(
        make_feed_row(i, 0, erasure(f"C{i}")) for i in range(0, 4000, 10)
    )

    def count_shuffled_transactions(rows) -> int:
        return largest_shuffle(rows) if "transaction_id" in rows.columns else 0

    with each_write(count_shuffled_transactions) as shuffle_row_counts:
        erase_customers(store, feed)
    assert 0 < max(shuffle_row_counts) < 1500
    expected = {f"T{i}": f"C{i % 4000}" if i % 10 else None for i in range(12_000)}
    assert collect_by_key(tables.read_transactions(store), "customer_id") == expected


def test_audit_partitions_scale_with_key_count(monkeypatch, lines):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 300)
    audit = validation.audit(
        {"transactions": lines.union(every(1000, lines, "transaction_id"))}
    )
    assert max(len(sizes) for _, _, sizes in shuffles(audit)) >= 40
    assert collect_tuples(audit) == [("transactions", 12_012, 0, 12)]


def test_duplicate_detection_keeps_partition_sizes_bounded(
    cramped, monkeypatch, lines, register
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 300)
    new_id = expr("concat(transaction_id, 'b')")
    copied_lines = every(20, lines, "transaction_id").withColumn(
        "transaction_id", new_id
    )
    all_lines = materialize(lines.union(copied_lines))
    with each_write(shuffles) as writes:
        duplicates = quality.find_duplicate_transactions(all_lines, register)
    [(_, _, agg_partition_sizes)], lookup_shuffles = writes[:2]
    assert len(agg_partition_sizes) >= 40
    assert max(count for _, count, _ in lookup_shuffles) < 1500
    expected = {f"T{i}b": (f"T{i}", i % 4000 < 2000) for i in range(0, 12_000, 20)}
    assert collect_by_key(duplicates, "repeats_id", "likely") == expected


def test_anti_join_with_many_keys_avoids_full_shuffle(cramped, lines):
    join_key = "transaction_id"
    ids = lines.select(join_key).union(
        cramped.range(1).select(lit(None).cast("string"))
    )
    unmatched = joins.anti_join(materialize(ids), every(12, lines, join_key), join_key)
    assert largest_shuffle(unmatched) < 1200
    expected = [None, *(f"T{i}" for i in range(12_000) if i % 12)]
    assert Counter(row[join_key] for row in unmatched.collect()) == Counter(expected)


def test_normalizing_many_customer_ids_avoids_full_shuffle(cramped, lines, register):
    prefix_expr = (
        "if(endswith(customer_id, '0') OR endswith(customer_id, '5'), 'c', 'C')"
    )
    dirty = lines.withColumn(
        "customer_id", expr(f"replace(customer_id, 'C', {prefix_expr})")
    )
    cleaned = cleaning.clean_transaction_lines(materialize(dirty), register)
    assert largest_shuffle(cleaned) < 1500
    expected_ids = [f"C{i}" if i % 5 or i < 2000 else f"c{i}" for i in range(4000)]
    assert collect_by_key(cleaned, "customer_id") == {
        f"T{i}": expected_ids[i % 4000] for i in range(12_000)
    }


def test_cohorts_do_not_broadcast_large_customer_table(cramped, lines, register):
    cohorts = trends.compute_cohort_retention(lines, register)
    assert "BroadcastExchange" not in plan(cohorts)
    active_counts = collect_by_key(cohorts.drop("cohort_month"), "active_customers")
    assert active_counts == {0: 2000, 1: 2000, 2: 2000}


def test_unmatched_keys_are_aggregated_before_joining_large_customer_table(
    cramped, frames, lines, register
):
    unmatched = quality.unmatched_keys(
        lines, register, frames.products([product("P1")])
    )
    assert "BroadcastExchange" not in plan(unmatched)
    assert largest_shuffle(unmatched) < 13_000
    expected = {f"C{i}": 3 for i in range(2000, 4000)}
    assert collect_by_key(unmatched.drop("key_type"), "line_count") == expected


def test_fact_rows_do_not_broadcast_large_customer_table(cramped, register):
    order_lines = cramped.range(8000).selectExpr(
        "id % 4000",
        "1",
        "concat('C', id % 4000)",
        "'P1'",
        "TIMESTAMP_NTZ '2024-01-01'",
        "2",
        "1.2500",
        "false",
        "'Web'",
    )
    facts_df = facts.build_fact_rows(
        order_lines.toDF(*schemas.ORDER_LINES.names), register
    )
    assert "BroadcastExchange" not in plan(facts_df) and "HashAggregate" not in plan(
        facts_df
    )
    assert collect_by_key(facts_df.groupBy("country").count(), "count") == {
        "Norland": 2000,
        None: 2000,
    }


def test_purchase_intervals_do_not_broadcast_large_customer_table(
    cramped, lines, register
):
    intervals = purchases.compute_purchase_intervals(lines, register, AS_OF)
    assert "BroadcastExchange" not in plan(intervals)
    assert collect_by_key(intervals, "median_gap_days") == {
        f"C{i}": 40 for i in range(2000)
    }


def test_csv_load_writes_transactions_without_shuffle(
    frames, store, tmp_path, lines, register
):
    products = frames.products([product("P1")])
    for name, df in zip(
        schemas.RETAIL_SCHEMAS, (lines, register, products), strict=True
    ):
        write_csv(df, str(tmp_path / "inputs" / f"{name}.csv"))
    with each_write(largest_shuffle) as shuffle_row_counts:
        loading.load_csv_inputs(store, str(tmp_path / "inputs"))
    assert shuffle_row_counts == [0, 0, 0]
    assert sorted(tables.read_transactions(store).collect()) == sorted(lines.collect())
    assert tables.read_transactions(store, ["2024-02"]).count() == 4000


def test_rfm_metrics_broadcast_customer_table_only_when_small(cramped, lines, register):
    customer_subset = materialize(every(20, register, "customer_id"))
    assert "BroadcastExchange" in plan(rfm.rfm_metrics(lines, customer_subset, AS_OF))
    metrics = rfm.rfm_metrics(lines, register, AS_OF)
    assert "BroadcastExchange" not in plan(metrics)
    expected = {f"C{i}": ("Norland", 3) for i in range(2000)}
    assert collect_by_key(metrics, "country", "frequency") == expected


def test_country_segments_do_not_broadcast_large_customer_table(
    cramped, tmp_path, lines, register
):
    lines.write.parquet(str(tmp_path / "retail_transactions.parquet"))
    register.write.parquet(str(tmp_path / "retail_customers.parquet"))
    with each_write(plan) as plans:
        segments = segmentation.country_segments(cramped, str(tmp_path))
    assert "Join" in plans[0] and "BroadcastExchange" not in plans[0]
    assert segments.filter("segment = global_segment").count() == 2000
