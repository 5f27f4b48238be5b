"""Tests for physical plan properties that query results on small tables would not reveal."""

from __future__ import annotations

import re
from datetime import date
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import input_file_name, lit

from tests.rows import collect_by_key, line, make_feed_row, product
from tillscope.operators import cube, joins, ranking
from tillscope.plans import adhoc, loading, merging
from tillscope.queries import reporting
from tillscope.queries.catalogue import ANALYSES
from tillscope.sources.dataset import Dataset
from tillscope.streaming.feed_jobs import FEED_MESSAGES
from tillscope.streaming.runner import filter_new_rows


def plan(rows) -> str:
    """Return the formatted physical plan, with operators numbered from the scans upwards."""
    sql_utils = rows.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(rows._jdf.queryExecution(), "formatted")


def get_fact_table_scans(rows) -> list[str]:
    return [
        node
        for node in plan(rows).split("\n\n")
        if "retail_transactions.parquet" in node
    ]


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("rfm_metrics", "customer_id transaction_date quantity revenue"),
        ("category_revenue", "customer_id product_id quantity unit_price revenue"),
        ("monthly_trend", "customer_id transaction_date quantity revenue"),
        ("country_summary", "customer_id quantity revenue country"),
        ("data_quality", "customer_id transaction_date quantity unit_price"),
        ("top_categories", "product_id quantity revenue"),
        ("net_revenue_trend", "transaction_date quantity revenue"),
        ("rolling_active_customers", "customer_id transaction_date quantity revenue"),
        ("unmatched_keys", "customer_id product_id transaction_date quantity revenue"),
    ],
)
def test_fact_table_is_scanned_once_with_column_pruning(
    spark, small_dir, name, columns
):
    (scan,) = get_fact_table_scans(ANALYSES[name](spark, small_dir))
    assert re.findall(r"(\w+):", scan.split("ReadSchema:")[1]) == columns.split()


def test_parameterized_filters_are_pushed_down(spark, small_dir):
    (scan,) = get_fact_table_scans(reporting.parameter_sql(spark, small_dir))
    assert "GreaterThanOrEqual(transaction_date,2024-01-01)" in scan


def test_semi_join_pushes_down_key_range_filter(spark, small_dir):
    data = Dataset(spark, small_dir)
    (scan,) = get_fact_table_scans(
        joins.semi_join(data.transactions, data.transaction_feed, "transaction_id")
    )
    assert "GreaterThanOrEqual(transaction_id," in scan


def test_transactions_are_aggregated_in_one_shuffle_before_customer_join(
    cluster_like, small_dir
):
    nodes = re.findall(
        r"^\(\d+\) (\w+)", plan(reporting.rfm_metrics(cluster_like, small_dir)), re.M
    )
    fact_side = nodes[: nodes.index("Scan", 1)]
    assert [node for node in fact_side if node in ("HashAggregate", "Exchange")] == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]
    assert "BroadcastExchange" not in nodes


@pytest.mark.parametrize("running_sum", [False, True])
def test_ranking_balances_partitions_for_single_group_of_ties(
    cluster_like, running_sum
):
    df = cluster_like.range(40_000).withColumns({"group": lit("hot"), "value": lit(7)})
    order_by = ["value", "id"]
    if running_sum:
        ranked_df = ranking.with_preceding_aggregates(
            df, ["group"], order_by, sums={"pos": lit(1)}
        )
    else:
        ranked_df = ranking.with_position(df, order_by, by=["group"])
    assert ranked_df.filter("pos != id").isEmpty()
    materialized_df = cluster_like.read.schema("id long").parquet(
        *ranked_df.inputFiles()
    )
    rows_per_task = collect_by_key(
        materialized_df.groupBy(input_file_name()).count(), "count"
    )
    assert max(rows_per_task.values()) < 40_000 / 4


def shuffles(rows) -> list[tuple[str, int, list[int]]]:
    """Run the query and return each shuffle's partitioning, row count and bytes per partition."""
    rows.collect()
    stats = []
    stack = [rows._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "ShuffleQueryStage" and node.mapStats().isDefined():
            keys = node.outputPartitioning()
            count = node.getRuntimeStatistics().rowCount().get()
            sizes = node.mapStats().get().bytesByPartitionId()
            stats.append((keys.toString(), int(str(count)), list(sizes)))
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += [node.children().apply(i) for i in range(node.children().size())]
    return stats


@pytest.fixture
def lopsided(cluster_like, frames):
    """Build skewed retail tables where registered customer 0 has a third of 60,000 transactions."""
    transactions = cluster_like.range(60_000).selectExpr(
        "string(id) AS transaction_id",
        "string(if(id % 3 = 0, 0, id)) AS customer_id",
        "'P1' AS product_id",
        "date_add(DATE '2024-01-01', int(id % 365)) AS transaction_date",
        "1 AS quantity",
        "1.00 AS revenue",
        "string(id % 1009) AS country",
        "'Web' AS channel",
    )
    customers = transactions.selectExpr(
        "customer_id", "'any' AS age_group", "1 AS email_opt_in"
    )
    products = frames.products([product("P1")])
    return {
        "transactions": transactions,
        "customers": customers.distinct(),
        "products": products,
    }


def assert_balanced_customer_partitions(rows):
    partition_sizes = [
        sizes for keys, _, sizes in shuffles(rows) if "customer_id" in keys
    ]
    assert partition_sizes and all(
        max(sizes) < 1.3 * min(sizes) for sizes in partition_sizes
    )


def test_hot_customer_key_does_not_skew_sales_query(cluster_like, lopsided):
    parameters = [date(2024, 1, 1), date(2024, 12, 31), 1]
    result = adhoc.run_sql(
        cluster_like, lopsided, reporting.SALES_BY_CATEGORY_AND_AGE, parameters
    )
    assert_balanced_customer_partitions(result)
    assert result.collect() == [("Kitchen", "any", 40_001, 60_000, 60_000)]


def test_hot_customer_key_does_not_skew_revenue_cube(lopsided):
    result = cube.revenue_cube(lopsided["transactions"], lopsided["products"])
    assert_balanced_customer_partitions(result)
    for grouping_set, num_groups in {"all": 1, "month": 12, "country": 1009}.items():
        counts = [
            row.customers for row in result.collect() if row.grouped_by == grouping_set
        ]
        assert sum(counts) == 40_000 + num_groups


def test_small_batch_does_not_shuffle_full_history(frames, store):
    history = [line(f"T{i:04d}") for i in range(3000)]
    loading.seed(store, transactions=frames.lines(history))
    ingested_df = frames.feed(make_feed_row(i, 0, row) for i, row in enumerate(history))
    store.commit(FEED_MESSAGES.append(ingested_df))
    batch = frames.feed(
        [make_feed_row(0, 0, history[0]), make_feed_row(5000, 0, history[-1])]
    )

    output_dfs = [filter_new_rows(store, FEED_MESSAGES, batch, ["message_id"])]
    spy_kwargs = {"autospec": True, "side_effect": DataFrameWriter.__init__}
    with mock.patch.object(DataFrameWriter, "__init__", **spy_kwargs) as writer_spy:
        merging.upsert_transactions(store, batch)
    output_dfs += [call.args[1] for call in writer_spy.call_args_list]
    assert max(count for df in output_dfs for _, count, _ in shuffles(df)) <= 2
