"""Tests for distributed ranking, quantiles and skew handling against reference results."""

from __future__ import annotations

import math
from fractions import Fraction

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, desc, lit, spark_partition_id, when

from tests.comparison import assert_same_rows
from tests.rows import collect_by_key
from tillscope.operators import joins, quantiles, ranking
from tillscope.sources.schemas import DOUBLE, INT, LONG, STRING

FRACTIONS = [Fraction(1, 100), Fraction(1, 5), Fraction(3, 5), Fraction(1)]

groups = st.sampled_from([None, "", "hot", "hot", "hot", "rare"])
amounts = st.one_of(
    st.sampled_from([0.0, 7.0, 7.0, 7.01]),
    st.integers(-(10**15), 10**15).map(lambda cents: cents / 100),
    st.integers(0, 50).map(lambda cents: 1e12 + cents / 100),
)


def reference_quantiles(values):
    ordered = sorted(values)
    return [
        ordered[math.ceil(fraction * len(ordered)) - 1]
        for fraction in FRACTIONS
        if ordered
    ]


@given(st.lists(st.tuples(groups, st.integers(-3, 3)), min_size=30, max_size=80))
def test_running_totals_carry_across_partitions(cluster_like, frames, entries):
    rows = [(key, group, value) for key, (group, value) in enumerate(entries)]
    result = ranking.with_preceding_aggregates(
        frames.of(rows, key=INT, group=STRING, value=LONG),
        by=["group"],
        order=[desc("value"), "key"],
        sums={"pos": lit(1), "ahead": col("value")},
        maxima={"highest_key": col("key")},
    )
    expected = {}
    for key, group, value in rows:
        preceding = [
            (k, v) for k, g, v in rows if g == group and (-v, k) < (-value, key)
        ]
        max_key = max((k for k, _ in preceding), default=None)
        expected[key] = (len(preceding), sum(v for _, v in preceding), max_key)
    assert collect_by_key(result, "pos", "ahead", "highest_key") == expected


@given(st.lists(amounts, max_size=200))
def test_exact_quantiles_match_reference(frames, values):
    df = frames.of(
        [(value, -value) for value in values] + [(None, None)], a=DOUBLE, b=DOUBLE
    )
    assert quantiles.exact_quantiles(df, ["a", "b"], FRACTIONS) == {
        "a": reference_quantiles(values),
        "b": reference_quantiles(-value for value in values),
    }


def test_exact_quantiles_handle_tightly_clustered_values(frames):
    values = [1e12 + cents / 100 for cents in range(500)] + [1e12 + 1e9]
    df = frames.of([(value,) for value in values], a=DOUBLE)
    assert quantiles.exact_quantiles(df, ["a"], FRACTIONS) == {
        "a": reference_quantiles(values)
    }


@given(st.lists(st.tuples(groups.map(str), amounts), min_size=20, max_size=80))
def test_grouped_quantiles_match_reference(cluster_like, frames, entries):
    df = frames.of(entries, group=STRING, a=DOUBLE)
    result = quantiles.exact_quantiles_by(df, "group", ["a"], FRACTIONS)
    assert collect_by_key(result, "a_quantiles") == {
        group: reference_quantiles(value for key, value in entries if key == group)
        for group, _ in entries
    }


def make_skewed_facts(spark):
    """Build 60,000 fact rows, a third with key 0 and a sixth with a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).when(row_id % 6 != 1, row_id % 1000)
    return spark.range(60_000).select(row_id.alias("fact"), key.alias("key"))


def test_only_hot_keys_are_salted(spark):
    facts = make_skewed_facts(spark)
    bucket_counts = collect_by_key(
        facts.select(
            "key", joins.salt_bucket_count(facts, "key").alias("n")
        ).distinct(),
        "n",
    )
    assert {key for key, count in bucket_counts.items() if count > 1} == {0, None}
    assert bucket_counts[0] > bucket_counts[None]


def test_salted_join_matches_plain_join_and_balances_partitions(cluster_like):
    facts = make_skewed_facts(cluster_like)
    dimension = cluster_like.range(900).select(
        col("id").alias("key"), F.hash("id").alias("label")
    )
    for how in ("inner", "left"):
        joined = joins.join_dimension(facts, dimension, "key", how)
        expected = facts.join(dimension, "key", how).select(joined.columns)
        assert_same_rows(joined.collect(), expected.collect())
    partition_counts = collect_by_key(
        joined.groupBy(spark_partition_id()).agg(F.count("label").alias("n")), "n"
    )
    assert max(partition_counts.values()) < 60_000 / 4


def test_fits_broadcast_respects_size_threshold(spark):
    assert joins.fits_broadcast(spark.range(1000))
    assert not joins.fits_broadcast(spark.range(10**9))


def test_semi_and_anti_joins_filter_without_duplicating_rows(cluster_like):
    df = cluster_like.range(200_000).select("id", concat(lit("T"), "id").alias("key"))
    lookup_keys = df.filter("id % 100 = 0").select("key")
    assert joins.anti_join(df, lookup_keys, "key").count() == 198_000
    assert joins.semi_join(df, lookup_keys.union(lookup_keys), "key").count() == 2000
    assert joins.semi_join(df, lookup_keys.limit(0), "key").isEmpty()
