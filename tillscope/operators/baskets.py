"""Market basket analysis: frequent itemsets and association rules."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    expr,
    least,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from tillscope.functions.lines import has_transaction_date, is_sale
from tillscope.operators.joins import (
    StagedTable,
    join_dimension,
    estimate_num_partitions,
)
from tillscope.sources.scratch import materialize

# Larger baskets have too many item pairs to enumerate, so they are mined without pruning.
MOST_PAIRED_ITEMS = 32


def build_baskets(
    lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the distinct catalogue `items` bought by each registered customer on each day."""
    sales = join_dimension(
        lines.filter(is_sale() & has_transaction_date()),
        products.select("product_id"),
        "product_id",
    )
    by_customer_day = sales.groupBy("transaction_date", "customer_id")
    baskets = materialize(by_customer_day.agg(collect_set("product_id").alias("items")))
    return join_dimension(
        baskets, customers.select("customer_id"), "customer_id"
    ).select("items")


def _count_baskets_per_product(rows: DataFrame) -> DataFrame:
    return (
        rows.select(explode("items").alias("product_id")).groupBy("product_id").count()
    )


def _prune_infrequent_items(baskets: DataFrame, min_count: int) -> DataFrame:
    """Drop items that cannot form a frequent itemset with any other item in their basket.

    Every pair in a frequent itemset is itself frequent (the Apriori property). Pairs are counted
    exactly in small baskets, then every large basket that might contain both products is added to
    give an upper bound, so no frequent pair is missed. Large baskets are returned unchanged.
    """
    large_baskets = baskets.filter(size("items") > MOST_PAIRED_ITEMS).select("items")
    pairs = (
        baskets.filter(size("items").between(2, MOST_PAIRED_ITEMS))
        .withColumn("one", explode("items"))
        .withColumn("other", explode("items"))
        .filter("one < other")
    )
    pair_counts = pairs.groupBy("one", "other").count()
    large_counts = _count_baskets_per_product(large_baskets)
    for side in ("one", "other"):
        pair_counts = pair_counts.join(
            large_counts.toDF(side, f"with_{side}"), side, "left"
        )
    upper_bound = col("count") + least(zeroifnull("with_one"), zeroifnull("with_other"))
    pair = struct("one", "other").alias("pair")
    candidate_pairs = materialize(
        pair_counts.filter(upper_bound >= min_count).select(pair)
    )
    retained = join_dimension(pairs.select("basket", pair), candidate_pairs, "pair")
    items = retained.select(
        "basket", explode(array("pair.one", "pair.other")).alias("item")
    )
    return large_baskets.union(
        items.groupBy("basket").agg(collect_set("item")).drop("basket")
    )


def _mine_frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return the sorted `items` and `freq` of each itemset in at least `min_count` baskets."""
    product_counts = _count_baskets_per_product(baskets)
    itemsets = product_counts.selectExpr("array(product_id) AS items", "count AS freq")
    pruned = StagedTable(
        _prune_infrequent_items(baskets, min_count), measure="size(items)"
    )
    if pruned.count >= min_count:
        # Subtract 0.5 so floating-point rounding of minSupport cannot raise the count threshold.
        fp_growth = FPGrowth(minSupport=(min_count - 0.5) / pruned.count)
        repartitioned = pruned.rows.repartition(
            estimate_num_partitions(baskets.sparkSession, pruned.total)
        )
        mined = fp_growth.fit(repartitioned).freqItemsets.filter("size(items) > 1")
        itemsets = itemsets.union(mined.select(sort_array("items"), "freq"))
    return materialize(itemsets.filter(col("freq") >= min_count))


def mine_association_rules(
    baskets: DataFrame, min_baskets: int = 5, support_denominator: int = 5000
) -> DataFrame:
    """Return `given_products` -> `product_id` association rules with support, confidence and lift.

    An itemset of two or more products yields one rule per product if it appears in at least
    `min_baskets` baskets and has a support of at least 1 / `support_denominator`. Itemsets are
    mined with Spark's parallel FP-growth, after pruning items that cannot be part of a rule.
    """
    staged = StagedTable(baskets.withColumn("basket", monotonically_increasing_id()))
    n_baskets = staged.count
    min_count = max(min_baskets, -(-staged.count // support_denominator))
    itemsets = _mine_frequent_itemsets(staged.rows, min_count)
    rules = itemsets.filter("size(items) > 1").selectExpr(
        "*", "explode(items) AS product_id"
    )
    rules = rules.withColumn("given", expr("array_remove(items, product_id)"))
    singletons = itemsets.filter("size(items) = 1").selectExpr(
        "items[0] AS product_id", "freq AS alone"
    )
    rule_counts = rules.join(itemsets.toDF("given", "with_given"), "given").join(
        singletons, "product_id"
    )
    return rule_counts.selectExpr(
        "array_join(given, ',') AS given_products",
        "product_id",
        "freq AS baskets",
        f"freq / {n_baskets} AS support",
        "freq / with_given AS confidence",
        f"freq / with_given / (alone / {n_baskets}) AS lift",
    )
