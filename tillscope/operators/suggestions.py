"""Personalized product recommendations based on each customer's category affinity.

The model assumes a customer picks a category by affinity, then a product in it by popularity.
Affinity is the customer's category distribution, smoothed towards the global distribution when
their purchase history is short.

Scoring every customer against the whole catalogue is unnecessary. Products are ranked by popularity
both per category and globally. A customer's best products are all among the top unpurchased ones in
the global ranking or in the ranking of a category they have bought from, so scoring only those
candidates gives the model's exact top N.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_list,
    dense_rank,
    explode,
    lit,
    row_number,
    sequence,
    shiftleft,
    size,
    when,
    zeroifnull,
)

from tillscope.functions.lines import is_sale
from tillscope.functions.numbers import share
from tillscope.operators.joins import (
    prevent_oversized_broadcast,
    join_dimension,
    estimate_num_partitions,
)
from tillscope.operators.ranking import descending_order
from tillscope.sources.schemas import INT, STRING, build_schema
from tillscope.sources.scratch import materialize

# Weight of the global category distribution, as a pseudo-count of purchased products.
PRIOR_WEIGHT = 5.0

SUGGESTIONS_SCHEMA = build_schema(customer_id=STRING, place=INT, product_id=STRING)

_GLOBAL_RANKING_ID = 0


def get_purchased_products(
    lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return distinct (customer, product) pairs from sales with a known customer and product."""
    sales = join_dimension(
        lines.filter(is_sale()), products.select("product_id"), "product_id"
    )
    pairs = sales.select("customer_id", "product_id").distinct()
    return pairs.join(
        prevent_oversized_broadcast(customers.select("customer_id"), "customer_id"),
        "customer_id",
    )


def _rank_products(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Rank each product by popularity, both within its category and globally.

    `shelf` identifies the ranking and `spot` is the rank. Window sizes are bounded by the catalogue.
    """
    buyer_counts = purchases.groupBy("product_id").agg(F.count("*").alias("buyers"))
    catalogue = products.join(buyer_counts, "product_id", "left").fillna({"buyers": 0})
    shares = catalogue.select(
        "product_id",
        share("buyers", F.sum("buyers").over(Window.partitionBy())).alias(
            "store_share"
        ),
        share("buyers", F.sum("buyers").over(Window.partitionBy("category"))).alias(
            "own_share"
        ),
        dense_rank().over(Window.orderBy("category")).alias("category_shelf"),
    )
    popularity_window = Window.partitionBy("shelf").orderBy(
        descending_order("store_share", "product_id")
    )
    ranking_entries = shares.withColumn(
        "shelf", explode(array("category_shelf", lit(_GLOBAL_RANKING_ID)))
    )
    return ranking_entries.withColumn("spot", row_number().over(popularity_window))


def suggest_products(
    purchases: DataFrame,
    products: DataFrame,
    count: int = 5,
    prior_weight: float = PRIOR_WEIGHT,
) -> DataFrame:
    """Return the top `count` unpurchased products per customer in `get_purchased_products` output."""
    purchases = materialize(purchases)
    rankings = materialize(_rank_products(purchases, products))
    # Size partitions for the candidates, which far outnumber the shuffled rows Spark sizes them by.
    num_partitions = estimate_num_partitions(
        purchases.sparkSession, purchases.count() * count
    )
    by_customer = purchases.repartition(num_partitions, "customer_id")
    # Each collected list is bounded by the catalogue size, however many lines the customer has.
    purchased_ranks = (
        join_dimension(by_customer, rankings, "product_id", spread_by=["customer_id"])
        .groupBy("customer_id", "shelf")
        .agg(collect_list("spot").alias("taken"))
    )
    top_ranks = sequence(lit(1), size("taken") + count)
    unpurchased = purchased_ranks.withColumn(
        "spot", explode(F.slice(array_except(top_ranks, "taken"), 1, count))
    )
    join_key = (shiftleft(col("shelf").cast("long"), 32) + col("spot")).alias("address")
    affinity = (
        when(col("shelf") != _GLOBAL_RANKING_ID, size("taken"))
        .otherwise(0)
        .alias("taste")
    )
    candidates = join_dimension(
        unpurchased.select("customer_id", join_key, affinity),
        rankings.select(join_key, "*"),
        "address",
    )
    score = col("taste") * zeroifnull("own_share") + prior_weight * col("store_share")
    scored = candidates.groupBy("customer_id", "product_id").agg(
        F.max(score).alias("score")
    )
    score_window = Window.partitionBy("customer_id").orderBy(
        descending_order("score", "product_id")
    )
    ranked = scored.withColumn("place", row_number().over(score_window))
    return ranked.filter(col("place") <= count).select(SUGGESTIONS_SCHEMA.names)


def with_purchase_outcome(suggestions: DataFrame, later_lines: DataFrame) -> DataFrame:
    """Add `bought_later`: whether `later_lines` contains a sale of that product to that customer."""
    join_keys = ["customer_id", "product_id"]
    purchases = later_lines.filter(is_sale()).select(
        *join_keys, lit(True).alias("bought_later")
    )
    labeled = suggestions.join(purchases.distinct(), join_keys, "left").fillna(
        {"bought_later": False}
    )
    return labeled.select(*suggestions.columns, "bought_later")
