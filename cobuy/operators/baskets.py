"""Products bought in the same orders, for cross-selling."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.operators.catalog import CURRENT_PRODUCTS_SQL, ENRICH_ORDERS_SQL
from cobuy.operators.cooccurrence import cooccurrence, similar_items
from cobuy.session import materialize, shuffles_for, stored

PAIRS_PER_TASK = 2_000_000


def _baskets(details: DataFrame) -> DataFrame:
    """Each (order_id, product_id) once. The lines are stored first: their number decides over how many tasks they are dealt."""
    lines = materialize(details.select("order_id", "product_id"))
    with shuffles_for(lines.sparkSession, lines.count()):
        return materialize(lines.distinct())


def bought_together(details: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """Per product, the n others that share the most orders with it, ties to the smaller id, ranked from 1.

    ``details`` are enriched order lines and ``products`` the current catalog.
    An order counts a product once, however many lines name it. This is the
    co-occurrence count with orders in place of users, so a huge order is spread over several tasks.
    More pairs mean more tasks, not larger ones.
    """
    baskets = _baskets(details).select(F.col("order_id").alias("user_id"), F.col("product_id").alias("item_id"))
    pairs = baskets.groupBy("user_id").count().agg(F.sum(F.col("count") * F.col("count"))).first()[0] or 0
    with shuffles_for(baskets.sparkSession, pairs, PAIRS_PER_TASK):
        best = materialize(similar_items(cooccurrence(baskets), n))
    named = products.select(F.col("product_id").alias("other_id"), F.col("name").alias("other_name"),
                            F.col("price").alias("other_price"))
    return best.join(named, "other_id").select(F.col("item_id").alias("product_id"), "other_id", "other_name",
                                               "other_price", F.col("n").alias("orders"), "rank")


def frequent_product_sets(details: DataFrame, least: int = 5, share: float = 0.0001) -> DataFrame:
    """Every set of two or more products that at least ``least`` orders, and ``share`` of all orders, hold completely.

    Returns ``products`` (ascending ids), ``n_products`` and ``orders``. Sets grow by one product at a time: an order passes
    on only those of its sets that are frequent, each extended by its greater products, for a set can't be in more orders
    than its parts. Every size costs one join and one count, whose orders and sets are spread over all tasks,
    and over more tasks the more there are.
    """
    spark, baskets = details.sparkSession, _baskets(details)
    everyone = baskets.select("order_id").distinct().count()
    least = max(least, math.ceil(everyone * share - 1e-9))
    often = lambda rows, key: rows.groupBy(key).agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= least)
    rows = baskets.count()
    with shuffles_for(spark, rows):
        items = stored(baskets.join(often(baskets, "product_id"), "product_id", "left_semi"), "frequent-products")
    held = items.select("order_id", F.array("product_id").alias("products"))
    found = []
    while True:
        longer = held.join(items, held["order_id"].eqNullSafe(items["order_id"])).where(F.col("product_id") > F.element_at("products", -1)) \
            .select(held["order_id"], F.array_append("products", F.col("product_id")).alias("products"))
        with shuffles_for(spark, rows):
            longer = stored(longer, "product-sets")
        rows = max(rows, longer.count())
        with shuffles_for(spark, rows):
            counts = stored(often(longer, "products"), "frequent-sets")
        found.append(counts)
        if counts.isEmpty():
            return reduce(DataFrame.unionByName, found).select("products", F.size("products").alias("n_products"), "orders")
        held = longer.join(counts, "products", "left_semi")


BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT order_id, product_id FROM ({ENRICH_ORDERS_SQL})),
best AS (SELECT a.product_id, o.product_id AS other_id, count(*) AS orders,
                CAST(row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, o.product_id) AS INTEGER) AS rank
         FROM b a JOIN b o ON a.order_id = o.order_id AND a.product_id <> o.product_id
         GROUP BY a.product_id, o.product_id
         QUALIFY rank <= 10)
SELECT best.product_id, other_id, p.name AS other_name, p.price AS other_price, orders, rank
FROM best JOIN ({CURRENT_PRODUCTS_SQL}) p ON p.product_id = other_id
"""
