"""Rating cleanup and per-user / per-item views of the current ratings.

A ratings row *counts* when user, item and rating are present and the rating
is finite; zero, negative and out-of-range ratings count fully. The *current*
rating of a (user, item) pair is its counting row with the latest rating time,
ties to the greater rating; it feeds every recommender operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.functions.parse import is_finite


def counting_ratings(ratings: DataFrame) -> DataFrame:
    """Rows with a user, an item and a finite rating."""
    return ratings.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & is_finite("rating"))


def dedupe_ratings(ratings: DataFrame, order_by: tuple[str, ...] = ()) -> DataFrame:
    """One row per (user_id, item_id) among counting rows; repeats are not summed.

    The survivor has the greatest ``order_by`` values (for example a rating
    time), then the greatest rating; with no ``order_by`` it is simply the
    greatest rating.
    """
    best = F.max(F.struct(*[F.col(c) for c in order_by], F.col("rating").alias("_r")))
    return (counting_ratings(ratings)
            .groupBy("user_id", "item_id")
            .agg(best["_r"].alias("rating")))


def latest_ratings(ratings: DataFrame, time_col: str = "rated_at") -> DataFrame:
    """One row per (user_id, item_id): the counting row with the latest ``time_col``.

    Ties on time go to the greater rating; a null time sorts lowest. The max
    of a (time, rating) struct is a plain aggregate, so it combines map-side
    and a hot key never gathers its rows in one task.
    """
    best = F.max(F.struct(F.col(time_col).alias("t"), F.col("rating").alias("r")))
    return (counting_ratings(ratings)
            .groupBy("user_id", "item_id")
            .agg(best.alias("_b"))
            .select("user_id", "item_id", F.col("_b.r").alias("rating"), F.col("_b.t").alias(time_col)))


def user_vectors(current: DataFrame) -> DataFrame:
    """One sparse vector per user: ``ratings`` maps item_id to rating; ``n_items`` is its size."""
    entries = F.sort_array(F.collect_list(F.struct("item_id", "rating")))
    return (current.groupBy("user_id")
            .agg(F.map_from_entries(entries).alias("ratings"))
            .withColumn("n_items", F.size("ratings")))


def ratings_by_item(vectors: DataFrame) -> DataFrame:
    """Unnest user vectors into one (item_id, user_id, rating) row per entry."""
    return (vectors.select("user_id", F.explode("ratings").alias("item_id", "rating"))
            .select("item_id", "user_id", "rating"))


def item_rater_counts(current: DataFrame) -> DataFrame:
    """Per item: raters (the co-occurrence diagonal), rating_sum and mean_rating."""
    return (current.groupBy("item_id")
            .agg(F.count(F.lit(1)).alias("raters"), F.sum("rating").alias("rating_sum"))
            .withColumn("mean_rating", F.col("rating_sum") / F.col("raters")))


def items_per_user(current: DataFrame) -> DataFrame:
    """Per user: n_items, the number of current ratings."""
    return current.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_items"))


def user_pair_load(current: DataFrame) -> DataFrame:
    """Per user: n_items = k, pairs = k * k rows of the item self-join, and the share of all pairs."""
    per_user = items_per_user(current).withColumn("pairs", F.col("n_items") * F.col("n_items"))
    total = per_user.agg(F.sum("pairs")).scalar()
    return per_user.select("user_id", "n_items", "pairs", (F.col("pairs") / total).alias("share"))


# DuckDB reference for the current ratings.
LATEST_RATINGS_SQL = """
SELECT user_id, item_id, rating, rated_at FROM ratings
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND isfinite(rating)
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating DESC) = 1
"""

DEDUPE_RATINGS_SQL = """
SELECT user_id, item_id, max(rating) AS rating FROM ratings
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND isfinite(rating)
GROUP BY user_id, item_id
"""

USER_VECTORS_SQL = f"""
SELECT user_id, map_from_entries(list(struct_pack(k := item_id, v := rating) ORDER BY item_id)) AS ratings,
       CAST(count(*) AS INTEGER) AS n_items
FROM ({LATEST_RATINGS_SQL}) GROUP BY user_id
"""

RATINGS_BY_ITEM_SQL = f"SELECT item_id, user_id, rating FROM ({LATEST_RATINGS_SQL})"

ITEM_RATER_COUNTS_SQL = f"""
SELECT item_id, count(*) AS raters, sum(rating) AS rating_sum, sum(rating) / count(*) AS mean_rating
FROM ({LATEST_RATINGS_SQL}) GROUP BY item_id
"""

USER_PAIR_LOAD_SQL = f"""
SELECT user_id, n_items, pairs, pairs / sum(pairs) OVER () AS share FROM (
  SELECT user_id, count(*) AS n_items, count(*) * count(*) AS pairs
  FROM ({LATEST_RATINGS_SQL}) GROUP BY user_id)
"""
