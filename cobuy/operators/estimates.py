"""Cheap estimates for capacity planning: sketches instead of exact distinct counts.

HyperLogLog sketches are merged map-side, and ``percentile_approx`` is a mergeable
quantile summary, so each estimate is one pass with a tiny shuffle, whatever the
skew of the keys. Per item, ``hll_sketch_agg`` is used: its sketches grow with the users that they have seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.operators.cooccurrence import cooccurrence, top_pairs
from cobuy.operators.ratings import counting_ratings, items_per_user


def approx_item_rater_counts(ratings: DataFrame, bits: int = 13) -> DataFrame:
    """Per item with a counting rating: raters_estimate, the distinct users, from raw rows.

    Repeats and re-ratings add nothing to a distinct count, so no
    de-duplication shuffle is needed before the sketch. With 2 ** ``bits`` registers, the standard error is about
    1.04 / sqrt(2 ** ``bits``), or 1.1 %.
    """
    return (counting_ratings(ratings).groupBy("item_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", bits)).alias("raters_estimate")))


def approx_distinct_counts(ratings: DataFrame, rsd: float = 0.005) -> DataFrame:
    """One row: distinct users, items and (user, item) pairs among counting rows, estimated in one pass."""
    c = counting_ratings(ratings)
    return c.agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("users_estimate"),
        F.approx_count_distinct("item_id", rsd).cast("bigint").alias("items_estimate"),
        F.approx_count_distinct(F.struct("user_id", "item_id"), rsd).cast("bigint").alias("pairs_estimate"),
    )


def approx_items_per_user_quantiles(current: DataFrame, qs=(0.5, 0.9, 0.99, 0.999),
                                    accuracy: int = 100_000) -> DataFrame:
    """Rows (q, n_items): approximate quantiles of current items per user, and the exact maximum at q = 1.0."""
    k = items_per_user(current)
    summary = k.agg(F.percentile_approx("n_items", list(qs), accuracy).alias("v"), F.max("n_items").alias("top"))
    values = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs], F.lit(1.0)).alias("q"),
                          F.concat("v", F.array("top")).alias("n_items"))
    return (summary.select(F.explode(values).alias("e"))
            .select(F.col("e.q").alias("q"), F.col("e.n_items").cast("bigint").alias("n_items")))


def approx_top_pairs(current: DataFrame, n: int = 100, candidate_items: int = 2000) -> DataFrame:
    """The n most co-rated pairs of distinct items, without counting pairs of items that can't be among them.

    Pairs are first counted among the ``candidate_items`` most rated items. A
    pair is never counted more often than either item has raters. So items with
    fewer raters than the n-th of those counts can't enter the result, and only
    pairs of the others are then counted. ``candidate_items`` affects the cost alone.
    """
    raters = current.groupBy("item_id").agg(F.count(F.lit(1)).alias("raters"))
    heads = raters.orderBy(F.desc("raters"), "item_id").limit(candidate_items)
    among = lambda items: cooccurrence(current.join(items.select("item_id"), "item_id", "left_semi"))
    found = top_pairs(among(heads), n).agg(F.count(F.lit(1)).alias("pairs"), F.min("n").alias("least")).first()
    least = found["least"] if found["pairs"] == n else 1
    return top_pairs(among(raters.where(F.col("raters") >= least)), n)
