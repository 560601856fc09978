"""Stored summaries of who rated what, which answer later questions without the ratings.

A sketch keeps a small part of the hashed user ids of a group. Sketches of any groups can
be united, so one per item (or per item and day) answers for sets of items (or periods). Adding a user
again changes nothing, so batches may repeat and late ratings join their day at any time. Small groups are counted exactly.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.functions.parse import utc_day
from cobuy.operators.ratings import LATEST_RATINGS_SQL, counting_ratings
from cobuy.sources.stored import StoredTable

#: Log2 of the ids that a theta sketch keeps. Estimates miss the size of the union by about 0.4 % (one standard deviation).
THETA_BITS = 16
#: Log2 of the registers of a HyperLogLog sketch: an error of about 1.6 %.
HLL_BITS = 12


def item_raters(current: DataFrame, bits: int = THETA_BITS) -> DataFrame:
    """item_id and ``raters``, a theta sketch of the users with a current rating of the item."""
    return current.groupBy("item_id").agg(F.theta_sketch_agg("user_id", bits).alias("raters"))


def shared_raters(sketches: DataFrame, pairs: DataFrame) -> DataFrame:
    """Adds ``shared_estimate`` to ``pairs`` (item_id, other_id): how many users rated both. 0 if either has no sketch."""
    other = sketches.select(F.col("item_id").alias("other_id"), F.col("raters").alias("other_raters"))
    both = F.theta_sketch_estimate(F.theta_intersection("raters", "other_raters"))
    return (pairs.join(sketches, "item_id", "left").join(other, "other_id", "left")
            .select(*pairs.columns, F.coalesce(both, F.lit(0)).alias("shared_estimate")))


def campaign_overlap(sketches: DataFrame, campaign_items: DataFrame, bits: int = THETA_BITS) -> DataFrame:
    """Per pair of campaigns: estimates of the users who know an item of either, and of both.

    ``sketches`` comes from ``item_raters``. A null campaign is left out. There is one row per pair, so
    the number of campaigns should be one that people can look through.
    """
    reached = (campaign_items.where("campaign is not null").select("campaign", "item_id").distinct()
               .join(sketches, "item_id", "left").groupBy("campaign").agg(F.theta_union_agg("raters", bits).alias("users")))
    # a campaign that nobody knows has an empty sketch
    other = reached.select(F.col("campaign").alias("other_campaign"), F.col("users").alias("others"))
    estimate = lambda sketch: F.theta_sketch_estimate(sketch).cast("bigint")
    return (reached.join(other, F.col("campaign") < F.col("other_campaign"))
            .select("campaign", "other_campaign", estimate(F.theta_union("users", "others", bits)).alias("either_estimate"),
                    estimate(F.theta_intersection("users", "others")).alias("both_estimate")))


def daily_raters_store(spark: SparkSession, warehouse: str) -> StoredTable:
    """A HyperLogLog sketch of the raters of each item on each UTC day."""
    return StoredTable(spark, f"{warehouse.rstrip('/')}/daily_raters", "item_id bigint, day date, raters binary", ["item_id"])


def add_daily_raters(store: StoredTable, events: DataFrame, bits: int = HLL_BITS) -> None:
    """Add the users of a batch of rating events to the sketches of their days. Safe to run again."""
    fresh = counting_ratings(events).groupBy("item_id", utc_day("rated_at").alias("day")).agg(F.hll_sketch_agg("user_id", bits).alias("raters"))
    store.merge(fresh, lambda old, new: old.unionByName(new).groupBy("item_id", "day").agg(F.hll_union_agg("raters").alias("raters")))


def _estimate() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("raters")).alias("raters_estimate")


def raters_between(daily: DataFrame, first: datetime.date, last: datetime.date) -> DataFrame:
    """item_id and raters_estimate: the different users who rated the item from ``first`` to ``last``, both included."""
    return daily.where(F.col("day").between(F.lit(first), F.lit(last))).groupBy("item_id").agg(_estimate())


def raters_by_month(daily: DataFrame) -> DataFrame:
    """item_id, month (its first day) and raters_estimate, from the daily sketches alone."""
    return daily.groupBy("item_id", F.trunc("day", "month").alias("month")).agg(_estimate())


# Exact counts to hold the estimates against.

CAMPAIGN_OVERLAP_SQL = f"""
WITH known AS (SELECT DISTINCT campaign, user_id FROM campaign_items JOIN ({LATEST_RATINGS_SQL}) USING (item_id)),
names AS (SELECT DISTINCT campaign FROM campaign_items WHERE campaign IS NOT NULL)
SELECT a.campaign, b.campaign AS other_campaign,
       (SELECT count(DISTINCT user_id) FROM known WHERE campaign IN (a.campaign, b.campaign)) AS either,
       (SELECT count(*) FROM known x JOIN known y USING (user_id) WHERE x.campaign = a.campaign AND y.campaign = b.campaign) AS both_known
FROM names a JOIN names b ON a.campaign < b.campaign
"""

RATERS_BY_MONTH_SQL = """
SELECT item_id, CAST(date_trunc('month', timezone('UTC', rated_at)) AS DATE) AS month, count(DISTINCT user_id) AS raters
FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND isfinite(rating) GROUP BY ALL
"""
