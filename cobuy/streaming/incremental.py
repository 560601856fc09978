"""Incremental maintenance of the recommender's stored state, one batch at a time.

Each ``*_step`` folds one batch of rating events (or order lines) into stored
tables and is safe to run again for the same ``batch_id``: upserts keep the
greatest row, first-seen tables keep the smallest batch id, and additive
tables skip buckets that already hold the batch (see ``StoredTable``). They
serve both batch-wise incremental jobs and Structured Streaming
``foreachBatch`` sinks, where a restarted query replays its last batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.functions.parse import utc_day
from cobuy.operators.catalog import enrich_orders, find_orphan_orders, unit_sums
from cobuy.operators.cooccurrence import mirrored
from cobuy.operators.ratings import counting_ratings, latest_ratings
from cobuy.operators.scoring import partial_scores, score_items, top_n_per_user
from cobuy.operators.skew import fanout_join
from cobuy.plans.recommender import recommendation_store, replace_users
from cobuy.session import scratch_table
from cobuy.sources.stored import StoredTable, add_by_key, replace_by_key

CURRENT_RATINGS_SCHEMA = "user_id bigint, item_id bigint, rating double, rated_at timestamp"


def ratings_store(spark: SparkSession, warehouse: str) -> StoredTable:
    """Current rating per (user_id, item_id), bucketed by user."""
    return StoredTable(spark, f"{warehouse.rstrip('/')}/current_ratings", CURRENT_RATINGS_SCHEMA, ["user_id"])


def pairs_store(spark: SparkSession, warehouse: str) -> StoredTable:
    """Every (user_id, item_id) with a counting row and the first batch that had one."""
    return StoredTable(spark, f"{warehouse.rstrip('/')}/rated_pairs",
                       "user_id bigint, item_id bigint, first_batch bigint", ["user_id"])


def matrix_store(spark: SparkSession, warehouse: str) -> StoredTable:
    """The co-occurrence matrix (item_id, other_id, n)."""
    return StoredTable(spark, f"{warehouse.rstrip('/')}/cooccurrence",
                       "item_id bigint, other_id bigint, n bigint", ["item_id", "other_id"])


def upsert_ratings_step(store: StoredTable, events: DataFrame, batch_id: int | None = None) -> None:
    """Merge counting rows: a row replaces the stored one if rated_at is later, or equal with a greater rating."""
    rows = counting_ratings(events).select("user_id", "item_id", "rating", "rated_at")
    store.merge(rows, replace_by_key(["user_id", "item_id"], [F.col("rated_at"), F.col("rating")]))


def upsert_products_step(store: StoredTable, products: DataFrame) -> None:
    """Merge catalog versions: later updated_at wins, then the greater name, then price, null lowest."""
    rows = products.where(F.col("product_id").isNotNull()).select("product_id", "name", "price", "updated_at")
    store.merge(rows, replace_by_key(["product_id"], [F.col("updated_at"), F.col("name"), F.col("price")]))


def cooccurrence_step(spark: SparkSession, warehouse: str, events: DataFrame, batch_id: int) -> None:
    """Add a batch's new (user, item) pairs to the stored matrix.

    For a user with stored items O and first-seen items N the matrix gains
    one for every pair in (O u N) x (O u N) that involves an item of N.
    Re-ratings and repeats of a known pair change nothing.
    """
    pairs = pairs_store(spark, warehouse)
    fresh = (counting_ratings(events).select("user_id", "item_id").distinct()
             .withColumn("first_batch", F.lit(batch_id).cast("bigint")))
    pairs.merge(fresh, lambda old, new: old.unionByName(new).groupBy("user_id", "item_id")
                .agg(F.min("first_batch").alias("first_batch")))
    state = pairs.read_matching(fresh.select("user_id")).where(F.col("first_batch") <= batch_id)
    changed_users = state.where(F.col("first_batch") == batch_id).select("user_id").distinct()
    mine = state.join(changed_users, "user_id", "left_semi")
    with scratch_table(matrix_change(mine, F.col("first_batch") == batch_id), "matrix-change") as delta:
        matrix_store(spark, warehouse).merge(delta, add_by_key(["item_id", "other_id"], ["n"]), batch_id=batch_id)


def matrix_change(rated: DataFrame, is_new: Column) -> DataFrame:
    """What the (user, item) pairs marked by ``is_new`` add to the matrix, given all pairs of their users.

    The change is symmetric like the matrix, so only its half on and above the diagonal is counted.
    """
    left = rated.select("user_id", "item_id", is_new.alias("new_a"))
    right = rated.select("user_id", F.col("item_id").alias("other_id"), is_new.alias("new_b"))
    return mirrored(fanout_join(left, right, ["user_id"], spread=["item_id"])
                    .where((F.col("new_a") | F.col("new_b")) & (F.col("item_id") <= F.col("other_id")))
                    .groupBy("item_id", "other_id").agg(F.count(F.lit(1)).alias("n")))


def rating_changes_store(spark: SparkSession, warehouse: str) -> StoredTable:
    """Current ratings with the batch that last changed each, and the rating ``before`` it (null if it was the first)."""
    return StoredTable(spark, f"{warehouse.rstrip('/')}/rating_changes", f"{CURRENT_RATINGS_SCHEMA}, batch bigint, before double", ["user_id"])


def keep_changes(batch_id: int):
    """``combine`` that keeps each pair's latest rating, and what it was before this batch. Safe to run again."""

    def combine(stored: DataFrame, batch: DataFrame) -> DataFrame:
        old = F.struct("rated_at", "rating", "batch", "before")
        both = stored.select("user_id", "item_id", old.alias("old"), F.lit(None).alias("new")) \
            .unionByName(batch.select("user_id", "item_id", F.lit(None).alias("old"), F.struct("rated_at", "rating").alias("new")))
        pairs = both.groupBy("user_id", "item_id").agg(F.max("old").alias("old"), F.max("new").alias("new"))
        wins = F.col("old").isNull() | F.coalesce(F.col("new") > F.struct("old.rated_at", "old.rating"), F.lit(False))
        pick = lambda new, old: F.when(wins, new).otherwise(F.col(old))
        return pairs.select("user_id", "item_id", pick(F.col("new.rating"), "old.rating").alias("rating"),
                            pick(F.col("new.rated_at"), "old.rated_at").alias("rated_at"), pick(F.lit(batch_id), "old.batch").alias("batch"),
                            pick(F.when(F.col("old.batch") == batch_id, F.col("old.before")).otherwise(F.col("old.rating")), "old.before").alias("before"))

    return combine


def refresh_recommendations_step(spark: SparkSession, warehouse: str, events: DataFrame, batch_id: int,
                                 n: int = 10) -> None:
    """Fold a batch into the stored ratings, matrix, scores and recommendations.

    Scores are the product S = R C of ratings and matrix, so a batch changes them by
    (new R - old R) new C + old R (new C - old C). Only these products are made and added to the
    stored scores. Users with a changed score are ranked again from their stored scores. Sums of
    ratings with short binary fractions, such as halves, stay exact; others may differ in their last digits from a full run.
    """
    base = warehouse.rstrip("/")
    changes, matrix = rating_changes_store(spark, base), matrix_store(spark, base)
    changes.merge(latest_ratings(events), keep_changes(batch_id))
    state = changes.read()
    now = F.col("batch") == batch_id
    is_new = now & F.col("before").isNull()
    growing = state.join(state.where(is_new).select("user_id").distinct(), "user_id", "left_semi")
    with scratch_table(matrix_change(growing, is_new), "matrix-change") as more:
        matrix.merge(more, add_by_key(["item_id", "other_id"], ["n"]), batch_id=batch_id)
        moved = state.where(now).select("user_id", "item_id", (F.col("rating") - F.coalesce("before", F.lit(0.0))).alias("rating"), "before") \
            .where("before is null or rating <> 0")
        old = state.where(~is_new).select("user_id", "item_id", F.when(now, F.col("before")).otherwise(F.col("rating")).alias("rating"))
        products = partial_scores(moved, matrix.read()).unionByName(partial_scores(old, more))
        with scratch_table(score_items(products), "score-change") as delta:
            scores = StoredTable(spark, f"{base}/scores", "user_id bigint, item_id bigint, score double", ["user_id"])
            scores.merge(delta, add_by_key(["user_id", "item_id"], ["score"]), batch_id=batch_id)
            users = delta.select("user_id").distinct()
            ranked = top_n_per_user(scores.read_matching(users).join(users, "user_id", "left_semi"), n)
            replace_users(recommendation_store(spark, f"{base}/recommendations"), users, ranked)


def daily_counts_step(spark: SparkSession, warehouse: str, events: DataFrame, batch_id: int) -> None:
    """Add a batch to per (item_id, UTC day of rated_at) event counts and distinct user counts."""
    base = warehouse.rstrip("/")
    seen = StoredTable(spark, f"{base}/item_day_users", "item_id bigint, day date, user_id bigint, first_batch bigint",
                       ["item_id", "day"])
    counts = StoredTable(spark, f"{base}/daily_rating_counts", "item_id bigint, day date, events bigint, users bigint",
                         ["item_id", "day"])
    rows = counting_ratings(events).select("item_id", utc_day("rated_at").alias("day"), "user_id")
    firsts = rows.distinct().withColumn("first_batch", F.lit(batch_id).cast("bigint"))
    seen.merge(firsts, lambda old, new: old.unionByName(new).groupBy("item_id", "day", "user_id")
               .agg(F.min("first_batch").alias("first_batch")))
    new_users = (seen.read_matching(rows.select("item_id", "day")).where(F.col("first_batch") == batch_id)
                 .groupBy("item_id", "day").agg(F.count(F.lit(1)).alias("users")))
    events_per_day = rows.groupBy("item_id", "day").agg(F.count(F.lit(1)).alias("events"))
    delta = (events_per_day.join(new_users, ["item_id", "day"], "full")
             .select("item_id", "day", F.coalesce("events", F.lit(0)).alias("events"),
                     F.coalesce("users", F.lit(0)).alias("users")))
    with scratch_table(delta, "daily-counts") as counted:
        counts.merge(counted, add_by_key(["item_id", "day"], ["events", "users"]), batch_id=batch_id)


def units_store(spark: SparkSession, warehouse: str) -> StoredTable:
    """Running ``unit_sums`` per product."""
    return StoredTable(spark, f"{warehouse.rstrip('/')}/units_by_product",
                       "product_id bigint, name string, lines bigint, units decimal(38,0), oversized bigint, unparsed_lines bigint",
                       ["product_id"])


def units_step(spark: SparkSession, warehouse: str, lines: DataFrame, products: DataFrame, batch_id: int) -> None:
    """Add a batch of order lines, enriched with current products, to running per-product totals."""
    sums = ["lines", "units", "oversized", "unparsed_lines"]
    with scratch_table(unit_sums(enrich_orders(lines, products)), "unit-sums") as delta:
        units_store(spark, warehouse).merge(delta, add_by_key(["product_id"], sums, firsts=["name"]), batch_id=batch_id)


def enrich_step(warehouse: str, lines: DataFrame, products: DataFrame, batch_id: int) -> None:
    """Append a batch's enriched lines and its orphan lines, each to its own ``batch_id`` partition."""
    base = warehouse.rstrip("/")
    for rows, name in [(enrich_orders(lines, products), "enriched_orders"),
                       (find_orphan_orders(lines, products), "orphan_orders")]:
        (rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(f"{base}/{name}"))
