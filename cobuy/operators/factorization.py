"""A learned alternative to co-occurrence scores: matrix factorization with Spark MLlib ALS.

ALS needs 32-bit integer ids, so user and item ids are mapped to dense
indexes, numbered partition by partition, and mapped back after scoring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cobuy.session import stored


def dense_index(spark: SparkSession, ids: DataFrame, column: str) -> DataFrame:
    """(column, column + "_ix") with the distinct ids numbered 0, 1, ... without a global sort.

    The rows are numbered inside their partitions and stored. Every later read
    then sees the same numbers, which training and mapping back rely on.
    """
    rows = stored(ids.select(column).distinct().withColumn("_place", F.monotonically_increasing_id()), f"index-{column}")
    part = F.shiftright("_place", 33)
    sizes = rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before"))
    return rows.withColumn("_part", part).join(before, "_part").select(
        column, (F.col("_before") + F.col("_place").bitwiseAND((1 << 33) - 1)).alias(f"{column}_ix"))


def factorization_recommend(spark: SparkSession, current: DataFrame, n: int = 10, rank: int = 16,
                            max_iter: int = 10, reg: float = 0.1, seed: int = 7) -> DataFrame:
    """Each user's n items with the highest predicted rating: (user_id, item_id, score, rank)."""
    from pyspark.ml.recommendation import ALS

    users = dense_index(spark, current, "user_id")
    items = dense_index(spark, current, "item_id")
    train = (current.join(users, "user_id").join(items, "item_id")
             .select(F.col("user_id_ix").cast("int").alias("u"), F.col("item_id_ix").cast("int").alias("i"),
                     F.col("rating").cast("float").alias("r")))
    model = ALS(userCol="u", itemCol="i", ratingCol="r", rank=rank, maxIter=max_iter, regParam=reg, seed=seed,
                coldStartStrategy="drop", nonnegative=False).fit(train)
    recs = model.recommendForAllUsers(n).select("u", F.posexplode("recommendations").alias("pos", "rec"))
    return (recs.join(users.select(F.col("user_id_ix").cast("int").alias("u"), "user_id"), "u")
            .join(items.select(F.col("item_id_ix").cast("int").alias("i2"), "item_id"),
                  F.col("rec.i") == F.col("i2"))
            .select("user_id", "item_id", F.col("rec.rating").cast("double").alias("score"),
                    (F.col("pos") + 1).cast("int").alias("rank")))
