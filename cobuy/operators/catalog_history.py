"""The catalog's full history: every product's names and prices with the time that each pair held.

The stored table keeps every published version, for a late one can split an earlier
period. ``starts`` marks the versions that changed something, and these make up the history.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cobuy.sources.stored import StoredTable

VERSION_SCHEMA = "product_id bigint, updated_at timestamp, name string, price string, starts boolean, valid_to timestamp"


def history_store(spark: SparkSession, warehouse: str) -> StoredTable:
    return StoredTable(spark, f"{warehouse.rstrip('/')}/catalog_history", VERSION_SCHEMA, ["product_id"])


def add_versions(store: StoredTable, products: DataFrame) -> None:
    """Merge catalog versions (product_id, name, price, updated_at) in any order and any batches. Safe to run again.

    Of versions of one product and time, the greatest name counts, then the greatest price, null lowest.
    """
    def combine(old: DataFrame, new: DataFrame) -> DataFrame:
        columns = ["product_id", "updated_at", "name", "price"]
        versions = old.select(*columns).unionByName(new.select(*columns)).groupBy("product_id", "updated_at") \
            .agg(F.max(F.struct("name", "price")).alias("offer"))
        in_time = Window.partitionBy("product_id").orderBy("updated_at")
        # a struct of nulls is an offer too, so only a missing one marks the first version
        changed = F.row_number().over(in_time).eqNullSafe(1) | ~F.col("offer").eqNullSafe(F.lag("offer").over(in_time))
        later = in_time.rowsBetween(1, Window.unboundedFollowing)
        return versions.withColumn("starts", changed).select(
            "product_id", "updated_at", "offer.name", "offer.price", "starts",
            F.when(F.col("starts"), F.min(F.when(F.col("starts"), F.col("updated_at"))).over(later)).alias("valid_to"))

    store.merge(products.where("product_id is not null and updated_at is not null").select("product_id", "updated_at", "name", "price"), combine)


def catalog_periods(versions: DataFrame) -> DataFrame:
    """product_id, name, price, valid_from and valid_to: periods without gaps, the last one open (null)."""
    return versions.where("starts").select("product_id", "name", "price", F.col("updated_at").alias("valid_from"), "valid_to")


def catalog_at(versions: DataFrame, moment: datetime.datetime) -> DataFrame:
    """product_id, name and price of every product as it was at ``moment``."""
    at = F.lit(moment)
    held = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return catalog_periods(versions).where(held).select("product_id", "name", "price")


CATALOG_HISTORY_SQL = """
WITH v AS (
  SELECT product_id, updated_at, name, price FROM products WHERE product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id, updated_at ORDER BY name DESC NULLS LAST, price DESC NULLS LAST) = 1),
s AS (
  SELECT *, lag(updated_at) OVER w IS NULL OR name IS DISTINCT FROM lag(name) OVER w OR price IS DISTINCT FROM lag(price) OVER w AS starts
  FROM v WINDOW w AS (PARTITION BY product_id ORDER BY updated_at))
SELECT product_id, name, price, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY product_id ORDER BY updated_at) AS valid_to
FROM s WHERE starts
"""
