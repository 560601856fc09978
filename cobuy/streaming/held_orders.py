"""Enrich order lines from the mixed shop feed as it streams in; each line waits until its product arrives.

Spark keeps the state of every product key: its last product line, and the order lines that
came before any. An order line takes the last product line before it in the feed, or else the first one after it.
The state is checkpointed with the stream, so a stopped job goes on where it was: no held line is lost, and
none comes out twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from cobuy.sources.feeds import SPLIT_RECORDS_SQL, malformed_shop_lines, split_records, tokenize

ORDER_FIELDS = ["file_name", "byte_offset", "order_id", "order_date", "quantity"]
HELD_SCHEMA = "file_name string, byte_offset bigint, order_id string, order_date string, quantity string"
ENRICHED_LINE_SCHEMA = ("file_name string, byte_offset bigint, order_id string, order_date string, product_id bigint, name string, "
                        "price string, quantity string, waited boolean")
#: Parts that the order lines of each product are dealt to, so that a bestseller occupies several tasks.
PARTS = 8
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


class HoldUntilProduct(StatefulProcessor):
    """Works on one part of a product's order lines and on all of its product lines."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.product = handle.getValueState("product", "name string, price string")
        self.held = handle.getListState("held", HELD_SCHEMA)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timers) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows)).sort_values(["file_name", "byte_offset"], ignore_index=True)
        is_product = (batch["kind"] == "product").to_numpy()
        products, orders = batch.loc[is_product, ["name", "price"]], batch.loc[~is_product, ORDER_FIELDS]
        known = [self.product.get()] if self.product.exists() else []
        # the place in ``offers`` of the last product line before each order line, -1 if there is none
        last = np.cumsum(is_product)[~is_product] - 1 + len(known)
        offers = pd.DataFrame([*known, *products.itertuples(index=False)], columns=["name", "price"])
        waited = last < 0
        if len(products):
            self.product.update(tuple(products.iloc[-1]))
            if self.held.exists():
                earlier = pd.DataFrame(list(self.held.get()), columns=ORDER_FIELDS)
                orders, last = pd.concat([earlier, orders]), np.concatenate([np.full(len(earlier), -1), last])
                waited = last < 0
                self.held.clear()
        elif waited.any():
            self.held.appendList(list(orders[waited].itertuples(index=False, name=None)))
            return
        if len(orders):
            found = offers.iloc[np.maximum(last, 0)].reset_index(drop=True)
            out = orders.reset_index(drop=True).assign(product_id=key[0], name=found["name"], price=found["price"], waited=waited)
            yield out[["file_name", "byte_offset", "order_id", "order_date", "product_id", "name", "price", "quantity", "waited"]]

    def close(self) -> None:
        pass


def hold_until_product(lines: DataFrame, parts: int = PARTS) -> DataFrame:
    """Enriched order lines of a stream of (file_name, byte_offset, value) whose batches arrive in feed order."""
    records = split_records(tokenize(lines), on_malformed="drop")
    is_order = F.col("kind") == "order"
    own = F.when(is_order, F.array(F.pmod(F.xxhash64("file_name", "byte_offset"), F.lit(parts)))) \
        .otherwise(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<bigint>"))
    return (records.withColumn("part", F.explode(own)).groupBy("product_id", "part")
            .transformWithStateInPandas(HoldUntilProduct(), ENRICHED_LINE_SCHEMA, "Append", "None"))


def enrich_shop_lines(lines: DataFrame, warehouse: str, checkpoint: str) -> DataFrame:
    """Run over all lines that have arrived, then stop; returns every order line enriched so far.

    Lines whose product key is not a number go to ``warehouse/malformed_lines`` with their file and offset.
    """
    spark, base = lines.sparkSession, warehouse.rstrip("/")
    before = spark.conf.get(_PROVIDER, None)
    spark.conf.set(_PROVIDER, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")  # the only one that holds lists
    try:
        for rows, name in [(hold_until_product(lines), "enriched_lines"), (malformed_shop_lines(lines), "malformed_lines")]:
            (rows.writeStream.format("parquet").option("path", f"{base}/{name}").option("checkpointLocation", f"{checkpoint}/{name}")
             .trigger(availableNow=True).start().awaitTermination())
    finally:
        spark.conf.set(_PROVIDER, before) if before else spark.conf.unset(_PROVIDER)
    return spark.read.schema(ENRICHED_LINE_SCHEMA).parquet(f"{base}/enriched_lines")


def held_order_lines(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The order lines that still wait for their product, read from the state of a stopped or running job."""
    state = spark.read.format("statestore").option("stateVarName", "held").load(f"{checkpoint}/enriched_lines")
    return state.select("list_element.*", F.col("key.product_id").alias("product_id"))


ENRICH_SHOP_LINES_SQL = f"""
WITH lines AS (SELECT *, row_number() OVER (ORDER BY file_name, byte_offset) AS place FROM ({SPLIT_RECORDS_SQL}) WHERE NOT malformed),
o AS (SELECT * FROM lines WHERE kind = 'order'),
p AS (SELECT * FROM lines WHERE kind = 'product'),
ready AS (SELECT o.place, p.place AS product FROM o ASOF JOIN p ON o.product_id = p.product_id AND o.place >= p.place),
late AS (SELECT o.place, p.place AS product FROM o ASOF JOIN p ON o.product_id = p.product_id AND o.place <= p.place)
SELECT o.file_name, o.byte_offset, o.order_id, o.order_date, o.product_id, p.name, p.price, o.quantity, ready.product IS NULL AS waited
FROM o LEFT JOIN ready USING (place) LEFT JOIN late USING (place) JOIN p ON p.place = coalesce(ready.product, late.product)
"""
