"""Item pairs without every pair of every user: exact counts of popular items, and similar items from a sample.

A popular item takes part in most pairs that users make. ``popular_cooccurrence`` counts the
pairs of such items by intersecting bitmaps of their raters. ``similar_items_estimate`` keeps
about the same number of raters of every popular item.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.operators.ratings import LATEST_RATINGS_SQL
from cobuy.operators.skew import fanout_join
from cobuy.session import materialize

MATRIX_SCHEMA = "item_id bigint, other_id bigint, n bigint"


def rater_bitmaps(current: DataFrame, items: DataFrame) -> DataFrame:
    """The raters of ``items`` as (bucket, item_id, raters): one bitmap for each run of 32,768 user ids with a rater."""
    rated = current.join(items.select("item_id").distinct(), "item_id", "left_semi")
    return rated.groupBy(F.bitmap_bucket_number("user_id").alias("bucket"), "item_id") \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("user_id")).alias("raters"))


def _count_pairs(bucket: pa.Table) -> pa.Table:
    """The pairs of a bucket's items with at least one common rater there. Bytes without any rater are left out first."""
    items = bucket.column("item_id").to_numpy()
    maps = np.frombuffer(b"".join(bucket.column("raters").to_pylist()), np.uint8).reshape(len(items), -1)
    maps = maps[:, maps.any(axis=0)]
    maps = np.ascontiguousarray(np.pad(maps, ((0, 0), (0, -maps.shape[1] % 8)))).view(np.uint64)
    found = []
    for row, own in enumerate(maps):
        held = np.flatnonzero(own)
        shared = np.bitwise_count(maps[:, held] & own[held]).sum(axis=1, dtype=np.int64)
        others = np.flatnonzero(shared)
        found.append((np.full(len(others), items[row]), items[others], shared[others]))
    return pa.table([pa.array(np.concatenate(column)) for column in zip(*found)], ["item_id", "other_id", "n"])


def popular_cooccurrence(current: DataFrame, items: DataFrame) -> DataFrame:
    """The co-occurrence matrix among ``items``, which should be a few thousand popular ones: (item_id, other_id, n).

    Equal to ``cooccurrence`` for these items. The work is that of the items' pairs in each run of
    user ids, however many of the items its users rated. Ids should be dense, as a sequence gives them; scattered ones make
    many small bitmaps.
    """
    counts = rater_bitmaps(current, items).groupBy("bucket").applyInArrow(_count_pairs, MATRIX_SCHEMA)
    return counts.groupBy("item_id", "other_id").agg(F.sum("n").alias("n"))


def similar_items_estimate(current: DataFrame, least: float = 0.2, sample: int = 4_000) -> DataFrame:
    """Pairs item_a < item_b whose raters are alike: ``similarity`` = C(a, b) / sqrt(C(a, a) C(b, b)) >= ``least``.

    Users are ordered by a hash, and an item with more than ``sample`` raters keeps about that many of the first. Two
    items are compared over the users that both keep. Pairs whose rater counts differ by more than 1 / ``least`` squared
    can't be that similar and aren't counted. So an estimate rests on at least ``least`` squared x ``sample`` common
    raters (160 with the given values), which gives a standard error of 8 % at most. Pairs of items with up to ``sample`` raters are exact.
    """
    current = materialize(current.select("user_id", "item_id"))
    raters = current.groupBy("item_id").agg(F.count(F.lit(1)).alias("raters"))
    place = F.pmod(F.xxhash64(F.lit(5), "user_id"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    kept = materialize(current.join(raters, "item_id").where(place * F.col("raters") < sample))
    left = kept.select("user_id", F.col("item_id").alias("item_a"), F.col("raters").alias("raters_a"))
    right = kept.select("user_id", F.col("item_id").alias("item_b"), F.col("raters").alias("raters_b"))
    fewer, more = F.least("raters_a", "raters_b"), F.greatest("raters_a", "raters_b")
    shared = F.count(F.lit(1)) * F.greatest(more / sample, F.lit(1.0))
    return (fanout_join(left, right, ["user_id"], spread=["item_a"])
            .where((F.col("item_a") < F.col("item_b")) & (fewer >= more * least * least * (1 - 1e-9)))
            .groupBy("item_a", "item_b", "raters_a", "raters_b").agg(shared.alias("shared"))
            .select("item_a", "item_b", F.least(F.lit(1.0), F.col("shared") / F.sqrt(F.col("raters_a").cast("double") * F.col("raters_b"))).alias("similarity"))
            .where(F.col("similarity") >= least))


SIMILAR_ITEMS_SQL = f"""
WITH r AS ({LATEST_RATINGS_SQL}), k AS (SELECT item_id, count(*) AS k FROM r GROUP BY item_id)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) / sqrt(any_value(ka.k) * any_value(kb.k)) AS similarity
FROM r a JOIN r b ON a.user_id = b.user_id AND a.item_id < b.item_id JOIN k ka ON ka.item_id = a.item_id JOIN k kb ON kb.item_id = b.item_id
GROUP BY ALL HAVING similarity >= 0.2
"""

POPULAR_COOCCURRENCE_SQL = f"""
WITH r AS ({LATEST_RATINGS_SQL}), p AS (SELECT item_id FROM r GROUP BY item_id ORDER BY count(*) DESC, item_id LIMIT 1000),
h AS (SELECT user_id, item_id FROM r SEMI JOIN p USING (item_id))
SELECT a.item_id, b.item_id AS other_id, count(*) AS n FROM h a JOIN h b USING (user_id) GROUP BY ALL
"""
