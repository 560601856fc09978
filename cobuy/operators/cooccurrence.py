"""The item-by-item co-occurrence matrix C and its views.

C(i, j) is the number of users whose current ratings include both i and j.
It is symmetric, C(i, i) is the number of raters of i, and the sum of all
cells is the sum over users of their item count squared. Cells are kept in
long form, one (item_id, other_id, n) row per non-zero cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cobuy.operators.ratings import LATEST_RATINGS_SQL
from cobuy.operators.skew import DEFAULT_ROWS_PER_TASK, fanout_join


def item_pairs(current: DataFrame, left_items: DataFrame | None = None,
               rows_per_task: int | None = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Every ordered pair (item_id, other_id) of one user's items, (i, i) included: k items give k^2 rows.

    ``left_items`` (a DataFrame with ``item_id``) restricts the first item of
    the pair, which restricts the matrix rows that are computed but not the
    users who are counted. Heavy users are spread over several tasks.
    """
    left = current.select("user_id", "item_id")
    if left_items is not None:
        left = left.join(left_items.select("item_id").distinct(), "item_id", "left_semi")
    right = current.select("user_id", F.col("item_id").alias("other_id"))
    return fanout_join(left, right, ["user_id"], spread=["item_id"], rows_per_task=rows_per_task) \
        .select("user_id", "item_id", "other_id")


def cooccurrence(current: DataFrame, left_items: DataFrame | None = None,
                 rows_per_task: int | None = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """C in long form: (item_id, other_id, n) for every pair rated by at least one user.

    ``left_items`` (a DataFrame with ``item_id``) restricts the first item of a cell. C is symmetric,
    so of two cells (i, j) and (j, i) only one is counted, and the other is copied from it.
    """
    if left_items is None:
        return mirrored(half_cooccurrence(current, rows_per_task))
    wanted = left_items.select("item_id").distinct()
    rated = current.select("user_id", "item_id")
    others = rated.join(wanted.withColumn("_twin", F.lit(True)), "item_id", "left") \
        .select("user_id", F.col("item_id").alias("other_id"), F.col("_twin").isNotNull().alias("_twin"))
    pairs = fanout_join(rated.join(wanted, "item_id", "left_semi"), others, ["user_id"], spread=["item_id"], rows_per_task=rows_per_task) \
        .where(~F.col("_twin") | (F.col("item_id") <= F.col("other_id")))
    return mirrored(_counted(pairs, "_twin"), F.col("_twin"))


def half_cooccurrence(current: DataFrame, rows_per_task: int | None = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """The cells of C with item_id <= other_id; ``mirrored`` adds the others."""
    return _counted(item_pairs(current, rows_per_task=rows_per_task).where(F.col("item_id") <= F.col("other_id")))


def _counted(pairs: DataFrame, *more: str) -> DataFrame:
    """Pairs counted as ``n``. Partial counts combine them on the map side, before the shuffle on (item_id, other_id)."""
    return pairs.groupBy("item_id", "other_id", *more).agg(F.count(F.lit(1)).alias("n"))


def mirrored(half: DataFrame, twin: Column | None = None) -> DataFrame:
    """The cells (item_id, other_id, n) and, off the diagonal, their twins (other_id, item_id, n), or only those that ``twin`` marks."""
    cell, other = F.struct("item_id", "other_id"), F.struct(F.col("other_id").alias("item_id"), F.col("item_id").alias("other_id"))
    both = (F.col("item_id") != F.col("other_id")) & (F.lit(True) if twin is None else twin)
    ends = F.when(both, F.array(cell, other)).otherwise(F.array(cell))
    return half.select(F.explode(ends).alias("_c"), "n").select("_c.item_id", "_c.other_id", "n")


def cooccurrence_vectors(cooc: DataFrame) -> DataFrame:
    """One row per item: ``neighbors`` maps other_id to C(item_id, other_id); ``n_neighbors`` its size."""
    entries = F.sort_array(F.collect_list(F.struct("other_id", "n")))
    return (cooc.groupBy("item_id")
            .agg(F.map_from_entries(entries).alias("neighbors"))
            .withColumn("n_neighbors", F.size("neighbors")))


def item_profiles(current: DataFrame, vectors: DataFrame) -> DataFrame:
    """Each item's raters, ascending by user, beside its co-occurrence row."""
    raters = (current.groupBy("item_id")
              .agg(F.sort_array(F.collect_list(F.struct("user_id", "rating"))).alias("raters")))
    return raters.join(vectors.select("item_id", "neighbors"), "item_id")


def item_scoring_load(cooc: DataFrame) -> DataFrame:
    """Per item: raters = C(i, i), neighbors = cells in its row, partials = raters x neighbors."""
    return (cooc.groupBy("item_id")
            .agg(F.max(F.when(F.col("item_id") == F.col("other_id"), F.col("n"))).alias("raters"),
                 F.count(F.lit(1)).alias("neighbors"))
            .withColumn("partials", F.col("raters") * F.col("neighbors")))


def similar_items(cooc: DataFrame, n: int = 10) -> DataFrame:
    """Per item, the n other items with the largest C, ties to the smaller other_id, ranked from 1."""
    w = Window.partitionBy("item_id").orderBy(F.desc("n"), F.asc("other_id"))
    return (cooc.where(F.col("item_id") != F.col("other_id"))
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("item_id", "other_id", "n", F.col("rank").cast("int").alias("rank")))


def top_pairs(cooc: DataFrame, n: int = 100) -> DataFrame:
    """The n unordered pairs item_a < item_b with the largest C, ties to smaller item_a then item_b."""
    best = (cooc.where(F.col("item_id") < F.col("other_id"))
            .select(F.col("item_id").alias("item_a"), F.col("other_id").alias("item_b"), "n")
            .orderBy(F.desc("n"), "item_a", "item_b")
            .limit(n))
    return _ranked(best, [F.desc("n"), F.asc("item_a"), F.asc("item_b")], ["rank", "item_a", "item_b", "n"])


def _ranked(small: DataFrame, order, columns) -> DataFrame:
    """Number the rows of an already limited result 1, 2, ... in ``order``."""
    return (small.withColumn("rank", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order))
                             .cast("int"))
            .select(*columns))


def popular_items(current: DataFrame, n: int = 100) -> DataFrame:
    """The n items with the most raters, ties to the smaller item_id, ranked from 1."""
    best = (current.groupBy("item_id").agg(F.count(F.lit(1)).alias("raters"))
            .orderBy(F.desc("raters"), "item_id")
            .limit(n))
    return _ranked(best, [F.desc("raters"), F.asc("item_id")], ["rank", "item_id", "raters"])


# DuckDB references over the ``ratings`` table.
CURRENT_RATINGS_SQL = LATEST_RATINGS_SQL

ITEM_PAIRS_SQL = f"""
WITH r AS ({CURRENT_RATINGS_SQL})
SELECT a.user_id, a.item_id, b.item_id AS other_id FROM r a JOIN r b USING (user_id)
"""

COOCCURRENCE_SQL = f"""
SELECT item_id, other_id, count(*) AS n FROM ({ITEM_PAIRS_SQL}) GROUP BY item_id, other_id
"""

COOCCURRENCE_VECTORS_SQL = f"""
SELECT item_id, map_from_entries(list(struct_pack(k := other_id, v := n) ORDER BY other_id)) AS neighbors,
       CAST(count(*) AS INTEGER) AS n_neighbors
FROM ({COOCCURRENCE_SQL}) GROUP BY item_id
"""

ITEM_PROFILES_SQL = f"""
WITH r AS ({CURRENT_RATINGS_SQL}),
raters AS (SELECT item_id, list(struct_pack(user_id := user_id, rating := rating) ORDER BY user_id) AS raters
           FROM r GROUP BY item_id)
SELECT raters.item_id, raters.raters, v.neighbors FROM raters JOIN ({COOCCURRENCE_VECTORS_SQL}) v USING (item_id)
"""

ITEM_SCORING_LOAD_SQL = f"""
SELECT item_id, max(n) FILTER (WHERE item_id = other_id) AS raters, count(*) AS neighbors,
       max(n) FILTER (WHERE item_id = other_id) * count(*) AS partials
FROM ({COOCCURRENCE_SQL}) GROUP BY item_id
"""

SIMILAR_ITEMS_TOP10_SQL = f"""
SELECT item_id, other_id, n,
       CAST(row_number() OVER (PARTITION BY item_id ORDER BY n DESC, other_id) AS INTEGER) AS rank
FROM ({COOCCURRENCE_SQL}) WHERE item_id <> other_id
QUALIFY rank <= 10
"""

TOP_COOCCURRING_PAIRS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, item_id, other_id) AS INTEGER) AS rank,
       item_id AS item_a, other_id AS item_b, n
FROM ({COOCCURRENCE_SQL}) WHERE item_id < other_id
QUALIFY rank <= 100
"""

POPULAR_ITEMS_TOP100_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, item_id) AS INTEGER) AS rank, item_id, count(*) AS raters
FROM ({CURRENT_RATINGS_SQL}) GROUP BY item_id
QUALIFY rank <= 100
"""
