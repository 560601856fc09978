"""Scoring users against the co-occurrence matrix and keeping the top n.

S(u, j) = sum over the items i that u rated of r(u, i) * C(i, j), for every j
with some C(i, j) > 0. It is a sparse matrix product. ``partial_scores`` and
``score_items`` spell it out row by row; ``scores`` and ``recommend`` sum it for a
group of users and a strip of items at a time. Scores are raw sums: no normalisation, and items the user already rated stay
candidates unless ``exclude_rated`` is asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cobuy.operators.cooccurrence import COOCCURRENCE_SQL, CURRENT_RATINGS_SQL, cooccurrence, half_cooccurrence, mirrored
from cobuy.operators.skew import DEFAULT_ROWS_PER_TASK, fanout_join
from cobuy.operators.user_blocks import CELLS, LEADERS, PACKED_SCHEMA, RATINGS, SCORE_SCHEMA, SEED_ITEMS, block_scorer, packer
from cobuy.session import materialize


def partial_scores(current: DataFrame, cooc: DataFrame,
                   rows_per_task: int | None = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """One row per current rating (user_id, via_id) and neighbor item_id of via_id: partial = r x C.

    A popular item has many raters and many neighbors; its raters x
    neighbors products are spread over several tasks.
    """
    rated = current.select("user_id", F.col("item_id").alias("via_id"), "rating")
    rows = cooc.select(F.col("item_id").alias("via_id"), F.col("other_id").alias("item_id"), "n")
    return (fanout_join(rated, rows, ["via_id"], spread=["user_id"], rows_per_task=rows_per_task)
            .select("user_id", "via_id", "item_id", (F.col("rating") * F.col("n")).alias("partial")))


def score_items(partials: DataFrame) -> DataFrame:
    """Sum the partial products per (user_id, item_id) into ``score``."""
    return partials.groupBy("user_id", "item_id").agg(F.sum("partial").alias("score"))


ROW_CHUNK = 500_000
CELLS_PER_BLOCK = 12_000_000
ROWS_PER_TASK = 250_000  # matrix cells that are worth another task
RATINGS_PER_BLOCK = 24_000_000
RATINGS_AT_ONCE = 500_000


def _packed(rows: DataFrame, kind: int, part: Column, a: str, b: str, v: str, row_chunk: int | None, blocks: Column) -> DataFrame:
    """Rows packed per ``part`` and copied to each of its ``blocks`` (an array that may depend on part)."""
    flat = rows.select(part.cast("int").alias("part"), F.col(a).alias("a"), F.col(b).alias("b"), F.col(v).cast("double").alias("v"))
    return flat.mapInArrow(packer(kind, row_chunk), PACKED_SCHEMA).withColumn("part", F.explode(blocks))


def block_scores(current: DataFrame, cooc: DataFrame, n: int | None = None, exclude_rated: bool = False,
                 prune: bool = True, row_chunk: int = ROW_CHUNK, cells_per_block: int = CELLS_PER_BLOCK,
                 ratings_per_block: int = RATINGS_PER_BLOCK) -> DataFrame:
    """S(u, j) as (user_id, item_id, score), or with ``n`` at least each user's n best of them.

    Users are hashed into groups and items into strips, and one task sums the
    scores of a group for a strip. So a matrix cell travels once per group and a rating once per
    strip. Both numbers follow from the sizes of the tables: a block's share of each fits its task, and
    there are no more copies than that takes. With ``n`` and several strips, every block also gets the matrix
    columns of the most rated items. These are most users' best items, so ``prune`` can leave out nearly all that
    isn't among the n best. Pass stored tables: both are read several times.
    """
    spark = current.sparkSession
    cells, ratings, tasks = cooc.count(), current.count(), spark.sparkContext.defaultParallelism
    strips = max(1, min(tasks, -(-cells // ROWS_PER_TASK)), -(-cells // cells_per_block))
    groups = max(1, min(-(-tasks // strips), -(-ratings // RATINGS_AT_ONCE)), -(-ratings // ratings_per_block))
    pieces = groups * -(-ratings // (groups * RATINGS_AT_ONCE)) or 1
    part = lambda key, parts: F.pmod(F.xxhash64(key), F.lit(parts))
    numbers = lambda parts: F.sequence(F.lit(0), F.lit(parts - 1))
    rows = _packed(cooc, CELLS, part("other_id", strips), "item_id", "other_id", "n", row_chunk,
                   F.transform(numbers(groups), lambda g: g * strips + F.col("part")))
    # a user's ratings meet in one partition, which becomes one packed row
    by_user = current.repartitionById(pieces, part("user_id", pieces).cast("int"))
    rows = rows.unionByName(_packed(by_user, RATINGS, part("user_id", pieces), "user_id", "item_id", "rating", None,
                                    F.transform(numbers(strips), lambda s: F.col("part") % groups * strips + s)))
    if n is not None and prune and strips > 1:
        most = current.groupBy("item_id").count().orderBy(F.desc("count"), "item_id").limit(max(SEED_ITEMS, 2 * n))
        leaders = cooc.join(F.broadcast(most.select(F.col("item_id").alias("other_id"))), "other_id", "left_semi")
        rows = rows.unionByName(_packed(leaders, LEADERS, F.lit(0), "item_id", "other_id", "n", row_chunk, numbers(groups * strips)))
    return rows.repartitionById(groups * strips, "part").mapInArrow(block_scorer(n, exclude_rated, prune), SCORE_SCHEMA)


def scores(current: DataFrame, cooc: DataFrame, **sizes: int) -> DataFrame:
    """S(u, j) for every user of ``current`` and candidate j: (user_id, item_id, score)."""
    return block_scores(current, cooc, **sizes)


def top_n_per_user(scores: DataFrame, n: int = 10) -> DataFrame:
    """Each user's n highest scores, ties to the smaller item_id; rank 1 is best, without gaps.

    ``row_number`` under a ``rank <= n`` filter lets Spark cut every partition
    to n rows per user before the shuffle (a partial window group limit).
    """
    w = Window.partitionBy("user_id").orderBy(F.desc("score"), F.asc("item_id"))
    return (scores.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("user_id", "item_id", "score", F.col("rank").cast("int").alias("rank")))


def stored_matrix(current: DataFrame, rows_per_task: int | None = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """The whole matrix, computed once. Only its half is stored, since every read can mirror it."""
    return mirrored(materialize(half_cooccurrence(current, rows_per_task)))


def recommend(current: DataFrame, n: int = 10, users: DataFrame | None = None,
              exclude_rated: bool = False, cooc: DataFrame | None = None,
              rows_per_task: int | None = DEFAULT_ROWS_PER_TASK, prune: bool = True, reuse: bool = True,
              **sizes: int) -> DataFrame:
    """Current ratings in, each user's n best items out: (user_id, item_id, score, rank).

    ``users`` (a DataFrame with ``user_id``) limits who is scored; the matrix
    still counts every user, so restricting never changes a score, and only
    the matrix rows of the scored users' items are computed. ``cooc`` gives
    another matrix. ``exclude_rated`` drops items the user already
    rated before the cut, so a user still gets n rows when n unrated
    candidates exist. ``prune`` leaves out items that can't reach a user's n
    best, which changes no result. The ratings and the
    matrix are each read several times, so they are written once to the
    checkpoint folder. ``reuse=False`` says that both are stored tables already.
    """
    if reuse:
        current = materialize(current)
    scored = current
    if users is not None:
        scored = current.join(users.select("user_id").distinct(), "user_id", "left_semi")
        scored = materialize(scored)
    if cooc is None and users is None:
        cooc = stored_matrix(current, rows_per_task)
    elif cooc is None:
        cooc = materialize(cooccurrence(current, left_items=scored.select("item_id"), rows_per_task=rows_per_task))
    elif reuse:
        cooc = materialize(cooc)
    return top_n_per_user(block_scores(scored, cooc, n, exclude_rated, prune, **sizes), n)


def scores_for_items(current: DataFrame, items: DataFrame) -> DataFrame:
    """The scores of the candidates in ``items`` (a DataFrame with ``item_id``, repeats allowed), for every user.

    Only the matrix columns of these items are counted, over all users.
    """
    current = materialize(current)
    columns = cooccurrence(current, left_items=items.select("item_id"))
    # the matrix is symmetric: the rows of the wanted items are also their columns
    wanted = columns.select(F.col("other_id").alias("item_id"), F.col("item_id").alias("other_id"), "n")
    return scores(current, materialize(wanted))


def recommend_min_support(current: DataFrame, least: int = 2, n: int = 10) -> DataFrame:
    """Each user's n best items from the matrix cells that at least ``least`` users share, at their full count."""
    current = materialize(current)
    shared = mirrored(materialize(half_cooccurrence(current).where(F.col("n") >= least)))
    return recommend(current, n=n, cooc=shared, reuse=False)


def explain_recommendations(current: DataFrame, n: int = 10) -> DataFrame:
    """Each user's n best unrated items with the rated item that adds most to the score.

    ``because_id`` has the greatest rating x count, ties to the smaller id;
    ``contribution`` is that product. Only the products of recommended items are made.
    """
    current = materialize(current)
    cooc = stored_matrix(current)
    recs = materialize(recommend(current, n=n, exclude_rated=True, cooc=cooc, reuse=False))
    reasons = (recs.join(current.select("user_id", F.col("item_id").alias("because_id"), "rating"), "user_id")
               .join(cooc.select(F.col("item_id").alias("because_id"), F.col("other_id").alias("item_id"), "n"),
                     ["because_id", "item_id"]))
    best = F.max(F.struct((F.col("rating") * F.col("n")).alias("p"), (-F.col("because_id")).alias("b")))
    return (reasons.groupBy("user_id", "item_id", "score", "rank").agg(best.alias("_b"))
            .select("user_id", "item_id", "score", "rank", (-F.col("_b.b")).alias("because_id"),
                    F.col("_b.p").alias("contribution")))


def already_rated_share(recs: DataFrame, current: DataFrame) -> DataFrame:
    """One row over all recommendations: rows, users, rated_rows and share = rated_rows / rows."""
    flagged = recs.join(current.select("user_id", "item_id", F.lit(1).alias("_rated")),
                        ["user_id", "item_id"], "left")
    return flagged.agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("user_id").alias("users"),
        F.count("_rated").alias("rated_rows"),
    ).withColumn("share", F.when(F.col("rows") > 0, F.col("rated_rows") / F.col("rows")))


def item_recommendation_counts(recs: DataFrame, current: DataFrame) -> DataFrame:
    """Per recommended item: users who get it, how many of them already rated it, and its best rank."""
    flagged = recs.join(current.select("user_id", "item_id", F.lit(1).alias("_rated")),
                        ["user_id", "item_id"], "left")
    return flagged.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("users"),
        F.count("_rated").alias("already_rated"),
        F.min("rank").cast("int").alias("best_rank"),
    )


# DuckDB references over the ``ratings`` (and ``audience``) tables.

PARTIAL_SCORES_SQL = f"""
SELECT r.user_id, r.item_id AS via_id, c.other_id AS item_id, r.rating * c.n AS partial
FROM ({CURRENT_RATINGS_SQL}) r JOIN ({COOCCURRENCE_SQL}) c USING (item_id)
"""

SCORE_ITEMS_SQL = f"""
SELECT user_id, item_id, sum(partial) AS score FROM ({PARTIAL_SCORES_SQL}) GROUP BY user_id, item_id
"""

RECOMMEND_TOP10_SQL = f"""
SELECT user_id, item_id, score,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS INTEGER) AS rank
FROM ({SCORE_ITEMS_SQL})
QUALIFY rank <= 10
"""

RECOMMEND_EXCLUDE_RATED_SQL = f"""
SELECT user_id, item_id, score,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS INTEGER) AS rank
FROM ({SCORE_ITEMS_SQL}) s
WHERE NOT EXISTS (SELECT 1 FROM ({CURRENT_RATINGS_SQL}) r WHERE r.user_id = s.user_id AND r.item_id = s.item_id)
QUALIFY rank <= 10
"""

RECOMMEND_FOR_AUDIENCE_SQL = f"""
SELECT * FROM ({RECOMMEND_TOP10_SQL}) t WHERE user_id IN (SELECT user_id FROM audience)
"""

ALREADY_RATED_SHARE_SQL = f"""
WITH t AS ({RECOMMEND_TOP10_SQL}), r AS ({CURRENT_RATINGS_SQL})
SELECT count(*) AS rows, count(DISTINCT t.user_id) AS users, count(r.user_id) AS rated_rows,
       CASE WHEN count(*) > 0 THEN count(r.user_id) / count(*) END AS share
FROM t LEFT JOIN r ON t.user_id = r.user_id AND t.item_id = r.item_id
"""

ITEM_RECOMMENDATION_COUNTS_SQL = f"""
WITH t AS ({RECOMMEND_TOP10_SQL}), r AS ({CURRENT_RATINGS_SQL})
SELECT t.item_id, count(*) AS users, count(r.user_id) AS already_rated, CAST(min(t.rank) AS INTEGER) AS best_rank
FROM t LEFT JOIN r ON t.user_id = r.user_id AND t.item_id = r.item_id
GROUP BY t.item_id
"""

SCORES_FOR_ITEMS_SQL = f"""
SELECT * FROM ({SCORE_ITEMS_SQL}) WHERE item_id IN (SELECT item_id FROM campaign_items)
"""

RECOMMEND_MIN_SUPPORT_SQL = f"""
SELECT user_id, item_id, sum(partial) AS score,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY sum(partial) DESC, item_id) AS INTEGER) AS rank
FROM (SELECT r.user_id, c.other_id AS item_id, r.rating * c.n AS partial
      FROM ({CURRENT_RATINGS_SQL}) r JOIN ({COOCCURRENCE_SQL}) c USING (item_id) WHERE c.n >= 2)
GROUP BY user_id, item_id
QUALIFY rank <= 10
"""

EXPLAIN_RECOMMENDATIONS_SQL = f"""
SELECT t.user_id, t.item_id, t.score, t.rank, p.via_id AS because_id, p.partial AS contribution
FROM ({RECOMMEND_EXCLUDE_RATED_SQL}) t JOIN ({PARTIAL_SCORES_SQL}) p USING (user_id, item_id)
QUALIFY row_number() OVER (PARTITION BY t.user_id, t.item_id ORDER BY p.partial DESC, p.via_id) = 1
"""

FORMAT_RECOMMENDATIONS_SQL = f"""
SELECT user_id, string_agg(CAST(item_id AS VARCHAR) || ':' || CAST(CAST(score AS FLOAT) AS VARCHAR), ' '
                           ORDER BY rank) AS items
FROM ({RECOMMEND_TOP10_SQL}) GROUP BY user_id
"""

WRITE_RECOMMENDATIONS_SQL = f"""
SELECT CAST(user_id AS VARCHAR) || chr(9) || items AS line FROM ({FORMAT_RECOMMENDATIONS_SQL})
"""

HOLDOUT_HIT_RATE_AT_10_SQL = f"""
WITH r AS ({CURRENT_RATINGS_SQL}),
held AS (SELECT user_id, item_id FROM r
         QUALIFY count(*) OVER (PARTITION BY user_id) >= 2
             AND row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC, item_id) = 1),
train AS (SELECT * FROM r WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.user_id = r.user_id AND h.item_id = r.item_id)),
cooc AS (SELECT a.item_id, b.item_id AS other_id, count(*) AS n FROM train a JOIN train b USING (user_id) GROUP BY ALL),
scores AS (SELECT t.user_id, c.other_id AS item_id, sum(t.rating * c.n) AS score
           FROM train t JOIN cooc c USING (item_id) WHERE t.user_id IN (SELECT user_id FROM held) GROUP BY ALL),
recs AS (SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank
         FROM scores s
         WHERE NOT EXISTS (SELECT 1 FROM train t WHERE t.user_id = s.user_id AND t.item_id = s.item_id)
         QUALIFY rank <= 10)
SELECT count(*) AS users, count(recs.rank) AS hits,
       CASE WHEN count(*) > 0 THEN count(recs.rank) / count(*) END AS hit_rate,
       coalesce(avg(coalesce(1.0 / recs.rank, 0.0)), 0.0) AS mean_reciprocal_rank
FROM held LEFT JOIN recs USING (user_id, item_id)
"""
