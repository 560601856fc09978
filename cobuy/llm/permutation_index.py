"""Approximate nearest neighbours by the order in which vectors see a set of pivots.

Near vectors have the same pivots nearby, in nearly the same order. The index keeps
for each vector its nearest pivots in order. A block of vectors is posted in one
inverted file per pivot, with the pivot's place in each vector's order. A query reads
only the files of its own pivots, and sums from them the footrule distance between
the orders. The vectors with the least distance are then compared exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIVOTS, ORDER = 256, 64
BLOCK = 4096
QUERY_BLOCK = 1024


def usable_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """id and vector of the rows that can take part.

    Rows with a null id, and vectors that are null, zero, or hold null or
    non-finite components are left out. A repeated id counts once, with the
    least of its vectors. Only vectors of the same length can be compared, so where lengths
    differ, those of the most frequent length take part (of several, the greatest).
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0))
    usual = rows.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    rows = rows.where(F.size(vector) == (usual["length"] if usual else 0))
    return rows.groupBy(F.col(key).alias("id")).agg(F.min(vector).alias("vector"))


def choose_pivots(vectors: DataFrame) -> np.ndarray:
    """At most ``PIVOTS`` vectors of unit length, from a sample eight times as large that is chosen by hash.

    Pivots that nearly coincide tell vectors apart no better than one of them.
    A vector nearer to a chosen pivot than a cosine of 0.8 is therefore skipped.
    """
    rows = vectors.select("vector").distinct().orderBy(F.xxhash64("vector"), "vector").limit(8 * PIVOTS).collect()
    if not rows:
        return np.zeros((0, 0))
    sample = np.array([r["vector"] for r in rows], np.float64).reshape(len(rows), -1)
    sample /= np.sqrt((sample * sample).sum(axis=1, keepdims=True))
    chosen, free = [], np.ones(len(sample), bool)
    while free.any() and len(chosen) < PIVOTS:
        chosen.append(int(free.argmax()))
        free &= sample @ sample[chosen[-1]] < 0.8
        free[chosen[-1]] = False
    return sample[chosen]


def order_pivots(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``vectors`` with ``pivots``, the numbers of the nearest pivots of each, nearest first."""
    def run(frames):
        for frame in frames:
            for start in range(0, len(frame), BLOCK):
                part = frame.iloc[start:start + BLOCK]
                nearness = np.array(part["vector"].tolist(), np.float64) @ pivots.T
                yield part.assign(pivots=list(np.argsort(-nearness, axis=1, kind="stable")[:, :ORDER].astype(np.int16)))

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInPandas(run, f"{fields}, pivots array<smallint>")


class _Postings:
    """One inverted file for each pivot: the vectors that have it nearby, and how much a match there is worth."""

    def __init__(self, orders: np.ndarray):
        self.size, depth = orders.shape
        flat = orders.ravel()
        by_pivot = np.argsort(flat, kind="stable")
        self.begins = np.searchsorted(flat[by_pivot], np.arange(PIVOTS + 1))
        self.rows, self.worth = by_pivot // depth, depth - by_pivot % depth

    def closeness(self, order: np.ndarray) -> np.ndarray:
        """For each vector a number that falls by one for every two steps of footrule distance.

        A pivot outside an order counts as just behind its end. The distance is
        then a constant less twice the sum, over shared pivots, of how far the
        later of their two places lies before that end.
        """
        total = np.zeros(self.size, np.int32)
        for place, pivot in enumerate(order):
            held = slice(self.begins[pivot], self.begins[pivot + 1])
            total[self.rows[held]] += np.minimum(self.worth[held], len(order) - place)
        return total


def _search(count: int, share: float, least: int):
    def run(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(rows):
            rows = rows.sort_values("id")
            ids, vectors = rows["id"].to_numpy(), np.array(rows["vector"].tolist(), np.float64)
            lengths = np.sqrt((vectors * vectors).sum(axis=1))
            # of equal vectors only those with the smallest ids can be among the nearest
            _, group = np.unique(vectors, axis=0, return_inverse=True)
            by_group = np.argsort(group, kind="stable")
            number = np.arange(len(ids)) - np.searchsorted(group[by_group], group[by_group])
            keep = np.sort(by_group[number <= count])
            ids, vectors, lengths = ids[keep], vectors[keep], lengths[keep]
            postings = _Postings(np.array(rows["pivots"].tolist())[keep])
            wanted = min(max(int(share * len(ids)), least), len(ids))
            for query, vector, order in zip(queries["id"], queries["vector"], queries["pivots"]):
                near = np.argpartition(-postings.closeness(order), wanted - 1)[:wanted]
                near = near[ids[near] != query]
                vector = np.asarray(vector, np.float64)
                scores = (vectors[near] * vector).sum(axis=1) / (lengths[near] * np.sqrt((vector * vector).sum()))
                best = np.lexsort((ids[near], -scores))[:count]
                found.append(pd.DataFrame({"query_id": query, "id": ids[near][best], "score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []})

    return run


def nearest(index: DataFrame, queries: DataFrame, count: int = 5, share: float = 0.2, least: int = 500) -> DataFrame:
    """query_id, rank (from 1), id and score (cosine) of the ``count`` rows found nearest to each query.

    ``index`` and ``queries`` hold id, vector and pivots (:func:`order_pivots`). A
    query doesn't find its own id. Ties go to the smaller id. Of each block of the
    index, the ``share`` nearest by footrule is compared exactly, at least
    ``least`` vectors. Every block of queries meets every block of the index, so
    the work is the product of both, and a task holds one block of each.
    """
    blocks = max(-(-index.count() // BLOCK), 1)
    query_blocks = max(-(-queries.count() // QUERY_BLOCK), 1)
    deal = lambda rows, n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    rows = index.withColumn("block", deal(index, blocks)).withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    asked = queries.withColumn("query_block", deal(queries, query_blocks)).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    kind = index.schema["id"].dataType.simpleString()
    found = asked.groupBy("block", "query_block").cogroup(rows.groupBy("block", "query_block")) \
        .applyInPandas(lambda q, r: _search(count, share, least)(q, r), f"query_id {kind}, id {kind}, score double")
    best = found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("away"), "id"))), 1, count).alias("best"))
    return best.select("query_id", F.posexplode("best")).select(
        "query_id", (F.col("pos") + 1).alias("rank"), "col.id", (-F.col("col.away")).alias("score"))
