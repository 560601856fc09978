"""Stored tables, incremental matrix maintenance and file streams, with replays and restarts."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from cobuy.operators import cooccurrence as co
from cobuy.operators import ratings as rt
from cobuy.streaming import incremental as inc

EVENT_SCHEMA = "user_id bigint, item_id bigint, rating double, rated_at timestamp, ingested_at timestamp"


def events(spark, seed=5, n=400):
    """Made-up rating events with re-ratings, repeats, late arrivals and non-counting rows."""
    rnd = random.Random(seed)
    rows = []
    for k in range(n):
        u, i = rnd.randrange(30), rnd.randrange(25)
        rating = rnd.choice([0.5, 1.0, 3.0, 5.0, -1.0, None, float("nan")])
        rated = 1_700_000_000 + rnd.randrange(10_000)
        ingested = 1_700_000_000 + k * 10 + rnd.choice([0, 0, 5000])
        rows.append((u, i, rating, rated, ingested))
    rows += rows[:20]
    df = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double, r long, g long")
    return df.select("user_id", "item_id", "rating", F.timestamp_seconds("r").alias("rated_at"),
                     F.timestamp_seconds("g").alias("ingested_at"))


def batches_of(df, pieces):
    t = F.unix_seconds("ingested_at")
    lo, hi = df.agg(F.min(t), F.max(t)).first()
    step = (hi - lo) // pieces + 1
    return [df.where((t >= lo + k * step) & (t < lo + (k + 1) * step)) for k in range(pieces)]


def test_upserts_equal_latest_ratings_for_any_batching(spark, tmp):
    ev = events(spark)
    want = sorted(rt.latest_ratings(ev).collect())
    for pieces in (1, 3):
        store = inc.ratings_store(spark, f"{tmp}/w{pieces}")
        parts = batches_of(ev, pieces)
        for k, b in enumerate(parts):
            inc.upsert_ratings_step(store, b, k)
        inc.upsert_ratings_step(store, parts[0], 0)
        assert sorted(store.read().collect()) == want


def test_incremental_matrix_equals_full_count(spark, tmp):
    ev = events(spark)
    want = sorted(co.cooccurrence(rt.latest_ratings(ev)).collect())
    parts = batches_of(ev, 4)
    for k, b in enumerate(parts):
        inc.cooccurrence_step(spark, tmp, b, k)
        if k == 2:
            inc.cooccurrence_step(spark, tmp, parts[1], 1)
            inc.cooccurrence_step(spark, tmp, b, k)
    assert sorted(inc.matrix_store(spark, tmp).read().collect()) == want


def test_a_batch_counts_each_new_pair_of_items_once(spark):
    rated = spark.createDataFrame([(1, 10, False), (1, 20, True), (1, 30, True)], "user_id bigint, item_id bigint, new boolean")
    change = inc.matrix_change(rated, F.col("new"))
    assert sorted(tuple(r) for r in change.collect()) == [(10, 20, 1), (10, 30, 1), (20, 10, 1), (20, 20, 1), (20, 30, 1),
                                                          (30, 10, 1), (30, 20, 1), (30, 30, 1)]
    joins = [x for x in change._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join Inner" in x]
    assert any("<= other_id" in x for x in joins)
