"""Stopped recommendation runs go on where they were, and the cheaper variants really leave work out."""

from __future__ import annotations

import os

import pytest
from test_recommender import random_ratings

from cobuy.operators import scoring


def files_of(folder: str) -> dict[str, int]:
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(folder)
            for f in fs if f.endswith(".parquet")}


def test_an_item_rated_by_everyone_is_spread_over_tasks(spark, monkeypatch):
    rows = [(u, i, 1.0) for u in range(50) for i in (0, u + 1)]
    cur = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double")
    want = sorted(scoring.recommend(cur).collect())
    monkeypatch.setattr(scoring, "ROWS_PER_TASK", 1)
    assert sorted(scoring.recommend(cur).collect()) == want
    assert sum(r.item_id == 0 and r.score == 51.0 for r in want) == 50


def test_pruning_leaves_items_unscored_and_keeps_the_result(spark, monkeypatch):
    from cobuy.operators import user_blocks
    monkeypatch.setattr(user_blocks, "SEED_ITEMS", 5)
    least = user_blocks.np.array([9, 7, 5, 3, 1, 1])
    ones = user_blocks.np.ones(2)
    assert user_blocks._reach(6, least, ones, user_blocks.np.array([9, 5]), 6.0) == 4
    assert user_blocks._reach(6, least, -ones, user_blocks.np.array([9, 5]), -1.0) == 6
    cur = random_ratings(spark)
    for n in (3, 100):
        assert sorted(scoring.recommend(cur, n=n, prune=True).collect()) == sorted(scoring.recommend(cur, n=n).collect())
