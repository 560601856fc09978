"""Frequent product sets against a count of every subset of every order."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from cobuy.operators import baskets
from cobuy.operators.baskets import bought_together, frequent_product_sets
from cobuy.plans import queries as q


def _plain(rows, least: int, share: float) -> dict[tuple, int]:
    orders = defaultdict(set)
    for order, product in rows:
        orders[order].add(product)
    counts = Counter(some for held in orders.values() for size in range(2, len(held) + 1) for some in combinations(sorted(held), size))
    return {some: n for some, n in counts.items() if n >= least and n >= share * len(orders)}


def test_larger_sets_and_shares(spark):
    rows = [(f"o{i}", p) for i in range(40) for p in range(9) if (i + p) % 4 or p < 3] + [("o1", 1), (None, 1), (None, 2)]
    details = spark.createDataFrame(rows, "order_id string, product_id bigint")
    for least, share in [(5, 0.0), (2, 0.5)]:
        got = {tuple(r.products): r.orders for r in frequent_product_sets(details, least, share).collect()}
        assert got == _plain(rows, least, share) and max(map(len, got)) >= 4
    assert frequent_product_sets(details.where("false")).count() == 0


@pytest.mark.parametrize("job", [bought_together, frequent_product_sets])
def test_more_pairs_get_more_tasks(spark, monkeypatch, job):
    """200 lines and 2,000 pairs, at 10 rows and 50 pairs a task."""
    key, seen = "spark.sql.shuffle.partitions", []
    before = spark.conf.get(key)
    sized, write = baskets.shuffles_for, baskets.materialize
    monkeypatch.setattr(baskets, "PAIRS_PER_TASK", 50)
    monkeypatch.setattr(baskets, "shuffles_for", lambda session, rows, per_task=10: sized(session, rows, per_task))
    monkeypatch.setattr(baskets, "materialize", lambda df: seen.append(int(spark.conf.get(key))) or write(df))
    details = spark.createDataFrame([(f"o{i}", p) for i in range(20) for p in range(10)], "order_id string, product_id bigint")
    products = spark.createDataFrame([(p, f"p{p}", "1") for p in range(10)], "product_id bigint, name string, price string")
    rows = job(details, products) if job is bought_together else job(details)
    assert {r.orders for r in rows.collect()} == {20}
    assert seen == [int(before), 20, 40][:len(seen)] and len(seen) >= 2
    assert spark.conf.get(key) == before
