"""Estimates from stored sketches and samples, held against exact counts."""

from __future__ import annotations

import datetime
import os

import pytest
from conftest import duck
from pyspark.sql import functions as F

from cobuy.operators import popular_pairs, rater_sketches as rs
from cobuy.operators.cooccurrence import cooccurrence
from cobuy.operators.ratings import latest_ratings
from cobuy.plans import queries as q


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_campaigns_and_similar_items_within_their_bounds(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    exact = {row[:2]: row[2:] for row in duck(path).sql(rs.CAMPAIGN_OVERLAP_SQL).fetchall()}
    got = {(r.campaign, r.other_campaign): (r.either_estimate, r.both_estimate) for r in q.approx_campaign_overlap(spark, path).collect()}
    assert got.keys() == exact.keys() and exact
    assert all(abs(a - b) <= 0.02 * exact[pair][0] for pair in exact for a, b in zip(got[pair], exact[pair]))
    want = {row[:2]: row[2] for row in duck(path).sql(popular_pairs.SIMILAR_ITEMS_SQL).fetchall()}
    found = {(r.item_a, r.item_b): r.similarity for r in q.approx_similar_items(spark, path).collect()}
    assert found.keys() == want.keys() and all(abs(found[pair] - want[pair]) < 1e-9 for pair in want)


def test_similarity_from_a_sample(spark):
    """40 made-up items with 200 to 4,000 raters each, of which the sample keeps 800."""
    items = spark.range(40).select(F.col("id").alias("item_id"), (200 + F.col("id") % 20 * 200).alias("size"), (F.col("id") % 5 * 400).alias("first"))
    current = items.select("item_id", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("size") - 1)).alias("user_id"))
    counts = {(r.item_id, r.other_id): r.n for r in cooccurrence(current).collect()}
    exact = {(a, b): n / (counts[a, a] * counts[b, b]) ** 0.5 for (a, b), n in counts.items() if a < b}
    found = {(r.item_a, r.item_b): r.similarity for r in popular_pairs.similar_items_estimate(current, least=0.4, sample=800).collect()}
    assert any(abs(found[pair] - exact[pair]) > 1e-6 for pair in found)
    assert sum(pair in found for pair in exact if exact[pair] >= 0.5) >= 0.95 * sum(s >= 0.5 for s in exact.values())
    errors = [abs(found[pair] - exact[pair]) / exact[pair] for pair in found]
    assert max(errors) < 0.5 and sum(e <= 0.2 for e in errors) >= 0.95 * len(errors)


def test_popular_counts_equal_the_matrix(spark):
    current = spark.range(-3000, 3000).select((F.col("id") * 37).alias("user_id"), F.explode(F.array(F.col("id") % 7, F.col("id") % 11, F.lit(99))).alias("item_id")).distinct()
    items = current.where("item_id <> 3").select("item_id")
    want = cooccurrence(current).where("item_id <> 3 and other_id <> 3")
    assert sorted(popular_pairs.popular_cooccurrence(current, items).collect()) == sorted(want.collect())
    assert popular_pairs.popular_cooccurrence(current, items.where("false")).count() == 0


def test_daily_sketches_answer_any_period(spark, sf, tmp):
    ratings = q.table(spark, sf, "ratings")
    store = rs.daily_raters_store(spark, tmp)
    parts = [ratings.where(F.pmod(F.hash("user_id", "rated_at"), F.lit(3)) == i) for i in range(3)]
    for part in [*parts, parts[0]]:  # a late batch and a repeated one
        rs.add_daily_raters(store, part)
    exact = {row[:2]: row[2] for row in duck(sf).sql(rs.RATERS_BY_MONTH_SQL).fetchall()}
    got = {(r.item_id, r.month): r.raters_estimate for r in rs.raters_by_month(store.read()).collect()}
    assert got.keys() == exact.keys() and all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    first, last = datetime.date(2024, 3, 10), datetime.date(2025, 2, 3)
    between = ratings.where(F.col("rated_at").cast("date").between(F.lit(first), F.lit(last)))
    want = {r.item_id: r.n for r in latest_ratings(between).groupBy("item_id").agg(F.count("user_id").alias("n")).collect()}
    found = {r.item_id: r.raters_estimate for r in rs.raters_between(store.read(), first, last).collect()}
    assert found.keys() == want.keys() and all(abs(found[k] - want[k]) <= 0.05 * want[k] for k in want)


def test_shared_raters_of_two_items(spark, sf):
    current = q.current_ratings(spark, sf)
    exact = cooccurrence(current).where("item_id <> other_id").orderBy(F.desc("n")).limit(50)
    pairs = rs.shared_raters(rs.item_raters(current), exact)
    assert pairs.where("n <> shared_estimate").count() == 0
    unknown = spark.createDataFrame([(-1, -2)], "item_id bigint, other_id bigint")
    assert rs.shared_raters(rs.item_raters(current), unknown).first().shared_estimate == 0
