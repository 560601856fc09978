"""Recommendation on small hand-made ratings: the worked example, edge cases and invariants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cobuy.operators import cooccurrence as co
from cobuy.operators import ratings as rt
from cobuy.operators import scoring

# Made-up ratings for the tests: (user, item, rating).
EXAMPLE = [(1, 10, 5.0), (1, 20, 3.0), (2, 10, 2.0), (2, 20, 2.5), (2, 30, 5.0), (3, 10, 2.0), (3, 40, 4.0),
           (4, 50, 1.5)]
EXPECTED_LINES = {
    1: "10:21.0 20:16.0 30:8.0 40:5.0",
    2: "10:16.0 20:14.0 30:9.5 40:2.0",
    3: "10:10.0 40:6.0 20:4.0 30:2.0",
    4: "50:1.5",
}


def current_of(spark, rows):
    df = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double")
    return rt.dedupe_ratings(df)


def test_cooccurrence_matrix_of_the_example(spark):
    cells = {(r.item_id, r.other_id): r.n for r in co.cooccurrence(current_of(spark, EXAMPLE)).collect()}
    assert cells[(10, 10)] == 3 and cells[(10, 20)] == 2 and cells[(20, 30)] == 1 and cells[(50, 50)] == 1
    assert (10, 50) not in cells
    assert sum(cells.values()) == 4 + 9 + 4 + 1


def test_non_finite_and_null_ratings_do_not_count(spark):
    rows = EXAMPLE + [(1, 30, float("nan")), (1, 40, float("inf")), (None, 10, 1.0), (1, None, 1.0), (1, 50, None)]
    df = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double")
    assert rt.dedupe_ratings(df).count() == len(EXAMPLE)


def random_ratings(spark, seed=3, users=60, items=40):
    import random
    rnd = random.Random(seed)
    rows = []
    for u in range(users):
        k = rnd.choice([1, 2, 3, 5, 8, 30])
        for i in rnd.sample(range(items), k):
            rows.append((u, i, float(rnd.choice([-1, 0, 0.5, 1, 2.5, 4, 5]))))
    return current_of(spark, rows)


def test_matrix_invariants(spark):
    cur = random_ratings(spark)
    cells = {(r.item_id, r.other_id): r.n for r in co.cooccurrence(cur).collect()}
    assert all(cells[(b, a)] == n for (a, b), n in cells.items())
    raters = {r.item_id: r.raters for r in rt.item_rater_counts(cur).collect()}
    assert all(cells[(i, i)] == raters[i] for i in raters)
    k = [r.n_items for r in rt.items_per_user(cur).collect()]
    assert sum(cells.values()) == sum(x * x for x in k)


def test_whole_matrix_counts_each_pair_of_items_once(spark):
    halves = [line for line in co.cooccurrence(random_ratings(spark))._jdf.queryExecution().optimizedPlan().toString().splitlines()
              if "Join Inner" in line and "item_id" in line and "<= other_id" in line]
    assert halves


def test_some_rows_of_the_matrix_count_each_pair_of_wanted_items_once(spark):
    cur = random_ratings(spark)
    wanted = spark.createDataFrame([(i,) for i in (1, 2, 3, 5, 8, 8, 99)], "item_id bigint")
    some = co.cooccurrence(cur, left_items=wanted)
    assert sorted(some.collect()) == sorted(co.cooccurrence(cur).where("item_id in (1, 2, 3, 5, 8)").collect())
    assert any("Join Inner" in line and "<= other_id" in line for line in some._jdf.queryExecution().optimizedPlan().toString().splitlines())


def test_only_half_of_a_matrix_is_stored(spark):
    cur = random_ratings(spark)
    matrix = scoring.stored_matrix(cur)
    assert sorted(matrix.collect()) == sorted(co.cooccurrence(cur).collect())
    assert spark.read.parquet(*matrix.inputFiles()).count() == co.cooccurrence(cur).where("item_id <= other_id").count()


def test_salting_and_packing_do_not_change_results(spark):
    cur = random_ratings(spark)
    plain = co.cooccurrence(cur, rows_per_task=None)
    salted = co.cooccurrence(cur, rows_per_task=7)
    assert sorted(plain.collect()) == sorted(salted.collect())
    long_form = scoring.score_items(scoring.partial_scores(cur, plain, rows_per_task=None))
    packed = scoring.scores(cur, plain, row_chunk=3, cells_per_block=40)
    key = ["user_id", "item_id"]
    assert sorted(long_form.orderBy(key).collect()) == sorted(packed.orderBy(key).collect())


def test_result_does_not_depend_on_partitioning(spark):
    cur = random_ratings(spark)
    a = scoring.recommend(cur).collect()
    b = scoring.recommend(cur.repartition(7, F.rand(1))).collect()
    assert sorted(a) == sorted(b)


def test_plan_has_no_python_udf_or_cartesian_product_and_cuts_top_n_early(spark):
    plan = scoring.recommend(random_ratings(spark))._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    plan = scoring.recommend(random_ratings(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("rows", [[]])
def test_empty_input_gives_empty_output(spark, rows):
    assert scoring.recommend(current_of(spark, rows)).count() == 0


def test_dedupe_with_order_takes_latest_not_greatest(spark):
    df = spark.createDataFrame([(1, 10, 5.0, 1), (1, 10, 2.0, 2), (1, 20, 1.0, 1)],
                               "user_id bigint, item_id bigint, rating double, t int")
    got = {(r.user_id, r.item_id): r.rating for r in rt.dedupe_ratings(df, order_by=("t",)).collect()}
    assert got == {(1, 10): 2.0, (1, 20): 1.0}


@pytest.mark.parametrize("exclude", [False, True])
def test_heavy_user_path_gives_the_same_top_n(spark, exclude):
    cur = random_ratings(spark)
    light = scoring.recommend(cur, exclude_rated=exclude)
    split = scoring.recommend(cur, exclude_rated=exclude, cells_per_block=40)
    assert sorted(light.collect()) == sorted(split.collect())


@pytest.mark.parametrize("options", [{}, {"exclude_rated": True}, {"prune": True}])
def test_groups_of_users_and_strips_of_items_give_the_same_top_n(spark, options):
    cur = random_ratings(spark)
    whole = scoring.recommend(cur, n=3, **options)
    cut = scoring.recommend(cur, n=3, **options, row_chunk=20, cells_per_block=300, ratings_per_block=100)
    assert sorted(whole.collect()) == sorted(cut.collect())


@pytest.mark.parametrize("exclude", [False, True])
def test_strips_pass_on_few_items_that_are_not_among_the_best(spark, exclude):
    # made-up ratings: everyone knows the same twelve items and one of their own
    rows = [(u, i, 4.0) for u in range(60) for i in (*range(12 - u % 2), 100 + u)]
    cur = current_of(spark, rows).persist()
    cooc = co.cooccurrence(cur).persist()
    options = {"n": 3, "exclude_rated": exclude, "cells_per_block": 300}
    every = scoring.block_scores(cur, cooc, **options, prune=False)
    best = scoring.block_scores(cur, cooc, **options)
    assert sorted(scoring.top_n_per_user(best, 3).collect()) == sorted(scoring.top_n_per_user(every, 3).collect())
    assert best.count() < every.count()


@pytest.mark.parametrize("exclude", [False, True])
def test_leaving_out_items_below_the_best_changes_no_result(spark, exclude):
    cur = random_ratings(spark)
    whole = scoring.recommend(cur, n=3, exclude_rated=exclude, prune=False)
    for size in (300, 1_000_000):
        assert sorted(scoring.recommend(cur, n=3, exclude_rated=exclude, cells_per_block=size).collect()) == sorted(whole.collect())


def test_scoring_copies_cells_and_ratings_no_more_than_task_sizes_ask(spark, monkeypatch):
    import pyarrow as pa

    def count_rows(*_):
        def count(batches):
            for batch in batches:
                sizes = batch.column("a").value_lengths().cast(pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column("kind").cast(pa.int64()), sizes, sizes.cast(pa.float64())],
                                                 names=["user_id", "item_id", "score"])
        return count

    monkeypatch.setattr(scoring, "block_scorer", count_rows)
    cur = random_ratings(spark).persist()
    cooc = co.cooccurrence(cur).persist()
    sent = {r[0]: r[1] for r in scoring.block_scores(cur, cooc, n=10).groupBy("user_id").sum("item_id").collect()}
    assert sent == {0: cooc.count(), 1: cur.count()}


def test_factorization_ranks_each_users_predictions(spark):
    import random
    from cobuy.operators.factorization import factorization_recommend
    rnd = random.Random(11)
    # made-up ratings: two taste groups that like different halves of the catalog
    rows = []
    for u in range(40):
        liked = range(0, 10) if u % 2 == 0 else range(10, 20)
        for i in rnd.sample(list(liked), 6):
            rows.append((u, i, 5.0))
        for i in rnd.sample([x for x in range(20) if x not in liked], 2):
            rows.append((u, i, 1.0))
    recs = factorization_recommend(spark, current_of(spark, rows), n=5).collect()
    by_user = {}
    for r in recs:
        by_user.setdefault(r.user_id, []).append(r)
    assert len(by_user) == 40
    for u, got in by_user.items():
        got.sort(key=lambda r: r.rank)
        assert [r.rank for r in got] == list(range(1, 6))
        assert all(a.score >= b.score for a, b in zip(got, got[1:]))
    liked_hits = sum((r.item_id < 10) == (r.user_id % 2 == 0) for r in recs)
    assert liked_hits >= 0.8 * len(recs)
