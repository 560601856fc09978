"""Edge cases of text parsing, number printing, pair counting and one-sided feeds."""

from __future__ import annotations

import os
import random
import struct

from pyspark.sql import functions as F
from cobuy.operators import cooccurrence as co
from cobuy.operators import scoring
from cobuy.operators.estimates import approx_top_pairs
from cobuy.operators.factorization import dense_index
from cobuy.sources.text_lines import read_text_lines


def test_top_pairs_do_not_depend_on_the_seed_size(spark):
    rows = [(10 * i + k, i, 1.0) for i in range(40) for k in range(3)] + [(9000, 100, 1.0), (9000, 101, 1.0), (9001, 100, 1.0), (9001, 101, 1.0)]
    ratings = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double")
    exact = co.top_pairs(co.cooccurrence(ratings), 5).collect()
    assert len(exact) == 1
    for size in (1, 40, 1000):
        assert approx_top_pairs(ratings, 5, candidate_items=size).collect() == exact


def test_an_item_without_a_matrix_cell_is_no_candidate(spark):
    current = spark.createDataFrame([(1, 5, -3.0), (2, 6, 2.0), (2, 7, 1.0)], "user_id bigint, item_id bigint, rating double")
    matrix = spark.createDataFrame([(6, 6, 1), (6, 7, 1), (7, 6, 1), (7, 7, 1)], "item_id bigint, other_id bigint, n bigint")
    assert {(r.user_id, r.item_id) for r in scoring.scores(current, matrix).collect()} == {(2, 6), (2, 7)}


def test_dense_index_is_dense_and_stable(spark):
    index = dense_index(spark, spark.range(0, 5000, 7).select((F.col("id") * 10**9).alias("user_id")), "user_id")
    first = {r.user_id: r.user_id_ix for r in index.collect()}
    assert sorted(first.values()) == list(range(len(first))) and first == {r.user_id: r.user_id_ix for r in index.repartition(3).collect()}


def test_file_names_come_back_as_they_are(spark, tmp):
    os.makedirs(f"{tmp}/in put")
    for name in ("a b.txt", "c+d%.txt"):
        with open(f"{tmp}/in put/{name}", "w") as out:
            out.write("1 bolt 0.50\n")
    assert {r.file_name for r in read_text_lines(spark, f"{tmp}/in put").collect()} == {"a b.txt", "c+d%.txt"}
