"""Order enrichment on hand-made feed lines and catalog rows."""

from __future__ import annotations

import os

import pytest
from cobuy.plans.files import enrich_order_files, recommend_rating_files
from cobuy.sources.text_lines import read_text_lines

# Made-up shop feed lines for the tests.
FEED = ["1 bolt 0.50", "1002 20190731 2 1", "2 gear 12", "3 spring 7", "1001 20190731 1 4", "1003 20190801 1 9",
        "1003 20190801 1 9", "junk", "a b c d e"]


def write(folder, name, lines):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("".join(line + "\n" for line in lines))


def run_job(spark, tmp, lines):
    write(tmp, "in/feed.txt", lines)
    rows = enrich_order_files(spark, f"{tmp}/in", f"{tmp}/out")
    text = spark.read.text(f"{tmp}/out").collect()
    return rows, [r.value for r in text]


def test_worked_example(spark, tmp):
    rows, text = run_job(spark, tmp, FEED)
    assert sorted(text) == sorted(["1001 20190731 1 bolt 0.50 4", "1003 20190801 1 bolt 0.50 9",
                                   "1003 20190801 1 bolt 0.50 9", "1002 20190731 2 gear 12 1"])
    assert [int(t.split(" ")[2]) for t in text] == sorted(int(t.split(" ")[2]) for t in text)
    assert rows.count() == 4


def test_greatest_name_wins_among_repriced_products(spark, tmp):
    _, text = run_job(spark, tmp, FEED + ["2 wheel 15"])
    assert "1002 20190731 2 wheel 15 1" in text


def test_missing_product_is_listed_not_joined(spark, tmp):
    _, text = run_job(spark, tmp, FEED + ["1004 20190802 99 1"])
    orphans = spark.read.parquet(f"{tmp}/out_orphans").collect()
    assert [(r.order_id, r.product_id) for r in orphans] == [("1004", 99)]
    assert not any(" 99 " in t for t in text)


def test_token_rules_and_numeric_keys(spark, tmp):
    extra = ["1005 20190802 2 3  ", " 1006 20190802 2 3", "", "4 hex nut 0.10", "pid name price", "1007 20190802 001 2"]
    _, text = run_job(spark, tmp, FEED + extra)
    assert "1005 20190802 2 gear 12 3" in text
    assert "1007 20190802 1 bolt 0.50 2" in text
    assert not any(t.startswith("1006") for t in text)
    bad = {r.value for r in spark.read.parquet(f"{tmp}/out_malformed").collect()}
    assert bad == {"4 hex nut 0.10", "pid name price"}


def test_existing_output_is_refused(spark, tmp):
    run_job(spark, tmp, FEED)
    with pytest.raises(FileExistsError):
        enrich_order_files(spark, f"{tmp}/in", f"{tmp}/out")


def test_byte_offsets_across_file_splits(spark, tmp):
    # made-up lines with multi-byte characters, split into many small file splits
    lines = [f"{i} näme{i}€ {i}.5" * (1 + i % 3) for i in range(3000)] + ["", "last"]
    write(tmp, "in/a/part.txt", lines)
    write(tmp, "in/b.txt", lines[:10])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = {(r.file_name, r.byte_offset): r.value for r in read_text_lines(spark, f"{tmp}/in").collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want, pos = {}, 0
    for line in lines:
        want[("a/part.txt", pos)] = line
        pos += len(line.encode("utf-8")) + 1
    pos = 0
    for line in lines[:10]:
        want[("b.txt", pos)] = line
        pos += len(line.encode("utf-8")) + 1
    assert got == want


def test_rating_file_job_worked_example(spark, tmp):
    # made-up rating lines, one with a fourth field and some malformed ones
    lines = ["1,10,5.0", "1,20,3.0", "2,10,2.0", "2,20,2.5", "2,30,5.0", "3,10,2.0,1500000000", "3,40,4.0",
             "4,50,1.5", "userId,movieId,rating", "1,10", "", "1,30,NaN", " 2 , 30 , 5 "]
    write(tmp, "in/r.txt", lines)
    recommend_rating_files(spark, f"{tmp}/in", f"{tmp}/out", f"{tmp}/scratch")
    text = [r.value for r in spark.read.text(f"{tmp}/out").collect()]
    assert text == ["1\t10:21.0 20:16.0 30:8.0 40:5.0", "2\t10:16.0 20:14.0 30:9.5 40:2.0",
                    "3\t10:10.0 40:6.0 20:4.0 30:2.0", "4\t50:1.5"]
    bad = sorted(r.value for r in spark.read.parquet(f"{tmp}/out_malformed").collect())
    assert bad == sorted(["userId,movieId,rating", "1,10", "", "1,30,NaN"])
