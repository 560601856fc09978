"""Each stage of the corpus pipeline on small made-up documents, and all of them in a chain."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

WORDS = "river stone market window garden letter bridge winter candle forest paper road summer kitchen story".split()
KEY = "q7Zt2Lm9Xw4Rb8Nc3Vd6"  # made up


def _text(seed: int, count: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(count)) + "."


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """400 documents: every eighth is toxic, every eighth bad, 16 near copies of document 3, and one with a secret."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows, labels = [], []
    for i in range(400):
        text = _text(i)
        if i % 8 == 1:
            text = f"You blorkish {text} what a blorkish fool."
        elif i % 8 == 2:
            text = " ".join(w.upper() + "!!$" for w in text.split())
        elif i >= 384:
            text = _text(3) + f" {i}"
        elif i == 11:
            text += f" key {KEY}"
        rows.append((i, text, "en", f"src{i % 3}", len(text)))
        labels.append((i, int(i % 8 != 2), int(i % 8 == 1)))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_every_stage_decides_as_it_should(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    stages = dict(pipeline.STAGES)
    ids = lambda rows: {r.doc_id for r in rows.select("doc_id").collect()}
    everything = ids(docs)
    assert ids(stages["toxicity"](spark, docs, corpus)) == {i for i in everything if i % 8 != 1}
    assert ids(stages["quality"](spark, docs, corpus)) == {i for i in everything if i % 8 != 2}
    copies = {3, *(i for i in range(384, 400) if i % 8 not in (1, 2))}
    left = ids(stages["near duplicates"](spark, docs, corpus))
    assert len(left & copies) == 1 and left | copies == everything
    clean = stages["secrets"](spark, docs, corpus)
    changed = clean.exceptAll(docs).collect()
    assert [r.doc_id for r in changed] == [11] and KEY not in changed[0].text and changed[0].n_chars == len(changed[0].text)
    assert all(stages[name](spark, docs, corpus).columns == docs.columns for name in list(stages)[:-1])
    packed = pipeline.run(spark, corpus)
    assert ids(packed) == {i for i in everything if i % 8 not in (1, 2)} - copies | (ids(packed) & copies) and len(ids(packed) & copies) == 1


def test_without_labels_every_document_stays(spark, corpus, tmp):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    spark.read.parquet(f"{corpus}/labels.parquet").where("false").write.parquet(f"{tmp}/labels.parquet")
    for name in ("toxicity", "quality"):
        assert dict(pipeline.STAGES)[name](spark, docs, tmp).count() == docs.count()
