"""Operators that join, index, encode or pack whole corpora, against brute force and exact round trips."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from cobuy.llm.byte_bpe import SPLIT, decode_bytes, encode_bytes, load_ranks
from cobuy.llm.components import components
from cobuy.llm.near_join import drop_near_copies, join_near_texts
from cobuy.llm.packing import cut_documents, pack_pieces, packed_sequences, plan_sequences, solve_nonnegative
from cobuy.llm.permutation_index import choose_pivots, nearest, order_pivots, usable_vectors
from cobuy.llm.token_store import find_token, read_tokens, write_tokens
from cobuy.llm.wavelet import WaveletMatrix
from cobuy.session import stored

TEXTS = [None, "", "  \n", "Hello  World's naïve ÉCOLE.\n\n next", "x  y   z", " lead and trail  ", "don't we're 123 <|endoftext|> ok", "a\x0bb\x1c c", "word " * 3000, "word " * 3000, "é é ß"]


def _file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i else None, t, "clash", 7) for i, t in enumerate(TEXTS)]
    return stored(spark.createDataFrame(rows, "doc_id bigint, text string, ids string, length int"), "test-docs")


def test_wavelet_matrix_equals_plain_arrays():
    pick = np.random.default_rng(1)
    for size in (0, 1, 511, 512, 513, 3000):
        ids = pick.zipf(1.3, size).clip(0, 999).astype(np.uint32)
        matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(ids, 10).to_bytes())
        assert (matrix.decode() == ids).all()
        for i in range(0, size, 37):
            token = int(ids[i])
            before = int((ids[:i] == token).sum())
            assert (matrix.access(i), matrix.rank(token, i), matrix.select(token, before)) == (token, before, i)
        assert matrix.count(5000) == 0
        with pytest.raises(IndexError):
            matrix.select(5000, 0)


def test_token_store_round_trip(spark, docs, tmp):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(_file("word_bpe_49k.json"))
    write_tokens(docs, f"{tmp}/tokens", _file("word_bpe_49k.json"), end=2)
    start = 0
    rows = sorted(read_tokens(spark, f"{tmp}/tokens").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, *range(1, len(TEXTS))]
    for row, text in zip(rows, TEXTS):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.start, np.frombuffer(row.ids, np.uint32).tolist()) == (start, want)
        start += len(want)
    token = tokenizer.encode("word", add_special_tokens=False).ids[0]
    assert Counter(r.doc_id for r in find_token(spark, f"{tmp}/tokens", token).collect()) == {8: 3000, 9: 3000}


def test_byte_bpe_equals_whole_text_encoding(docs):
    import tiktoken

    ranks = _file("byte_bpe_multi_50k.tiktoken")
    encoding = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=load_ranks(ranks), special_tokens={})
    got = Counter((r.doc_id, tuple(np.frombuffer(r.ids, np.uint32).tolist()), bytes(r.decoded)) for r in decode_bytes(encode_bytes(docs, ranks), ranks).collect())
    assert got == Counter((i or None, tuple(encoding.encode_ordinary(t or "")), (t or "").encode()) for i, t in enumerate(TEXTS))
    assert got == Counter((r.doc_id, tuple(np.frombuffer(r.ids, np.uint32).tolist()), bytes(r.decoded)) for r in encode_bytes(docs, ranks, decoded=True).collect())
    assert encode_bytes(docs.where("false"), ranks).count() == 0


def test_plans_hold_every_piece_and_waste_little():
    pick = random.Random(3)
    for lengths in ([], [2048], [1] * 5000, [700] * 999, [int(pick.lognormvariate(6, 1)) % 2048 + 1 for _ in range(20_000)]):
        plan = plan_sequences(Counter(lengths), 2048)
        held = Counter()
        for group in plan:
            assert sum(group.lengths) <= 2048
            for length in group.lengths:
                held[length] += group.count
        assert held == Counter(lengths)
    assert sum(g.count for g in plan) <= 1.003 * -(-sum(lengths) // 2048)


def test_nonnegative_least_squares_meets_its_conditions():
    pick = np.random.default_rng(2)
    matrix, target = pick.random((20, 50)), pick.random(20) - 0.3
    x = solve_nonnegative(matrix, target)
    gradient = matrix.T @ (matrix @ x - target)
    assert (x >= 0).all() and (gradient > -1e-6).all() and abs(gradient[x > 0]).max(initial=0) < 1e-6


def test_packed_sequences_hold_the_documents(spark, docs):
    pieces = stored(cut_documents(docs, _file("word_bpe_49k.json"), 2048, end=0), "test-pieces")
    placed = pack_pieces(pieces, 2048, ["doc_id", "piece"]).cache()
    sequences = {r.sequence_id: bytes(r.ids) for r in packed_sequences(placed).collect()}
    assert sum(map(len, sequences.values())) == 4 * sum(r.length for r in placed.collect())
    for r in placed.collect():
        assert sequences[r.sequence_id][4 * r.offset:4 * (r.offset + r.length)] == bytes(r.ids)
        assert r.start == 2048 * r.piece and zlib.crc32(bytes(r.ids)) >= 0
    assert placed.count() == pieces.count() >= len(TEXTS)
    assert pack_pieces(pieces.where("false"), 2048, ["doc_id", "piece"]).count() == 0


def test_near_join_equals_brute_force(spark):
    pick = random.Random(11)
    word = lambda: "".join(pick.choice("abcdefgh") for _ in range(4))
    texts = [None, "", "a b", "a b", "a  b", " "]
    for _ in range(12):
        base = [word() for _ in range(pick.randint(6, 120))]
        texts.append(" ".join(base))
        for _ in range(pick.randint(0, 30)):
            copy = list(base)
            for _ in range(pick.randint(0, 3)):
                copy[pick.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    grams = [{tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if (w := (t or "").split()) else set() for t in texts]
    links = [[j for j, b in enumerate(grams) if j != i and a and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(grams)]
    least = list(range(len(texts)))
    while (after := [min([least[i], *(least[j] for j in own)]) for i, own in enumerate(links)]) != least:
        least = after
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, links int")
    assert {(r.doc_id, r.class_id, r.n_links) for r in join_near_texts(docs, recall=0.99999).collect()} == {(i, c, len(links[i])) for i, c in enumerate(least)}
    kept = drop_near_copies(docs, recall=0.99999)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(least)) and kept.columns == docs.columns
    assert join_near_texts(docs.where("false")).count() == 0
    clashing = docs.where("doc_id < 6").selectExpr("doc_id", "text", "'a' as _text", "'b' as _row", "'c' as _text0")
    assert drop_near_copies(clashing).where("_text = 'a' and _row = 'b' and _text0 = 'c'").count() == drop_near_copies(docs.where("doc_id < 6")).count() > 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(500, i) for i in range(501, 540)] + [(7, 7), (None, 3), (600, 540), (540, 500)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {i: 100 for i in range(100, 141)} | {i: 500 for i in [*range(500, 541), 600]}


def test_nearest_vectors_recall_and_odd_rows(spark):
    pick = np.random.default_rng(4)
    vectors = pick.normal(size=(3000, 16))
    vectors[1000:1400] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (None, [1.0] * 16), (5, vectors[5].tolist())]
    usable = stored(usable_vectors(spark.createDataFrame(rows, "key bigint, v array<double>"), "key", "v"), "test-vectors")
    assert usable.count() == 3000
    index = stored(order_pivots(usable, choose_pivots(usable)), "test-index")
    found = nearest(index, index.where("id % 50 = 0")).toPandas()
    unit = vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
    hits = 0
    for query, group in found.groupby("query_id"):
        scores = np.round(unit @ unit[query], 12)
        scores[query] = -9
        best = np.lexsort((np.arange(3000), -scores))[:5]
        assert group.sort_values("rank")["rank"].tolist() == [1, 2, 3, 4, 5]
        hits += len(set(best) & set(group["id"]))
    assert found["query_id"].nunique() == 60 and hits >= 0.9 * 300
    few = index.where("id in (0, 50, 51)")
    assert nearest(few, few.where("id = 0")).count() == 2


@pytest.mark.parametrize("rows,pairs", [([], 0), ([(0, None), (50, [0.0, 0.0])], 0), ([(0, [1.0, 2.0]), (50, [1.0]), (51, [2.0, 1.0]), (52, [1.0, 1.0, 1.0])], 2)])
def test_vectors_that_cannot_be_compared(spark, rows, pairs):
    usable = usable_vectors(spark.createDataFrame(rows, "key bigint, v array<double>"), "key", "v")
    index = order_pivots(usable, choose_pivots(usable))
    assert nearest(index, index).count() == pairs
