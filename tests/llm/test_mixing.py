"""Mixing sources, drawing documents like a target, and aligning tokenizers, against plain loops over small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cobuy.llm.crc_grams import RunningCrcs
from cobuy.llm.mixing import count_words, mix_sources, mixed_texts
from cobuy.llm.resampling import resample
from cobuy.llm.token_alignment import documents_with, index_alignment, pair_counts, rate_alignment
from cobuy.llm.unit_aligner import UnitAligner
from cobuy.session import stored

TEXTS = [None, "", " \n ", "One two\x0bTHREE  four\n", "don't <|endoftext|> we're\t\n x", "▁ odd", "日本語 naïve é  ", " a  b   c ", "word " * 2500, "word " * 2500, "x" * 4000]


def _text(seed: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice("River stone, market window garden letter bridge Winter candle forest 42".split()) for _ in range(pick.randint(0, 60)))


@pytest.fixture(scope="module")
def docs(spark):
    texts = TEXTS + [_text(i) for i in range(150)]
    rows = [(i, t, ["a", "b", "b", "b", "c", None, "é"][i % 7], "clash", 0.5) for i, t in enumerate(texts)]
    return stored(spark.createDataFrame([*rows, rows[20]], "doc_id long, text string, source string, target string, slice double"), "mixing-docs")


def _targets(sizes: dict, most: int = 3) -> dict:
    """Shares by weight, with the excess of full sources dealt out again until none is above its limit."""
    weights = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    full, total = {}, sum(sizes.values())
    while True:
        open_weight = sum(w for s, w in weights.items() if s not in full)
        shares = {s: (total - sum(full.values())) * w / open_weight for s, w in weights.items() if s not in full}
        over = {s: float(most * sizes[s]) for s, share in shares.items() if share > most * sizes[s]}
        if not over:
            return full | shares
        full |= over


def test_sources_meet_their_targets(spark, docs):
    sized = docs.withColumn("size", count_words())
    mixed = mix_sources(sized)
    rows = mixed.collect()
    assert len(rows) == docs.count() and set(mixed.columns) == {*docs.columns, "size", "source_size", "taken"} and rows[0].slice == 0.5
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) and 0 <= r.taken <= 3 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
    want = _targets(sizes)
    assert any(want[s] == 3 * sizes[s] for s in want) and any(want[s] < sizes[s] for s in want)
    for r in rows:
        assert r.source_size == sizes[r.source] and math.isclose(r.target, want[r.source]) and abs(taken[r.source] - r.target) <= 0.5
    again = mix_sources(sized.repartition(5, "text"))
    assert Counter((r.doc_id, r.taken) for r in again.collect()) == Counter((r.doc_id, r.taken) for r in rows)
    copies = mixed_texts(mixed).groupBy("source").agg(F.sum(count_words()).alias("words"))
    assert {r.source: r.words for r in copies.collect()} == {s: n for s, n in taken.items() if n}


def test_mixing_nothing(docs):
    assert mix_sources(docs.where("false").withColumn("size", F.lit(1))).count() == 0
    empty = mix_sources(docs.withColumn("size", F.lit(None).cast("long")))
    assert empty.where("taken = 0 and target = 0 and source_size = 0").count() == docs.count()


def _words(text: str | None) -> list[str]:
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_gram_crcs_come_from_running_crcs():
    texts = [t or "" for t in TEXTS] + ["İ K ſ", "a" * 70 + " " + "b" * 5000 + " c"]
    crcs = RunningCrcs(t.encode() for t in texts)
    for size in (1, 2, 4):
        found, owners = crcs.grams(size)
        want = [(zlib.crc32(" ".join(w[i:i + size]).encode()), n) for n, w in enumerate(map(_words, texts)) for i in range(len(w) - size + 1)]
        assert list(zip(found.tolist(), owners.tolist())) == want


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_equals_plain_loops(spark, docs, longest):
    target = spark.createDataFrame([("The garden letter",), (None,), ("winter winter candle",)], "text string")
    grams = lambda text: [zlib.crc32(" ".join(w[i:i + n]).encode()) % 500 for w in [_words(text)] for n in range(1, longest + 1) for i in range(len(w) - n + 1)]
    rows = [(r.doc_id, grams(r.text), len(_words(r.text))) for r in docs.collect()]
    corpus, wanted = Counter(g for _, own, _ in rows for g in own), Counter(g for r in target.collect() for g in grams(r.text))
    gain = lambda g: math.floor(1000 * math.log((wanted[g] + 1) * (corpus.total() + 500) / ((corpus[g] + 1) * (wanted.total() + 500))))
    want = []
    for doc_id, own, n_words in rows:
        uniform = (int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        weight = sum(map(gain, own))
        want.append([doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log(uniform))), None, n_words])
    entitled = sorted((r for r in want if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for place, row in enumerate(entitled[:30 * len(entitled) // 100], 1):
        row[4] = place
    got = resample(docs, target, percent=30, longest=longest, buckets=500, seed=7).collect()
    assert Counter(map(tuple, got)) == Counter(tuple(r[:5]) for r in want)


def test_drawing_from_nothing(docs):
    assert resample(docs.where("false"), docs).count() == 0
    assert resample(docs, docs.where("false")).where("rank is not null").count() > 0


def _linked(tokenizer: Tokenizer, aligner: UnitAligner, text: str | None) -> tuple[list, list, str, list]:
    """Ids of both tokenizers, groups and links of a whole text, encoded in one piece."""
    nothing = [], [], "", []
    if not text:
        return nothing
    ids = tokenizer.encode(f" {text}", add_special_tokens=False).ids, aligner.second.encode(text)
    tokens = [[table[i] for i in own] for table, own in zip((aligner.first_bytes, aligner.second_bytes), ids)]
    if any(b"".join(own) != f" {text}".encode() for own in tokens):
        return nothing
    ends = [list(accumulate(map(len, own))) for own in tokens]
    cuts = sorted(set(ends[0]) & set(ends[1]))
    groups = [([], []) for _ in cuts]
    for side in (0, 1):
        for token, end in zip(ids[side], ends[side]):
            groups[bisect_left(cuts, end)][side].append((token, end))
    links = []
    for firsts, seconds in groups:
        spans = [[(t, e - len(table[t]), e) for t, e in own] for table, own in zip((aligner.first_bytes, aligner.second_bytes), (firsts, seconds))]
        links += [(a, b) for a, s, e in spans[0] for b, x, y in spans[1] if s < y and x < e]
    return *ids, ";".join("|".join(",".join(str(t) for t, _ in own) for own in group) for group in groups), links


def test_alignment_equals_plain_loops(spark, docs):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligner, tokenizer = UnitAligner(*files), Tokenizer.from_file(files[0])
    tokenizer.encode_special_tokens = True
    some = docs.where("doc_id < 40")
    plain = [(r.doc_id, *_linked(tokenizer, aligner, r.text)) for r in some.collect()]
    held = Counter(pair for *_, links in plain for pair in set(links))
    most = defaultdict(int)
    for (first, _), n in held.items():
        most[first] = max(most[first], n)
    want = Counter((i, len(a), len(b), groups.count(";") + 1 if groups else 0, len(links), hashlib.sha256(groups.encode()).hexdigest() if groups else "",
                    sum(held[p] == most[p[0]] for p in links), sum(held[p] for p in links)) for i, a, b, groups, links in plain)
    index = stored(index_alignment(some, *files), "alignment")
    pairs = stored(pair_counts(index), "pairs")
    assert Counter(map(tuple, rate_alignment(index, pairs).collect())) == want
    assert {(r.first_id, r.second_id): r.documents for r in pairs.collect()} == held
    pair = held.most_common(1)[0][0]
    assert Counter(map(tuple, documents_with(index, *pair).collect())) == Counter((i, links.count(pair)) for i, *_, links in plain if pair in links)
    nothing = stored(index_alignment(docs.where("false"), *files), "nothing")
    assert rate_alignment(nothing, pair_counts(nothing)).count() == 0
