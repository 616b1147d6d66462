"""Ranked search, source mixing and spelling variants against plain Python versions on small made-up rows."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter, defaultdict
from functools import partial

import pytest
from pyspark.sql import functions as F

from vaultline.llm import mixing, ranked_search, spelling

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall((text or "").encode().lower().decode())


def plain_ranking(docs, items, k):
    counted = [(key, Counter(terms(text))) for key, text in docs]
    counted = [(key, c) for key, c in counted if c]
    n, size = len(counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    found = []
    for item, text in items:
        scored = []
        for key, c in counted:
            m = 75 + 25 * sum(c.values()) * n // size
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in terms(text) if t in c)
            if score > 0:
                scored.append((-score, key))
        found += [(item, i + 1, key, -score) for i, (score, key) in enumerate(sorted(scored)[:k])]
    return sorted(found)


@pytest.mark.parametrize("block_queries", [2_000, 7])
def test_ranking(spark, monkeypatch, block_queries):
    monkeypatch.setattr(ranked_search, "BLOCK_QUERIES", block_queries)
    draw = random.Random(5)
    vocabulary = [f"{a}{i}" for i in range(40) for a in ("w", "É", "x-")]

    def made_up(longest):
        return " ".join(draw.choices(vocabulary, range(1, len(vocabulary) + 1), k=draw.randrange(longest)))

    docs = [(i, made_up(150)) for i in range(300)] + [(900, None), (901, ""), (902, "-- !"), (903, "w1 " * 20_000)]
    docs += [(1000 + i, docs[i % 3][1]) for i in range(60)]  # copies tie, more of them than the ranking has places
    items = [(i, made_up(30).upper()) for i in range(20)] + [(50, None), (51, "nowhere"), (52, docs[0][1])]
    got = ranked_search.rank_documents(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
        spark.createDataFrame(items, "item_id int, text string"), k=8)
    assert sorted(tuple(r) for r in got.collect()) == plain_ranking(docs, items, 8)


def test_ranking_odd_rows(odd, empty):
    items = odd.selectExpr("doc_id as item_id", "text", "'x' as query", "1 as rank")
    got = [tuple(r) for r in ranked_search.rank_documents(odd, items).collect()]
    assert {(i, rank, doc) for i, rank, doc, _ in got} == {(1, 1, 1), (1, 2, 1), (4, 1, 4)}
    assert ranked_search.rank_documents(empty, items).count() == 0
    assert ranked_search.rank_documents(odd, items.where("false")).count() == 0


def plain_targets(sizes, weights, share, most):
    total, full = sum(sizes.values()) * share, set()
    while True:
        left = total - sum(sizes[s] * most for s in full)
        open_weight = sum(w for s, w in weights.items() if s not in full)
        target = {s: sizes[s] * most if s in full else left * weights[s] / open_weight for s in sizes}
        over = {s for s in sizes if s not in full and target[s] > sizes[s] * most}
        if not over:
            return target
        full |= over


def test_mix_meets_targets(spark):
    draw = random.Random(6)
    names = ["a", "b", "c", "É", None]
    docs = [(i, "w " * draw.randrange(40), "b" if draw.random() < 0.4 else draw.choice(names)) for i in range(800)]
    df = spark.createDataFrame(docs, "doc_id long, text string, source string")
    got = mixing.mix_sources(df, mixing.cycle_weights(df, [3, 1, 2]), share=1.5).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r["size"]
    want = plain_targets(sizes, dict(zip(names, [3, 1, 2, 3, 1])), 1.5, 2)
    assert {r.source: r.target for r in got} == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= 0.5 for s in names)
    # Whole documents but for one a source, which epochs and the cut explain.
    partly = Counter(r.source for r in got if r["size"] and r.taken % r["size"])
    assert max(partly.values(), default=0) <= 1
    again = mixing.mix_sources(df.repartition(7), mixing.cycle_weights(df, [3, 1, 2]), share=1.5).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_mix_odd_rows(odd, empty):
    got = mixing.mix_sources(odd, mixing.cycle_weights(odd, [1]), share=1.0)
    assert got.count() == 6 and got.agg(F.sum("taken")).first()[0] == pytest.approx(30_016, abs=2)
    assert got.where("size = 0 and taken > 0").count() == 0
    assert mixing.mix_sources(empty, mixing.cycle_weights(empty, [1])).count() == 0
    unweighted = mixing.mix_sources(odd, mixing.cycle_weights(odd, [1]).where("source = 'b'"))
    assert unweighted.agg(F.sum("taken")).first()[0] == 0


def one_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


@pytest.mark.parametrize("part_words", [100_000, 5])
def test_variants(spark, part_words):
    draw = random.Random(7)
    stems = ["".join(draw.choices("abeénst", k=draw.randrange(2, 9))) for _ in range(60)] + ["e" * 40, "tone", "note", "eton"]
    counts = {}
    for stem in stems:
        counts[stem] = draw.randrange(1, 3000)
        for _ in range(6):
            i = draw.randrange(len(stem) + 1)
            changed = stem[:i] + draw.choice(["", "a", "ÿ", "n"]) + stem[i + draw.randrange(2):]
            if changed:
                counts.setdefault(changed, draw.randrange(1, 200))
    got = spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long"), part_words=part_words)
    form, near = {}, {}
    for word in counts:
        near[word] = [other for other in counts if one_apart(word, other)]
        best = min(near[word], key=lambda o: (-counts[o], o), default=None)
        form[word] = best if best and counts[best] >= 10 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    want = {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    assert {r.word: tuple(r)[1:] for r in got.collect()} == want


def test_counted_words(spark, odd, empty):
    # Made-up text; every second word of a document loses a letter.
    docs = [(i, t) for i, t in enumerate(["Rivers rivers RIVERS, Éclair-éclair × hills", None, "", "rivers hills hillside" * 3])]
    want = Counter()
    for i, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{i}:{word}".encode())
            word = word if h % 2 else word[:h % len(word)] + word[h % len(word) + 1:]
            want[word] += len(word) >= 5
    got = spelling.count_words(spark.createDataFrame(docs, "doc_id int, text string"), 5, 2, partial(spelling.thin_out, every=2))
    assert {r.word: r.n for r in got.collect()} == {w: n for w, n in want.items() if n >= 2}
    assert [tuple(r) for r in spelling.group_variants(spelling.count_words(odd, 5, 3)).collect()] == []
    assert spelling.group_variants(spelling.count_words(empty, 1, 1)).count() == 0
