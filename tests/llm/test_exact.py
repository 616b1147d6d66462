"""Operators whose results can be stated exactly, against plain Python versions."""

from __future__ import annotations

import base64
import hashlib
import itertools
import random
import re
import tempfile
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from vaultline.llm import decontaminate, near_copies, packing, quality, sharding
from vaultline.llm.captures import CaptureArchive
from vaultline.llm.text import words


def made_up(seed: int, n: int, vocabulary: int = 60) -> list[str]:
    draw = random.Random(seed)
    return [" ".join(f"w{draw.randrange(vocabulary)}" for _ in range(draw.randrange(0, 90))) for _ in range(n)]


def test_repeated_words(spark):
    texts = made_up(1, 60, 8) + ["a b c " * 40, "a b c", "x x x x", "one two three one two three"]
    rows = spark.createDataFrame([(i, t, "h") for i, t in enumerate(texts)], "doc_id int, text string, source string")
    got = {r.doc_id: r for r in quality.quality_verdicts(rows).collect()}
    for i, text in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        count = Counter(zip(w, w[1:], w[2:]))
        inside = {j + k for j in range(len(w) - 2) if count[tuple(w[j:j + 3])] > 1 for k in range(3)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(w), sum(map(len, w)), len(inside))


def test_quality_odd_rows(odd, empty):
    got = [(r.doc_id, r.n_words, r.kept) for r in quality.quality_verdicts(odd).collect()]
    assert sorted(got, key=str) == sorted([(1, 8, False), (1, 8, False), (2, 0, False), (None, 0, False), (3, 0, False), (4, 30_000, False)], key=str)
    assert quality.quality_verdicts(empty).count() == 0


def test_bad_host_drops_its_good_documents(spark):
    good, bad = " ".join(f"w{i}" for i in range(60)), "too short"
    rows = [(i, good, "fine") for i in range(50)] + [(100 + i, bad, "junk") for i in range(60)] + [(200, good, "junk"), (201, good, "new")]
    got = {r.doc_id: r.kept for r in quality.quality_verdicts(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()}
    assert got[0] and got[201] and not got[200] and not got[100]


def test_host_verdict_at_realistic_rates(spark):
    good, bad = " ".join(f"w{i}" for i in range(60)), "too short"
    hosts = {f"h{i}": 10 + i for i in range(10)} | {"worse": 45}  # failures among 100 documents each
    rows = [(good if i >= n else bad, host) for host, n in hosts.items() for i in range(100)] + [(bad, "small"), (good, "small")]
    got = quality.quality_verdicts(spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id int, text string, source string")).collect()
    assert {rows[r.doc_id][1] for r in got if not r.kept and not r.base_failed} == {"worse"}
    assert all(r.base_failed for r in got if not r.kept and rows[r.doc_id][1] != "worse")


def plain_contamination(text, items):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    w, hit, found = split(text), set(), set()
    for name, item in items:
        v = split(item)
        n = min(10, len(v))
        windows = {tuple(v[i:i + n]) for i in range(len(v) - n + 1)} if n else set()
        for i in range(len(w) - n + 1 if n else 0):
            if tuple(w[i:i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(str(name))
    return len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()


@pytest.mark.parametrize("filter_prints", [20_000, 0])
def test_contamination(spark, filter_prints):
    draw = random.Random(4)
    items = [(i, t) for i, t in enumerate(made_up(2, 25))] + [(100, "w1 w2 w3"), (101, "É W5"), (102, None), (7, "--")]
    texts = made_up(3, 60)
    for i in range(0, 60, 2):  # plant passages of items, some too short to count
        source = (draw.choice(items[:25])[1] or "").split()
        at, n = draw.randrange(len(source) + 1), draw.choice([8, 9, 10, 11, 25])
        texts[i] += " " + " ".join(source[at:at + n]).upper() + " é w5 É W5 " + texts[i]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    bench = spark.createDataFrame(items, "item_id int, text string")
    got = {r.doc_id: tuple(r)[1:5] for r in decontaminate.find_contamination(rows, bench, filter_prints=filter_prints).collect()}
    assert got == {i: plain_contamination(t, items) for i, t in enumerate(texts)}


def test_contamination_odd_rows(odd, empty):
    items = odd.select(F.lit(None).cast("int").alias("item_id"), "text")
    got = decontaminate.find_contamination(odd, items)
    assert got.count() == 6 and got.where("contaminated").count() == 3
    assert decontaminate.find_contamination(odd, empty.withColumn("item_id", F.lit(1))).where("contaminated").count() == 0
    assert decontaminate.find_contamination(empty, items).count() == 0


def test_shards(spark, odd, empty):
    rows = spark.range(5000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text")).repartition(5)
    got = sharding.assign_shards(rows, 16).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 16) and r.text_crc32 == zlib.crc32(str(r.doc_id).encode())
    assert len(slots) == 16 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 200 < sum(r.grown_shard == 16 for r in got) < 400
    assert sharding.assign_shards(odd, 16).where("size = 1").count() == 2 and sharding.assign_shards(empty, 16).count() == 0


def test_bucket_widths_are_optimal():
    draw = random.Random(5)
    for turn in range(60):
        lengths = sorted(draw.sample(range(1, 60 if turn % 2 else 5_000), draw.randrange(1, 9)))
        histogram = [(n, draw.randrange(1, 20)) for n in lengths]
        k = draw.randrange(1, 5)
        padded = lambda widths: sum(c * min(w for w in widths if w >= n) for n, c in histogram)
        every = [(*c, lengths[-1]) for size in range(min(k, len(lengths))) for c in itertools.combinations(lengths[:-1], size)]
        widths = packing.bucket_widths(histogram, k)
        assert len(widths) <= k and padded(widths) == min(map(padded, every))


def test_packing(spark, odd, empty):
    got = packing.pack_by_length(odd, F.size(words(F.col("text"))), buckets=3, batch_tokens=40).collect()
    assert sorted(r.n_tokens for r in got) == [0, 0, 0, 8, 8, 30_000]
    batches = Counter((r.bucket_width, r.batch) for r in got)
    assert all(n * width <= 40 or n == 1 for (width, _), n in batches.items())
    assert packing.pack_by_length(empty, F.length("text")).count() == 0


def test_near_copies(spark, monkeypatch):
    draw, texts = random.Random(6), []
    for _ in range(12):
        base = [f"x{draw.randrange(5000)}" for _ in range(draw.choice([3, 60, 200]))]
        for _ in range(draw.randrange(1, 9)):
            w = list(base)
            for _ in range(draw.choice([0, 1, 3, 6])):
                w[draw.randrange(len(w))] = f"y{draw.randrange(50)}"
            texts.append(" ".join(w))
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} for w in map(str.split, texts)]
    links = {(i, j) for i in range(len(texts)) for j in range(len(texts))
             if i != j and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
    group = list(range(len(texts)))
    for _ in texts:
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    for sizes in ({}, {"BLOCK_SHINGLES": 150, "FEW": 2}, {"BLOCK_TEXTS": 2}):  # small blocks: groups are compared block by block
        with monkeypatch.context() as small:
            for name, value in sizes.items():
                small.setattr(near_copies, name, value)
            got = {r.doc_id: r for r in near_copies.near_copies(rows).collect()}
        assert [got[i].class_id for i in range(len(texts))] == group
        assert [got[i].n_links for i in range(len(texts))] == [sum(a == i for a, _ in links) for i in range(len(texts))]
        assert {i for i, r in got.items() if r.keep} == set(group)


def test_near_copies_odd_rows(odd, empty):
    left = near_copies.drop_near_copies(odd)
    assert left.columns == odd.columns
    assert sorted(str(r.doc_id) for r in left.collect()) == ["1", "2", "3", "4", "None"]
    assert near_copies.near_copies(empty).count() == 0


def test_rows_without_words_stay_when_others_repeat(spark):
    rows = [(1, "some words", "a"), (1, "some words", "b"), (7, None, "a"), (7, None, "b"), (None, "", "a"), (None, "", "b"), (8, " ", "a")]
    left = near_copies.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted(str(r.doc_id) + r.source for r in left if r.doc_id != 1) == ["7a", "7b", "8a", "Nonea", "Noneb"] and len(left) == 6


def test_captures(spark):
    # Made-up pages: repeated payloads, a payload with record markers, NULLs, and one URL with many captures.
    pages = [(i, f"http://s{i % 7}.Example.com:80/p{i}?q#f", f"<p>é{i % 40}</p>\r\n\r\nWARC/1.1\r\n") for i in range(900)]
    pages += [(2000, None, None), (2001, "http://x.org/", ""), (None, "no url at all", "same"), (2002, "http://x.org/", "same")]
    pages += [(3000 + i, "http://hot.org/", f"{i}") for i in range(700)]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    archive = CaptureArchive.write(rows, tempfile.mkdtemp(prefix="warc-") + "/a")
    got = {r.page_id: r for r in archive.lookup(rows).collect()}
    first = {}
    for i, _, html in sorted(pages, key=lambda p: (p[0] is None, p[0] or 0)):
        raw = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(raw).digest()).decode()
        source = first.setdefault(digest, i)
        want = ("response", None, raw) if source == i else ("revisit", source, None)
        r = got.pop(i)
        assert (r.record_type, r.refers_to, r.payload) == want and (r.payload_digest, r.payload_bytes) == (digest, len(raw))
    assert not got
    one = spark.createDataFrame([("https://hot.org/",), ("http://nowhere.org/",)], "url string")
    assert archive.lookup(one).count() == 700
    assert CaptureArchive.write(rows.where("false"), tempfile.mkdtemp(prefix="warc-") + "/a").lookup(rows).count() == 0
