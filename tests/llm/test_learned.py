"""Operators that learn from the corpus, held against texts they have not seen, and surrogates."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from vaultline.llm import language, language_model, toxicity
from vaultline.llm.surrogates import FIRST_NAMES, Surrogates, luhn, pseudonymise, replace_entities

# Made-up languages: each draws its syllables from a set of its own.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tus"], "bb": ["sch", "ung", "ei", "ver"], "cc": ["ña", "ción", "que", "os"]}


def sentence(draw: random.Random, name: str, n: int) -> str:
    return " ".join("".join(draw.choices(SYLLABLES[name], k=draw.randrange(1, 4))) for _ in range(n))


def test_language(spark, odd, empty):
    draw = random.Random(1)
    rows = spark.createDataFrame([(i, sentence(draw, n, 20), n) for i in range(100) for n in SYLLABLES], "doc_id int, text string, lang string")
    profiles = language.learn_profiles(rows.where("doc_id < 50"))
    got = language.predict_language(rows.where("doc_id >= 50").withColumn("doc_id", F.col("lang")), profiles)
    assert got.where("doc_id = lang_pred").count() >= 0.97 * 150
    strange = language.predict_language(odd, profiles).collect()
    assert len(strange) == 6 and sum(r.lang_pred == "und" and r.score == 0 for r in strange) == 3
    assert language.learn_profiles(empty) == {}
    assert {r.lang_pred for r in language.predict_language(odd, {}).collect()} == {"und"}


def test_toxicity(spark, odd, empty):
    draw = random.Random(2)
    # Made-up insults inside made-up texts.
    rows = []
    for i in range(900):
        toxic = i % 4 == 0
        w = sentence(draw, draw.choice(list(SYLLABLES)), 40).split() + (["you", "grumblehead" + draw.choice(["", "s", "ed"])] if toxic else [])
        rows.append((i, " ".join(w), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    model = toxicity.fit_toxicity(docs.drop("toxic"), docs.where("doc_id < 600").select("doc_id", "toxic"))
    assert any("grumblehead".startswith(stem) for stem in model.lexicon)
    got = model.score(docs).join(docs, "doc_id").where("doc_id >= 600")
    assert got.where("predicted = toxic").count() >= 0.97 * 300
    scores = [r.score for r in model.score(odd).collect()]
    assert len(scores) == 6 and all(0 <= s <= 1 for s in scores)
    assert model.score(empty).count() == 0
    untrained = toxicity.fit_toxicity(docs, docs.select("doc_id", "toxic").where("false"))
    assert {r.score for r in untrained.score(odd).collect()} == {0.0}


def test_lexicon_covers_a_language_with_few_toxic_texts(spark):
    draw = random.Random(7)
    # Made-up insults: one in most toxic texts, one in the few of another language, where clean texts use it at times.
    rows = [(sentence(draw, "aa", 40) + " grumblehead" * (i % 3 == 0), int(i % 3 == 0)) for i in range(1200)]
    rows += [(sentence(draw, "bb", 40) + " zankwicht zankwichte zankwichtig" * (i < 10) + " zankwicht" * (i % 20 == 0), int(i < 10)) for i in range(100)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, label int"))
    assert sorted(lexicon) == ["grumblehead", "zankwicht"]


def test_forward_and_counts_match_enumeration():
    draw = np.random.default_rng(3)
    normal = lambda *shape: (lambda x: x / x.sum(axis=-1, keepdims=True))(draw.random(shape))
    model = language_model.HiddenStates(normal(2), normal(2, 2), normal(2, 5))
    sizes = np.array([3, 1, 6, 4])
    seen = draw.integers(0, 5, sizes.sum())
    likelihood, counts = model.run(seen, sizes, True)
    at, expected = 0, np.zeros(len(counts))
    for i, n in enumerate(sizes):
        total, mine = 0.0, np.zeros(len(counts))
        for path in np.ndindex(*[2] * n):
            p, used = model.start[path[0]], [path[0]]
            for t, s in enumerate(path):
                p *= model.emit[s, seen[at + t]]
                used.append(6 + 5 * s + seen[at + t])
                if t:
                    p *= model.move[path[t - 1], s]
                    used.append(2 + 2 * path[t - 1] + s)
            total += p
            np.add.at(mine, used, p)
        expected += mine / total
        assert math.isclose(likelihood[i], math.log(total))
        at += n
    assert np.allclose(counts, expected)


def test_text_scores(spark, odd, empty):
    draw = random.Random(4)
    rows = [(i, sentence(draw, draw.choice(list(SYLLABLES)), draw.randrange(1, 50)).upper()) for i in range(300)] + [(300, None), (301, "neverseen")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") % 3 == 0).collect()}
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for i, t in rows}
    count = Counter(w for i, ws in tokens.items() if i % 3 for w in ws)
    n, v = sum(count.values()), len(count)
    for i, ws in tokens.items():
        base = sum(math.log10((count[w] + 0.5) / (n + 0.5 * (v + 1))) for w in ws)
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(ws), sum(count[w] > 0 for w in ws), n)
    # Sorted by language and in other files, the texts teach the same.
    resorted = language_model.score_texts(docs.repartitionByRange(2, "text").sortWithinPartitions("text"), F.col("doc_id") % 3 == 0)
    assert all(math.isclose(r.score, got[r.doc_id].score, rel_tol=1e-6) for r in resorted.collect())
    held = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert language_model.score_texts(odd, F.lit(False)).count() == 6
    assert language_model.score_texts(empty, F.lit(False)).count() == 0
    assert {r.train_tokens for r in language_model.score_texts(odd, F.lit(True)).collect()} == {0}


def test_surrogates_are_one_to_one_and_keep_the_format():
    s = Surrogates("made-up key")
    phones = [f"+1 (784) 555-{i:04d}" for i in range(3000)]
    new = [s.replace("phone", p) for p in phones]
    assert len(set(new)) == len(new) and all(a != b and re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", b) for a, b in zip(phones, new))
    small = [f"4{a}{b}" for a in range(10) for b in range(10)]
    assert sorted("4" + s.permute(x[1:], "t", ["0123456789"]) for x in small) == small
    card = s.replace("card", "4418 4525 2484 2581")
    assert luhn(card.replace(" ", "")) == luhn("4418452524842581") and re.fullmatch(r"4\d{3}( \d{4}){3}", card)
    ips = {s.replace("ip", f"10.0.{i}.{j}") for i in range(100, 130) for j in range(10, 99)}
    assert len(ips) == 30 * 89 and all(int(p) < 256 for ip in ips for p in ip.split("."))
    assert s.replace("name", "Anna Schmidt").split()[0] in FIRST_NAMES["latin female"]
    assert s.replace("name", "Иван Петров").split()[0] in FIRST_NAMES["cyrillic male"]
    assert s.replace("email", "bob@mail.com") != s.replace("email", "bob@mail.org")


def test_pseudonymise(spark, odd, empty):
    # Made-up personal data.
    text = "Mail ann.lee@post.net or call +49 30 1234567 from 10.20.30.40, password=abc123def456; again ann.lee@post.net. Version 4.0.1 of 2024."
    row = spark.createDataFrame([(text,)], "text string").select(replace_entities(F.col("text"), "k").alias("r")).first().r
    assert row.n_entities == 5 and "Version 4.0.1 of 2024." in row.text
    assert not any(x in row.text for x in ("ann.lee", "1234567", "10.20.30.40", "abc123def456"))
    assert len(set(re.findall(r"\S+@\S+[a-z]", row.text))) == 1
    assert sorted(map(str, pseudonymise(odd, "k").collect())) == sorted(map(str, odd.collect()))
    assert pseudonymise(empty, "k").count() == 0


def test_names_phones_and_secrets_of_ordinary_text():
    # Made-up people, numbers and secrets.
    s = Surrogates("k")
    text, n = s.rewrite("Olivia Brown met Anna Schmidt. Schmidt's dog likes Anna. Dr. Zorblat and Mrs. Quenby Vole came; Zorblat left.")
    assert n == 7 and not re.search("Olivia|Brown|Anna|Schmidt|Zorblat|Quenby|Vole", text)
    first, last = re.search(r"met (\w+) (\w+)\.", text).groups()
    assert f"{last}'s dog likes {first}." in text
    for phone in ("555-123-4567", "030 1234567", "01 23 45 67 89", "(030) 1234567"):
        new, n = s.rewrite(f"Call {phone} now")
        assert n == 1 and phone not in new and re.sub(r"\d", "9", new) == re.sub(r"\d", "9", f"Call {phone} now")
    new, n = s.rewrite('{"password": "abc123def456", "on": "05/12/2023 14:30", "or": "2024-01-15"}')
    assert n == 1 and new.startswith('{"password": "') and "abc123def456" not in new and new.endswith('", "on": "05/12/2023 14:30", "or": "2024-01-15"}')


def test_surrogates_leave_ordinary_text_alone():
    s = Surrogates("k")
    for text in ("San Jose California is large", "the Max Planck Institute", "The Victoria Line is late", "order 4661596371091201 came",
                 "at 12:30:45 and std::vector", "DE12 3456 7890 1234 5678 90 is no account"):  # the last has wrong check digits
        assert s.rewrite(text) == (text, 0)


def test_surrogates_of_accounts_addresses_and_tokens():
    s = Surrogates("k")
    # Made-up or published example values.
    for value in ("GB82 WEST 1234 5698 7654 32", "DE89370400440532013000", "2001:db8:85a3::8a2e:370:7334", "fe80::1", "sk-abcd1234efgh5678ijkl", "4111 1111 1111 1111"):
        new, n = s.rewrite(f"see {value}, please")
        changed = new.removeprefix("see ").removesuffix(", please")
        assert n == 1 and changed != value and s.rewrite(f"see {changed}, please")[1] == 1 and len(changed) == len(value)
    plain = lambda text: "".join(c for c in s.rewrite(text)[0] if c.isdigit())
    assert plain("+49 30 1234567") == plain("+49301234567") and plain("+49301234567").startswith("49")
