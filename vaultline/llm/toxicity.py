"""Toxicity: gradient-boosted trees over a few dense features, with isotonic calibration.

The insult lexicon is learned too: word beginnings that toxic texts use far more
often than other labelled texts do.  Beginnings rather than words, so inflected
and compound forms count.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.session import ensure_checkpoint_dir

SECOND_PERSON = r"\b(?:you|your|yours|yourself|u|ur|du|dich|dein\w*|tu|te|toi|ton|vous|tú|ti|usted|eres)\b"
FEATURES = ["hits", "hit_density", "strongest_hit", "near_second_person", "capitals", "punctuation", "obfuscation"]
SHORTEST, LONGEST = 3, 30  # letters of a word beginning

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_MARK = np.isin(_BYTES, [ord(c) for c in "!?"])
_DISGUISE = np.isin(_BYTES, [ord(c) for c in "@$*0123456789"])


def text_features(text: str | None, lexicon: dict[str, float], insult: re.Pattern | None, at_reader: re.Pattern | None) -> tuple[float, ...]:
    """The model's inputs, in the order of ``FEATURES``; a NULL text counts as empty."""
    text = text or ""
    lowered = text.lower()
    found = insult.findall(lowered) if insult else []
    hits, strongest = len(found), max((lexicon[stem] for stem in set(found)), default=0.0)
    near = sum(1 for _ in at_reader.finditer(lowered)) if hits else 0
    raw = np.frombuffer(text.encode(), np.uint8)
    size = max(len(raw), 1)
    upper, letter = _UPPER[raw], _LETTER[raw]
    disguised = _DISGUISE[raw][1:-1] & letter[:-2] & letter[2:]
    return (hits, hits * 1000 / size, strongest, near, (upper[1:] & upper[:-1]).sum() / size, _MARK[raw].sum() / size,
            disguised.sum() / size)


def dense_features(text: Column, lexicon: dict[str, float]) -> Column:
    """A struct of the model's inputs for one text column."""
    stems = "(?:" + "|".join(re.escape(s) for s in lexicon) + ")"
    insult = re.compile(r"\b" + stems) if lexicon else None
    at_reader = re.compile(SECOND_PERSON + r"\W+(?:\w+\W+){0,3}?" + stems) if lexicon else None

    @F.pandas_udf(", ".join(f"{name} double" for name in FEATURES))
    def compute(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_features(t, lexicon, insult, at_reader) for t in texts], columns=FEATURES, dtype=float)

    return compute(text)


def _count_stems(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    word = re.compile(r"[^\W\d_]{%d,}" % SHORTEST)
    for batch in batches:
        found: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0, 0])
        for text, label in zip(batch["text"], batch["label"]):
            uses: Counter = Counter()
            for w, n in Counter(word.findall(text.lower())).items():
                for size in range(SHORTEST, min(len(w), LONGEST) + 1):
                    uses[w[:size]] += n
            for stem, n in uses.items():
                sums = found[stem]
                sums[0] += n
                sums[1] += n * n
                if label:
                    sums[2] += n
                    sums[3] += 1
        yield pd.DataFrame([(stem, *sums) for stem, sums in found.items()], columns=["stem", "n", "squares", "bad", "docs"])


def learn_lexicon(sample: DataFrame, min_docs: int = 4, min_ratio: float = 5.0) -> dict[str, float]:
    """Word beginnings typical of toxic documents, from rows ``text, label``, each with its weight.

    A beginning must stand in ``min_docs`` toxic texts and make up ``min_ratio``
    times as large a share of their words as of other texts' words; the weight is
    that ratio's logarithm.  The difference must also be too large for chance,
    given how many beginnings are tried: its log-likelihood ratio is divided by
    the mean number of uses that stand together in one text, so a word that one
    text repeats proves little.  No limit is a share of all toxic documents, so a
    language with few of them gets its entries too.  Copies of a text count once.
    Only beginnings that pass reach the driver.
    """
    texts = sample.select("label", "text").distinct()
    words = {r["label"]: r["n"] for r in texts.groupBy("label").agg(
        F.sum(F.regexp_count("text", F.lit(r"\p{L}{%d,}" % SHORTEST))).alias("n")).collect()}
    toxic, clean = words.get(1, 0), words.get(0, 0)
    if not toxic or not clean:
        return {}
    counts = texts.mapInPandas(_count_stems, "stem string, n long, squares long, bad long, docs long").groupBy("stem").agg(
        *(F.sum(c).alias(c) for c in ("n", "squares", "bad", "docs"))).where(F.col("docs") >= min_docs).checkpoint()
    least = 2 * math.log(max(counts.count(), 1))
    n, bad, good, share = F.col("n"), F.col("bad"), F.col("n") - F.col("bad"), toxic / (toxic + clean)
    surprise = bad * F.log(bad / (n * share)) + F.when(good > 0, good * F.log(good / (n * (1 - share)))).otherwise(0.0)
    strong = counts.where(bad * clean >= min_ratio * toxic * good).select(
        "stem", surprise.alias("surprise"), (2 * surprise * n / F.col("squares")).alias("evidence"),
        F.log((bad + 0.5) / toxic / ((good + 0.5) / clean)).alias("weight"))
    kept: dict[str, float] = {}
    # The best beginning of a family of words stands for all of them; of equal ones, the longest.
    for r in sorted(strong.where(F.col("evidence") >= least).collect(), key=lambda r: (-r["surprise"], -len(r["stem"]), r["stem"])):
        if not any(r["stem"].startswith(k) or k.startswith(r["stem"]) for k in kept):
            kept[r["stem"]] = r["weight"]
    return kept


@dataclass
class ToxicityModel:
    """A fitted scorer: the lexicon, the trees, and the curve from their margin to a probability."""

    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    curve: IsotonicRegressionModel | None
    prior: float

    def _margins(self, rows: DataFrame) -> DataFrame:
        inputs = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
        return self.trees.transform(inputs).withColumn("margin", vector_to_array("rawPrediction")[1])

    def score(self, docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.7) -> DataFrame:
        """One row per document: key, ``score`` from 0 to 1, and ``predicted``, 1 from ``threshold`` on.

        NULL and empty texts get a score as any text without insults does.
        Repeated rows each get a row; other columns are not read.
        """
        rows = docs.select(F.col(key).alias("_key"), dense_features(F.col(text), self.lexicon).alias("_f")).select("_key", "_f.*")
        if self.trees is None:
            scored = rows.withColumn("score", F.lit(self.prior))
        else:
            scored = self.curve.transform(self._margins(rows)).withColumn("score", F.col("prediction_isotonic"))
        return scored.select(F.col("_key").alias(key), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                 sample_rows: int = 12_000, trees: int = 12, depth: int = 3, seed: int = 5) -> ToxicityModel:
    """Learn from at most ``sample_rows`` labelled documents, chosen by a hash of their key.

    Three in four of them fit the lexicon and the trees, the rest the
    calibration.  Rows whose label is neither 0 nor 1 are left out.  Without
    both labels the model gives every text the share of toxic labels.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    order = F.xxhash64(F.col("_key"), F.lit(seed))
    marked = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("_key"), F.col(label).cast("int").alias("label"))
    chosen = F.broadcast(marked.orderBy(order, "label").limit(sample_rows))  # at most sample_rows short rows
    sample = docs.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("text")).join(chosen, "_key")
    sample = sample.withColumn("fold", F.pmod(F.xxhash64("_key", F.lit(seed + 1)), F.lit(4))).checkpoint()
    lexicon = learn_lexicon(sample.where("fold > 0").select("text", "label"))
    rows = sample.select("label", "fold", dense_features(F.col("text"), lexicon).alias("_f")).select("label", "fold", "_f.*")
    rows = rows.coalesce(4).checkpoint()
    seen = {(r["t"], r["label"]): r["count"] for r in rows.groupBy((F.col("fold") > 0).alias("t"), "label").count().collect()}
    toxic, total = sum(n for (_, y), n in seen.items() if y), sum(seen.values())
    model = ToxicityModel(lexicon, None, None, toxic / total if total else 0.0)
    if not seen.get((True, 0)) or not seen.get((True, 1)):
        return model
    inputs = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    model.trees = GBTClassifier(labelCol="label", maxIter=trees, maxDepth=depth, seed=seed).fit(inputs.where("fold > 0"))
    held = rows.where("fold = 0") if seen.get((False, 0)) and seen.get((False, 1)) else rows
    model.curve = IsotonicRegression(featuresCol="margin", labelCol="label", predictionCol="prediction_isotonic").fit(
        model._margins(held).select(F.col("label").cast("double").alias("label"), "margin"))
    return model
