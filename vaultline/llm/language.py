"""Language identification with hyperdimensional profiles.

Every letter has a random vector of plus and minus ones.  A letter trigram is
the product of its letters' vectors, each rotated by its place.  A text is the
sum (bundle) of its trigram vectors, and so is a language.  A text gets the
language whose profile has the largest cosine with its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm.text import pieces

UNKNOWN = "und"


class TrigramVectors:
    """Bundles of bound letter trigrams for many texts at once."""

    def __init__(self, dimensions: int, seed: int):
        self.dimensions, self.seed = dimensions, seed
        self.letters: dict[int, np.ndarray] = {}

    def letter(self, code: int) -> np.ndarray:
        if code not in self.letters:
            draw = np.random.default_rng([self.seed, code])
            self.letters[code] = draw.integers(0, 2, self.dimensions).astype(np.float32) * 2 - 1
        return self.letters[code]

    def bundle(self, texts: list[str | None], group: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """One vector per text, and how many letters each text has.

        With ``group``, a number per text, one vector per group in which all
        texts weigh the same.
        """
        lowered = [(t or "").lower() for t in texts]
        codes = np.frombuffer(" ".join(lowered + [""]).encode("utf-32-le", "replace"), np.uint32)
        owner = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in lowered])
        owner = owner[:len(codes)]
        used, index = _distinct(codes)
        is_letter = np.array([chr(c).isalpha() for c in used])
        alphabet = np.concatenate(([32], used[is_letter]))
        place = np.zeros(len(used), np.int64)
        place[is_letter] = np.arange(1, len(alphabet))
        marks = place[index]
        n_letters = np.bincount(owner[marks > 0], minlength=len(texts))
        keep = (marks > 0) | np.concatenate(([True], marks[:-1] > 0))  # a run of other characters is one gap
        marks, owner = marks[keep], owner[keep]
        rows = len(texts) if group is None else int(group.max()) + 1
        out = np.zeros((rows, self.dimensions), np.float32)
        if len(marks) < 3:
            return out, n_letters
        size = len(alphabet)
        grams = (marks[:-2] * size + marks[1:-1]) * size + marks[2:]
        same = (owner[:-2] == owner[2:]) & (marks[1:-1] > 0)
        kinds, index = _distinct(grams[same])
        owner = owner[:-2][same]
        weights = None
        if group is not None:
            owner, weights = group[owner], 1 / n_letters[owner]
        base = np.stack([self.letter(int(c)) for c in alphabet])
        first, second = np.roll(base, 2, axis=1), np.roll(base, 1, axis=1)
        for low in range(0, len(kinds), 4096):  # blocks of trigrams bound the memory
            block = kinds[low:low + 4096]
            inside = (index >= low) & (index < low + 4096) if len(kinds) > 4096 else slice(None)
            counts = np.bincount(owner[inside] * len(block) + index[inside] - low,
                                 None if weights is None else weights[inside], rows * len(block))
            vectors = first[block // size**2] * second[block // size % size] * base[block % size]
            out += counts.reshape(rows, -1).astype(np.float32) @ vectors
        return out, n_letters


def _distinct(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``np.unique`` with inverse, without sorting where the codes are small and many."""
    top = int(codes.max(initial=0)) + 1
    if top > 8 * len(codes) + 4096:
        return np.unique(codes, return_inverse=True)
    seen = np.zeros(top, bool)
    seen[codes] = True
    used = np.flatnonzero(seen)
    places = np.zeros(top, np.int64)
    places[used] = np.arange(len(used))
    return used, places[codes]


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang", dimensions: int = 512,
                   seed: int = 11) -> dict[str, np.ndarray]:
    """The profile of every non-NULL language of ``docs``: the sum of its texts' vectors, each text weighing the same.

    Partitions send one partial sum per language; the driver holds one vector per language.
    """

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grams, sums = TrigramVectors(dimensions, seed), {}
        for batch in batches:
            for low, high in pieces(batch["text"], 400_000):
                part = batch.iloc[low:high]
                group, names = pd.factorize(part["lang"])
                for name, vector in zip(names, grams.bundle(part["text"].tolist(), group)[0]):
                    sums[name] = sums.get(name, 0) + vector.astype(np.float64)
        if sums:
            yield pd.DataFrame({"lang": list(sums), "profile": [v.tolist() for v in sums.values()]})

    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang"))
    sums = labelled.mapInPandas(partial, "lang string, profile array<double>")
    totals = sums.select("lang", F.posexplode("profile")).groupBy("lang", "pos").agg(F.sum("col").alias("v"))
    rows = totals.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "v"))).alias("p")).select("lang", "p.v").collect()
    return {r["lang"]: np.array(r["v"]) for r in sorted(rows)}


def predict_language(docs: DataFrame, profiles: dict[str, np.ndarray], key: str = "doc_id", text: str = "text",
                     seed: int = 11) -> DataFrame:
    """One row per document: key, ``lang_pred`` and ``score`` from 0 to 1.

    The score is the cosine with the chosen profile, negative values taken as 0.
    NULL texts, texts without a letter and an empty set of profiles give ``und``
    with score 0.  Ties go to the first language by name.  Repeated rows each
    get a row; other columns are not read.
    """
    names = np.array([*profiles, UNKNOWN], dtype=object)
    matrix = np.stack([*profiles.values()]) if profiles else np.zeros((1, 8))
    matrix = (matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)).astype(np.float32)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grams = TrigramVectors(matrix.shape[1], seed)
        for batch in batches:
            for low, high in pieces(batch["text"], 400_000):
                part = batch.iloc[low:high]
                vectors, n = grams.bundle(part["text"].tolist())
                cosines = vectors @ matrix.T / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
                best = np.where((n > 0) & bool(profiles), cosines.argmax(axis=1), len(names) - 1)
                score = np.where(names[best] == UNKNOWN, 0.0, np.clip(cosines.max(axis=1), 0, 1))
                yield pd.DataFrame({"key": part["key"], "lang_pred": names[best], "score": score.astype(float)})

    kind = dict(docs.select(F.col(key).alias("key")).dtypes)["key"]
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInPandas(predict, f"key {kind}, lang_pred string, score double").withColumnRenamed("key", key)
