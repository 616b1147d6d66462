"""A hidden Markov language model over the whole corpus.

Hidden states emit word classes and a class emits its words by their smoothed
corpus counts, so the model is a proper distribution over texts and keeps its
tables small while the vocabulary grows.  Baum-Welch sums expected counts over
all partitions; the scaled forward recursion gives each text's exact likelihood.

Documents are encoded once into chunks: each holds its own small vocabulary and
its texts as numbers into it.  Only vocabularies are shuffled to count words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.llm.text import hash_words, mix, pieces
from vaultline.session import work_dir

CLASSES = 2048
END = np.uint64(0xE0D0E0D0E0D0E0D0)
CHUNK_WORDS = 3_000_000
BATCH_WORDS = 400_000
PIECE_CHARS = 1_000_000
CHUNK_TYPE = ("chunk long, keys array<string>, held binary, sizes binary, ids binary, "
              "words binary, trained binary, classes binary, draw binary")
START_SHARE = 16  # the first rounds read one text in so many, drawn by hash over the whole corpus


def _encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    part, number = TaskContext.get().partitionId(), 0
    held: list = []

    def chunk() -> pd.DataFrame:
        nonlocal number, held
        keys = [k for p in held for k in p[0]]
        out, sizes = np.concatenate([p[1] for p in held]), np.concatenate([p[2] for p in held])
        tokens, classes = np.concatenate([p[3] for p in held]), np.concatenate([p[4] for p in held])
        words, first, ids = np.unique(tokens, return_index=True, return_inverse=True)
        trained = np.bincount(ids, np.repeat(~out, sizes), len(words)).astype(np.int64)
        row = {"chunk": (part << 32) + number, "keys": keys, "held": out.tobytes(), "sizes": sizes.astype(np.int64).tobytes(),
               "ids": ids.astype(np.int32).tobytes(), "words": words.tobytes(), "trained": trained.tobytes(),
               "classes": classes[first].tobytes(), "draw": np.concatenate([p[5] for p in held]).tobytes()}
        number, held = number + 1, []
        return pd.DataFrame([row])

    for batch in batches:
        for low, high in pieces(batch["text"], PIECE_CHARS):
            rows = batch.iloc[low:high]
            hashes, bounds, tail = hash_words(rows["text"].tolist(), lower=True)
            kinds = (mix(tail.astype(np.uint64)) % np.uint64(CLASSES - 1)).astype(np.int16) + np.int16(1)  # class 0: the end
            held.append((rows["key"].tolist(), rows["held_out"].to_numpy(bool), np.diff(bounds) + 1,
                         np.insert(hashes, bounds[1:], END), np.insert(kinds, bounds[1:], 0), rows["draw"].to_numpy(np.int32)))
            if sum(len(p[3]) for p in held) >= CHUNK_WORDS:
                yield chunk()
    if held:
        yield chunk()


def _vocabularies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for r in batch.itertuples():
            words = np.frombuffer(r.words, np.int64)
            yield pd.DataFrame({"chunk": r.chunk, "at": np.arange(len(words), dtype=np.int32), "word": words,
                                "n": np.frombuffer(r.trained, np.int64), "kind": np.frombuffer(r.classes, np.int16)})


@dataclass
class HiddenStates:
    """Start, transition and class-emission probabilities."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def guess(cls, shares: np.ndarray, states: int, seed: int) -> HiddenStates:
        draw = np.random.default_rng(seed)
        emit = shares * draw.gamma(2.0, size=(states, len(shares)))
        move = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
        return cls(np.full(states, 1 / states), move, emit / emit.sum(axis=1, keepdims=True))

    @classmethod
    def from_counts(cls, counts: np.ndarray, shares: np.ndarray) -> HiddenStates:
        """Re-estimate from flat expected counts; a little of the corpus shares keeps every class possible."""
        k = int(round((-1 - len(shares) + np.sqrt((1 + len(shares)) ** 2 + 4 * len(counts))) / 2))
        start, move, emit = counts[:k] + 0.1, counts[k:k + k * k].reshape(k, k) + 0.1, counts[k + k * k:].reshape(k, -1) + 10 * shares
        return cls(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=1, keepdims=True))

    def run(self, seen: np.ndarray, sizes: np.ndarray, count: bool) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log likelihood of each sequence and, with ``count``, the summed expected counts.

        All sequences of a batch advance together, the longest first, so those
        still running are always the first rows.
        """
        result = np.zeros(len(sizes))
        states = len(self.start)
        total = np.zeros(states + states**2 + self.emit.size) if count else None
        order = np.argsort(-sizes, kind="stable")
        starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
        groups = np.cumsum(sizes[order]) // BATCH_WORDS
        for group in np.unique(groups):
            self._batch(seen, order[groups == group], starts, sizes, result, total)
        return result, total

    def _batch(self, seen, rows, starts, sizes, result, total) -> None:
        lengths, begin = sizes[rows], starts[rows]
        running = len(rows) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), side="right")
        emit = np.ascontiguousarray(self.emit.T)
        symbols, scales, ahead = [], [], []
        state = None
        for t, n in enumerate(running):
            symbol = seen[begin[:n] + t]
            state = (self.start if t == 0 else state[:n] @ self.move) * emit[symbol]
            scale = state.sum(axis=1)
            state = state / scale[:, None]
            scales.append(scale)
            if total is not None:
                symbols.append(symbol)
                ahead.append(state)
        sums = np.bincount(np.concatenate([np.arange(n) for n in running]), np.log(np.concatenate(scales)), len(rows))
        result[rows] = sums
        if total is None:
            return
        k = len(self.start)
        back = np.ones((running[-1], k))
        moves = np.zeros((k, k))
        for t in range(len(running) - 1, -1, -1):
            n = running[t]
            if t + 1 < len(running):
                later = emit[symbols[t + 1]] * back / scales[t + 1][:, None]
                moves += ahead[t][:len(later)].T @ later
                back = np.ones((n, k))
                back[:len(later)] = later @ self.move.T
            ahead[t] = ahead[t] * back
        total[:k] += ahead[0].sum(axis=0)
        total[k:k + k * k] += (moves * self.move).ravel()
        symbol, weight = np.concatenate(symbols), np.concatenate(ahead)
        size = self.emit.shape[1]
        for i in range(k):
            at = k + k * k + i * size
            total[at:at + size] += np.bincount(symbol, weight[:, i], size)


def _training_texts(drawn_only: bool):
    """Chunks reduced to their training texts: classes one after the other, and sizes."""

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                sizes, use = np.frombuffer(r.sizes, np.int64), ~np.frombuffer(r.held, bool)
                if drawn_only:
                    use = use & (np.frombuffer(r.draw, np.int32) == 0)
                seen = np.frombuffer(r.classes, np.int16)[np.frombuffer(r.ids, np.int32)[np.repeat(use, sizes)]]
                if use.any():
                    yield pd.DataFrame([{"seen": seen.tobytes(), "sizes": sizes[use].tobytes()}])

    return reduce


def _expected(model: HiddenStates):
    """Expected counts of one Baum-Welch round, summed per task."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            for r in batch.itertuples():
                total = total + model.run(np.frombuffer(r.seen, np.int16), np.frombuffer(r.sizes, np.int64), True)[1]
        if not np.isscalar(total):
            yield pd.DataFrame({"at": np.arange(len(total)), "v": total})

    return count


def fit_states(texts: DataFrame, model: HiddenStates, shares: np.ndarray, rounds: int) -> HiddenStates:
    """Baum-Welch rounds over all of ``texts``; a model's size in numbers comes back from each round."""
    for _ in range(rounds):
        summed = texts.mapInPandas(_expected(model), "at int, v double").groupBy("at").agg(F.sum("v").alias("v")).collect()
        if summed:
            model = HiddenStates.from_counts(np.array([r["v"] for r in sorted(summed)]), shares)
    return model


def score_texts(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text", states: int = 6,
                first_rounds: int = 12, rounds: int = 2, seed: int = 3) -> DataFrame:
    """One row per document with its log10 probability under the model learned from the other texts.

    ``held_out`` marks the documents that are scored without being learned from.
    Columns: key, held_out, n_tokens, n_known, train_tokens, base_score (the word
    counts alone) and score (the model).  A text is its words, A-Z folded, and one
    end token; NULL and empty texts are the end token only.  Repeated rows each
    get a row; other columns are not read.

    ``first_rounds`` Baum-Welch rounds read one training text in ``START_SHARE``, drawn by
    hash from the whole corpus; then each of ``rounds`` reads all.  So the scores
    do not depend on the order of the texts, beyond rounding.
    """
    spark = docs.sparkSession
    kind = dict(docs.select(F.col(key).alias("key")).dtypes)["key"]
    rows = docs.select(F.col(key).cast("string").alias("key"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).alias("text"),
                       F.pmod(F.xxhash64(F.lit(seed), F.col(key), F.col(text)), F.lit(START_SHARE)).cast("int").alias("draw"))
    folder = work_dir(spark, "language-model")
    rows.mapInPandas(_encode, CHUNK_TYPE).write.parquet(f"{folder}/chunks")
    chunks = spark.read.schema(CHUNK_TYPE).parquet(f"{folder}/chunks")

    types = chunks.select("chunk", "words", "trained", "classes").mapInPandas(
        _vocabularies, "chunk long, at int, word long, n long, kind short")
    counted = types.groupBy("word").agg(F.sum("n").alias("c"), F.first("kind").alias("kind"))
    counted.write.parquet(f"{folder}/counts")
    counts = spark.read.schema("word long, c long, kind short").parquet(f"{folder}/counts")
    known = counts.where("c > 0").groupBy("kind").agg(F.sum("c").alias("c"), F.count("*").alias("v")).collect()
    n, v = sum(r["c"] for r in known), sum(r["v"] for r in known)
    whole = n + 0.5 * (v + 1)
    shares = np.full(CLASSES, 0.5 / whole)
    for r in known:
        shares[r["kind"]] += (r["c"] + 0.5 * r["v"]) / whole

    coded = chunks.select("held", "sizes", "ids", "classes", "draw")
    coded.mapInPandas(_training_texts(True), "seen binary, sizes binary").write.parquet(f"{folder}/start")
    start = spark.read.schema("seen binary, sizes binary").parquet(f"{folder}/start")
    model = fit_states(start, HiddenStates.guess(shares, states, seed), shares, first_rounds if n else 0)
    model = fit_states(coded.mapInPandas(_training_texts(False), "seen binary, sizes binary"), model, shares, rounds if n else 0)

    def score(chunk: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        r = chunk.iloc[0]
        sizes, ids = np.frombuffer(r["sizes"], np.int64), np.frombuffer(r["ids"], np.int32)
        kinds = np.frombuffer(r["classes"], np.int16)
        c = np.zeros(len(kinds))
        c[words["at"].to_numpy()] = words["c"].to_numpy()
        base = np.log10((c + 0.5) / whole)
        starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
        per_text = lambda x: np.add.reduceat(x[ids], starts)
        likelihood = model.run(kinds[ids], sizes, False)[0] / np.log(10)
        scored = per_text(base)
        return pd.DataFrame({
            "key": r["keys"], "held_out": np.frombuffer(r["held"], bool), "n_tokens": sizes,
            "n_known": per_text((c > 0).astype(np.int64)), "train_tokens": n, "base_score": scored,
            "score": scored - per_text(np.log10(shares)[kinds]) + likelihood,
        })

    located = types.select("chunk", "at", "word").join(counts.where("c > 0").select("word", "c"), "word").select("chunk", "at", "c")
    scored = chunks.drop("words", "trained", "draw").groupBy("chunk").cogroup(located.groupBy("chunk")).applyInPandas(
        score, "key string, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return scored.select(F.col("key").cast(kind).alias(key), "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
