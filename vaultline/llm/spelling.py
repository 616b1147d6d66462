"""Group spelling variants: words one letter apart, found in a trie of letter counts.

A word becomes the vector of how often each letter group occurs in it.  One inserted,
deleted or replaced letter raises at most one count by one and lowers at most one
by one.  The trie arranges the words by one count after the other; a depth-first search
follows all words at once down the trie and gives up those that have spent their
surplus and deficit.  Words that reach a leaf are compared letter by letter.

The top levels of the trie are spread over the tasks.  A word is stored in one part
and also searched in the parts that its budget can reach.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.session import ensure_checkpoint_dir

# Letter groups, one level of the trie each: frequent letters of European languages; all other characters share the last.
LETTERS = "entaiorshuldcmgpbf"
HIGHEST = 15  # counts above this are equal when words are dealt to parts
FLUSH = 400_000  # distinct words that a task counts before it hands them on
CHUNK = 2_000_000  # word pairs or letters compared at once
PRIME = np.uint64(0x9E3779B97F4A7C15)

RUN = re.compile("[a-zÀ-ÿ]+")


def thin_out(word: str, doc_id: object, every: int) -> str:
    """Delete one letter of about one in ``every`` words of a document, chosen by the CRC-32 of ``<doc_id>:<word>``."""
    h = zlib.crc32(f"{doc_id}:{word}".encode())
    return word if h % every else word[:h % len(word)] + word[h % len(word) + 1:]


def count_words(docs: DataFrame, min_length: int, min_count: int, alter: Callable[[str, object], str] | None = None,
                key: str = "doc_id", text: str = "text") -> DataFrame:
    """``word, n``: the letter runs of all texts, A-Z in lower case, with at least ``min_length`` letters and ``min_count`` uses.

    ``alter(word, key)`` may change a document's words before they are counted.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter = Counter()
        for batch in batches:
            for doc, body in zip(batch["key"], batch["text"]):
                for word, n in Counter(RUN.findall(body.encode().lower().decode())).items():
                    if len(word) >= min_length:
                        word = alter(word, doc) if alter else word
                        if len(word) >= min_length:
                            total[word] += n
                if len(total) > FLUSH:
                    yield pd.DataFrame(total.items(), columns=["word", "n"])
                    total = Counter()
        yield pd.DataFrame(total.items(), columns=["word", "n"]).astype({"word": str, "n": "int64"})

    rows = docs.where(F.col(text).isNotNull()).select(F.col(key).cast("string").alias("key"), F.col(text).alias("text"))
    counts = rows.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= min_count)


def letter_counts(word: Column) -> Column:
    """Uses of each letter of ``LETTERS`` in the word, then of all others, none counted above ``HIGHEST``."""
    known = [F.length(word) - F.length(F.replace(word, F.lit(letter))) for letter in LETTERS]
    rest = F.length(F.translate(word, LETTERS, ""))
    return F.array(*[F.least(F.lit(HIGHEST), n) for n in (*known, rest)])


def reachable(depth: int) -> list[list[int]]:
    """Changes of the first ``depth`` counts within the budget: at most one up and one down."""
    found = {tuple((i == up) - (i == down) for i in range(depth)) for up in range(-1, depth) for down in range(-1, depth)}
    return [list(change) for change in sorted(found)]


class Trie:
    """Words of one part, sorted by letter counts: a node is a range of rows, its children the ranges of equal next count."""

    def __init__(self, words: np.ndarray):
        self.size = np.fromiter(map(len, words), np.int64, len(words))
        self.first = np.cumsum(self.size) - self.size
        self.letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
        group = np.full(256, len(LETTERS))
        group[np.frombuffer(LETTERS.encode(), np.uint8)] = np.arange(len(LETTERS))
        cell = np.repeat(np.arange(len(words)), self.size) * (len(LETTERS) + 1) + group[self.letters]
        counts = np.bincount(cell, minlength=len(words) * (len(LETTERS) + 1)).reshape(len(words), -1)
        self.counts = np.minimum(counts, 100).astype(np.int8)
        # Hashes of the first and the last half of each word, and of the halves that it would have with one letter less.
        at = np.arange(len(self.letters)) - np.repeat(self.first, self.size)
        power = np.cumprod(np.full(self.size.max(initial=0) + 1, PRIME))
        letter = self.letters.astype(np.uint64) + np.uint64(1)
        ahead = np.concatenate((np.zeros(1, np.uint64), np.cumsum(letter * power[at])))
        behind = np.concatenate((np.zeros(1, np.uint64), np.cumsum(letter * power[np.repeat(self.size, self.size) - at])))
        last, half = self.first + self.size, np.stack((self.size // 2, np.maximum(self.size - 1, 0) // 2))
        self.heads = ahead[self.first + half] - ahead[self.first]
        self.tails = behind[last] - behind[last - half]

    def search(self, stored: np.ndarray, asked: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Leaves that words reach within the budget: ranges of ``stored`` (sorted by counts) with the words that reach them."""
        counts = self.counts[stored]
        spent = np.zeros(len(asked), np.int8)
        stack = [(0, 0, len(stored), asked, spent, spent)] if len(stored) else []
        while stack:
            level, low, high, who, up, down = stack.pop()
            if level == counts.shape[1] or (len(who) < 200 and (counts[low, level:] == counts[high - 1, level:]).all()):
                change = counts[low, level:] - self.counts[who, level:]
                up, down = up + np.maximum(change, 0).sum(1), down + np.maximum(-change, 0).sum(1)
                who = who[(up <= 1) & (down <= 1)]
                if len(who):
                    yield stored[low:high], who
                continue
            column = counts[low:high, level]
            cuts = [low, *(np.flatnonzero(column[1:] != column[:-1]) + low + 1), high]
            own = self.counts[who, level]
            for a, b in zip(cuts, cuts[1:]):
                change = counts[a, level] - own
                u, d = up + np.maximum(change, 0), down + np.maximum(-change, 0)
                alive = (u <= 1) & (d <= 1)
                if alive.any():
                    stack.append((level + 1, a, b, who[alive], u[alive], d[alive]))

    def _shared(self, a: np.ndarray, b: np.ndarray, width: int, back: bool) -> np.ndarray:
        """Letters that each pair of words has in common from the start, or from the end."""
        at = np.arange(width)

        def row(w):
            inside = at < self.size[w][:, None]
            place = self.first[w][:, None] + (self.size[w][:, None] - 1 - at if back else at)
            return np.where(inside, self.letters[np.where(inside, place, 0)], 0)

        differ = row(a) != row(b)
        return np.where(differ.any(1), differ.argmax(1), width)

    def one_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which pairs of different words differ by exactly one inserted, deleted or replaced letter."""
        longer = np.maximum(self.size[a], self.size[b])
        near = np.abs(self.size[a] - self.size[b]) <= 1
        # One change leaves the first or the last half as it is; that settles most pairs.
        x, y = (self.size[a] > self.size[b]).astype(np.int64), (self.size[b] > self.size[a]).astype(np.int64)
        near &= (self.heads[x, a] == self.heads[y, b]) | (self.tails[x, a] == self.tails[y, b])
        left = np.flatnonzero(near)
        left = left[np.argsort(longer[left], kind="stable")]
        while len(left):  # words of similar length together, so that long ones do not widen the others' rows
            width = int(longer[left[0]]) * 5 // 4 + 1
            fits = min(int(np.searchsorted(longer[left], width, side="right")), max(CHUNK // width, 1))
            now, left = left[:fits], left[fits:]
            shared = self._shared(a[now], b[now], width, False) + self._shared(a[now], b[now], width, True)
            near[now] = shared >= longer[now] - 1
        return near


def pairs_at_leaves(leaves: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every word of a leaf with every word that reached it, in chunks of bounded size."""
    a, b, total = [], [], 0
    for stored, asked in leaves:
        step = max(CHUNK // len(stored), 1)
        for i in range(0, len(asked), step):
            some = asked[i:i + step]
            a.append(np.repeat(some, len(stored)))
            b.append(np.tile(stored, len(some)))
            total += len(a[-1])
            if total >= CHUNK:
                yield np.concatenate(a), np.concatenate(b)
                a, b, total = [], [], 0
    if a:
        yield np.concatenate(a), np.concatenate(b)


def near_words(part: pd.DataFrame) -> pd.DataFrame:
    """Per word of one part: near words found here, and the most frequent of them (ties: the first by code point)."""
    part = part.sort_values("word", ignore_index=True)
    trie, home, n = Trie(part["word"].to_numpy()), part["home"].to_numpy(bool), part["n"].to_numpy()
    stored = np.flatnonzero(home)
    stored = stored[np.lexsort(trie.counts[stored].T[::-1])]
    ends = []
    for a, b in pairs_at_leaves(trie.search(stored, np.arange(len(part)))):
        once = ~home[a] | (a < b)  # two words of this part meet twice
        a, b = a[once], b[once]
        near = trie.one_apart(a, b)
        ends.append((a[near], b[near]))
    a, b = (np.concatenate(side) if ends else np.empty(0, np.int64) for side in (list(zip(*ends)) or [(), ()]))
    word, other = np.concatenate((a, b)), np.concatenate((b, a))
    order = np.lexsort((other, -n[other], word))
    word, other = word[order], other[order]
    found, at, times = np.unique(word, return_index=True, return_counts=True)
    best = other[at]
    name = part["word"].to_numpy()
    return pd.DataFrame({"word": name[found], "n_near": times, "best_n": n[best], "best": name[best]})


def find_near_words(words: DataFrame, part_words: int = 100_000) -> DataFrame:
    """``word, n_near, best_n, best`` for every word of ``word, n`` that has a near word.

    The trie is split at the first level at which no part stores more than
    ``part_words`` words (or at its last, if a part there is larger still).
    """
    counted = words.withColumn("counts", letter_counts(F.col("word")))
    depth = 2
    while depth <= len(LETTERS):
        largest = counted.groupBy(F.slice("counts", 1, depth)).count().agg(F.max("count")).first()[0] or 0
        if largest <= part_words:
            break
        depth += 1
    top = F.slice("counts", 1, depth)
    change = F.explode(F.lit(reachable(depth))).alias("change")
    # Of two parts that reach each other, the words of the smaller one travel.
    dealt = (
        counted.select("word", "n", top.alias("top"), change)
        .select("word", "n", "top", F.zip_with("top", "change", lambda x, y: x + y).alias("part"))
        .where((F.col("part") >= F.col("top")) & (F.array_min("part") >= 0))
        .select("word", "n", (F.col("part") == F.col("top")).alias("home"), F.array_join("part", ",").alias("part"))
    )
    found = dealt.groupBy("part").applyInPandas(near_words, "word string, n_near long, best_n long, best string")
    best = F.min(F.struct((-F.col("best_n")).alias("n"), F.col("best").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("_best")).select(
        "word", "n_near", (-F.col("_best.n")).alias("best_n"), F.col("_best.word").alias("best"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for rows of ``word, form``: every word's last form, reached in doubling steps."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = roots.select(F.col("word").alias("_word"), F.col("root").alias("_root"))
        step = roots.join(ahead, F.col("root") == F.col("_word"), "left").select(
            "word", F.coalesce("_root", "root").alias("root"), F.col("_root").isNotNull().alias("moved")).checkpoint()
        roots = step.select("word", "root")
        if not step.where("moved").limit(1).count():
            return roots


def group_variants(words: DataFrame, times: int = 10, part_words: int = 100_000) -> DataFrame:
    """One row per word of ``word, n`` (distinct words): word, form, root, n, n_near and form_n.

    ``form`` is the most frequent word one letter apart (ties: the first by code point)
    if it is at least ``times`` as frequent, else NULL.  ``root`` follows the forms to
    the last, or is the word itself.  Words may hold characters up to U+00FF; an empty table gives none.
    """
    if times < 2:
        raise ValueError("times must be at least 2, or forms could lead in circles")
    ensure_checkpoint_dir(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    accepted = F.col("best_n") >= times * F.col("n")
    joined = words.join(find_near_words(words, part_words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(accepted, F.col("best")).alias("form"), F.when(accepted, F.col("best_n")).alias("form_n")).checkpoint()
    roots = follow_forms(joined.where(F.col("form").isNotNull()))
    return joined.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
