"""Text helpers: let-bindings for native expressions, and word hashing for whole Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The text's words between ASCII white space; NULL has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def text_fold(key: Column, folds: int) -> Column:
    """Which of ``folds`` equal parts a row is in: CRC-32 of its key as text."""
    return F.pmod(F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def hash_words(texts: list[str | None], lower: bool = False, breaks: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every word of ``texts`` at once.

    Returns the words' 64-bit hashes in order, the position of each text's
    first word in them (one entry more than texts), and each word's last three
    bytes as one integer.  ``lower`` folds A-Z only.  ``breaks`` flags the bytes
    between words (white space, which must be among them, by default).
    """
    raw = [(t or "").encode() for t in texts]
    buf = np.frombuffer(b" ".join(raw) + b" ", np.uint8)
    if lower:
        buf = _LOWER[buf]
    space = breaks[buf]
    edge = np.flatnonzero(np.diff(np.concatenate(([True], space)).astype(np.int8)))
    starts, ends = edge[::2], edge[1::2]
    offsets = np.concatenate(([0], np.cumsum([len(r) + 1 for r in raw])))
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.empty(0, np.uint64), bounds, np.empty(0, np.int64)
    sizes = ends - starts
    powers = np.cumprod(np.full(int(sizes.max()), _PRIME, np.uint64))
    letters = buf[~space].astype(np.uint64) + np.uint64(1)
    first = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    letters *= powers[np.arange(len(letters)) - np.repeat(first, sizes)]
    hashes = mix(np.add.reduceat(letters, first))
    tail = buf[ends - 1].astype(np.int64)
    for back in (2, 3):
        tail = tail * 256 + np.where(sizes >= back, buf[np.maximum(ends - back, 0)], 0)
    return hashes, bounds, tail


def pieces(texts: Iterable[str | None], max_chars: int = 4_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``max_chars`` characters together; a longer text stands alone."""
    start, total, i = 0, 0, -1
    for i, text in enumerate(texts):
        size = len(text or "") + 1
        if total and total + size > max_chars:
            yield start, i
            start, total = i, 0
        total += size
    if i >= start:
        yield start, i + 1
