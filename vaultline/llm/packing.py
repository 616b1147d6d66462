"""Optimal length buckets: padding is minimised over the corpus histogram, then batches are filled per bucket.

Every text of a bucket is padded to the bucket's longest.  Dynamic programming
over the length histogram finds the boundaries with the least padding of all.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.llm.numbering import number_within


def bucket_widths(histogram: list[tuple[int, int]], buckets: int) -> list[int]:
    """Widths of at most ``buckets`` buckets with the least padding.

    ``histogram`` has (length, texts) for every length that occurs.  A bucket is as wide as its longest text.
    The longer the last text of a bucket, the later the best start of the bucket, so each
    length's best start is searched only between those of its neighbours: ``n log n`` steps a bucket.
    """
    rows = sorted(histogram)
    if not rows:
        return []
    longest = np.array([r[0] for r in rows], np.float64)
    texts = np.concatenate(([0.0], np.cumsum([r[1] for r in rows], dtype=np.float64)))
    # Tokens after padding when lengths i..j share a bucket: texts in them times the longest of j.
    best = longest * texts[1:]
    cuts = []
    for _ in range(min(buckets, len(rows)) - 1):
        before = np.concatenate(([0.0], best[:-1]))
        cost, cut = np.empty(len(rows)), np.empty(len(rows), np.int64)
        open_ranges = [(0, len(rows), 0, len(rows))]
        while open_ranges:
            low, high, first, last = open_ranges.pop()
            if low == high:
                continue
            j = (low + high) // 2
            starts = slice(first, min(j, last) + 1)
            total = before[starts] + longest[j] * (texts[j + 1] - texts[starts])
            cut[j] = first + total.argmin()
            cost[j] = total[cut[j] - first]
            open_ranges += [(low, j, first, cut[j]), (j + 1, high, cut[j], last)]
        best = cost
        cuts.append(cut)
    ends, at = [len(rows) - 1], len(rows) - 1
    for cut in reversed(cuts):
        at = int(cut[at]) - 1
        if at < 0:
            break
        ends.append(at)
    return sorted({int(longest[e]) for e in ends})


def pack_by_length(docs: DataFrame, length: Column, key: str = "doc_id", buckets: int = 16, batch_tokens: int = 16_384) -> DataFrame:
    """One row per document: key, n_tokens, bucket_width, batch and place.

    ``batch`` numbers a bucket's batches from 0 and ``place`` the documents in a batch.
    A batch holds as many documents as fit into ``batch_tokens`` when padded to
    ``bucket_width``; a document that is longer than that is a batch of its own.
    NULL lengths count as 0.  Repeated rows each get a place; other columns are not read.
    """
    rows = docs.select(F.col(key), F.coalesce(length, F.lit(0)).cast("long").alias("n_tokens"))
    fixed = rows.checkpoint()
    histogram = fixed.groupBy("n_tokens").count()  # one entry per length: few even for a very large corpus
    widths = bucket_widths([tuple(r) for r in histogram.collect()], buckets)
    width = F.array_min(F.filter(F.lit(widths or [0]).cast("array<bigint>"), lambda w: w >= F.col("n_tokens")))
    numbered = number_within(fixed.withColumn("bucket_width", width), F.col("bucket_width"), F.col(key))
    fit = F.greatest(F.floor(F.lit(batch_tokens) / F.greatest("bucket_width", F.lit(1))), F.lit(1))
    return numbered.select(
        key, "n_tokens", "bucket_width", F.floor(F.col("slot") / fit).alias("batch"), (F.col("slot") % fit).alias("place"))
