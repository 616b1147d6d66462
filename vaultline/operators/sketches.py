"""Approximate aggregates with bounded memory: distinct counts, quantiles, heavy hitters, MinHash.

* Distinct counts use Spark's HyperLogLog sketches (``hll_sketch_agg``),
  merged from per-partition sketches, so a hot group costs no more than any other.
* Quantiles use ``percentile_approx`` (a mergeable quantile summary).
* Heavy hitters use Spark's frequent-items sketch (``approx_top_k``), merged the same way.
* Similar sets use MinHash (Broder 1997) with locality-sensitive banding, and
  check each candidate pair's Jaccard similarity exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_per_group(df: DataFrame, group: str, item: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct ``item`` per ``group`` (relative standard deviation ``rsd`` at most).

    A sketch starts as a short list of hashes and reaches its full size only in
    a large group, so memory follows the rows, not the number of groups.
    """
    size = math.ceil(2 * math.log2(1.04 / rsd))
    return df.groupBy(group).agg(F.hll_sketch_estimate(F.hll_sketch_agg(item, size)).cast("double").alias("estimate"))


def approx_quantiles(df: DataFrame, col: str, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """``quantile, value`` rows; each value's rank is within ``1/accuracy`` of the quantile's."""
    qs = F.array(*[F.lit(q) for q in quantiles])
    row = df.agg(F.percentile_approx(col, qs, accuracy).alias("_v"))
    return row.select(F.posexplode("_v").alias("_i", "value")).select(
        F.element_at(qs, F.col("_i") + 1).alias("quantile"), "value"
    )


def heavy_hitters(df: DataFrame, col: str, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of the non-NULL rows of ``col``: ``col, estimated_rows``.

    One pass with Spark's frequent-items sketch.  It tracks so many keys that
    counts are off by less than a tenth of ``share``; every key with ``share`` of the
    rows is reported and none with less than half of that.
    """
    tracked = 2 ** math.ceil(math.log2(50 / share))
    top = F.expr(f"approx_top_k(`{col}`, {math.ceil(2 / share)}, {tracked})")
    found = df.where(F.col(col).isNotNull()).agg(F.count("*").alias("_total"), top.alias("_top"))
    items = found.select("_total", F.inline("_top"))
    return items.where(F.col("count") >= 0.75 * share * F.col("_total")).select(
        F.col("item").alias(col), F.col("count").cast("double").alias("estimated_rows"))


def minhash_signatures(members: DataFrame, group: str, item: str, num_hashes: int) -> DataFrame:
    """``group, i, h``: the minimum over the group's items of hash function ``i``.

    Each membership is expanded to ``num_hashes`` hash values and reduced by
    a partial (map-side) min per (group, i), so the shuffle carries at most one
    value per group, function and partition.
    """
    exploded = members.select(group, item, F.explode(F.sequence(F.lit(0), F.lit(num_hashes - 1))).alias("i"))
    return exploded.groupBy(group, "i").agg(F.min(F.xxhash64(F.col("i"), F.col(item))).alias("h"))


def lsh_candidates(signatures: DataFrame, group: str, bands: int, rows: int) -> DataFrame:
    """Pairs of groups that agree on all ``rows`` minhashes of at least one of ``bands`` bands."""
    banded = signatures.where(F.col("i") < bands * rows).withColumn("band", (F.col("i") / rows).cast("int"))
    keys = banded.groupBy(group, "band").agg(
        F.xxhash64(F.array_sort(F.collect_list(F.struct("i", "h")))).alias("bucket")
    )
    a = keys.select(F.col(group).alias("a"), "band", "bucket")
    b = keys.select(F.col(group).alias("b"), "band", "bucket")
    return a.join(b, ["band", "bucket"]).where(F.col("a") < F.col("b")).select("a", "b").distinct()


def exact_jaccard(pairs: DataFrame, members: DataFrame, group: str, item: str) -> DataFrame:
    """``a, b, jaccard`` for each candidate pair, from set sizes and a join on shared items."""
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("n"))
    ma = members.select(F.col(group).alias("a"), F.col(item).alias("_x"))
    mb = members.select(F.col(group).alias("b"), F.col(item).alias("_x"))
    common = pairs.join(ma, "a").join(mb, ["b", "_x"]).groupBy("a", "b").agg(F.count(F.lit(1)).alias("both"))
    sa = sizes.select(F.col(group).alias("a"), F.col("n").alias("na"))
    sb = sizes.select(F.col(group).alias("b"), F.col("n").alias("nb"))
    return common.join(sa, "a").join(sb, "b").select(
        "a", "b", (F.col("both") / (F.col("na") + F.col("nb") - F.col("both"))).alias("jaccard")
    )


def similar_sets(
    members: DataFrame,
    group: str,
    item: str,
    min_size: int = 20,
    threshold: float = 0.5,
    bands: int = 25,
    rows: int = 3,
) -> DataFrame:
    """Pairs of groups (``a < b``) whose member sets have Jaccard similarity at least ``threshold``.

    With ``bands`` bands of ``rows`` minhashes, a pair of similarity J becomes
    a candidate with probability 1 - (1 - J^rows)^bands (above 0.99 for J =
    0.6 with the defaults); candidates are then measured exactly.
    """
    m = members.select(group, item).distinct()
    big = m.groupBy(group).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_size).select(group)
    m = m.join(big, group, "left_semi")
    sig = minhash_signatures(m, group, item, bands * rows)
    cand = lsh_candidates(sig, group, bands, rows)
    return exact_jaccard(cand, m, group, item).where(F.col("jaccard") >= threshold)
