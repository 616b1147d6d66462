"""Mix sources to target weights: random order by hash, prefix sums of words, and an exact cut per source.

Every source gets a share of the mix by its weight, but at most ``most_epochs``
times its own words; what it cannot supply goes to the others by weight.  Inside a
source the documents stand in a random order that depends on their hash alone.
A budget of 1.4 times a source takes every document once, then again the first
documents up to exactly the 40% that are left.  The last document is taken in part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.llm.numbering import number_within
from vaultline.llm.text import words
from vaultline.session import ensure_checkpoint_dir

RANGE_BITS = 12  # a source's documents are sorted in 2**12 equal ranges of their hash


def _named(source: Column) -> Column:
    """A join key in which NULL is a source of its own."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def cycle_weights(docs: DataFrame, weights: list[float], source: str = "source") -> DataFrame:
    """``source, weight``: the weights in turn over the sources by code point, NULL last, from the first again."""
    names = docs.select(F.col(source).cast("string").alias("source")).distinct()
    order = F.struct(F.col("source").isNull(), F.col("source"))
    ranked = number_within(names.repartitionByRange(F.col("source").isNull(), F.col("source")), F.lit(0), order, "rank")
    turn = (F.col("rank") % len(weights)).cast("int")
    return ranked.select("source", F.get(F.lit([float(w) for w in weights]), turn).alias("weight"))


def word_targets(sizes: DataFrame, share: float, most_epochs: float) -> DataFrame:
    """Add ``target`` to rows of ``source_size`` and ``weight``: ``share`` of all words, dealt by weight under the caps.

    Only sums reach the driver.  Each round raises the words per unit of weight by what
    the sources found full cannot take, until no further source is full.
    """
    cap, rate, full = F.col("source_size") * most_epochs, 0.0, -1
    total = sizes.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0] * share
    while True:
        over = cap < F.col("weight") * rate
        capped, taken, weight = sizes.agg(
            F.count_if(over), F.coalesce(F.sum(F.when(over, cap)), F.lit(0.0)), F.sum(F.when(~over, F.col("weight")))
        ).first()
        if capped == full or not weight:
            return sizes.withColumn("target", F.least(cap, F.col("weight") * rate).cast("double"))
        rate, full = (total - taken) / weight, capped


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.0, most_epochs: float = 2.0, seed: int = 0,
                key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """One row per document: key, size, source_size, target, taken and source.

    ``weights`` has one row per ``source``; a source without one weighs nothing.
    ``share`` is the size of the mix as a part of all words.  ``size`` counts the words of
    the text (NULL and empty: 0) and ``taken`` those that the mix takes, repeats
    counted: the whole text ``taken div size`` times, then its first ``taken % size`` words.  The
    words taken from a source add up to its rounded target.  Reruns agree; repeated
    rows stand next to each other.  Other columns of ``docs`` are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    place = F.xxhash64(F.lit(seed), F.col(key), F.col(text))
    rows = docs.select(
        F.col(key), F.size(words(F.col(text))).cast("long").alias("size"), F.col(source).alias("source"),
        _named(F.col(source)).alias("_source"), place.alias("_place"), F.shiftright(place, 64 - RANGE_BITS).alias("_range"),
    ).checkpoint()
    by_range = rows.groupBy("_source", "_range").agg(F.sum("size").alias("_words")).checkpoint()
    weighed = weights.select(_named(F.col("source")).alias("_source"), "weight")
    sizes = by_range.groupBy("_source").agg(F.sum("_words").alias("source_size")).join(weighed, "_source", "left")
    targets = word_targets(sizes.fillna(0.0, ["weight"]).checkpoint(), share, most_epochs).drop("weight")
    # A range's place in its source: at most 2**RANGE_BITS rows a source, whatever its size.
    earlier = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_range.select("_source", "_range", F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_start"))
    so_far = Window.partitionBy("_source", "_range").orderBy("_place", "size", key).rowsBetween(Window.unboundedPreceding, 0)
    before = F.col("_start") + F.col("_within") - F.col("size")
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.expr("cast(round(target) as bigint) div source_size")).otherwise(0)
    rest = budget - epochs * F.col("source_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - before))
    return (
        rows.withColumn("_within", F.sum("size").over(so_far))
        .join(starts.join(targets, "_source"), ["_source", "_range"])
        .select(key, "size", "source_size", "target", (epochs * F.col("size") + part).cast("long").alias("taken"), "source")
    )
