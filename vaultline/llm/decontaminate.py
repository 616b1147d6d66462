"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Every window of ten words is represented by the smallest hash among its six
5-word grams.  Neighbouring windows mostly share that hash, so a text needs
about two fingerprints per seven words, yet any ten words that a document
shares with a benchmark item select the same fingerprint on both sides.  Joined
fingerprints are extended to the full window and compared word by word, so the
result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.llm.text import let
from vaultline.session import ensure_checkpoint_dir

WINDOW = 10
GRAM = 5
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def plain_words(text: Column) -> Column:
    """Words of ASCII letters and digits and of any character beyond ASCII, A-Z in lower case."""
    body = F.coalesce(text, F.lit(""))
    # lower() is much faster than translate(), but also changes letters beyond ASCII.
    lowered = F.when(F.octet_length(body) == F.length(body), F.lower(body)).otherwise(F.translate(body, UPPER, UPPER.lower()))
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _grams(w: Column) -> Column:
    """Hash of the 5-word gram at each word; near the text's end the gram is shorter."""
    return F.transform(w, lambda x, i: F.xxhash64(x, *[F.get(w, i + j) for j in range(1, GRAM)]))


def _entry(print_: Column, start: Column, length: int, context: Column) -> Column:
    return F.struct(print_.alias("print"), start.alias("start"), F.lit(length).alias("length"), context.alias("context"))


def _selected(w: Column, prints: list[int] | None) -> Column:
    """One entry per run of windows that select the same fingerprint, with all words of those windows.

    With ``prints``, runs whose fingerprint is not among them are left out.
    """

    def runs(least: Column) -> Column:
        begins = F.filter(F.sequence(F.lit(0), F.size(least) - 1),
                          lambda s: (s == 0) | (F.get(least, s) != F.get(least, s - 1)))
        wanted = lambda s: F.lit(True) if prints is None else F.get(least, s).isin(prints)
        entries = let(begins, lambda b: F.transform(b, lambda s, j: F.when(wanted(s), _entry(
            F.get(least, s), s, WINDOW, F.slice(w, s + 1, F.coalesce(F.get(b, j + 1), F.size(least)) - s + WINDOW - 1)))))
        return F.filter(entries, lambda e: e.isNotNull())

    least = let(_grams(w), lambda g: F.transform(
        F.sequence(F.lit(0), F.size(w) - WINDOW), lambda s: F.least(*[F.get(g, s + i) for i in range(WINDOW - GRAM + 1)])))
    return F.when(F.size(w) >= WINDOW, let(least, runs))


def _short(w: Column, length: int) -> Column:
    """One entry per run of ``length`` words, for items that are shorter than a window."""
    every = F.transform(F.sequence(F.lit(0), F.size(w) - length), lambda s: let(
        F.slice(w, s + 1, length), lambda c: _entry(F.xxhash64(c), s, length, c)))
    return F.when(F.size(w) >= length, every)


def item_windows(items: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """Distinct windows of the items: ``print, length, window, item``.  Items without words have none."""
    w = items.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"), plain_words(F.col(text)).alias("w"))
    n = F.size("w")
    starts = F.sequence(F.lit(1), F.greatest(n - WINDOW + 1, F.lit(1)))
    windows = w.where(n > 0).select("item", F.explode(let(F.col("w"), lambda x: F.transform(
        starts, lambda s: F.slice(x, s, WINDOW)))).alias("window"))
    return windows.select(
        F.when(F.size("window") < WINDOW, F.xxhash64("window")).otherwise(F.array_min(F.slice(_grams(F.col("window")), 1, WINDOW - GRAM + 1))).alias("print"),
        F.size("window").alias("length"), "window", "item",
    ).distinct()


def find_contamination(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                       item: str = "item_id", item_text: str = "text", broadcast_windows: int = 500_000,
                       filter_prints: int = 20_000) -> DataFrame:
    """One row per document: how many of its words lie in a window that some item has too.

    Columns: key, n_words, n_hit, n_items, items_sha256 (of the sorted, comma-joined
    item ids) and contaminated.  NULL and empty texts have no words and no hits;
    a NULL item id counts as the empty id.  Repeated rows each get a row; other
    columns are not read.

    The items' windows are counted before the join.  Up to
    ``broadcast_windows`` they are sent to every task and the documents never move;
    beyond that Spark shuffles the fingerprints.  Up to ``filter_prints`` distinct
    fingerprints of items also drop the documents' other fingerprints before the join.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    windows = item_windows(items, item, item_text).checkpoint()
    short = sorted(r[0] for r in windows.where(F.col("length") < WINDOW).select("length").distinct().collect())
    known = windows.groupBy("print", "length", "window").agg(F.sort_array(F.collect_set("item")).alias("items")).select(
        F.col("print").alias("_p"), F.col("length").alias("_l"), "window", "items")
    if windows.count() <= broadcast_windows:
        known = F.broadcast(known)

    prints_of = windows.where(F.col("length") == WINDOW).select("print").distinct()
    prints = [r[0] for r in prints_of.collect()] if prints_of.count() <= filter_prints else None

    row = F.monotonically_increasing_id()
    none = F.array().cast("array<struct<print:bigint,start:int,length:int,context:array<string>>>")

    def entries(w: Column) -> Column:
        # The first entry matches nothing; it carries the document through the join.
        lone = F.array(_entry(F.xxhash64(F.size(w), F.rand(7)), F.lit(-1), 0, F.array().cast("array<string>")))
        return F.concat(lone, *[F.coalesce(e, none) for e in (_selected(w, prints), *(_short(w, n) for n in short))])

    found = docs.select(row.alias("_row"), F.col(key).alias("_key"), let(plain_words(F.col(text)), lambda w: F.struct(
        F.size(w).alias("n"), entries(w).alias("entries"))).alias("_d"))
    found = found.select("_row", "_key", F.col("_d.n").alias("_n"), F.inline("_d.entries"))
    at = F.filter(F.sequence(F.lit(0), F.greatest(F.size("context") - F.col("length"), F.lit(0))),
                  lambda j: F.slice(F.col("context"), j + 1, F.col("length")) == F.col("window"))
    hits = (
        found.join(known, (F.col("print") == F.col("_p")) & (F.col("length") == F.col("_l")), "left")
        .where((F.col("start") < 0) | F.col("window").isNotNull())
        .withColumn("_at", F.when(F.col("start") >= 0, at))
        .where((F.col("start") < 0) | (F.size("_at") > 0))
        .withColumn("_hit", F.flatten(F.transform("_at", lambda j: F.sequence(
            F.col("start") + j, F.col("start") + j + F.col("length") - 1))))
    )
    per_doc = hits.groupBy("_row").agg(
        F.first("_key").alias("_key"), F.max("_n").alias("n_words"),
        F.collect_set("_hit").alias("_hits"), F.collect_set("items").alias("_items"),
    )
    ids = F.sort_array(F.array_distinct(F.flatten("_items")))
    return per_doc.select(
        F.col("_key").alias(key), F.col("n_words").cast("long").alias("n_words"),
        F.size(F.array_distinct(F.flatten("_hits"))).cast("long").alias("n_hit"),
        F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ",").cast("binary"), 256).alias("items_sha256"),
    ).withColumn("contaminated", F.col("n_hit") > 0)
