"""Host-level quality rules: a host's documents stand or fall with its shrunken failure rate.

Each document is held against its own rules first.  The share of failing
documents is then summed per host and shrunk towards the corpus by a beta prior
fitted to all hosts, so a host with two documents is not condemned by one.  A host is condemned if its
rate is far above the corpus rate and chance does not explain it.
The host's verdict is joined back to its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.llm.text import let, words
from vaultline.session import ensure_checkpoint_dir

SYMBOLS = "#*$%&|<>"


def _repeated_by_sort(h: Column) -> Column:
    """Positions of the values that ``h`` holds twice or more, by sorting values with their positions."""
    same = lambda s, x, j: F.coalesce(F.get(s, j)["h"] == x["h"], F.lit(False))
    return let(F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at")))), lambda s: F.transform(
        F.filter(s, lambda x, j: same(s, x, j - 1) | same(s, x, j + 1)), lambda x: x["at"]))


def repeated_words(w: Column) -> Column:
    """How many of the words lie in a 3-word window that the text has twice or more."""
    windows = F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))

    def positions(h: Column) -> Column:
        twice = let(F.sort_array(h), lambda s: F.array_distinct(F.filter(s, lambda x, j: F.coalesce(F.get(s, j - 1) == x, F.lit(False)))))
        # Most texts repeat few windows; looking those up in a short list is cheaper than the second sort.
        return let(twice, lambda t: F.when(F.size(t) == 0, F.array().cast("array<int>")).when(
            F.size(t) <= 20, F.filter(F.transform(h, lambda x, i: F.when(F.array_contains(t, x), i)), lambda i: i.isNotNull())
        ).otherwise(F.sort_array(_repeated_by_sort(h))))

    # Windows overlap: each adds as many words as lie before the next repeated window, three at most.
    covered = let(let(windows, positions), lambda p: F.aggregate(
        F.transform(p, lambda at, j: F.least(F.lit(3), F.get(p, j + 1) - at)), F.lit(0), lambda a, x: a + x))
    return F.when(F.size(w) < 4, 0).otherwise(covered)


def rule_features(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """Per document: its key, host and the counts that the rules use."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: F.trim(x, F.lit(" \t\x0b\x0c\r")) != "")
    rows = docs.select(
        F.col(key),
        F.col(host).cast("string").alias("_host"),
        F.regexp_count(body, F.lit("[" + SYMBOLS + "]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        let(words(body), lambda w: F.struct(
            F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("chars"), repeated_words(w).alias("r"))).alias("_w"),
    )
    return rows.select(
        key, "_host", F.col("_w.n").cast("long").alias("n_words"), F.col("_w.chars").cast("long").alias("word_chars"),
        "n_symbols", "n_dup_lines", F.col("_w.r").cast("long").alias("n_repeat_words"),
    )


def judge_hosts(failures: DataFrame) -> DataFrame:
    """``host_failure_rate``, shrunken, and ``host_odds_ratio`` per host from rows ``_host, n, bad``.

    The beta prior's mean is the corpus rate; its weight comes from how far the
    hosts' rates spread beyond what chance alone would give.  The odds ratio compares
    the lowest rate that the host may well have (two standard deviations below its
    shrunken rate) with the corpus rate.
    """
    total = failures.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.count("*").alias("hosts"), F.sum(F.pow("n", F.lit(2))).alias("squares")).first()
    n, hosts = total["n"] or 1, total["hosts"] or 1
    mean = min(max((total["bad"] or 0) / n, 1e-6), 1 - 1e-6)
    spread = failures.agg(F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - mean, 2)).alias("s")).first()["s"] or 0.0
    between = (spread - (hosts - 1) * mean * (1 - mean)) / max(n - (total["squares"] or 0) / n, 1e-9) if hosts > 1 else 0.0
    weight = min(max(mean * (1 - mean) / between - 1, 1.0), 1e4) if between > 0 else 1e4
    rate = (F.col("bad") + weight * mean) / (F.col("n") + weight)
    low = F.greatest(rate - 2 * F.sqrt(rate * (1 - rate) / (F.col("n") + weight + 1)), F.lit(0.0))
    return failures.select("_host", rate.alias("host_failure_rate"), (low / (1 - low) / (mean / (1 - mean))).alias("host_odds_ratio"))


def quality_verdicts(
    docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source",
    min_words: int = 50, max_repeat_percent: int = 50, max_symbols_per_word: float = 0.1, max_host_odds: float = 2.0,
) -> DataFrame:
    """One row per document with its counts, ``base_failed``, ``kept``, ``host_failure_rate`` and ``host_odds_ratio``.

    A document is kept if it breaks no rule of its own (too few words, too many
    repeated words, too many symbols) and its host is not condemned: the odds that
    one of the host's documents fails are, beyond chance, at most ``max_host_odds`` times
    those of the whole corpus.  NULL and empty texts have no words and fail.
    Documents without a host are judged as one host.  Repeated rows each get a
    row; other columns are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    base = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    judged = (
        rule_features(docs, key, text, host)
        .withColumn("base_failed", base)
        .withColumn("_bad", base | (F.col("n_symbols") > max_symbols_per_word * F.col("n_words")))
        .withColumn("_host", F.coalesce("_host", F.lit("")))
        .checkpoint()  # a few numbers per document, used for the rates and for the verdicts
    )
    hosts = judge_hosts(judged.groupBy("_host").agg(F.count("*").alias("n"), F.sum(F.col("_bad").cast("long")).alias("bad")))
    return judged.join(hosts, "_host").select(
        key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("_bad") & (F.col("host_odds_ratio") <= max_host_odds)).alias("kept"), "host_failure_rate", "host_odds_ratio",
    )
