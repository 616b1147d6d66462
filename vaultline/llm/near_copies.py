"""Similarity join on word shingles: a forest of MinHash tries, then exact verification.

Each distinct text has one label per tree: its least shingle hashes under several
orders, one after another, so that sorted labels form a trie and similar texts
share long prefixes.  Texts that share a prefix are candidates.  Its length adapts
to the trie: the longest prefix is the longest with which a pair at the threshold
is expected to meet in some tree with the target recall, and it is shortened
further where few texts share it.  Candidates are then compared by their full
shingle sets.

Copies of one text are compared once.  Crowded groups are cut into blocks of
bounded size along the sorted labels, and only blocks that share a prefix are compared.
Verification returns counts and spanning edges, never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm.numbering import number_within
from vaultline.llm.text import hash_words, mix, pieces
from vaultline.operators.graphs import connected_components
from vaultline.session import ensure_checkpoint_dir

SHINGLE = 5
BLOCK_SHINGLES = 1_000_000
BLOCK_TEXTS = 1_000
FEW = 8  # a prefix shared by this many texts at most need not be at its longest


def prefix_depth(trees: int, threshold: float, recall: float, longest: int = 8) -> int:
    """The longest signature prefix that still finds a pair at ``threshold`` with probability ``recall``."""
    for depth in range(longest, 0, -1):
        if 1 - (1 - threshold**depth) ** trees >= recall:
            return depth
    raise ValueError("too few trees for this recall")


def shingles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all 5-word shingles and, per text, how many; a shorter text is one shingle."""
    words, bounds, _ = hash_words(texts)
    sizes = np.diff(bounds)
    counts = np.where(sizes > 0, np.maximum(sizes - SHINGLE + 1, 1), 0)
    padded = np.concatenate((words, np.zeros(SHINGLE, np.uint64)))
    at = np.repeat(bounds[:-1] - np.concatenate(([0], np.cumsum(counts)[:-1])), counts) + np.arange(counts.sum())
    ends = np.repeat(bounds[1:], counts)
    out = np.zeros(len(at), np.uint64)
    for i in range(SHINGLE):
        out = out * np.uint64(0x9E3779B97F4A7C15) + np.where(at + i < ends, padded[at + i], np.uint64(i + 1))
    return mix(out), counts


def _sign(trees: int, depth: int, seed: int):
    bits = np.uint64(64 // depth)  # of each hash in a label
    draw = np.random.default_rng(seed)
    masks = draw.integers(0, 2**63, trees * depth, dtype=np.uint64)
    odds = draw.integers(0, 2**63, trees * depth, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low, high in pieces(batch["text"], 2_000_000):
                part = batch.iloc[low:high]
                hashes, counts = shingles(part["text"].tolist())
                full = counts > 0
                starts = (np.cumsum(counts) - counts)[full]
                labels = np.zeros((full.sum(), trees), np.uint64)
                for i in range(trees * depth if len(starts) else 0):
                    least = np.minimum.reduceat((hashes ^ masks[i]) * odds[i], starts)
                    labels[:, i // depth] |= mix(least) >> (np.uint64(64) - bits) << bits * np.uint64(depth - 1 - i % depth)
                signed = iter(labels.view(np.int64))
                labels = [next(signed) if has else None for has in full]
                yield pd.DataFrame({"row": part["row"], "key": part["key"], "digest": part["digest"], "size": counts, "labels": labels})

    return sign


def _link(threshold: float):
    """Compare the texts of one block, or of two blocks with each other."""

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("class").sort_values("class")
        hashes, counts = shingles(group["text"].tolist())
        owner = np.repeat(np.arange(len(group)), counts)
        kinds, index = np.unique(hashes, return_inverse=True)
        pairs = np.unique(index * len(group) + owner)  # each text's set
        index, owner = pairs // len(group), pairs % len(group)
        sizes = np.bincount(owner, minlength=len(group))
        shared = np.bincount(index, minlength=len(kinds))[index] > 1
        kept, index = np.unique(index[shared], return_inverse=True)
        owner = owner[shared]
        common = np.zeros((len(group), len(group)), np.float32)
        width = max(1, 8_000_000 // len(group))
        for low in range(0, len(kept), width):
            inside = (index >= low) & (index < low + width)
            block = np.zeros((len(group), min(width, len(kept) - low)), np.float32)
            block[owner[inside], index[inside] - low] = 1
            common += block @ block.T
        near = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-4
        np.fill_diagonal(near, False)
        block = group["block"].to_numpy()
        if group["left"].iloc[0] != group["right"].iloc[0]:
            near &= block[:, None] != block[None, :]
        root = np.arange(len(group), dtype=np.int32)
        while True:  # the smallest class that each text is connected to
            least = np.minimum(root, np.where(near, root[None, :], np.int32(len(group))).min(axis=1))
            if (least == root).all():
                break
            root = least
        names = group["class"].to_numpy()
        return pd.DataFrame({"class": names, "root": names[root], "links": near @ group["copies"].to_numpy(np.int64)})

    return link


def _shared_prefixes(classes: DataFrame, depth: int) -> DataFrame:
    """``class, node, least``: the trie nodes in which a text meets others, and the smallest class there."""
    labels = classes.select("class", F.posexplode("labels").alias("tree", "label"))

    def meet(rows: DataFrame, length: int) -> DataFrame:
        node = F.xxhash64("tree", F.lit(length), F.shiftright("label", 64 // depth * (depth - length)))
        rows = rows.select("class", "tree", "label", node.alias("node"))
        return rows.join(rows.groupBy("node").agg(F.min("class").alias("least"), F.count("*").alias("n")).where("n > 1"), "node")

    if depth == 1:
        return meet(labels, 1).select("class", "node", "least").checkpoint()
    short = meet(labels, depth - 1).checkpoint()
    crowded = meet(short.where(F.col("n") > FEW), depth)
    return short.where(F.col("n") <= FEW).unionByName(crowded).select("class", "node", "least").checkpoint()


def _blocks(members: DataFrame, shared: DataFrame) -> DataFrame:
    """Add ``block`` and ``pairs``, the pairs of blocks in which a text is compared, to the members of tries.

    A trie of bounded size is one block.  Others are cut along their sorted labels, texts of
    similar length together, so that no block has more than ``BLOCK_TEXTS`` texts or,
    unless it is a single text, ``BLOCK_SHINGLES`` shingles.
    """
    sizes = members.groupBy("trie").agg(((F.count("*") > BLOCK_TEXTS) | (F.sum("size") > BLOCK_SHINGLES)).alias("large"))
    members = members.join(sizes, "trie").checkpoint()
    whole = members.where("not large").withColumns({
        "block": F.lit(0).cast("long"), "pairs": F.array(F.struct(F.lit(0).cast("long").alias("left"), F.lit(0).cast("long").alias("right")))})

    doubling = F.floor(F.log2("size")).cast("int")
    ordered = members.where("large").select("trie", "class", doubling.alias("doubling"), "label").repartitionByRange(
        "trie", "doubling", "label", "class")
    numbered = number_within(ordered, F.struct("trie", "doubling"), F.struct("label", "class"))
    fit = F.greatest(F.lit(1), F.least(F.lit(BLOCK_TEXTS), F.floor(BLOCK_SHINGLES / F.pow(F.lit(2.0), F.col("doubling") + 1))))
    block = F.shiftleft(F.col("doubling").cast("long"), 48) + F.floor(F.col("slot") / fit)
    placed = numbered.select("trie", "class", block.cast("long").alias("block")).checkpoint()
    held = shared.join(placed, "class").select("trie", "node", "block").distinct()
    met = held.withColumnRenamed("block", "left").join(held.withColumnRenamed("block", "right"), ["trie", "node"])
    met = met.where(F.col("left") <= F.col("right")).select("trie", "left", "right").distinct()
    pairs = met.select("trie", F.explode(F.array_distinct(F.array("left", "right"))).alias("block"), F.struct("left", "right").alias("pair"))
    pairs = pairs.groupBy("trie", "block").agg(F.collect_list("pair").alias("pairs"))
    cut = members.where("large").join(placed.drop("trie"), "class").join(pairs, ["trie", "block"])
    return whole.unionByName(cut).drop("large", "label")


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.8, trees: int = 16,
                recall: float = 0.999, seed: int = 9) -> DataFrame:
    """One row per document: key, ``class_id``, ``n_links``, ``keep`` and ``digest`` (of its text).

    Two texts are linked when their sets of 5-word shingles have a Jaccard
    similarity of at least ``threshold``.  ``n_links`` is the number of documents
    linked to this one, copies included.  ``class_id`` is the smallest key among
    all documents connected by links, and ``keep`` is true for one document of
    each class, one with that key.  NULL texts and texts without words have no
    links and stay.  Repeated rows are copies.  Other columns are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    kind = dict(docs.select(F.col(key).alias("key")).dtypes)["key"]
    depth = prefix_depth(trees, threshold, recall)
    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"),
                         F.md5(F.col(text).cast("binary")).alias("digest"), F.col(text).alias("text"))
    signed = source.mapInPandas(
        _sign(trees, depth, seed), f"row long, key {kind}, digest string, size long, labels array<long>").checkpoint()
    # Texts without words are classes of their own.
    own = F.when(F.col("size") > 0, F.col("digest")).otherwise(F.col("row").cast("string")).alias("own")
    first = F.min(F.struct(F.col("key").isNull().alias("n"), "key", "row"))  # a NULL key only where there is no other
    classes = signed.groupBy(own).agg(
        first.alias("first"), F.count("*").alias("copies"), F.max("size").alias("size"), F.first("labels").alias("labels"),
    ).select("own", F.col("first.row").alias("class"), F.col("first.key").alias("key"), "copies", "size", "labels").checkpoint()

    shared = _shared_prefixes(classes, depth)
    edges = shared.where("class <> least").select(F.col("class").alias("a"), F.col("least").alias("b"))
    candidates = connected_components(edges.distinct()).select(F.col("node").alias("class"), F.col("component_id").alias("trie"))
    members = candidates.join(classes.withColumn("label", F.get("labels", F.lit(0))).drop("labels"), "class")
    bodies = source.select(F.col("key").alias("_key"), F.col("digest").alias("_digest"), "text")
    texts = _blocks(members, shared).join(bodies, (F.col("own") == F.col("_digest")) & F.col("key").eqNullSafe(F.col("_key")))
    compared = texts.withColumn("pair", F.explode("pairs")).select("trie", "pair.left", "pair.right", "block", "class", "copies", "text")
    links = compared.groupBy("trie", "left", "right").applyInPandas(_link(threshold), "class long, root long, links long").checkpoint()
    groups = connected_components(links.select(F.col("class").alias("a"), F.col("root").alias("b")).where("a <> b"))

    linked = classes.select("own", "class", "key", "copies").join(
        links.groupBy("class").agg(F.sum("links").alias("links")), "class", "left").join(
        groups.select(F.col("node").alias("class"), F.col("component_id").alias("group")), "class", "left",
    ).withColumn("group", F.coalesce("group", "class"))
    chosen = linked.groupBy("group").agg(F.min(F.struct(F.col("key").isNull().alias("n"), "key", "class")).alias("c"))
    verdict = linked.join(chosen, "group").select(
        "own", F.col("c.key").alias("class_id"), F.col("c.class").alias("kept_row"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return signed.select("row", "key", "digest", own).join(verdict, "own").select(
        F.col("key").alias(key), "class_id", "n_links", (F.col("row") == F.col("kept_row")).alias("keep"), "digest")


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each class of near copies, all columns kept."""
    found = near_copies(docs, key, text, **options)
    kept = found.where("keep").select(F.col(key).alias("_kept_key"), F.col("digest").alias("_kept_digest"))
    same = docs[key].eqNullSafe(F.col("_kept_key")) & F.md5(docs[text].cast("binary")).eqNullSafe(F.col("_kept_digest"))
    repeated = found.groupBy(key, "digest").agg(F.count("*").alias("n"), F.max("keep").alias("keep")).where("keep and n > 1")
    if repeated.isEmpty():
        return docs.join(kept, same, "left_semi")
    # Rows that repeat both key and text cannot be told apart by them; one of each is taken.  Those without words all stay.
    own = F.when(F.col(text).rlike(r"[^\x20\x09-\x0D]"), F.lit(None)).otherwise(F.monotonically_increasing_id())
    return docs.join(kept.distinct(), same, "left_semi").withColumn("_own", own).dropDuplicates([key, text, "_own"]).drop("_own")
