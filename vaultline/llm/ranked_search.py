"""Rank all documents for each query text: impact vectors in buckets by length, pruned by what a bucket can reach.

A document is a vector with one impact per query term that it holds; its score for a
query is the inner product with the query's term weights.  Documents are stored in
buckets by vector length and searched from the longest down (as in LEMP, Teflioudi et
al., 2015).  By Cauchy-Schwarz a query needs no bucket whose lengths cannot lift a
document above the query's k-th best score so far.  Inside a bucket, the query's largest
coordinates bound each document, and only the survivors are scored to the end.  Scores are exact integers.

Queries are taken in blocks of bounded size; a task holds one block and one batch of documents at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.llm.text import hash_words, pieces
from vaultline.session import work_dir

_CODE = np.arange(256)
# Terms are runs of letters, digits and characters beyond ASCII.
BREAKS = ~((_CODE >= 128) | ((_CODE >= 48) & (_CODE <= 57)) | ((_CODE >= 65) & (_CODE <= 90)) | ((_CODE >= 97) & (_CODE <= 122)))
BLOCK_CHARS, BLOCK_QUERIES = 400_000, 2_000  # about as much query text, and as many queries, as one block holds
FOCUS = 0.8  # part of a query's squared length that is scored before documents are given up
SLACK = 1 - 1e-9  # bounds are doubles, scores are integers


class QueryBlock:
    """Query texts as rows of term numbers, heaviest first, with the factor of each term."""

    def __init__(self, texts: list[str]):
        hashes, first, _ = hash_words(texts, lower=True, breaks=BREAKS)
        self.terms, number = np.unique(hashes, return_inverse=True)
        self.queries = [np.unique(number[a:b], return_counts=True) for a, b in zip(first, first[1:])]

    def weigh(self, holders: np.ndarray, docs: int) -> None:
        """Weigh the terms by how few of ``docs`` documents hold them; a term of weight 0 scores nothing."""
        self.weights = np.array([math.floor(1000 * math.log((2 * docs + 2) / (2 * df + 1))) for df in holders.tolist()], np.int64)
        self.lengths = np.zeros(len(self.queries))
        for i, (terms, times) in enumerate(self.queries):
            part = times**2 * self.weights[terms]
            order = np.argsort(-part, kind="stable")[:np.count_nonzero(part)]
            terms, times, part = terms[order], times[order], part[order]
            beyond = np.sqrt(np.maximum(part.sum() - np.cumsum(part), 0))  # length of the coordinates after each
            focus = int(np.searchsorted(np.cumsum(part), FOCUS * part.sum())) + 1
            self.queries[i] = terms, times * self.weights[terms], focus, beyond[min(focus, len(part)) - 1] if len(part) else 0.0
            self.lengths[i] = math.sqrt(part.sum())


def count_terms(docs: DataFrame, terms: np.ndarray, key: str, text: str) -> DataFrame:
    """Per document with a term: key, ``size`` (all its terms), and which of ``terms`` it holds how often."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for start, end in pieces(texts):
                hashes, first, _ = hash_words(texts[start:end], lower=True, breaks=BREAKS)
                at = np.searchsorted(known, hashes)
                hit = np.flatnonzero(known[np.minimum(at, len(known) - 1)] == hashes)
                doc = np.repeat(np.arange(end - start), np.diff(first))[hit]
                cell, uses = np.unique(doc * len(known) + at[hit], return_counts=True)
                bounds = pa.array(np.searchsorted(cell, np.arange(end - start + 1) * len(known)), pa.int32())
                lists = [pa.ListArray.from_arrays(bounds, pa.array(v, pa.int32())) for v in (cell % len(known), uses)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), pa.array(np.diff(first), pa.int64()), *lists],
                    ["key", "size", "terms", "uses"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(count, f"key {kind}, size long, terms array<int>, uses array<int>").where("size > 0")


def impact_vectors(counts: DataFrame, weights: np.ndarray, docs: int, size: int) -> DataFrame:
    """Documents as impacts of their terms: saturated uses, less in longer documents; ``bucket`` is the length's power of 2."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, uses = (batch.column(name).flatten().to_numpy() for name in ("terms", "uses"))
            per_doc = pc.list_value_length(batch.column("terms")).to_numpy()
            m = 75 + (25 * batch.column("size").to_numpy() * docs) // size
            uses = uses.astype(np.int64)
            impacts = (1_000_000_000 * uses) // (1000 * uses + 12 * np.repeat(m, per_doc))
            owner = np.repeat(np.arange(len(per_doc)), per_doc)
            length = np.sqrt(np.bincount(owner, weights[terms] * impacts.astype(float)**2, len(per_doc)))
            bounds = pa.array(np.concatenate(([0], np.cumsum(per_doc))), pa.int32())
            bucket = np.ceil(np.log2(np.maximum(length, 1))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.ListArray.from_arrays(bounds, pa.array(terms, pa.int32())),
                 pa.ListArray.from_arrays(bounds, pa.array(impacts, pa.int32())), pa.array(length), pa.array(bucket)],
                ["key", "terms", "impacts", "length", "bucket"])

    kind = counts.schema["key"].dataType.simpleString()
    schema = f"key {kind}, terms array<int>, impacts array<int>, length double, bucket int"
    return counts.mapInArrow(convert, schema).where("length > 0")


def search_batch(batch: pa.RecordBatch, block: QueryBlock, floor: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, rows and scores of the batch's documents that can be among its best ``k``; raises ``floor`` on the way."""
    lengths = batch.column("length").to_numpy()
    order = np.argsort(-lengths, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    terms, impacts = (batch.column(name).flatten().to_numpy() for name in ("terms", "impacts"))
    doc = np.repeat(place, pc.list_value_length(batch.column("terms")).to_numpy())
    by_term = np.lexsort((doc, terms))
    terms, doc, impacts = terms[by_term], doc[by_term], impacts[by_term].astype(np.int64)
    first = np.searchsorted(terms, np.arange(len(block.terms) + 1))
    lengths = lengths[order]
    for q, (wanted, factors, focus, beyond) in enumerate(block.queries):
        if not len(wanted):
            continue
        least = max(floor[q], 1)
        long_enough = int(np.searchsorted(-lengths, -least * SLACK / block.lengths[q], side="right"))
        if not long_enough:
            continue
        score = np.zeros(long_enough, np.int64)
        alive = None
        for i, (term, factor) in enumerate(zip(wanted, factors)):
            if i == focus:
                alive = score + beyond * lengths[:long_enough] >= least * SLACK
                if not alive.any():
                    break
            a, b = first[term], first[term + 1]
            b = a + np.searchsorted(doc[a:b], long_enough)
            at, gain = doc[a:b], impacts[a:b]
            if alive is not None:
                keep = alive[at]
                at, gain = at[keep], gain[keep]
            score[at] += factor * gain
        found = np.flatnonzero(score >= least if alive is None else alive & (score >= least))
        if len(found) > k:  # equal scores stay, their order depends on the key
            found = found[score[found] >= np.partition(score[found], -k)[-k]]
        if len(found) >= k:
            floor[q] = max(floor[q], score[found].min())
        if len(found):
            yield q, order[found], score[found]


def search_bucket(vectors: DataFrame, block: QueryBlock, floor: np.ndarray, k: int) -> DataFrame:
    """``query, score, key``: the best ``k`` documents of one bucket per query that reach ``floor``."""
    shared = vectors.sparkSession.sparkContext.broadcast((block, floor))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, least = shared.value
        least = least.copy()
        for batch in batches:
            for q, rows, scores in search_batch(batch, queries, least, k):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), q, np.int32)), pa.array(scores), batch.column("key").take(pa.array(rows))],
                    ["query", "score", "key"])

    kind = vectors.schema["key"].dataType.simpleString()
    return best_rows(vectors.mapInArrow(search, f"query int, score long, key {kind}"), k)


def best_rows(rows: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores per query, equal ones by key, with their ``rank``."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("key"))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search_block(docs: DataFrame, texts: list[str], k: int, folder: str, key: str, text: str) -> DataFrame | None:
    """``query, rank, key, score`` for the queries of one block, numbered as in ``texts``."""
    spark, block = docs.sparkSession, QueryBlock(texts)
    if not len(block.terms):
        return None
    count_terms(docs, block.terms, key, text).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    n_docs, size = counts.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    holders = np.zeros(len(block.terms), np.int64)
    for term, n in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # terms of one block
        holders[term] = n
    block.weigh(holders, n_docs)
    vectors = impact_vectors(counts, block.weights, n_docs, size)
    vectors.write.partitionBy("bucket").parquet(f"{folder}/vectors")
    stored = spark.read.schema(vectors.schema).parquet(f"{folder}/vectors")
    buckets = sorted((r.bucket for r in stored.select("bucket").distinct().collect()), reverse=True)  # powers of 2: below 64
    best, floor = None, np.zeros(len(texts), np.int64)
    for number, bucket in enumerate(buckets):
        if not (block.lengths * 2.0**bucket >= np.maximum(floor, 1) * SLACK).any():
            break
        found = search_bucket(stored.where(F.col("bucket") == bucket), block, floor, k).drop("rank")
        best_rows(found if best is None else best.drop("rank").unionByName(found), k).write.parquet(f"{folder}/best{number}")
        best = spark.read.parquet(f"{folder}/best{number}")
        for q, score in best.where(F.col("rank") == k).select("query", "score").collect():  # at most one row a query
            floor[q] = score
    return best


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 20, key: str = "doc_id", text: str = "text",
                   query_key: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` best documents of every query: query key, ``rank`` from 1, key and ``score``.

    Equal scores stand by ascending key, NULL last, and each row of ``docs`` counts by itself.  Only
    scores above 0 are listed.  Query rows with the same key (or none) are one query; repeated
    texts of it count once.  NULL and empty texts have no terms.  Terms are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "ranked_search")
    asked = queries.where(F.col(query_text).isNotNull()).groupBy(F.col(query_key).alias("id")).agg(
        F.array_join(F.array_sort(F.collect_set(query_text)), "\n").alias("text"))
    n, chars = asked.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    blocks = max(math.ceil(chars / BLOCK_CHARS), math.ceil(n / BLOCK_QUERIES), 1)
    kinds = (asked.schema["id"].dataType.simpleString(), docs.schema[key].dataType.simpleString())
    result = spark.createDataFrame([], f"{query_key} {kinds[0]}, rank int, {key} {kinds[1]}, score long")
    for number in range(blocks):
        block = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).orderBy("id").collect()
        found = search_block(docs, [r.text for r in block], k, f"{folder}/{number}", key, text)
        if found is not None:
            ids = spark.createDataFrame([(i, r.id) for i, r in enumerate(block)], f"query int, id {kinds[0]}")
            result = result.unionByName(found.join(ids, "query").select(
                F.col("id").alias(query_key), "rank", F.col("key").alias(key), "score"))
    return result
