"""The corpus operators applied to a folder of tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.captures import CaptureArchive
from vaultline.llm.decontaminate import find_contamination
from vaultline.llm.language import learn_profiles, predict_language
from vaultline.llm.language_model import score_texts
from vaultline.llm.mixing import cycle_weights, mix_sources
from vaultline.llm.near_copies import near_copies
from vaultline.llm.packing import pack_by_length
from vaultline.llm.quality import quality_verdicts
from vaultline.llm.ranked_search import rank_documents
from vaultline.llm.sharding import assign_shards
from vaultline.llm.spelling import count_words, group_variants, thin_out
from vaultline.llm.surrogates import replace_entities
from vaultline.llm.text import text_fold, words
from vaultline.llm.toxicity import fit_toxicity
from vaultline.session import work_dir
from vaultline.sources.tables import SourceTables

SHARDS = 16


def surrogate_secret(spark: SparkSession) -> str:
    """The key of all surrogates, from the setting ``spark.vaultline.surrogateKey``."""
    return spark.conf.get("spark.vaultline.surrogateKey", "vaultline")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels; ``held_out`` marks the rest."""
    t = SourceTables(spark, tables_dir)
    docs, held_out = t.table("documents"), text_fold(F.col("doc_id"), 3) == 1
    model = fit_toxicity(docs, t.table("labels").where(~held_out))
    return model.score(docs).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def host_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of every document and whether its own rules and its host's record let it stay."""
    return quality_verdicts(SourceTables(spark, tables_dir).table("documents"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document also stands in the benchmark."""
    t = SourceTables(spark, tables_dir)
    return find_contamination(t.table("documents"), t.table("benchmark"))


def web_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC files, then find every page again through the capture index."""
    pages = SourceTables(spark, tables_dir).table("pages")
    archive = CaptureArchive.write(pages, work_dir(spark, "captures"))
    return archive.lookup(pages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key")


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of them; ``held_out`` marks the rest."""
    docs, held_out = SourceTables(spark, tables_dir).table("documents"), text_fold(F.col("doc_id"), 5) == 0
    predicted = predict_language(docs, learn_profiles(docs.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of every document under a language model learned from four fifths of them."""
    return score_texts(SourceTables(spark, tables_dir).table("documents"), text_fold(F.col("doc_id"), 5) == 1)


def length_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training batches of documents of similar length, in words."""
    return pack_by_length(SourceTables(spark, tables_dir).table("documents"), F.size(words(F.col("text"))))


def shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and place of every document, and its shard if there were one more."""
    return assign_shards(SourceTables(spark, tables_dir).table("documents"), SHARDS)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near copies of every document and how many documents it is linked to."""
    return near_copies(SourceTables(spark, tables_dir).table("documents")).drop("digest")


def surrogate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text with personal data replaced by surrogates."""
    changed = replace_entities(F.col("text"), surrogate_secret(spark)).alias("changed")
    return SourceTables(spark, tables_dir).table("documents").select("doc_id", changed).select("doc_id", "changed.*")


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that best match each benchmark item's terms."""
    t = SourceTables(spark, tables_dir)
    return rank_documents(t.table("documents"), t.table("benchmark"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A mix of 1.5 times all words, its sources weighted 3, 1 and 2 in turn, none taken more than twice."""
    docs = SourceTables(spark, tables_dir).table("documents")
    return mix_sources(docs, cycle_weights(docs, [3, 1, 2]), share=1.5)


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of seven letters or more with the frequent word each is a variant of, after misspelling one use in 31."""
    docs = SourceTables(spark, tables_dir).table("documents")
    return group_variants(count_words(docs, min_length=7, min_count=2, alter=partial(thin_out, every=31)))
