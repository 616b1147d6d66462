"""Prepare a training corpus: drop toxic documents, near copies and benchmark passages, replace personal data, batch.

Each stage takes ``(spark, docs, tables_dir)``.  ``run`` writes every stage's result
as Parquet and hands the stored rows to the next.  A run that is given a folder can be
repeated after a failure: it goes on behind the last stage that was finished there.

NULL and empty texts pass every stage and are packed with length 0.  Rows that repeat
both id and text are near copies of each other.  An empty table gives an empty result.
Further columns of the documents are kept up to the last stage.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.decontaminate import find_contamination
from vaultline.llm.jobs import surrogate_secret
from vaultline.llm.near_copies import drop_near_copies
from vaultline.llm.packing import pack_by_length
from vaultline.llm.surrogates import pseudonymise
from vaultline.llm.text import words
from vaultline.llm.toxicity import fit_toxicity
from vaultline.session import is_missing_path, work_dir
from vaultline.sources.tables import SourceTables


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that the toxicity model, learned from all labels, does not reject."""
    model = fit_toxicity(docs, SourceTables(spark, tables_dir).table("labels"))
    whole = docs.select(F.struct("*").alias("doc"), F.col("text").alias("text"))
    return model.score(whole, key="doc").where("predicted = 0").select("doc.*")


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return drop_near_copies(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that share ten words in a row with a benchmark item.  Rows with equal ids share their fate."""
    found = find_contamination(docs, SourceTables(spark, tables_dir).table("benchmark"))
    bad = found.where("contaminated").select(F.col("doc_id").alias("_bad_id")).distinct()
    return docs.join(bad, docs["doc_id"].eqNullSafe(F.col("_bad_id")), "left_anti")


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in every text by surrogates and restate its length."""
    return pseudonymise(docs, surrogate_secret(spark)).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Assign every document to a training batch of similar lengths."""
    return pack_by_length(docs, F.size(words(F.col("text"))))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_copies),
    ("decontamination", drop_contaminated),
    ("personal data", replace_personal_data),
    ("packing", pack),
]


def _finished(spark: SparkSession, record: str) -> str | None:
    """Where a finished stage's rows lie, or None if no attempt at it was finished."""
    try:
        row = spark.read.schema("path string").json(record).first()
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return None
    return row and row["path"]


def run(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """All stages over the documents of ``tables_dir``; the result is the batches of the documents that remain.

    ``folder`` (by default a new one) holds the stages' rows and, once a stage is finished, a
    record of where they lie.  The texts to train on are those of the last stage but one: ``stage_rows``.
    """
    folder = folder or work_dir(spark, "corpus")
    docs = SourceTables(spark, tables_dir).table("documents")
    for number, (_, stage) in enumerate(STAGES):
        record = f"{folder}/{number}-finished"
        path = _finished(spark, record)
        if path is None:
            path = f"{folder}/{number}-{uuid.uuid4().hex}"  # an attempt that failed leaves its rows unread
            stage(spark, docs, tables_dir).write.parquet(path)
            spark.createDataFrame([(path,)], "path string").coalesce(1).write.mode("append").json(record)
        docs = spark.read.parquet(path)
    return docs


def stage_rows(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The rows that stage ``name`` left in the folder of a run, such as the cleaned texts of "personal data"."""
    path = _finished(spark, f"{folder}/{[n for n, _ in STAGES].index(name)}-finished")
    if path is None:
        raise ValueError(f"stage {name!r} is not finished in {folder}")
    return spark.read.parquet(path)
