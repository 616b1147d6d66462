"""Stable shard assignment by jump consistent hashing (Lamping and Veach, 2014).

A row's shard follows from its key and the number of shards alone; there is
no ring table to store.  Going from n to n + 1 shards moves one row in n + 1, and
only into the new shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.llm.numbering import number_within


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, 0 to ``shards - 1``, of each 64-bit key."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    active = np.arange(len(state))
    while len(active):
        s = state[active] * np.uint64(2862933555777941757) + np.uint64(1)
        state[active] = s
        ahead = np.floor((shard[active] + 1) * (2.0**31 / ((s >> np.uint64(33)).astype(np.float64) + 1)))
        go = ahead < shards
        active = active[go]
        shard[active] = ahead[go].astype(np.int64)
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Shard column for any key column; all NULL keys share one shard."""
    if shards < 1:
        raise ValueError("shards must be at least 1")

    @F.pandas_udf("int")
    def assign(h: pd.Series) -> pd.Series:
        return pd.Series(jump(h.to_numpy(np.int64).view(np.uint64), shards).astype(np.int32))

    return assign(F.xxhash64(key))


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, size, text_crc32, law, shard, slot and grown_shard.

    ``slot`` counts from 0 without gaps inside a shard and ``grown_shard`` is the
    shard with one shard more.  ``size`` is the text's UTF-8 bytes plus 1; NULL
    and empty text have size 1 and CRC 0.  Rows that repeat a key share its
    shard and get slots of their own.  Other columns of ``docs`` are not read.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key),
        (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col(key), shards).alias("shard"),
        shard_of(F.col(key), shards + 1).alias("grown_shard"),
    )
    numbered = number_within(rows, F.col("shard"), F.struct(F.col(key), F.col("text_crc32")))
    return numbered.select(key, "size", "text_crc32", "law", "shard", "slot", "grown_shard")
