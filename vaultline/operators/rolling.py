"""Distinct authors per group over the last days, from one stored sketch per group and day.

A load adds the sketches of its own messages and never reads earlier ones.  Sketches of
one group and day merge, and an author who is counted twice changes nothing, so
repeated rows, repeated loads and late messages are all safe.  An estimate merges the stored
days that it covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.operators.messages import group_messages
from vaultline.sources.runs import RunStore, StoredTable

PRECISION = 13  # log2 of a sketch's registers: a relative standard error of about 1.2%, and exact for small groups


def author_store(spark: SparkSession, root: str) -> RunStore:
    return RunStore(spark, root, {"days": StoredTable("hk_group_id bigint, message_date date, authors binary")})


def add_messages(store: RunStore, load: str, dialogs: DataFrame, authors: DataFrame, messages: DataFrame) -> None:
    """Store one load's authors per group and day; a load that is recorded already changes nothing."""
    if load in {r.run for r in store.recorded()}:
        return
    sent = group_messages(dialogs, authors, messages)
    store.write(load, "days", sent.groupBy("hk_group_id", F.to_date("message_ts").alias("message_date")).agg(
        F.hll_sketch_agg("hk_user_id", PRECISION).alias("authors")))
    store.record(load, ["days"])


def rolling_authors(store: RunStore, days: int = 30) -> DataFrame:
    """``hk_group_id, message_date, authors_estimate``: authors in the ``days`` days up to each day with messages."""
    merged = store.read("days").groupBy("hk_group_id", "message_date").agg(F.hll_union_agg("authors").alias("authors"))
    # One row per day: a group has at most `days` rows in a frame and some hundreds a year, whatever its messages.
    recent = Window.partitionBy("hk_group_id").orderBy(F.unix_date("message_date")).rangeBetween(1 - days, 0)
    estimate = F.hll_sketch_estimate(F.hll_union_agg("authors").over(recent))
    return merged.select("hk_group_id", "message_date", estimate.cast("double").alias("authors_estimate"))
