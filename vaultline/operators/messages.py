"""Message activity per group: authors, daily activity and first messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_messages(dialogs: DataFrame, authors: DataFrame, messages: DataFrame) -> DataFrame:
    """(hk_group_id, hk_message_id, hk_user_id, message_ts) for messages present in all three tables.

    Repeated rows of each table count once.  A message in several groups
    appears once per group.
    """
    d = dialogs.select("hk_group_id", "hk_message_id").distinct()
    a = authors.select("hk_message_id", "hk_user_id").distinct()
    m = messages.select("hk_message_id", "message_ts").distinct()
    return d.join(m, "hk_message_id").join(a, "hk_message_id")


def daily_authors(gm: DataFrame) -> DataFrame:
    return gm.groupBy("hk_group_id", F.to_date("message_ts").alias("message_date")).agg(
        F.count_distinct("hk_user_id").alias("authors"), F.count_distinct("hk_message_id").alias("messages")
    )


def first_messages(gm: DataFrame) -> DataFrame:
    """Earliest message time per (group, author)."""
    return gm.groupBy("hk_group_id", "hk_user_id").agg(F.min("message_ts").alias("first_message_ts"))
