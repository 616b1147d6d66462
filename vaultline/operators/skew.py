"""Skew-proof lookups: salted joins against small dimension tables.

One group may hold a third of all rows.  A join on ``group_id`` alone would
send all of its rows to one task.  A salted lookup spreads each key of the
large side over ``salts`` tasks by a hash of another, high-cardinality
column, and replicates each row of the small side once per salt, so the
hottest key costs no more than ``1/salts`` of its rows per task.  The small
side grows by the factor ``salts``, so this is meant for dimension tables
(hubs); joins between two large tables rely on adaptive execution's skew-join
splitting instead.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SALTS = 16


def salted_lookup(big: DataFrame, small: DataFrame, keys: list[str], spread_by: list[str], how: str = "inner",
                  salts: int = DEFAULT_SALTS) -> DataFrame:
    """Join ``big`` to ``small`` on ``keys``, spreading each key of ``big`` by a hash of ``spread_by``."""
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.lit(salts)).cast("int")
    b = big.withColumn("_salt", salt)
    s = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return b.join(s, keys + ["_salt"], how).drop("_salt")


# Largest side, in rows, that the jobs broadcast after counting it (small rows: ids, offsets, flags).
MAX_BROADCAST_ROWS = 2_000_000


# Rows of both sides together that one task of a join in parts takes.
ROWS_PER_PART = 500_000


def join_in_parts(a: DataFrame, b: DataFrame, key: str, rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """Join two large tables in as many parts as their rows need: a task's memory does not grow with the tables.

    Spark makes at least one task a core by itself, whatever their size; only when these would be too large, more are asked for.
    """
    parts = math.ceil((a.count() + b.count()) / rows_per_part)
    if parts > a.sparkSession.sparkContext.defaultParallelism:
        a, b = a.repartition(parts, key), b.repartition(parts, key)
    return a.join(b, key)


def counted_lookup(big: DataFrame, small: DataFrame, keys: list[str], spread_by: list[str], how: str = "inner",
                   max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` to ``small`` on ``keys`` where ``big`` lies, if ``small`` has at most ``max_rows`` rows; else salted."""
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), keys, how)
    return salted_lookup(big, small, keys, spread_by, how)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Checkpoint ``df``, count it, and mark it for broadcast only when it has at most ``max_rows`` rows.

    For sides whose size follows the input (one row per file or per split):
    below the bound the large side never moves; above it the join falls back
    to a shuffle join, planned adaptively.
    """
    fixed = df.checkpoint(eager=True)
    return F.broadcast(fixed) if fixed.count() <= max_rows else fixed
