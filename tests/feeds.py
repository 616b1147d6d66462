"""Writes a log as a folder of nightly loads, one file per load, for the stream tests."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from vaultline.operators.staging import ts_literal


def write_loads(log, folder, loads, part, start):
    """One file per load under ``folder/part``, modification times in load order after ``start``."""
    path = os.path.join(folder, part)
    chosen = log.where(F.col("load_dt").isin([ts_literal(x) for x in loads]))
    (chosen.withColumn("load_id", F.date_format("load_dt", "yyyyMMdd_HHmmss"))
     .repartition("load_id").write.partitionBy("load_id").parquet(path))
    for i, d in enumerate(sorted(x for x in os.listdir(path) if x.startswith("load_id="))):
        for name in os.listdir(os.path.join(path, d)):
            os.utime(os.path.join(path, d, name), (start + i, start + i))
