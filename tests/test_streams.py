"""Log streams on small tables: hourly counts with late rows set aside, and deduplication across restarts."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tests.conftest import bag
from tests.feeds import write_loads
from vaultline.operators.staging import clean_events, ts_literal
from vaultline.plans.common import tables
from vaultline.plans.staging import lateness_days
from vaultline.streaming import log_stream as ls


def _feed(log, loads, parts):
    feed = tempfile.mkdtemp(prefix="feed-")
    step = len(loads) // len(parts) + 1
    for i, name in enumerate(parts):
        write_loads(log, feed, loads[i * step:(i + 1) * step], name, 1_700_000_000 + 100_000 * i)
    return feed


def test_hourly_counts_and_late_rows(spark, sf_small):
    t = tables(spark, sf_small)
    loads = [r.load_dt for r in t.group_log.select("load_dt").distinct().orderBy("load_dt").collect()]
    # Made up for the test: the first load also brings an event dated far in the future.
    wrong = t.group_log.where((F.col("load_dt") == ts_literal(loads[0])) & (F.col("event") == "add")).limit(1)
    log = t.group_log.unionByName(wrong.withColumn("datetime", ts_literal("2099-01-01 10:30:00"))).cache()
    feed = _feed(log, loads, ["a"])
    root = tempfile.mkdtemp()
    counts, dropped = ls.hourly_activity_stream(spark, ls.read_log_stream(spark, feed, 100), root)
    rows = clean_events(log).where(
        F.col("group_id").isNotNull() & F.col("user_id").isNotNull() & F.col("datetime").isNotNull()
        & F.col("event").isNotNull()).withColumn("late", lateness_days() > 2)
    want = (rows.where(~F.col("late")).groupBy("group_id", F.date_trunc("hour", "datetime").alias("h"))
            .agg(F.count(F.lit(1)), F.count_if(F.col("event") == "add"), F.count_if(F.col("event") == "leave")))
    got = counts.select("group_id", "window_start", "events", "adds", "leaves")
    assert bag([tuple(r) for r in got.collect()]) == bag([tuple(r) for r in want.collect()])
    assert dropped.count() == rows.where("late").count()
    assert counts.where(F.expr("window_end != window_start + INTERVAL 1 HOUR")).count() == 0
    closed = spark.read.parquet(f"{root}/hourly").where("final")
    assert closed.count() == closed.select("group_id", "window_start").distinct().count() > 0
    assert closed.select("batch_id").distinct().count() > 1 and closed.where("window_start > '2098-01-01'").count() == 0


def test_dedup_restart_neither_repeats_nor_loses(spark, sf_small):
    t = tables(spark, sf_small)
    loads = [r.load_dt for r in t.group_log.select("load_dt").distinct().orderBy("load_dt").collect()]
    feed = tempfile.mkdtemp(prefix="feed-")
    root = tempfile.mkdtemp(prefix="dedup-")
    half = len(loads) // 2
    write_loads(t.group_log, feed, loads[:half], "a", 1_700_000_000)
    ls.dedup_stream(spark, ls.read_log_stream(spark, feed, 100), root)
    write_loads(t.group_log, feed, loads[half:], "b", 1_700_100_000)
    out = ls.dedup_stream(spark, ls.read_log_stream(spark, feed, 100), root)
    log = clean_events(t.group_log)
    timed = log.where(F.col("datetime").isNotNull()).groupBy("group_id", "user_id", "user_id_from", "event",
                                                             "datetime").agg(F.min("load_dt"))
    untimed = log.where(F.col("datetime").isNull()).select(
        "group_id", "user_id", "user_id_from", "event", "datetime", "load_dt").distinct()
    want = bag([tuple(r) for r in timed.collect()] + [tuple(r) for r in untimed.collect()])
    assert bag([tuple(r) for r in out.collect()]) == want
