"""Stopped and resumed runs end with the same tables as uninterrupted ones."""

from __future__ import annotations

import datetime
import tempfile

from pyspark.sql import functions as F

from tests.conftest import bag
from tests.feeds import write_loads
from vaultline.operators.staging import ts_literal
from vaultline.plans import vault as vault_jobs
from vaultline.plans.common import link_of, tables
from vaultline.streaming import log_stream as ls

CUT = "2023-01-01 00:00:00"


class _Part:
    """The source tables with the log cut at a load time (what had arrived when the run stopped)."""

    def __init__(self, t, before=None):
        self._t = t
        self.group_log = t.group_log if before is None else t.group_log.where(F.col("load_dt") < ts_literal(before))

    def __getattr__(self, name):
        return getattr(self._t, name)


def _pairs(df):
    return bag([(r.hk_user_id, r.hk_group_id) for r in df.select("hk_user_id", "hk_group_id").collect()])


def test_refresh_resumes_without_duplicates(spark, sf_small):
    t = tables(spark, sf_small)
    root = tempfile.mkdtemp(prefix="refresh-")
    vault_jobs.vault_refresh_run(spark, _Part(t, CUT), root, loads_per_run=50)
    done_before = vault_jobs.RefreshState(spark, root).completed().count()
    report = vault_jobs.vault_refresh_run(spark, _Part(t), root, loads_per_run=50)
    state = vault_jobs.RefreshState(spark, root)
    assert 0 < done_before < state.completed().count() == t.group_log.select("load_dt").distinct().count()
    link = state.store.link()
    assert link.count() == link.select("hk_user_id", "hk_group_id").distinct().count()
    assert _pairs(link) == _pairs(link_of(t))
    assert report.count() == 10
    last = t.group_log.agg(F.max("load_dt")).first()[0]
    assert [r.load_dt for r in spark.read.parquet(state.staging_path).select("load_dt").distinct().collect()] == [last]


def test_stream_restarts_from_checkpoint(spark, sf_small):
    t = tables(spark, sf_small)
    loads = [r.load_dt for r in t.group_log.select("load_dt").distinct().orderBy("load_dt").collect()]
    feed = tempfile.mkdtemp(prefix="feed-")
    root = tempfile.mkdtemp(prefix="stream-")
    half = len(loads) // 2
    write_loads(t.group_log, feed, loads[:half], "a", 1_700_000_000)
    vs = ls.VaultStream(spark, root, t.h_users, t.h_groups)
    vs.run(ls.read_log_stream(spark, feed, loads_per_batch=200))
    first = vs.link.read().count()
    write_loads(t.group_log, feed, loads[half:], "b", 1_700_100_000)
    vs.run(ls.read_log_stream(spark, feed, loads_per_batch=200))
    link = vs.link.read()
    assert 0 < first < link.count() == link.select("hk_user_id", "hk_group_id").distinct().count()
    assert _pairs(link) == _pairs(link_of(t))


def test_load_in_two_parts_keeps_repeated_events(spark):
    # Made up for the test: the same event twice in one load, delivered in two parts, and again the next night.
    schema = ("group_id long, user_id long, user_id_from long, event string, datetime timestamp_ntz, "
              "load_dt timestamp_ntz, load_src string")
    at, night, next_night = (datetime.datetime(2023, 1, day) for day in (1, 2, 3))
    part = spark.createDataFrame([(1, 2, None, "add", at, night, "s3")], schema)
    again = spark.createDataFrame([(1, 2, None, "add", at, next_night, "s3")], schema)
    users = spark.createDataFrame([(2, 20)], "user_id long, hk_user_id long")
    groups = spark.createDataFrame([(1, 10)], "group_id long, hk_group_id long")
    stream = ls.VaultStream(spark, tempfile.mkdtemp(prefix="parts-"), users, groups)
    for number, batch in enumerate((part, part, again)):
        stream.step(batch, number)
    assert [r.load_dt for r in stream.satellite.read().collect()] == [night, night]


def test_stored_rows_stay_where_they_are(spark):
    # Made-up events: a batch is moved to the buckets of the stored link; the link is only read.
    schema = ("group_id long, user_id long, user_id_from long, event string, datetime timestamp_ntz, "
              "load_dt timestamp_ntz, load_src string")
    night = datetime.datetime(2023, 1, 2)
    batch = spark.createDataFrame([(1, 2, None, "add", night, night, "s3")], schema)
    hub = lambda name, key: spark.createDataFrame([(key, 10 * key)], f"{name}_id long, hk_{name}_id long")
    stream = ls.VaultStream(spark, tempfile.mkdtemp(prefix="buckets-"), hub("user", 2), hub("group", 1), buckets=3)
    for number in (0, 1, 1):
        stream.step(batch, number)
    # The repeated batch replaces itself; the load's other part keeps its copy of the event.
    assert (stream.link.read().count(), stream.satellite.read().count()) == (1, 2)
    for table in (stream.link, stream.satellite):
        plan = table.read().groupBy("hk_l_user_group_activity").count()._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan
