"""Link and satellite stay where they are stored when a new delivery is loaded."""

from __future__ import annotations

import datetime as dt
import re
import tempfile

import pytest
from pyspark.sql import DataFrame

from tests.conftest import bag
from vaultline.operators import replay, vault
from vaultline.plans.common import RUN_TIME, staging_of, tables
from vaultline.sources.buckets import BucketedTable
from vaultline.streaming.log_stream import VaultStream


@pytest.fixture
def no_broadcast(spark):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


def moved_tables(df):
    """Names of stored tables that the plan of ``df`` shuffles."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    found, above = set(), []
    for line in lines:
        depth = len(line) - len(line.lstrip(" :+-"))
        above = [(d, text) for d, text in above if d < depth]
        name = re.search(r"FileScan parquet spark_catalog\.default\.(vaultline_\w+)", line)
        joins = [i for i, (_, text) in enumerate(above) if "SortMergeJoin" in text]
        if name and any("Exchange" in text for _, text in above[joins[-1] if joins else 0:]):
            found.add(name[1])
        above.append((depth, line))
    return found


def test_loads_do_not_shuffle_what_is_stored(spark, sf_small, no_broadcast):
    t = tables(spark, sf_small)
    store = vault.VaultStore(spark, tempfile.mkdtemp(prefix="buckets-") + "/vault")
    staging = staging_of(t)
    early = staging.where("load_dt < '2023-01-01'")
    store.load_link(early, t.h_users, t.h_groups, "early", RUN_TIME)
    store.load_satellite(early, t.h_users, t.h_groups, "early", RUN_TIME)
    link = vault.link_delta(staging, t.h_users, t.h_groups, store.link(), RUN_TIME)
    satellite = vault.satellite_delta(staging, t.h_users, t.h_groups, store.link(), store.satellite(), RUN_TIME)
    assert moved_tables(link) == moved_tables(satellite) == set()
    assert moved_tables(store.link().groupBy("load_dt").count().join(store.link(), "load_dt")) == {store.links.name}


def test_a_load_written_again_replaces_itself(spark):
    path = tempfile.mkdtemp(prefix="buckets-") + "/t"
    table = BucketedTable(spark, path, "k long, v string", "k", buckets=4)
    rows = lambda *values: spark.createDataFrame([(i, v) for i, v in enumerate(values)], "k long, v string")
    assert table.read().count() == 0
    assert table.write(rows("a", "b", "c"), "one") == 3 and table.write(rows("d"), "two") == 1
    assert table.write(rows("x", "y"), "one") == 2
    spark.sql(f"DROP TABLE {table.name}")  # as in a new session, which has not declared the table yet
    again = BucketedTable(spark, path, "k long, v string", "k", buckets=4)
    assert bag(again.read().collect()) == bag([(0, "x"), (1, "y"), (0, "d")])
    assert bag(again.read(exclude_load="one").collect()) == [(0, "d")]


LOG_SCHEMA = ("group_id long, user_id long, user_id_from long, event string, datetime timestamp_ntz, "
              "load_dt timestamp_ntz, load_src string")


def made_up_hubs(spark):
    """Hubs of users 1 to 9 and groups 1 to 3, made up for the test."""
    hub = lambda name, n: spark.createDataFrame([(i, 10 * i, dt.datetime(2022, 1, 1)) for i in range(1, n + 1)],
                                                f"{name}_id long, hk_{name}_id long, load_dt timestamp_ntz")
    return hub("user", 9), hub("group", 3)


def made_up_load(spark, night, *joins):
    """One night's log in which each (group, user) of ``joins`` is added, made up for the test."""
    at = dt.datetime(2023, 1, night)
    return spark.createDataFrame([(g, u, None, "add", at, at, "s3") for g, u in joins], LOG_SCHEMA)


def record_plans(monkeypatch, table):
    """The plans of all rows that are written through ``table`` from now on."""
    plans, write = [], table.write

    def recorded(*args):
        plans.extend(x._jdf.queryExecution().executedPlan().toString() for x in args if isinstance(x, DataFrame))
        return write(*args)

    monkeypatch.setattr(table, "write", recorded)
    return plans


def test_a_streamed_batch_is_moved_to_the_buckets_once(spark, no_broadcast, monkeypatch):
    stream = VaultStream(spark, tempfile.mkdtemp(prefix="buckets-") + "/vault", *made_up_hubs(spark), buckets=3)
    plans = [record_plans(monkeypatch, table) for table in (stream.link, stream.satellite)]
    stream.step(made_up_load(spark, 1, (1, 1), (1, 2)), 0)
    stream.step(made_up_load(spark, 2, (1, 2), (2, 3)), 1)
    assert stream.link.read().count() == 3 and stream.satellite.read().count() == 4
    assert [len(x) for x in plans] == [2, 2] and not any("Exchange" in p for x in plans for p in x)


def test_member_counts_read_only_the_new_links(spark, monkeypatch):
    stream = VaultStream(spark, tempfile.mkdtemp(prefix="buckets-") + "/vault", *made_up_hubs(spark), buckets=3)
    plans = record_plans(monkeypatch, stream.counts)
    stream.step(made_up_load(spark, 1, (1, 1), (1, 2), (3, 1)), 0)
    for _ in range(2):  # the second batch is repeated, as after a stop
        stream.step(made_up_load(spark, 2, (1, 2), (1, 3), (2, 3)), 1)
    first, second = dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 2)
    assert bag(stream.counts.latest(["hk_group_id"]).collect()) == bag([(10, 3, second), (20, 1, second), (30, 1, first)])
    scans = [line for line in plans[-1].splitlines() if f"default.{stream.link.name}" in line]
    assert scans and all("= batch-1)" in line for line in scans)


def test_replayed_loads_do_not_move_what_is_stored(spark, no_broadcast, monkeypatch):
    store = replay.replay_store(spark, tempfile.mkdtemp(prefix="buckets-") + "/replay")
    plans = record_plans(monkeypatch, store)
    log = made_up_load(spark, 1, (1, 1), (1, 2)).unionByName(made_up_load(spark, 2, (1, 2), (2, 3), (2, 99)))
    replay.replay_loads(store, log, *made_up_hubs(spark))
    assert (store.read("link").count(), store.read("satellite").count(), store.latest("waiting").count()) == (3, 4, 1)
    assert len(plans) == 6 and not any("Exchange" in p for p in plans[3:])  # link, satellite and waiting rows of the second load
