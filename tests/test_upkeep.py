"""Late hubs and withdrawn sources: the stored tables equal a plain-Python replay, also after a stop at any write."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from collections import Counter

import pytest

from tests.conftest import assert_matches_sql, bag
from vaultline.operators import replay, vault, withdrawal
from vaultline.operators.staging import STAGING_COLUMNS, STAGING_SCHEMA, staged
from vaultline.plans import upkeep

LOG = STAGING_SCHEMA
night = lambda n: dt.datetime(2023, 1, 1, 3) + dt.timedelta(days=n)


@pytest.fixture(scope="module")
def small(spark):
    """A made-up log of six nights, with hubs that learn of users and groups on different days, and one never."""
    draw = random.Random(8)
    rows = []
    for _ in range(160):
        when = draw.choice([None, dt.datetime(2023, 1, 1, draw.randrange(3))])
        rows.append((draw.choice([1, 2, 3, None]), draw.randrange(6), draw.choice([None, 5]), draw.choice(["add", " Leave", "create", "ban", None]),
                     when, night(draw.randrange(6)), draw.choice(["s3", "sftp", "SFTP"])))
    users = [(u, 100 + u, night(u - 1) - dt.timedelta(hours=1)) for u in range(5)] + [(2, 102, night(5))]
    groups = [(1, 11, night(-9)), (2, 12, night(3)), (3, 13, night(9))]
    return (spark.createDataFrame(rows, LOG), spark.createDataFrame(users, "user_id long, hk_user_id long, load_dt timestamp_ntz"),
            spark.createDataFrame(groups, "group_id long, hk_group_id long, load_dt timestamp_ntz"))


class Stopped(Exception):
    pass


def stop_at(store, monkeypatch, number):
    """Make the store's write or record call ``number`` fail, after it wrote when it is a write."""
    calls = iter(range(1000))
    for name in ("write", "record"):
        def call(*args, _real=getattr(store, name), _name=name, **more):
            at = next(calls)
            if at == number and _name == "record":
                raise Stopped
            done = _real(*args, **more)
            if at == number:
                raise Stopped
            return done
        monkeypatch.setattr(store, name, call)


def plain_replay(log, users, groups):
    """Load night by night in plain Python; returns the link's load times, the satellite's rows and what still waits."""
    link, satellite, waiting = {}, Counter(), []
    for load in sorted({r.load_dt for r in log}):
        known_u = {r.user_id for r in users if r.load_dt <= load}
        known_g = {r.group_id for r in groups if r.load_dt <= load}
        waiting += [r for r in log if r.load_dt == load and None not in (r.group_id, r.user_id)]
        for r in waiting:
            if r.event in ("add", "create") and r.user_id in known_u and r.group_id in known_g:
                link.setdefault((r.user_id, r.group_id), load)
        stored = {key[:4] for key in satellite}
        for r in [r for r in waiting if (r.user_id, r.group_id) in link]:
            key = (r.user_id, r.group_id, r.event, r.datetime)
            if None in key or key not in stored:
                satellite[*key, r.user_id_from, load] += 1
        waiting = [r for r in waiting if (r.user_id, r.group_id) not in link]
    return link, satellite, waiting


@pytest.mark.parametrize("loads_per_run,stop", [(1, None), (4, None), (4, 1), (4, 3), (4, 6)])
def test_late_hubs(spark, small, monkeypatch, loads_per_run, stop):
    log, users, groups = small
    store = replay.replay_store(spark, tempfile.mkdtemp(prefix="replay-"))
    if stop is not None:
        with monkeypatch.context() as patch:
            stop_at(store, patch, stop)
            with pytest.raises(Stopped):
                replay.replay_loads(store, log, users, groups, loads_per_run)
    replay.replay_loads(store, log, users, groups, loads_per_run)
    link, satellite, waiting = plain_replay(staged(log).collect(), users.collect(), groups.collect())
    assert {(r.hk_user_id - 100, r.hk_group_id - 10): r.load_dt for r in store.read("link").collect()} == link
    ids = {r[vault.LINK_KEY]: (r.hk_user_id - 100, r.hk_group_id - 10) for r in store.read("link").collect()}
    got = Counter((*ids[r[vault.LINK_KEY]], r.event, r.event_dt, r.user_id_from, r.load_dt) for r in store.read("satellite").collect())
    assert got == satellite
    assert bag(store.latest("waiting").collect()) == bag(waiting)


def _tables(store):
    return {name: bag(store.read(name).collect()) for name in ("staging", "link", "satellite")}


@pytest.mark.parametrize("stop", [None, 0, 4, 7])
def test_withdrawn_source_leaves_no_trace(spark, small, monkeypatch, stop):
    log, users, groups = small
    staging = staged(log).select(*STAGING_COLUMNS)
    clean = withdrawal.withdrawal_store(spark, tempfile.mkdtemp(prefix="clean-"))
    withdrawal.first_load(clean, "loaded", staging.where("load_src <> 'sftp'"), users, groups)
    store = withdrawal.withdrawal_store(spark, tempfile.mkdtemp(prefix="withdrawn-"))
    withdrawal.first_load(store, "loaded", staging, users, groups)
    before = _tables(store)
    if stop is not None:
        with monkeypatch.context() as patch:
            stop_at(store, patch, stop)
            with pytest.raises(Stopped):
                withdrawal.withdraw_source(store, "withdrawn", "sftp", users, groups)
        assert _tables(store) == before
    changes = withdrawal.withdraw_source(store, "withdrawn", "sftp", users, groups)
    assert changes.count() > 0 and _tables(store) == _tables(clean)
    assert bag(store.read("quarantine").collect()) == bag(staging.where("load_src = 'sftp'").collect())
    assert withdrawal.withdraw_source(store, "again", "sftp", users, groups).count() == 0
    assert _tables(store) == _tables(clean)


@pytest.mark.parametrize("job,sql", [(upkeep.late_hub_replay, upkeep.LATE_HUB_REPLAY_SQL),
                                     (upkeep.source_withdrawal, upkeep.SOURCE_WITHDRAWAL_SQL)])
def test_reports_match_sql(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)
