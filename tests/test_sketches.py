"""Approximate jobs against exact answers, within the error each one promises."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from pyspark.sql import functions as F

from vaultline.operators import messages, rolling
from vaultline.operators import reports as rep
from vaultline.operators import sketches as sk
from vaultline.operators.skew import join_in_parts
from vaultline.plans import sketches
from vaultline.plans.common import link_of, tables


def test_members_estimate_within_bounds(spark, sf_mid):
    est = {r[0]: r[1] for r in sketches.approx_members_per_group(spark, sf_mid).collect()}
    exact = {r[0]: r[1] for r in rep.group_members(link_of(tables(spark, sf_mid))).collect()}
    assert set(est) == set(exact)
    errs = [abs(est[g] - exact[g]) / exact[g] for g in exact]
    assert max(errs) <= 0.10
    assert sum(e <= 0.05 for e in errs) >= 0.99 * len(errs)


def test_authors_estimate_within_bounds(spark, sf_mid):
    t = tables(spark, sf_mid)
    est = {r[0]: r[1] for r in sketches.approx_authors_per_group(spark, sf_mid).collect()}
    exact = {r[0]: r[1] for r in rep.group_authors(t.l_groups_dialogs, t.l_user_message).collect()}
    assert set(est) == set(exact)
    assert max(abs(est[g] - exact[g]) / exact[g] for g in exact) <= 0.10


def test_quantile_ranks(spark, sf_mid):
    sizes = sorted(r[1] for r in rep.group_members(link_of(tables(spark, sf_mid))).collect())
    n = len(sizes)
    for q, v in sketches.approx_group_size_quantiles(spark, sf_mid).collect():
        ranks = [i for i, s in enumerate(sizes, start=1) if s == v]
        assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_heavy_groups(spark, sf_mid):
    log = tables(spark, sf_mid).group_log.where(F.col("group_id").isNotNull())
    counts = {r[0]: r[1] for r in log.groupBy("group_id").count().collect()}
    total = sum(counts.values())
    got = {r[0]: r[1] for r in sketches.heavy_groups_approx(spark, sf_mid).collect()}
    assert {g for g, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[g] >= 0.005 * total and abs(got[g] - counts[g]) <= 0.005 * total for g in got)


def test_heavy_hitters_small_partitions(spark):
    # A made-up skewed column spread over many partitions: one key holds a third of the rows.
    rows = [(1,)] * 3000 + [(i % 500 + 2,) for i in range(6000)]
    df = spark.createDataFrame(rows, "k long").repartition(7)
    got = {r[0]: r[1] for r in sk.heavy_hitters(df, "k", share=0.01).collect()}
    assert set(got) == {1} and abs(got[1] - 3000) <= 0.005 * 9000


def test_similar_sets_exact_on_planted_pairs(spark):
    # Made-up memberships: groups 1 and 2 share 27 of 33 members, group 3 shares none.
    m = [(1, u) for u in range(30)] + [(2, u) for u in range(3, 33)] + [(3, u) for u in range(100, 130)]
    df = spark.createDataFrame(m, "g long, u long")
    got = [tuple(r) for r in sk.similar_sets(df, "g", "u").collect()]
    assert len(got) == 1 and got[0][:2] == (1, 2) and abs(got[0][2] - 27 / 33) < 1e-9


def test_similar_groups_recall(spark, sf_mid):
    members = {}
    for g, u in link_of(tables(spark, sf_mid)).select("hk_group_id", "hk_user_id").collect():
        members.setdefault(g, set()).add(u)
    big = sorted(g for g, s in members.items() if len(s) >= 20)
    exact = {}
    for i, a in enumerate(big):
        for b in big[i + 1:]:
            exact[(a, b)] = len(members[a] & members[b]) / len(members[a] | members[b])
    got = {(r[0], r[1]): r[2] for r in sketches.similar_groups(spark, sf_mid).collect()}
    strong = [p for p, j in exact.items() if j >= 0.6]
    assert sum(p in got for p in strong) >= 0.9 * len(strong)
    assert all(exact[p] >= 0.4 and abs(j - exact[p]) <= 0.1 for p, j in got.items())


def test_approx_profile_within_two_percent(spark, sf_mid):
    from vaultline.plans import staging

    exact = staging.staging_profile(spark, sf_mid).first()
    est = staging.approx_staging_profile(spark, sf_mid).first()
    assert est.total_events == exact.total_events
    assert abs(est.unique_groups_estimate - exact.unique_groups) <= 0.02 * exact.unique_groups
    assert abs(est.unique_users_estimate - exact.unique_users) <= 0.02 * exact.unique_users


def _exact_rolling(sent, days=30):
    """(group, day) to distinct authors of the last ``days`` days, from (group, day, author) triples."""
    by_group = {}
    for g, day, user in sent:
        by_group.setdefault(g, {}).setdefault(day, set()).add(user)
    return {(g, day): len(set().union(*(u for d, u in found.items() if 0 <= (day - d).days < days)))
            for g, found in by_group.items() for day in found}


def test_rolling_authors_within_bounds(spark, sf_mid):
    t = tables(spark, sf_mid)
    sent = messages.group_messages(t.l_groups_dialogs, t.l_user_message, t.h_dialogs)
    exact = _exact_rolling((r.hk_group_id, r.message_ts.date(), r.hk_user_id) for r in sent.collect())
    got = {(r[0], r[1]): r[2] for r in sketches.rolling_active_authors(spark, sf_mid).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - n) / n for k, n in exact.items()]
    assert max(errors) <= 0.10 and sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)


def test_rolling_authors_in_any_order_of_loads(spark):
    # Made-up messages of one busy and one quiet group, in three loads that overlap in time; one is repeated.
    draw = random.Random(9)
    rows = [(i, draw.choice([1, 1, 1, 2]), draw.randrange(3000), dt.datetime(2023, 1, 1) + dt.timedelta(days=draw.randrange(70))) for i in range(9000)]
    df = spark.createDataFrame(rows, "hk_message_id long, hk_group_id long, hk_user_id long, message_ts timestamp_ntz")
    store = rolling.author_store(spark, tempfile.mkdtemp(prefix="rolling-"))
    for load in (2, 0, 1, 0):
        part = df.where(f"hk_message_id % 3 = {load}")
        rolling.add_messages(store, f"load-{load}", part, part, part)
    exact = _exact_rolling((g, ts.date(), u) for _, g, u, ts in rows)
    got = {(r[0], r[1]): r[2] for r in rolling.rolling_authors(store).collect()}
    assert set(got) == set(exact) and max(abs(got[k] - n) / n for k, n in exact.items()) <= 0.05


def test_small_groups_are_counted_by_short_sketches(spark):
    # A sketch that holds its items one by one misses none; one of full size would take two of a hundred as equal now and then.
    rows = spark.range(30_000).select((F.col("id") % 300).alias("g"), F.col("id").alias("x"))
    found = sk.approx_distinct_per_group(rows.unionByName(rows), "g", "x")
    assert found.count() == 300 and found.where("estimate != 100").count() == 0


def test_large_joins_are_cut_into_parts(spark):
    a, b = spark.range(10_000).selectExpr("id AS k", "id AS x"), spark.range(5_000).selectExpr("id AS k", "-id AS y")
    joined = join_in_parts(a, b, "k", rows_per_part=1_000)
    sizes = [r[0] for r in joined.groupBy(F.spark_partition_id()).count().select("count").collect()]
    assert len(sizes) == 15 and sum(sizes) == 5_000
    assert join_in_parts(a, b, "k").count() == 5_000
