"""The leave-risk model ranks held-out later snapshots better than chance, and scores every current member."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from vaultline.operators import membership as mem
from vaultline.operators import risk
from vaultline.plans import risk as job
from vaultline.plans.common import tables
from vaultline.session import work_dir


def test_time_held_out_auc(spark, sf_mid):
    feats, _, as_of = job.risk_inputs(spark, sf_mid)
    lab = risk.labelled(feats, as_of)
    cut = F.lit("2023-09-01").cast("date")
    model = risk.fit(lab.where(F.col("snap") < cut), work_dir(spark, "risk-test") + "/model")
    held_out = risk.risk_scores(model, lab.where(F.col("snap") >= cut)).select("risk", "label").collect()
    assert auc([r.risk for r in held_out], [r.label for r in held_out]) > 0.65


def auc(scores, labels):
    """Area under the ROC curve as the Mann-Whitney rank statistic (ties get average ranks)."""
    order = sorted(range(len(scores)), key=lambda i: scores[i])
    ranks = [0.0] * len(scores)
    i = 0
    while i < len(order):
        j = i
        while j + 1 < len(order) and scores[order[j + 1]] == scores[order[i]]:
            j += 1
        for k in range(i, j + 1):
            ranks[order[k]] = (i + j) / 2 + 1
        i = j + 1
    pos = sum(1 for x in labels if x == 1.0)
    neg = len(labels) - pos
    rank_sum = sum(r for r, y in zip(ranks, labels) if y == 1.0)
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)


def test_scores_every_open_spell(spark, sf_small):
    scored = job.leave_risk_model(spark, sf_small)
    open_spells = mem.spells(tables(spark, sf_small).group_log).where(F.col("spell_end").isNull())
    assert scored.count() == open_spells.count()
    assert scored.where((F.col("risk") < 0) | (F.col("risk") > 1) | F.col("risk").isNull()).count() == 0


def test_recent_rejoiner_keeps_earlier_spells(spark):
    # Made-up spells: the last one began after the newest month start, so no snapshot holds it.
    day = lambda m, d: dt.datetime(2024, m, d)
    rows = [(1, 7, day(1, 3), day(1, 20)), (1, 7, day(2, 2), day(2, 9)), (1, 7, day(3, 5), None)]
    spells = spark.createDataFrame(rows, "group_id long, user_id long, spell_start timestamp_ntz, spell_end timestamp_ntz")
    assert [r.prior_spells for r in risk.numbered_spells(spells).orderBy("spell_start").collect()] == [0, 1, 2]


def test_unfinished_months_teach_nothing(spark):
    # Made-up snapshots of one month that is over and one that is not; in both, one of two members left.
    at = lambda m, d: dt.datetime(2024, m, d)
    rows = [(dt.date(2024, month, 1), end) for month in (1, 3) for end in (at(month, 9), None)]
    snaps = spark.createDataFrame(rows, "snap date, spell_end timestamp_ntz")
    got = [(r.snap.month, r.label) for r in risk.labelled(snaps, at(3, 20)).collect()]
    assert sorted(got) == [(1, 0.0), (1, 1.0)]


def test_snapshots_stay_one_row_per_spell(spark):
    # Made-up spells and messages: one member stays, one left after two months, one is in another group too.
    day = lambda m, d: dt.datetime(2024, m, d)
    rows = [(1, 7, day(1, 3), None, 0), (1, 8, day(1, 5), day(3, 9), 0), (2, 7, day(3, 2), None, 0)]
    spells = spark.createDataFrame(
        rows, "group_id long, user_id long, spell_start timestamp_ntz, spell_end timestamp_ntz, prior_spells int")
    messages = spark.createDataFrame([(1, 7, day(2, 4)), (1, 7, day(2, 5)), (1, 8, day(2, 6)), (1, 9, day(2, 7))],
                                     "group_id long, user_id long, message_ts timestamp_ntz")
    stored = risk.spell_snapshots(risk.member_months(spells, day(3, 20)), risk.message_months(messages))
    assert stored.count() == 3
    got = risk.snapshot_features(stored).select(
        "group_id", "user_id", F.month("snap"), "group_size", "user_groups", "user_msgs", "group_msgs").collect()
    assert sorted(tuple(r) for r in got) == [
        (1, 7, 2, 2, 1, 0, 0), (1, 7, 3, 2, 1, 2, 4), (1, 7, 4, 1, 2, 0, 0),
        (1, 8, 2, 2, 1, 0, 0), (1, 8, 3, 2, 1, 1, 4), (2, 7, 4, 1, 2, 0, 0)]
