"""Monthly engagement and spells: each member once a month, and no more steps than needed."""

from __future__ import annotations

import datetime as dt

from vaultline.operators import membership as mem


def test_returning_member_counts_once_a_month(spark):
    # Made-up log: user 7 leaves and returns in one month; user 8 writes only after leaving for good.
    day = lambda m, d: dt.datetime(2024, m, d)
    rows = [(1, 7, "add", day(1, 3)), (1, 7, "leave", day(2, 5)), (1, 7, "add", day(2, 9)), (1, 8, "add", day(1, 4)), (1, 8, "leave", day(1, 9))]
    log = spark.createDataFrame(rows, "group_id long, user_id long, event string, datetime timestamp_ntz")
    messages = spark.createDataFrame([(1, 7, day(2, 10)), (1, 8, day(3, 1))], "group_id long, user_id long, message_ts timestamp_ntz")
    spells = mem.spells(log)
    got = mem.monthly_engagement(spells, messages, day(3, 2))
    assert sorted(tuple(r)[:6] for r in got.collect()) == [
        (1, dt.date(2024, 1, 1), 2, 0, 2, 1), (1, dt.date(2024, 2, 1), 1, 1, 1, 1), (1, dt.date(2024, 3, 1), 1, 0, 0, 0)]
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    assert plan(spells).count("Aggregate") == 1  # repeated events only
    assert plan(got).count("Join ") == 1  # messages with spells
