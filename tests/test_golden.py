"""Hand-made inputs with answers worked out by hand: cleaning, loads, vault, reports, files and tiers."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from vaultline.operators import reports as rep
from vaultline.operators import vault
from vaultline.operators.staging import staged

# A made-up delivery: user 99 and group 77 are unknown to the hubs; the last four lines are refused.
GOLDEN_CSV = """group_id,user_id,user_id_from,event,datetime
10,1,,create,2021-01-01 10:00:00
10,2,1, ADD ,2021-01-02 10:00:00
10,3,,add,2021-01-03 10:00:00
10,3,,add,2021-01-03 10:00:00
10,3,,leave,2021-01-04 10:00:00
10,4,,leave,2021-01-05 10:00:00
10,2,,ban,2021-01-06 10:00:00
20,1,,create,2021-02-01 10:00:00
40,5,1,add,
10,99,,add,2021-01-07 10:00:00
77,1,,add,2021-01-08 10:00:00
,2,,add,2021-01-09 10:00:00
x,2,,add,2021-01-10 10:00:00
10,2,,add,not-a-date
10,2,,add,2021-01-11 10:00:00,extra
"""

LOAD = "2024-03-02 03:00:00"


def uk(i):
    return 1000 + i


def gk(i):
    return 2000 + i


def _link_sat(g):
    s = staged(g["log"])
    link = vault.link_delta(s, g["users"], g["groups"], None, LOAD)
    sat = vault.satellite_delta(s, g["users"], g["groups"], link, None, LOAD)
    return link, sat


def test_cohort_ties_and_nulls(spark):
    # Made-up hub: two groups share an instant, one has no registration time.
    groups = spark.createDataFrame(
        [(3, 3, dt.datetime(2020, 1, 1)), (1, 1, dt.datetime(2020, 1, 1)), (2, 2, None), (4, 4, dt.datetime(2019, 1, 1)),
         (4, 4, dt.datetime(2019, 1, 1))],
        "hk_group_id long, group_id long, registration_dt timestamp_ntz")
    got = [(r.hk_group_id, r.cohort_rank) for r in rep.oldest_groups(groups, 3).collect()]
    assert got == [(4, 1), (1, 2), (3, 3)]


def test_rounding_is_exact(spark):
    df = spark.createDataFrame([(23, 160), (1, 3), (2, 3), (0, 0), (5, 0), (1, 8)], "a long, m long")
    got = [r[0] for r in df.select(rep.rounded_percent("a", "m")).collect()]
    assert got == [14.38, 33.33, 66.67, 0.0, 0.0, 12.5]


def test_staging_sample_order(spark, odd_dir):
    from vaultline.plans import staging

    rows = staging.staging_sample(spark, odd_dir).collect()
    assert len(rows) == 5 and all(r.group_id is not None and r.user_id is not None for r in rows)
    keys = [(r.load_dt, r.group_id, r.user_id, r.datetime is None, r.datetime) for r in rows]
    assert keys == sorted(keys)
    first_load = spark.read.parquet(f"{odd_dir}/group_log.parquet").agg(F.min("load_dt")).first()[0]
    assert rows[0].load_dt == first_load
