"""Upkeep of the stored vault: loads while the hubs grow, and withdrawal of a faulty source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultline.operators import replay, withdrawal
from vaultline.operators.staging import STAGING_COLUMNS
from vaultline.plans.common import staging_of, tables
from vaultline.plans.sql import HUBS, STAGING
from vaultline.session import work_dir

LOADS_PER_RUN = 128  # nightly loads that share one run when a whole history is replayed
FAULTY_SOURCE = "sftp"


def late_hub_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay all nightly loads with the hubs as they were known at each; report which pairs had to wait."""
    t = tables(spark, tables_dir)
    store = replay.replay_store(spark, work_dir(spark, "late_hub_replay"))
    replay.replay_loads(store, t.group_log, t.h_users, t.h_groups, LOADS_PER_RUN)
    return replay.waiting_report(store, t.group_log, t.h_users, t.h_groups)


LATE_HUB_REPLAY_SQL = f"""WITH {STAGING},
u AS (SELECT user_id, min(load_dt) AS known FROM h_users GROUP BY user_id),
g AS (SELECT group_id, min(load_dt) AS known FROM h_groups GROUP BY group_id),
loads AS (SELECT DISTINCT load_dt FROM group_log),
firsts AS (SELECT group_id, user_id, min(load_dt) AS first_load_dt FROM staging WHERE event IN ('add', 'create') GROUP BY ALL),
linked AS (SELECT f.group_id, f.user_id, min(l.load_dt) AS linked_load_dt
           FROM firsts f JOIN u USING (user_id) JOIN g USING (group_id)
           JOIN loads l ON l.load_dt >= greatest(f.first_load_dt, u.known, g.known) GROUP BY ALL)
SELECT group_id, user_id, first_load_dt, linked_load_dt,
       count(*) FILTER (WHERE linked_load_dt IS NULL OR s.load_dt < linked_load_dt) AS waited_rows
FROM staging s JOIN firsts USING (group_id, user_id) LEFT JOIN linked USING (group_id, user_id) GROUP BY ALL"""


def source_withdrawal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the whole log with its link and history, then take back one faulty source; report the link rows that changed."""
    t = tables(spark, tables_dir)
    store = withdrawal.withdrawal_store(spark, work_dir(spark, "source_withdrawal"))
    withdrawal.first_load(store, "loaded", staging_of(t).select(*STAGING_COLUMNS), t.h_users, t.h_groups)
    return withdrawal.withdraw_source(store, "withdrawn", FAULTY_SOURCE, t.h_users, t.h_groups)


SOURCE_WITHDRAWAL_SQL = f"""WITH {STAGING}, {HUBS},
keyed AS (SELECT s.*, uh.hk_user_id, gh.hk_group_id
          FROM staging s JOIN uh ON s.user_id = uh.user_id JOIN gh ON s.group_id = gh.group_id),
pairs AS (SELECT hk_user_id, hk_group_id, min(load_dt) FILTER (WHERE event IN ('add', 'create')) AS old_load_dt,
                 min(load_dt) FILTER (WHERE event IN ('add', 'create') AND load_src <> '{FAULTY_SOURCE}') AS new_load_dt,
                 count(*) FILTER (WHERE load_src = '{FAULTY_SOURCE}') AS withdrawn_rows
          FROM keyed GROUP BY ALL)
SELECT hk_user_id, hk_group_id, CASE WHEN new_load_dt IS NULL THEN 'removed' ELSE 'moved' END AS change,
       old_load_dt, new_load_dt, withdrawn_rows
FROM pairs WHERE old_load_dt IS NOT NULL AND new_load_dt IS DISTINCT FROM old_load_dt"""
