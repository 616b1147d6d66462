"""Membership-history and message-activity jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.operators import membership as mem
from vaultline.operators import messages as msg
from vaultline.operators.skew import salted_lookup
from vaultline.operators.vault import group_hub, user_hub
from vaultline.plans.common import tables
from vaultline.plans.risk import member_messages
from vaultline.plans.sql import clean_event_sql

_VALID = f"""valid AS (
  SELECT * FROM (SELECT group_id, user_id, user_id_from, {clean_event_sql()} AS event, datetime FROM group_log)
  WHERE group_id IS NOT NULL AND user_id IS NOT NULL AND event IS NOT NULL)"""
_RANK = "CASE event WHEN 'create' THEN 0 WHEN 'add' THEN 1 ELSE 2 END"
_SPELLS = f"""{_VALID},
ev AS (SELECT DISTINCT group_id, user_id, event, datetime FROM valid WHERE datetime IS NOT NULL),
seq AS (SELECT *, lag(event) OVER w AS prev, {_RANK} AS rk FROM ev
        WINDOW w AS (PARTITION BY group_id, user_id ORDER BY datetime, {_RANK})),
mk AS (SELECT *, event IN ('add', 'create') AND (prev IS NULL OR prev = 'leave') AS is_start,
              event = 'leave' AND prev IN ('add', 'create') AS is_end FROM seq),
num AS (SELECT *, sum(CASE WHEN is_start THEN 1 ELSE 0 END) OVER (
          PARTITION BY group_id, user_id ORDER BY datetime, rk ROWS UNBOUNDED PRECEDING) AS sp FROM mk),
spells AS (
  SELECT group_id, user_id, min(datetime) FILTER (WHERE is_start) AS spell_start,
         min(datetime) FILTER (WHERE is_end) AS spell_end
  FROM num WHERE is_start OR is_end GROUP BY group_id, user_id, sp),
spells2 AS (SELECT *, date_diff('microsecond', spell_start, spell_end) / 86400000000.0 AS duration_days FROM spells)"""


def current_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each user is currently a member of each group, from the pair's latest valid event."""
    return mem.current_membership(tables(spark, tables_dir).group_log)


CURRENT_MEMBERSHIP_SQL = f"""WITH {_VALID},
r AS (SELECT *, row_number() OVER (PARTITION BY group_id, user_id ORDER BY datetime DESC, {_RANK} DESC) AS n
      FROM valid WHERE datetime IS NOT NULL)
SELECT group_id, user_id, event AS last_event, datetime AS last_event_dt, event IN ('add', 'create') AS is_member
FROM r WHERE n = 1"""


def group_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to five groups for each user to join: those that most of their invitation contacts belong to."""
    return mem.suggest_groups(tables(spark, tables_dir).group_log)


GROUP_SUGGESTIONS_SQL = f"""WITH {_VALID},
r AS (SELECT *, row_number() OVER (PARTITION BY group_id, user_id ORDER BY datetime DESC, {_RANK} DESC) AS n
      FROM valid WHERE datetime IS NOT NULL),
contacts AS (SELECT user_id, user_id_from AS contact FROM group_log WHERE user_id <> user_id_from
             UNION SELECT user_id_from, user_id FROM group_log WHERE user_id <> user_id_from),
shared AS (SELECT c.user_id, r.group_id, count(*) AS member_contacts
           FROM contacts c JOIN r ON r.user_id = c.contact AND r.n = 1 AND r.event IN ('add', 'create') GROUP BY ALL)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY member_contacts DESC, group_id) AS suggestion_rank,
       group_id, member_contacts
FROM shared s WHERE NOT EXISTS (SELECT 1 FROM valid v WHERE v.user_id = s.user_id AND v.group_id = s.group_id
                                AND v.event IN ('add', 'create'))
QUALIFY suggestion_rank <= 5"""


def membership_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Membership periods of each user in each group, from a join to the next leave."""
    return mem.spells(tables(spark, tables_dir).group_log)


MEMBERSHIP_SPELLS_SQL = f"""WITH {_SPELLS}
SELECT group_id, user_id, spell_start, spell_end, duration_days FROM spells2"""


def cumulative_group_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of current members per group at the end of each day with a spell change."""
    return mem.cumulative_members(mem.spells(tables(spark, tables_dir).group_log))


CUMULATIVE_GROUP_MEMBERS_SQL = f"""WITH {_SPELLS},
days AS (SELECT group_id, CAST(spell_start AS DATE) AS day FROM spells
         UNION SELECT group_id, CAST(spell_end AS DATE) FROM spells WHERE spell_end IS NOT NULL)
SELECT d.group_id, d.day,
       (SELECT count(*) FROM spells s WHERE s.group_id = d.group_id AND s.spell_start < d.day + INTERVAL 1 DAY
          AND (s.spell_end IS NULL OR s.spell_end >= d.day + INTERVAL 1 DAY)) AS members
FROM days d"""


def join_cohort_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of first joining, members whose first spell ended within thirty days."""
    return mem.cohort_churn(mem.spells(tables(spark, tables_dir).group_log))


JOIN_COHORT_CHURN_SQL = f"""WITH {_SPELLS},
f AS (SELECT *, row_number() OVER (PARTITION BY group_id, user_id ORDER BY spell_start) AS n FROM spells2)
SELECT CAST(date_trunc('month', spell_start) AS DATE) AS join_month, count(*) AS joined,
       count(*) FILTER (WHERE duration_days <= 30) AS left_30d,
       count(*) FILTER (WHERE duration_days <= 30) / count(*) AS churn_rate
FROM f WHERE n = 1 GROUP BY 1"""


def event_sequence_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of leaves without a join, joins while a member, and events without a time."""
    return mem.sequence_anomalies(tables(spark, tables_dir).group_log)


EVENT_SEQUENCE_ANOMALIES_SQL = f"""WITH {_VALID},
d AS (SELECT DISTINCT * FROM valid),
seq AS (SELECT *, lag(event) OVER (PARTITION BY group_id, user_id ORDER BY datetime, {_RANK}) AS prev
        FROM d WHERE datetime IS NOT NULL),
k AS (
  SELECT group_id, user_id, CASE
    WHEN event = 'leave' AND (prev IS NULL OR prev = 'leave') THEN 'leave_without_join'
    WHEN event IN ('add', 'create') AND prev IN ('add', 'create') THEN 'join_while_member' END AS anomaly
  FROM seq
  UNION ALL SELECT group_id, user_id, 'missing_time' FROM d WHERE datetime IS NULL)
SELECT anomaly, count(*) AS rows, count(DISTINCT (group_id, user_id)) AS pairs FROM k
WHERE anomaly IS NOT NULL GROUP BY anomaly"""


def daily_group_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily joins, leaves, creations and active users per group, over distinct rows."""
    return mem.daily_activity(tables(spark, tables_dir).group_log)


DAILY_GROUP_ACTIVITY_SQL = f"""WITH {_VALID},
d AS (SELECT DISTINCT * FROM valid WHERE datetime IS NOT NULL)
SELECT group_id, CAST(datetime AS DATE) AS event_date, count(*) FILTER (WHERE event = 'create') AS creates,
       count(*) FILTER (WHERE event = 'add') AS adds, count(*) FILTER (WHERE event = 'leave') AS leaves,
       count(DISTINCT user_id) AS distinct_users
FROM d GROUP BY 1, 2"""


def daily_active_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct authors and messages per group per day."""
    t = tables(spark, tables_dir)
    return msg.daily_authors(msg.group_messages(t.l_groups_dialogs, t.l_user_message, t.h_dialogs))


_GROUP_MESSAGES = """gm AS (
  SELECT d.hk_group_id, d.hk_message_id, a.hk_user_id, m.message_ts
  FROM (SELECT DISTINCT hk_group_id, hk_message_id FROM l_groups_dialogs) d
  JOIN (SELECT DISTINCT hk_message_id, message_ts FROM h_dialogs) m ON d.hk_message_id = m.hk_message_id
  JOIN (SELECT DISTINCT hk_message_id, hk_user_id FROM l_user_message) a ON d.hk_message_id = a.hk_message_id)"""

DAILY_ACTIVE_AUTHORS_SQL = f"""WITH {_GROUP_MESSAGES}
SELECT hk_group_id, CAST(message_ts AS DATE) AS message_date, count(DISTINCT hk_user_id) AS authors,
       count(DISTINCT hk_message_id) AS messages
FROM gm GROUP BY 1, 2"""


def time_to_first_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours from a member's first joining of a group to their first message there."""
    t = tables(spark, tables_dir)
    joins = (
        mem.valid_events(t.group_log, need_time=True)
        .where(F.col("event").isin(*mem.JOINS))
        .groupBy("group_id", "user_id")
        .agg(F.min("datetime").alias("first_join_dt"))
    )
    keyed = salted_lookup(joins.join(user_hub(t.h_users), "user_id"), group_hub(t.h_groups), ["group_id"], ["user_id"])
    firsts = msg.first_messages(msg.group_messages(t.l_groups_dialogs, t.l_user_message, t.h_dialogs))
    both = keyed.join(firsts, ["hk_group_id", "hk_user_id"])
    return both.select(
        "group_id", "user_id", "first_join_dt", "first_message_ts",
        (F.expr("timestampdiff(MICROSECOND, first_join_dt, first_message_ts)") / F.lit(3600.0 * 1e6)).alias("hours"),
    )


TIME_TO_FIRST_MESSAGE_SQL = f"""WITH {_VALID}, {_GROUP_MESSAGES},
j AS (SELECT group_id, user_id, min(datetime) AS first_join_dt FROM valid
      WHERE event IN ('add', 'create') AND datetime IS NOT NULL GROUP BY 1, 2),
k AS (SELECT j.*, u.hk_user_id, g.hk_group_id FROM j
      JOIN (SELECT DISTINCT user_id, hk_user_id FROM h_users) u ON j.user_id = u.user_id
      JOIN (SELECT DISTINCT group_id, hk_group_id FROM h_groups) g ON j.group_id = g.group_id),
f AS (SELECT hk_group_id, hk_user_id, min(message_ts) AS first_message_ts FROM gm GROUP BY 1, 2)
SELECT k.group_id, k.user_id, k.first_join_dt, f.first_message_ts,
       date_diff('microsecond', k.first_join_dt, f.first_message_ts) / 3600000000.0 AS hours
FROM k JOIN f ON k.hk_group_id = f.hk_group_id AND k.hk_user_id = f.hk_user_id"""


def member_engagement_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group and month: active and posting members, joins, leaves, and the posting share."""
    t = tables(spark, tables_dir)
    # One value: the newest event time, where open spells end.
    as_of = t.group_log.agg(F.max("datetime")).first()[0]
    return mem.monthly_engagement(mem.spells(t.group_log), member_messages(t), as_of).select(
        "group_id", "month", "active_members", "posting_members", "joins", "leaves", "posting_share")


MEMBER_ENGAGEMENT_MONTHLY_SQL = f"""WITH {_SPELLS},
as_of AS (SELECT max(datetime) AS t FROM group_log),
active AS (
  SELECT DISTINCT group_id, user_id, CAST(m AS DATE) AS month
  FROM (SELECT group_id, user_id, unnest(generate_series(date_trunc('month', spell_start),
          date_trunc('month', coalesce(spell_end, (SELECT t FROM as_of))), INTERVAL 1 MONTH)) AS m FROM spells)),
gm AS (
  SELECT DISTINCT g.group_id, u.user_id, CAST(date_trunc('month', m.message_ts) AS DATE) AS month
  FROM (SELECT DISTINCT hk_group_id, hk_message_id FROM l_groups_dialogs) d
  JOIN (SELECT DISTINCT hk_message_id, message_ts FROM h_dialogs) m ON d.hk_message_id = m.hk_message_id
  JOIN (SELECT DISTINCT hk_message_id, hk_user_id FROM l_user_message) a ON d.hk_message_id = a.hk_message_id
  JOIN (SELECT DISTINCT user_id, hk_user_id FROM h_users) u ON a.hk_user_id = u.hk_user_id
  JOIN (SELECT DISTINCT group_id, hk_group_id FROM h_groups) g ON d.hk_group_id = g.hk_group_id),
mem AS (
  SELECT a.group_id, a.month, count(*) AS active_members, count(gm.user_id) AS posting_members
  FROM active a LEFT JOIN gm ON a.group_id = gm.group_id AND a.user_id = gm.user_id AND a.month = gm.month
  GROUP BY 1, 2),
j AS (SELECT group_id, CAST(date_trunc('month', spell_start) AS DATE) AS month, count(*) AS joins FROM spells GROUP BY 1, 2),
l AS (SELECT group_id, CAST(date_trunc('month', spell_end) AS DATE) AS month, count(*) AS leaves FROM spells
      WHERE spell_end IS NOT NULL GROUP BY 1, 2)
SELECT mem.group_id, mem.month, active_members, posting_members, coalesce(joins, 0) AS joins,
       coalesce(leaves, 0) AS leaves,
       CASE WHEN active_members > 0 THEN ((20000 * posting_members + active_members) // (2 * active_members))::DOUBLE / 100
            ELSE 0.0 END AS posting_share
FROM mem LEFT JOIN j ON mem.group_id = j.group_id AND mem.month = j.month
LEFT JOIN l ON mem.group_id = l.group_id AND mem.month = l.month"""
