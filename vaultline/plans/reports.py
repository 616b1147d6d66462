"""Report jobs: the oldest-group cohort, members, authors and author-to-member conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.operators import reports as rep
from vaultline.operators.report_history import conversion_history
from vaultline.operators.staging import staged
from vaultline.plans.common import link_of, satellite_of, tables
from vaultline.plans.sql import AUTHORS, COHORT, HUBS, LINK, SATELLITE, STAGING, percent_sql
from vaultline.session import ensure_checkpoint_dir


def _cohort_scope(spark, tables_dir, k: int = 10):
    """The cohort, materialised once, and the part of the staged log that concerns it.

    The cohort has at most ``k`` rows, so it is collected and turned into
    literal ``IN`` filters that Parquet evaluates inside the scan; every later
    use reads the same ten groups instead of recomputing the top-k.
    """
    t = tables(spark, tables_dir)
    rows = rep.oldest_groups(t.h_groups, k).collect()
    cohort = spark.createDataFrame(rows, "hk_group_id bigint, group_id bigint, registration_dt timestamp_ntz, "
                                         "cohort_rank int")
    staging = staged(t.group_log.where(F.col("group_id").isin([r.group_id for r in rows])))
    return t, cohort, staging


def _cohort_dialogs(t, cohort: DataFrame) -> DataFrame:
    keys = [r.hk_group_id for r in cohort.select("hk_group_id").collect()]
    return t.l_groups_dialogs.where(F.col("hk_group_id").isin(keys))


def oldest_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten earliest-registered groups with their rank."""
    t = tables(spark, tables_dir)
    return rep.oldest_groups(t.h_groups, 10).select("hk_group_id", "group_id", "registration_dt", "cohort_rank")


OLDEST_GROUPS_SQL = f"""WITH {COHORT}
SELECT hk_group_id, group_id, registration_dt,
       CAST(row_number() OVER (ORDER BY registration_dt NULLS LAST, hk_group_id) AS INTEGER) AS cohort_rank
FROM cohort"""


def oldest_groups_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linked members of each of the ten oldest groups, zeros kept, largest first."""
    t, cohort, staging = _cohort_scope(spark, tables_dir)
    return rep.cohort_members(cohort, link_of(t, staging))


def oldest_groups_members_added(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members of the ten oldest groups counting only users with an 'add' event in the satellite."""
    t, cohort, staging = _cohort_scope(spark, tables_dir)
    link = link_of(t, staging)
    sat = satellite_of(t, staging, link)
    return rep.cohort_members(cohort, link, sat, members="added")


_MEMBERS_SQL = """members AS (
  SELECT c.hk_group_id, count(DISTINCT l.hk_user_id) AS cnt_added_users
  FROM cohort c LEFT JOIN link l ON c.hk_group_id = l.hk_group_id GROUP BY c.hk_group_id)"""

_MEMBERS_ADDED_SQL = """members AS (
  SELECT c.hk_group_id, count(DISTINCT l.hk_user_id) AS cnt_added_users
  FROM cohort c LEFT JOIN (
    SELECT * FROM link WHERE hk_l_user_group_activity IN (SELECT hk_l_user_group_activity FROM sat WHERE event = 'add')
  ) l ON c.hk_group_id = l.hk_group_id GROUP BY c.hk_group_id)"""

OLDEST_GROUPS_MEMBERS_SQL = f"""WITH {STAGING}, {HUBS}, {LINK}, {COHORT}, {_MEMBERS_SQL}
SELECT hk_group_id, cnt_added_users FROM members ORDER BY cnt_added_users DESC, hk_group_id"""

OLDEST_GROUPS_MEMBERS_ADDED_SQL = f"""WITH {STAGING}, {HUBS}, {LINK}, {SATELLITE}, {COHORT}, {_MEMBERS_ADDED_SQL}
SELECT hk_group_id, cnt_added_users FROM members ORDER BY cnt_added_users DESC, hk_group_id"""


def group_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: for the ten oldest groups, distinct authors as a percentage of linked members."""
    t, cohort, staging = _cohort_scope(spark, tables_dir)
    dialogs = _cohort_dialogs(t, cohort)
    return rep.group_conversion(cohort, link_of(t, staging), dialogs, t.l_user_message)


def group_conversion_added_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion of the ten oldest groups with members counted by actual 'add' events."""
    t, cohort, staging = _cohort_scope(spark, tables_dir)
    link = link_of(t, staging)
    sat = satellite_of(t, staging, link)
    return rep.group_conversion(cohort, link, _cohort_dialogs(t, cohort), t.l_user_message, sat, members="added")


_CONVERSION_SELECT = f"""SELECT m.hk_group_id, m.cnt_added_users,
       coalesce(a.cnt_users_in_group_with_messages, 0) AS cnt_users_in_group_with_messages,
       {percent_sql('coalesce(a.cnt_users_in_group_with_messages, 0)', 'm.cnt_added_users')} AS group_conversion
FROM members m LEFT JOIN authors a ON m.hk_group_id = a.hk_group_id
ORDER BY group_conversion DESC, m.hk_group_id"""

GROUP_CONVERSION_SQL = f"""WITH {STAGING}, {HUBS}, {LINK}, {COHORT}, {_MEMBERS_SQL}, {AUTHORS}
{_CONVERSION_SELECT}"""

GROUP_CONVERSION_ADDED_ONLY_SQL = f"""WITH {STAGING}, {HUBS}, {LINK}, {SATELLITE}, {COHORT}, {_MEMBERS_ADDED_SQL}, {AUTHORS}
{_CONVERSION_SELECT}"""


def _all_groups_conversion(t) -> DataFrame:
    groups = rep.distinct_groups(t.h_groups).select("hk_group_id", "registration_dt")
    members = rep.group_members(link_of(t))
    authors = rep.group_authors(t.l_groups_dialogs, t.l_user_message)
    return rep.conversion_table(groups, members, authors)


def group_conversion_all_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Author-to-member conversion for every group of the hub."""
    t = tables(spark, tables_dir)
    return _all_groups_conversion(t).select(
        "hk_group_id", "registration_dt", "cnt_added_users", "cnt_users_in_group_with_messages", "group_conversion"
    )


_ALL_GROUPS_SQL = f"""WITH {STAGING}, {HUBS}, {LINK}, {AUTHORS},
groups AS (SELECT DISTINCT hk_group_id, registration_dt FROM h_groups),
members AS (SELECT hk_group_id, count(DISTINCT hk_user_id) AS cnt_added_users FROM link GROUP BY hk_group_id),
conv AS (
  SELECT g.hk_group_id, g.registration_dt, coalesce(m.cnt_added_users, 0) AS cnt_added_users,
         coalesce(a.cnt_users_in_group_with_messages, 0) AS cnt_users_in_group_with_messages
  FROM groups g LEFT JOIN members m ON g.hk_group_id = m.hk_group_id
  LEFT JOIN authors a ON g.hk_group_id = a.hk_group_id)"""

GROUP_CONVERSION_ALL_GROUPS_SQL = f"""{_ALL_GROUPS_SQL}
SELECT hk_group_id, registration_dt, cnt_added_users, cnt_users_in_group_with_messages,
       {percent_sql('cnt_users_in_group_with_messages', 'cnt_added_users')} AS group_conversion
FROM conv"""


def conversion_by_registration_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Author-to-member conversion pooled over groups registered in the same month."""
    t = tables(spark, tables_dir)
    per_group = _all_groups_conversion(t)
    pooled = per_group.groupBy(F.trunc("registration_dt", "month").alias("registration_month")).agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum("cnt_added_users").alias("members"),
        F.sum("cnt_users_in_group_with_messages").alias("authors"),
    )
    return pooled.withColumn("conversion", rep.rounded_percent("authors", "members"))


CONVERSION_BY_REGISTRATION_MONTH_SQL = f"""{_ALL_GROUPS_SQL},
pooled AS (
  SELECT CAST(date_trunc('month', registration_dt) AS DATE) AS registration_month, count(*) AS groups,
         sum(cnt_added_users)::BIGINT AS members, sum(cnt_users_in_group_with_messages)::BIGINT AS authors
  FROM conv GROUP BY 1)
SELECT registration_month, groups, members, authors, {percent_sql('authors', 'members')} AS conversion FROM pooled"""


def top_groups_by_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten groups with the most distinct message authors, over all groups."""
    t = tables(spark, tables_dir)
    authors = rep.group_authors(t.l_groups_dialogs, t.l_user_message)
    return rep.top_k(authors, "cnt_users_in_group_with_messages", 10)


TOP_GROUPS_BY_AUTHORS_SQL = f"""WITH {AUTHORS}
SELECT hk_group_id, cnt_users_in_group_with_messages FROM authors
ORDER BY cnt_users_in_group_with_messages DESC, hk_group_id LIMIT 10"""


def top_groups_by_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten groups with the most distinct linked members."""
    t = tables(spark, tables_dir)
    members = rep.group_members(link_of(t)).withColumnRenamed("cnt_added_users", "members")
    top = rep.top_k(members, "members", 10)
    names = rep.distinct_groups(t.h_groups).select("hk_group_id", "group_id")
    return (
        top.join(F.broadcast(names.join(F.broadcast(top.select("hk_group_id")), "hk_group_id", "left_semi")),
                 "hk_group_id", "left")
        .select("hk_group_id", "group_id", "members")
        .orderBy(F.desc("members"), "hk_group_id")
    )


TOP_GROUPS_BY_MEMBERS_SQL = f"""WITH {STAGING}, {HUBS}, {LINK},
top AS (SELECT hk_group_id, count(DISTINCT hk_user_id) AS members FROM link GROUP BY 1
        ORDER BY members DESC, hk_group_id LIMIT 10)
SELECT t.hk_group_id, g.group_id, t.members FROM top t LEFT JOIN gh g ON t.hk_group_id = g.hk_group_id
ORDER BY t.members DESC, t.hk_group_id"""


def outsider_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group, authors who were never linked members (why conversion can exceed 100)."""
    t = tables(spark, tables_dir)
    link = link_of(t).select("hk_group_id", "hk_user_id")
    pairs = (
        t.l_groups_dialogs.select("hk_group_id", "hk_message_id")
        .join(t.l_user_message.select("hk_message_id", "hk_user_id"), "hk_message_id")
        .select("hk_group_id", "hk_user_id")
        .distinct()
    )
    flagged = pairs.join(link.withColumn("is_member", F.lit(True)), ["hk_group_id", "hk_user_id"], "left")
    return flagged.groupBy("hk_group_id").agg(
        F.count(F.lit(1)).alias("authors"),
        F.count_if(F.col("is_member").isNotNull()).alias("member_authors"),
        F.count_if(F.col("is_member").isNull()).alias("outsider_authors"),
    )


OUTSIDER_AUTHORS_SQL = f"""WITH {STAGING}, {HUBS}, {LINK},
ap AS (SELECT DISTINCT d.hk_group_id, m.hk_user_id FROM l_groups_dialogs d
       JOIN l_user_message m ON d.hk_message_id = m.hk_message_id)
SELECT ap.hk_group_id, count(*) AS authors,
       count(l.hk_user_id) AS member_authors, count(*) - count(l.hk_user_id) AS outsider_authors
FROM ap LEFT JOIN link l ON ap.hk_group_id = l.hk_group_id AND ap.hk_user_id = l.hk_user_id
GROUP BY ap.hk_group_id"""


def groups_per_user_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users belong to one, two, three or more groups."""
    t = tables(spark, tables_dir)
    per_user = link_of(t).groupBy("hk_user_id").agg(F.count_distinct("hk_group_id").alias("groups"))
    return per_user.groupBy("groups").agg(F.count(F.lit(1)).alias("users"))


GROUPS_PER_USER_DISTRIBUTION_SQL = f"""WITH {STAGING}, {HUBS}, {LINK},
pu AS (SELECT hk_user_id, count(DISTINCT hk_group_id) AS groups FROM link GROUP BY 1)
SELECT groups, count(*) AS users FROM pu GROUP BY groups"""


def conversion_report_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship report as it would have read at the end of each month, from what had been loaded by then."""
    ensure_checkpoint_dir(spark)
    t = tables(spark, tables_dir)
    return conversion_history(t.group_log, t.h_users, t.h_groups, t.l_groups_dialogs, t.l_user_message)


CONVERSION_REPORT_HISTORY_SQL = f"""WITH {STAGING},
dates AS (SELECT DISTINCT CAST(date_trunc('month', load_dt) + INTERVAL 1 MONTH AS DATE) AS report_date FROM group_log),
known AS (SELECT DISTINCT report_date, hk_group_id, group_id, registration_dt FROM dates JOIN h_groups ON load_dt < report_date),
cohort AS (SELECT * FROM known QUALIFY row_number() OVER (PARTITION BY report_date ORDER BY registration_dt NULLS LAST, hk_group_id) <= 10),
members AS (SELECT c.report_date, c.hk_group_id, count(DISTINCT u.hk_user_id) AS m
            FROM cohort c JOIN staging s ON s.group_id = c.group_id AND s.load_dt < c.report_date AND s.event IN ('add', 'create')
            JOIN h_users u ON u.user_id = s.user_id AND u.load_dt < c.report_date GROUP BY ALL),
writers AS (SELECT c.report_date, c.hk_group_id, count(DISTINCT a.hk_user_id) AS w
            FROM cohort c JOIN l_groups_dialogs d ON d.hk_group_id = c.hk_group_id AND d.load_dt < c.report_date
            JOIN l_user_message a ON a.hk_message_id = d.hk_message_id AND a.load_dt < c.report_date GROUP BY ALL),
counts AS (SELECT report_date, hk_group_id, coalesce(m, 0) AS m, coalesce(w, 0) AS w
           FROM cohort LEFT JOIN members USING (report_date, hk_group_id) LEFT JOIN writers USING (report_date, hk_group_id))
SELECT report_date, hk_group_id, m AS cnt_added_users, w AS cnt_users_in_group_with_messages, {percent_sql('w', 'm')} AS group_conversion
FROM counts"""
