"""Staging jobs: cleaning, the nightly staging load, profiles and audits of the log, and its layout."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.operators import quality as q
from vaultline.operators import staging as stg
from vaultline.operators.tiers import TieredTable, write_clustered
from vaultline.plans.common import RUN_SOURCE, tables
from vaultline.plans.sql import CLEAN_LOG, STAGING, clean_event_sql
from vaultline.sources.csv import read_csv, write_csv
from vaultline.session import work_dir

# The delivery the staging-load job loads, and the as-of date of the tier jobs.
STAGING_LOAD_TIME = "2023-06-15 03:00:00"
TIER_AS_OF = "2024-03-01"
# The tier job first lays the log out for this earlier date, then advances it.
TIER_FIRST_AS_OF = "2023-12-01"
# The clustered staging table gets one bucket for so many rows, and at least so many buckets.
ROWS_PER_BUCKET, LEAST_BUCKETS = 5_000_000, 16


def clean_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log with its event column normalised; every row stays."""
    return stg.clean_events(tables(spark, tables_dir).group_log)


CLEAN_EVENTS_SQL = f"""WITH {CLEAN_LOG} SELECT * FROM clean_log"""


def staging_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load one nightly delivery into staging; returns the stored staging table.

    Rows without a key are quarantined with a reason.  The staging table is
    replaced only after the reject limit check passes.
    """
    return staging_load_run(spark, tables(spark, tables_dir).group_log, work_dir(spark, "staging_load"),
                            STAGING_LOAD_TIME)


def staging_load_run(spark: SparkSession, log: DataFrame, root: str, load_dt, load_src: str = RUN_SOURCE,
                     reject_max: int = stg.REJECT_MAX) -> DataFrame:
    delivery = log.where(F.col("load_dt") == stg.ts_literal(load_dt)).select(*stg.LOG_COLUMNS)
    accepted, rejected = stg.split_keys(delivery)
    lid = stg.load_id(load_dt)
    rejects = rejected.select(
        F.to_json(F.struct(*stg.LOG_COLUMNS)).alias("rejected_data"), "rejected_reason",
        F.lit(lid).alias("load_id"),
    )
    obs = Observation(f"rejects_{lid}")
    (rejects.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("load_id").parquet(f"{root}/rejects"))
    stg.check_reject_limit(int(obs.get["rows"]), reject_max)
    return stg.replace_staging(stg.staging_rows(accepted, load_dt, load_src), root, lid)


STAGING_LOAD_SQL = f"""SELECT group_id, user_id, user_id_from, {clean_event_sql()} AS event, datetime,
       TIMESTAMP '{STAGING_LOAD_TIME}' AS load_dt, 's3' AS load_src
FROM group_log WHERE load_dt = TIMESTAMP '{STAGING_LOAD_TIME}' AND group_id IS NOT NULL AND user_id IS NOT NULL"""


def null_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of the four checked columns, event counted after cleaning."""
    return q.null_audit(stg.clean_events(tables(spark, tables_dir).group_log))


NULL_AUDIT_SQL = f"""WITH {CLEAN_LOG}
SELECT count(*) FILTER (WHERE group_id IS NULL) AS null_group_id, count(*) FILTER (WHERE user_id IS NULL) AS null_user_id,
       count(*) FILTER (WHERE event IS NULL) AS null_event, count(*) FILTER (WHERE datetime IS NULL) AS null_datetime
FROM clean_log"""


def staging_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of the staged log."""
    return q.profile(stg.staged(tables(spark, tables_dir).group_log))


STAGING_PROFILE_SQL = f"""WITH {STAGING}
SELECT count(*) AS total_events, count(DISTINCT group_id) AS unique_groups, count(DISTINCT user_id) AS unique_users,
       count(user_id_from) AS invited_users, min(datetime) AS earliest_event, max(datetime) AS latest_event
FROM staging"""


def approx_staging_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile with approximate distinct counts, for logs too large for exact ones."""
    return q.approx_profile(stg.staged(tables(spark, tables_dir).group_log))


def event_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct users per cleaned event value."""
    return q.distribution(stg.staged(tables(spark, tables_dir).group_log))


EVENT_DISTRIBUTION_SQL = f"""WITH {STAGING}
SELECT event, count(*) AS event_count, count(DISTINCT user_id) AS unique_users FROM staging GROUP BY event
ORDER BY event NULLS LAST"""


def staging_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five staged rows for a person to read, first by load, group, user and time."""
    s = stg.staged(tables(spark, tables_dir).group_log).select(*stg.STAGING_COLUMNS)
    return q.sample_rows(s, ["load_dt", "group_id", "user_id", "datetime"], 5)


def distinct_group_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log without exact repeats and re-deliveries: first load and copies per distinct event."""
    log = stg.clean_events(tables(spark, tables_dir).group_log)
    return log.groupBy(*stg.LOG_COLUMNS).agg(
        F.min("load_dt").alias("first_load_dt"), F.count(F.lit(1)).alias("copies")
    )


DISTINCT_GROUP_LOG_SQL = f"""WITH {CLEAN_LOG}
SELECT group_id, user_id, user_id_from, event, datetime, min(load_dt) AS first_load_dt, count(*) AS copies
FROM clean_log GROUP BY ALL"""


def row_count_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per nightly load: input, accepted, refused and written rows, and whether they reconcile.

    Each load is written to its own staging partition, and its rows are counted
    as they are written.  Raises when any load fails to reconcile.
    """
    log = tables(spark, tables_dir).group_log
    # One load time per night: a bounded list.
    loads = [r.load_dt for r in log.select("load_dt").distinct().orderBy("load_dt").collect()]
    written = stg.write_loads(stg.staged(log), f"{work_dir(spark, 'row_count_reconciliation')}/staging", loads)
    counts = log.groupBy("load_dt").agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(stg.has_keys()).alias("accepted"),
        F.count_if(~stg.has_keys()).alias("rejected"),
    )
    out = (
        counts.join(written, "load_dt", "left")
        .withColumn("written", F.coalesce("written", F.lit(0)).cast("long"))
        .withColumn(
            "ok",
            (F.col("written") == F.col("accepted"))
            & (F.col("input_rows") == F.col("accepted") + F.col("rejected")),
        )
    )
    out = out.checkpoint()
    bad = out.where(~F.col("ok")).limit(1).count()
    if bad:
        raise RuntimeError("row counts do not reconcile for at least one load")
    return out.select("load_dt", "input_rows", "accepted", "rejected", "written", "ok")


ROW_COUNT_RECONCILIATION_SQL = """SELECT load_dt, count(*) AS input_rows,
       count(*) FILTER (WHERE group_id IS NOT NULL AND user_id IS NOT NULL) AS accepted,
       count(*) FILTER (WHERE group_id IS NULL OR user_id IS NULL) AS rejected,
       count(*) FILTER (WHERE group_id IS NOT NULL AND user_id IS NOT NULL) AS written, true AS ok
FROM group_log GROUP BY load_dt"""


def partition_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar-tier partition of each event date, from the log as stored and moved on to the as-of date."""
    log = tables(spark, tables_dir).group_log
    path = work_dir(spark, "partition_tiers") + "/group_log"
    table = TieredTable(spark, path, log.schema, "datetime", ("group_id", "user_id"))
    table.write(log, TIER_FIRST_AS_OF)
    table.advance(TIER_FIRST_AS_OF, TIER_AS_OF)
    stored = table.read(TIER_AS_OF)
    return stored.groupBy(F.to_date("datetime").alias("event_date")).agg(
        F.first("tier").alias("tier"), F.first("partition_date").alias("partition_date"),
        F.count(F.lit(1)).alias("rows"),
    )


def tier_sql(d: str, as_of: str = TIER_AS_OF) -> tuple[str, str]:
    """Tier and partition date of the date ``d``, as SQL."""
    a = f"DATE '{as_of}'"
    yg = f"(year({a}) - year({d}))"
    mg = f"({yg} * 12 + month({a}) - month({d}))"
    tier = f"(CASE WHEN {d} IS NULL THEN NULL WHEN {yg} >= 2 THEN 'year' WHEN {mg} >= 3 THEN 'month' ELSE 'day' END)"
    part = (f"(CASE WHEN {d} IS NULL THEN NULL WHEN {yg} >= 2 THEN CAST(date_trunc('year', {d}) AS DATE) "
            f"WHEN {mg} >= 3 THEN CAST(date_trunc('month', {d}) AS DATE) ELSE {d} END)")
    return tier, part


_T, _P = tier_sql("CAST(datetime AS DATE)")
PARTITION_TIERS_SQL = f"""SELECT CAST(datetime AS DATE) AS event_date, {_T} AS tier, {_P} AS partition_date, count(*) AS rows
FROM group_log GROUP BY ALL"""


def clustered_staging_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store staging in the warehouse layout and report each partition from the stored table."""
    log = tables(spark, tables_dir).group_log
    path = work_dir(spark, "clustered_staging_write")
    table = "staging_group_log_" + uuid.uuid4().hex[:12]
    buckets = max(LEAST_BUCKETS, log.count() // ROWS_PER_BUCKET)  # the count comes from the files' footers
    write_clustered(stg.staged(log).select(*stg.STAGING_COLUMNS), table, path, "datetime", TIER_AS_OF, buckets)
    stored = spark.table(table)
    return stored.groupBy("partition_date").agg(
        F.first("tier").alias("tier"), F.count(F.lit(1)).alias("rows"),
        F.min("datetime").alias("min_datetime"), F.max("datetime").alias("max_datetime"),
    )


_T2, _P2 = tier_sql("CAST(datetime AS DATE)")
CLUSTERED_STAGING_WRITE_SQL = f"""WITH {STAGING}
SELECT {_P2} AS partition_date, any_value({_T2}) AS tier, count(*) AS rows, min(datetime) AS min_datetime,
       max(datetime) AS max_datetime
FROM staging GROUP BY 1"""


def constraint_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of the declared NOT NULL, length, primary-key and foreign-key constraints."""
    t = tables(spark, tables_dir)
    return q.union_all([
        q.row_rules(t.group_log, "group_log", ["group_id", "user_id"], {"event": 10, "load_src": 20}),
        q.primary_key(t.h_users, "h_users", "hk_user_id"),
        q.primary_key(t.h_groups, "h_groups", "hk_group_id"),
        q.primary_key(t.h_dialogs, "h_dialogs", "hk_message_id"),
        q.foreign_key(t.l_user_message, "l_user_message", "hk_user_id", t.h_users, "hk_user_id"),
        q.foreign_key(t.l_user_message, "l_user_message", "hk_message_id", t.h_dialogs, "hk_message_id"),
        q.foreign_key(t.l_groups_dialogs, "l_groups_dialogs", "hk_group_id", t.h_groups, "hk_group_id"),
        q.foreign_key(t.l_groups_dialogs, "l_groups_dialogs", "hk_message_id", t.h_dialogs, "hk_message_id"),
    ])


CONSTRAINT_AUDIT_SQL = """SELECT 'group_log.group_id not null' AS constraint_name, count(*) FILTER (WHERE group_id IS NULL) AS violations FROM group_log
UNION ALL SELECT 'group_log.user_id not null', count(*) FILTER (WHERE user_id IS NULL) FROM group_log
UNION ALL SELECT 'group_log.event length<=10', count(*) FILTER (WHERE length(event) > 10) FROM group_log
UNION ALL SELECT 'group_log.load_src length<=20', count(*) FILTER (WHERE length(load_src) > 20) FROM group_log
UNION ALL SELECT 'h_users pk', count(*) - count(DISTINCT hk_user_id) FROM h_users
UNION ALL SELECT 'h_groups pk', count(*) - count(DISTINCT hk_group_id) FROM h_groups
UNION ALL SELECT 'h_dialogs pk', count(*) - count(DISTINCT hk_message_id) FROM h_dialogs
UNION ALL SELECT 'l_user_message.hk_user_id fk', count(*) FROM l_user_message WHERE hk_user_id NOT IN (SELECT hk_user_id FROM h_users)
UNION ALL SELECT 'l_user_message.hk_message_id fk', count(*) FROM l_user_message WHERE hk_message_id NOT IN (SELECT hk_message_id FROM h_dialogs)
UNION ALL SELECT 'l_groups_dialogs.hk_group_id fk', count(*) FROM l_groups_dialogs WHERE hk_group_id NOT IN (SELECT hk_group_id FROM h_groups)
UNION ALL SELECT 'l_groups_dialogs.hk_message_id fk', count(*) FROM l_groups_dialogs WHERE hk_message_id NOT IN (SELECT hk_message_id FROM h_dialogs)"""


def group_creators_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups whose log shows two or more creators."""
    s = stg.staged(tables(spark, tables_dir).group_log).where(F.col("event") == "create")
    return (
        s.groupBy("group_id")
        .agg(F.count_distinct("user_id").alias("creators"), F.count(F.lit(1)).alias("create_events"),
             F.min("datetime").alias("first_create_dt"))
        .where(F.col("creators") >= 2)
    )


GROUP_CREATORS_AUDIT_SQL = f"""WITH {STAGING}
SELECT group_id, count(DISTINCT user_id) AS creators, count(*) AS create_events, min(datetime) AS first_create_dt
FROM staging WHERE event = 'create' GROUP BY group_id HAVING count(DISTINCT user_id) >= 2"""


def inviter_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty users who brought the most distinct members into groups by invitation."""
    s = stg.staged(tables(spark, tables_dir).group_log).where(
        (F.col("event") == "add") & F.col("user_id_from").isNotNull() & (F.col("user_id_from") != F.col("user_id"))
    )
    per = s.groupBy("user_id_from").agg(
        F.count_distinct("group_id", "user_id").alias("invited_pairs"), F.count_distinct("group_id").alias("groups")
    )
    return per.orderBy(F.desc("invited_pairs"), F.asc("user_id_from")).limit(20)


INVITER_LEADERBOARD_SQL = f"""WITH {STAGING}
SELECT user_id_from, count(DISTINCT (group_id, user_id)) AS invited_pairs, count(DISTINCT group_id) AS groups
FROM staging WHERE event = 'add' AND user_id_from IS NOT NULL AND user_id_from <> user_id
GROUP BY user_id_from ORDER BY invited_pairs DESC, user_id_from LIMIT 20"""


def lateness_days():
    """Days between the day a load covers (the day before it runs) and the event's day."""
    return F.datediff(F.date_sub(F.to_date("load_dt"), 1), F.to_date("datetime"))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per nightly load: rows, rows from earlier days, and the largest lateness."""
    log = tables(spark, tables_dir).group_log.withColumn("lateness_days", lateness_days())
    late = F.col("lateness_days") > 0
    return log.groupBy("load_dt").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"),
        F.max(F.when(late, F.col("lateness_days"))).cast("int").alias("max_lateness_days"),
    )


LATE_ARRIVALS_SQL = """WITH l AS (SELECT load_dt, (CAST(load_dt AS DATE) - 1) - CAST(datetime AS DATE) AS d FROM group_log)
SELECT load_dt, count(*) AS rows, count(*) FILTER (WHERE d > 0) AS late_rows,
       CAST(max(d) FILTER (WHERE d > 0) AS INTEGER) AS max_lateness_days
FROM l GROUP BY load_dt"""


def redelivered_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per nightly load: rows repeating an event of an earlier load, and repeats within the load."""
    log = tables(spark, tables_dir).group_log
    per_load = log.groupBy(*stg.LOG_COLUMNS, "load_dt").agg(F.count(F.lit(1)).alias("n"))
    first = F.min("load_dt").over(Window.partitionBy(*stg.LOG_COLUMNS))
    tagged = per_load.withColumn("redelivered", F.col("load_dt") > first)
    return tagged.groupBy("load_dt").agg(
        F.sum("n").cast("long").alias("rows"),
        F.sum(F.when(F.col("redelivered"), F.col("n")).otherwise(0)).cast("long").alias("redelivered_rows"),
        (F.sum("n") - F.count(F.lit(1))).cast("long").alias("repeated_in_load"),
    )


REDELIVERED_EVENTS_SQL = """WITH pl AS (
  SELECT group_id, user_id, user_id_from, event, datetime, load_dt, count(*) AS n FROM group_log GROUP BY ALL),
t AS (SELECT *, load_dt > min(load_dt) OVER (PARTITION BY group_id, user_id, user_id_from, event, datetime) AS r FROM pl)
SELECT load_dt, sum(n)::BIGINT AS rows, sum(CASE WHEN r THEN n ELSE 0 END)::BIGINT AS redelivered_rows,
       (sum(n) - count(*))::BIGINT AS repeated_in_load
FROM t GROUP BY load_dt"""


LOG_SCHEMA = "group_id bigint, user_id bigint, user_id_from bigint, event string, datetime timestamp_ntz"


def csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned log as normalised headerless CSV and read it back."""
    path = work_dir(spark, "csv_roundtrip") + "/group_log_csv"
    write_csv(stg.clean_events(tables(spark, tables_dir).group_log), path)
    return read_csv(spark, path, LOG_SCHEMA)


CSV_ROUNDTRIP_SQL = f"""WITH {CLEAN_LOG} SELECT group_id, user_id, user_id_from, event, datetime FROM clean_log"""
