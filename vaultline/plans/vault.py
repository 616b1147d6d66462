"""Vault jobs: incremental link and satellite loads, reloads, audits of the keys, and the nightly refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from vaultline.operators import reports as rep
from vaultline.operators import vault
from vaultline.operators.skew import salted_lookup
from vaultline.operators.staging import STAGING_COLUMNS, load_id, staged, ts_literal
from vaultline.plans.common import RUN_SOURCE, RUN_TIME, link_of, staging_of, tables
from vaultline.plans.sql import HUBS, LINK, SATELLITE, STAGING, hash_key_sql
from vaultline.session import is_missing_path, work_dir

# The first of the two runs of the reload jobs takes the log delivered before this time.
RELOAD_CUTOFF = "2023-03-01 00:00:00"
FIRST_RUN_TIME = "2023-03-01 03:00:00"

_LINEAGE_SQL = "TIMESTAMP '2024-03-02 03:00:00' AS load_dt, 's3' AS load_src"


def _early(t):
    return staging_of(t).where(F.col("load_dt") < ts_literal(RELOAD_CUTOFF))


def link_incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the link from empty over the whole log; returns the stored link."""
    t = tables(spark, tables_dir)
    store = vault.VaultStore(spark, work_dir(spark, "link_incremental_load"))
    store.load_link(staging_of(t), t.h_users, t.h_groups, load_id(RUN_TIME), RUN_TIME, RUN_SOURCE)
    return store.link()


LINK_INCREMENTAL_LOAD_SQL = f"""WITH {STAGING}, {HUBS}, {LINK}
SELECT hk_l_user_group_activity, hk_user_id, hk_group_id, {_LINEAGE_SQL} FROM link"""


def satellite_incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load link then satellite from empty over the whole log; returns the stored satellite."""
    t = tables(spark, tables_dir)
    store = vault.VaultStore(spark, work_dir(spark, "satellite_incremental_load"))
    s, lid = staging_of(t), load_id(RUN_TIME)
    store.load_link(s, t.h_users, t.h_groups, lid, RUN_TIME, RUN_SOURCE)
    store.load_satellite(s, t.h_users, t.h_groups, lid, RUN_TIME, RUN_SOURCE)
    return store.satellite()


SATELLITE_INCREMENTAL_LOAD_SQL = f"""WITH {STAGING}, {HUBS}, {LINK}, {SATELLITE}
SELECT hk_l_user_group_activity, user_id_from, event, event_dt, {_LINEAGE_SQL} FROM sat"""


def _two_runs(spark, tables_dir, name, with_satellite: bool):
    t = tables(spark, tables_dir)
    store = vault.VaultStore(spark, work_dir(spark, name))
    first, second = load_id(FIRST_RUN_TIME), load_id(RUN_TIME)
    for staging, lid, when in ((_early(t), first, FIRST_RUN_TIME), (staging_of(t), second, RUN_TIME)):
        store.load_link(staging, t.h_users, t.h_groups, lid, when, RUN_SOURCE)
        if with_satellite:
            store.load_satellite(staging, t.h_users, t.h_groups, lid, when, RUN_SOURCE)
    return store, second


def link_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second link run over the full log after a first over the early log: the rows it appends."""
    store, second = _two_runs(spark, tables_dir, "link_reload", with_satellite=False)
    return store.link_rows_of(second)


_EARLY = f"""early AS (SELECT * FROM staging WHERE load_dt < TIMESTAMP '{RELOAD_CUTOFF}'),
link1 AS (
  SELECT DISTINCT {hash_key_sql('uh.hk_user_id', 'gh.hk_group_id')} AS hk_l_user_group_activity,
         uh.hk_user_id, gh.hk_group_id
  FROM early s JOIN uh ON s.user_id = uh.user_id JOIN gh ON s.group_id = gh.group_id
  WHERE s.event IN ('add', 'create')),
sat1 AS (
  SELECT l.hk_l_user_group_activity, s.event, s.datetime AS event_dt
  FROM early s JOIN uh ON s.user_id = uh.user_id JOIN gh ON s.group_id = gh.group_id
  JOIN link1 l ON l.hk_user_id = uh.hk_user_id AND l.hk_group_id = gh.hk_group_id)"""

LINK_RELOAD_SQL = f"""WITH {STAGING}, {HUBS}, {LINK}, {_EARLY}
SELECT hk_l_user_group_activity, hk_user_id, hk_group_id, {_LINEAGE_SQL} FROM link
WHERE (hk_user_id, hk_group_id) NOT IN (SELECT (hk_user_id, hk_group_id) FROM link1)"""


def satellite_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second satellite run over the full log: the rows it appends, NULL-event and NULL-time rows again."""
    store, second = _two_runs(spark, tables_dir, "satellite_reload", with_satellite=True)
    return store.satellite_rows_of(second)


SATELLITE_RELOAD_SQL = f"""WITH {STAGING}, {HUBS}, {LINK}, {SATELLITE}, {_EARLY}
SELECT s.hk_l_user_group_activity, s.user_id_from, s.event, s.event_dt, {_LINEAGE_SQL} FROM sat s
WHERE NOT EXISTS (SELECT 1 FROM sat1 o WHERE o.hk_l_user_group_activity = s.hk_l_user_group_activity
                  AND o.event = s.event AND o.event_dt = s.event_dt)"""


def satellite_load_idempotent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Satellite load that stores each (link, event, time) once, NULL matching NULL."""
    t = tables(spark, tables_dir)
    store = vault.VaultStore(spark, work_dir(spark, "satellite_load_idempotent"))
    s, lid = staging_of(t), load_id(RUN_TIME)
    store.load_link(s, t.h_users, t.h_groups, lid, RUN_TIME, RUN_SOURCE)
    store.load_satellite(s, t.h_users, t.h_groups, lid, RUN_TIME, RUN_SOURCE, idempotent=True)
    return store.satellite()


SATELLITE_LOAD_IDEMPOTENT_SQL = f"""WITH {STAGING}, {HUBS}, {LINK}, {SATELLITE}
SELECT hk_l_user_group_activity, min(user_id_from) AS user_id_from, event, event_dt, {_LINEAGE_SQL}
FROM sat GROUP BY hk_l_user_group_activity, event, event_dt"""


def link_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the link's hash keys are unique over all user-group pairs."""
    t = tables(spark, tables_dir)
    per_key = link_of(t).groupBy(vault.LINK_KEY).agg(
        F.count_distinct("hk_user_id", "hk_group_id").alias("pairs_with_key")
    )
    return per_key.agg(
        F.sum("pairs_with_key").cast("long").alias("pairs"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("pairs_with_key") > 1).alias("colliding_keys"),
    )


LINK_KEY_COLLISIONS_SQL = f"""WITH {STAGING}, {HUBS}, {LINK}
SELECT (SELECT count(*) FROM (SELECT DISTINCT hk_user_id, hk_group_id FROM link)) AS pairs,
       count(DISTINCT hk_l_user_group_activity) AS distinct_keys,
       (SELECT count(*) FROM (SELECT hk_l_user_group_activity FROM link GROUP BY 1
                              HAVING count(DISTINCT (hk_user_id, hk_group_id)) > 1)) AS colliding_keys
FROM link"""


def _known_flags(t) -> DataFrame:
    """Staged (group_id, user_id) pairs with row counts and whether each id is in its hub.

    The log is pre-aggregated to one row per pair before the hub lookups.
    """
    pairs = staged(t.group_log).groupBy("group_id", "user_id").agg(F.count(F.lit(1)).alias("rows"))
    users = t.h_users.select("user_id").distinct().withColumn("user_known", F.lit(True))
    groups = t.h_groups.select("group_id").distinct().withColumn("group_known", F.lit(True))
    return (
        pairs.join(users, "user_id", "left")
        .transform(lambda df: salted_lookup(df, groups, ["group_id"], ["user_id"], how="left"))
        .withColumn("user_known", F.coalesce("user_known", F.lit(False)))
        .withColumn("group_known", F.coalesce("group_known", F.lit(False)))
    )


def unmatched_log_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged events the vault loads drop because the user or the group is unknown to the hubs."""
    t = tables(spark, tables_dir)
    flags = _known_flags(t)
    reason = (
        F.when(~F.col("user_known") & F.col("group_known"), "unknown_user")
        .when(F.col("user_known") & ~F.col("group_known"), "unknown_group")
        .when(~F.col("user_known") & ~F.col("group_known"), "unknown_both")
    )
    tagged = flags.withColumn("reason", reason).where(F.col("reason").isNotNull())
    none = F.lit(None).cast("long")
    uid = F.when(F.col("reason") != "unknown_group", F.col("user_id")).otherwise(none)
    gid = F.when(F.col("reason") != "unknown_user", F.col("group_id")).otherwise(none)
    ident = F.struct(uid.alias("user_id"), gid.alias("group_id"))
    return tagged.groupBy("reason").agg(
        F.sum("rows").cast("long").alias("rows"), F.count_distinct(ident).alias("distinct_ids")
    )


UNMATCHED_LOG_EVENTS_SQL = f"""WITH {STAGING},
u AS (SELECT DISTINCT user_id FROM h_users), g AS (SELECT DISTINCT group_id FROM h_groups),
f AS (SELECT s.group_id, s.user_id, u.user_id IS NOT NULL AS uk, g.group_id IS NOT NULL AS gk
      FROM staging s LEFT JOIN u ON s.user_id = u.user_id LEFT JOIN g ON s.group_id = g.group_id)
SELECT 'unknown_user' AS reason, count(*) AS rows, count(DISTINCT user_id) AS distinct_ids FROM f WHERE NOT uk AND gk
HAVING count(*) > 0
UNION ALL
SELECT 'unknown_group', count(*), count(DISTINCT group_id) FROM f WHERE uk AND NOT gk HAVING count(*) > 0
UNION ALL
SELECT 'unknown_both', count(*), count(DISTINCT (user_id, group_id)) FROM f WHERE NOT uk AND NOT gk HAVING count(*) > 0"""


def leave_only_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known user-group pairs whose events are only leaves or invalid, so they never enter the link."""
    t = tables(spark, tables_dir)
    ev = F.col("event")
    per_pair = staged(t.group_log).groupBy("group_id", "user_id").agg(
        F.count_if(ev.isin(*vault.JOIN_EVENTS)).alias("_joins"),
        F.count_if(ev == "leave").alias("leave_events"),
        F.count_if(ev.isNull()).alias("other_events"),
        F.max("datetime").alias("last_event_dt"),
    )
    users = t.h_users.select("user_id").distinct()
    groups = t.h_groups.select("group_id").distinct()
    return (
        per_pair.where(F.col("_joins") == 0)
        .join(users, "user_id", "left_semi")
        .transform(lambda df: salted_lookup(df, groups, ["group_id"], ["user_id"], how="left_semi"))
        .select("group_id", "user_id", "leave_events", "other_events", "last_event_dt")
    )


LEAVE_ONLY_PAIRS_SQL = f"""WITH {STAGING}
SELECT group_id, user_id, count(*) FILTER (WHERE event = 'leave') AS leave_events,
       count(*) FILTER (WHERE event IS NULL) AS other_events, max(datetime) AS last_event_dt
FROM staging
WHERE user_id IN (SELECT user_id FROM h_users) AND group_id IN (SELECT group_id FROM h_groups)
GROUP BY group_id, user_id
HAVING count(*) FILTER (WHERE event IN ('add', 'create')) = 0"""


class RefreshState:
    """The refresh's stored tables and its record of completed loads."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.store = vault.VaultStore(spark, self.root)
        self.staging_path = f"{self.root}/staging"
        self.loads_path = f"{self.root}/_completed_loads"

    def completed(self) -> DataFrame:
        try:
            return self.spark.read.parquet(self.loads_path).select("load_dt")
        except AnalysisException as error:
            if not is_missing_path(error):
                raise
            return self.spark.createDataFrame([], "load_dt timestamp_ntz")


def vault_refresh_run(
    spark: SparkSession, t, root: str, loads_per_run: int = 128, cohort_size: int = 10
) -> DataFrame:
    """Run the log as successive nightly loads, then return the conversion report.

    Loads are taken in ``load_dt`` order, ``loads_per_run`` at a time; within
    a run each load keeps its own lineage and the link and satellite follow
    load-by-load semantics (``vault.link_by_load``, ``vault.satellite_by_load``).
    Each run leaves its last load in staging, as single loads would, appends link
    and satellite rows under its own run id, then records its loads as completed.
    A restart skips recorded loads.  A run is named by its first load, so it
    overwrites what an unfinished one left, even if more loads have arrived since.
    """
    state = RefreshState(spark, root)
    log = t.group_log
    done = state.completed()
    pending = log.select("load_dt").distinct().join(done, "load_dt", "left_anti")
    # The load times are one per night: a bounded list, collected to drive the runs.
    times = [r.load_dt for r in pending.orderBy("load_dt").collect()]
    for i in range(0, len(times), loads_per_run):
        chunk = times[i:i + loads_per_run]
        run = load_id(chunk[0])
        window = (F.col("load_dt") >= ts_literal(chunk[0])) & (F.col("load_dt") <= ts_literal(chunk[-1]))
        delivery = log.where(window)
        stored = staged(delivery).select(*STAGING_COLUMNS)
        stored.where(F.col("load_dt") == ts_literal(chunk[-1])).write.mode("overwrite").parquet(state.staging_path)
        link_new = vault.link_by_load(stored, t.h_users, t.h_groups, state.store.link(exclude_load=run))
        state.store.links.write(link_new, run)
        sat_new = vault.satellite_by_load(
            stored, t.h_users, t.h_groups, state.store.link(), state.store.satellite(exclude_load=run)
        )
        state.store.history.write(sat_new, run)
        spark.createDataFrame([(x,) for x in chunk], "load_dt timestamp_ntz").write.mode("append").parquet(
            state.loads_path)
    cohort = rep.oldest_groups(t.h_groups, cohort_size)
    return rep.group_conversion(cohort, state.store.link(), t.l_groups_dialogs, t.l_user_message)


def vault_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End-to-end nightly refresh over the whole log, then the flagship conversion report."""
    t = tables(spark, tables_dir)
    return vault_refresh_run(spark, t, work_dir(spark, "vault_refresh"))
