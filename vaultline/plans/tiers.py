"""The warehouse tables in their declared storage layout, moved to coarser calendar tiers as time passes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.calendar import calendar_tier, tier_partition
from vaultline.operators import vault
from vaultline.operators.quality import union_all
from vaultline.operators.staging import STAGING_COLUMNS
from vaultline.operators.tiers import TieredTable
from vaultline.plans.common import staging_of, tables
from vaultline.plans.sql import HUBS, STAGING
from vaultline.plans.staging import TIER_AS_OF, tier_sql
from vaultline.session import work_dir

NEXT_AS_OF = "2025-01-01"


def vault_retier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store staging, link and satellite by calendar tier, advance the date, and report what became of each partition.

    Only partitions whose tier changes are rewritten.  Raises when a table holds
    another number of rows after the move.
    """
    t, root = tables(spark, tables_dir), work_dir(spark, "vault_retier")
    link_key = (vault.LINK_KEY,)

    def store(name: str, rows: DataFrame, ts_col: str, keys: tuple[str, ...]) -> TieredTable:
        table = TieredTable(spark, f"{root}/{name}", rows.schema, ts_col, keys)
        table.write(rows, TIER_AS_OF)
        return table

    staging = staging_of(t).select(*STAGING_COLUMNS)
    log = store("group_log", staging, "datetime", ("group_id", "user_id"))
    link = store("l_user_group_activity", vault.link_by_load(staging, t.h_users, t.h_groups, None), "load_dt", link_key)
    history = vault.satellite_by_load(staging, t.h_users, t.h_groups, link.read(TIER_AS_OF), None)
    satellite = store("s_auth_history", history, "load_dt", link_key)
    moves = []
    for name, table in {"group_log": log, "l_user_group_activity": link, "s_auth_history": satellite}.items():
        table.advance(TIER_AS_OF, NEXT_AS_OF)
        if table.read(TIER_AS_OF).count() != table.read(NEXT_AS_OF).count():
            raise RuntimeError(f"{name} changed while its partitions were moved")
        before = table.read(TIER_AS_OF).groupBy("partition_date", "tier").agg(F.count("*").alias("rows"))
        new_tier = calendar_tier("partition_date", NEXT_AS_OF)
        moves.append(before.select(
            F.lit(name).alias("table_name"), F.col("partition_date").alias("old_partition"), F.col("tier").alias("old_tier"),
            "rows", new_tier.alias("new_tier"), tier_partition("partition_date", NEXT_AS_OF).alias("new_partition"),
            (~F.col("tier").eqNullSafe(new_tier)).alias("rewritten")))
    return union_all(moves)


_OLD_TIER, _OLD_PARTITION = tier_sql("d")
_NEW_TIER, _NEW_PARTITION = tier_sql("d", NEXT_AS_OF)
VAULT_RETIER_SQL = f"""WITH {STAGING}, {HUBS},
keyed AS (SELECT s.*, uh.hk_user_id, gh.hk_group_id
          FROM staging s JOIN uh ON s.user_id = uh.user_id JOIN gh ON s.group_id = gh.group_id),
firsts AS (SELECT hk_user_id, hk_group_id, min(load_dt) AS linked_at FROM keyed WHERE event IN ('add', 'create') GROUP BY ALL),
history AS (SELECT k.*, min(load_dt) OVER (PARTITION BY hk_user_id, hk_group_id, event, datetime) AS first_load
            FROM keyed k JOIN firsts USING (hk_user_id, hk_group_id) WHERE load_dt >= linked_at),
stored AS (
  SELECT 'group_log' AS table_name, CAST(datetime AS DATE) AS d FROM staging
  UNION ALL SELECT 'l_user_group_activity', CAST(linked_at AS DATE) FROM firsts
  UNION ALL SELECT 's_auth_history', CAST(load_dt AS DATE) FROM history
  WHERE event IS NULL OR datetime IS NULL OR load_dt = first_load)
SELECT table_name, {_OLD_PARTITION} AS old_partition, {_OLD_TIER} AS old_tier, count(*) AS rows,
       {_NEW_TIER} AS new_tier, {_NEW_PARTITION} AS new_partition,
       {_OLD_TIER} IS DISTINCT FROM {_NEW_TIER} AS rewritten
FROM stored GROUP BY ALL"""
