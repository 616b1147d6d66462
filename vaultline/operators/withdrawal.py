"""Take back what a faulty source delivered, repairing only the pairs that it touched.

Staging loses the source's rows.  The link row and the history of every pair with such
a row are taken back and built again from the pair's other rows; no other pair is
read or written.  All tables change together when the run is recorded (see
``sources.runs``), and the withdrawn rows are kept in a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.keys import hash_key
from vaultline.operators import vault
from vaultline.operators.replay import PAIR
from vaultline.operators.staging import STAGING_SCHEMA
from vaultline.session import ensure_checkpoint_dir
from vaultline.sources.runs import RunStore, StoredTable

CHANGE_SCHEMA = (
    "hk_user_id bigint, hk_group_id bigint, change string, old_load_dt timestamp_ntz, new_load_dt timestamp_ntz, "
    "withdrawn_rows bigint"
)
CHANGE_COLUMNS = ["hk_user_id", "hk_group_id", "change", "old_load_dt", "new_load_dt", "withdrawn_rows"]


def withdrawal_store(spark: SparkSession, root: str) -> RunStore:
    return RunStore(spark, root, {
        "staging": StoredTable(STAGING_SCHEMA, "load_src"),
        "link": StoredTable(vault.LINK_SCHEMA, vault.LINK_KEY),
        "satellite": StoredTable(vault.SATELLITE_SCHEMA, vault.LINK_KEY),
        "quarantine": StoredTable(STAGING_SCHEMA),
        "changes": StoredTable(CHANGE_SCHEMA),
    })


def first_load(store: RunStore, run: str, staging: DataFrame, h_users: DataFrame, h_groups: DataFrame) -> None:
    """Store ``staging`` with its link and satellite, each row under its own load time."""
    store.write(run, "staging", staging)
    store.write(run, "link", vault.link_by_load(staging, h_users, h_groups, None))
    link = store.spark.read.parquet(f"{store.root}/link/run={run}")
    store.write(run, "satellite", vault.satellite_by_load(staging, h_users, h_groups, link, None))
    store.record(run, ["staging", "link", "satellite"])


def withdraw_source(store: RunStore, run: str, source: str, h_users: DataFrame, h_groups: DataFrame) -> DataFrame:
    """Remove everything stored from ``source``; returns the link rows that this removed or moved to a later load.

    The name must match ``load_src`` exactly.  A run that is already recorded only
    returns its changes again; withdrawing a source twice changes nothing the second time.
    """
    if run not in {r.run for r in store.recorded()}:
        ensure_checkpoint_dir(store.spark)
        staging, link = store.read("staging"), store.read("link")
        withdrawn = staging.where(F.col("load_src") == source)
        store.write(run, "quarantine", withdrawn)
        touched = vault.pair_hub_keys(withdrawn.groupBy(*PAIR).agg(F.count("*").alias("n")), h_users, h_groups)
        touched = touched.select(*PAIR, "hk_user_id", "hk_group_id", hash_key("hk_user_id", "hk_group_id").alias(vault.LINK_KEY),
                                 "n").checkpoint()
        rest = staging.where(F.col("load_src") != source).join(touched.select(*PAIR).distinct(), PAIR, "left_semi").checkpoint()
        for table in ("link", "satellite"):
            store.take_back(run, table, touched.select(vault.LINK_KEY))
        store.take_back(run, "staging", store.spark.createDataFrame([(source,)], "load_src string"))
        store.write(run, "link", vault.link_by_load(rest, h_users, h_groups, None))
        repaired = store.spark.read.parquet(f"{store.root}/link/run={run}")
        store.write(run, "satellite", vault.satellite_by_load(rest, h_users, h_groups, repaired, None))
        pair = ["hk_user_id", "hk_group_id"]
        changes = (
            touched.groupBy(*pair).agg(F.sum("n").alias("withdrawn_rows"))
            .join(link.select(*pair, F.col("load_dt").alias("old_load_dt")), pair)
            .join(repaired.select(*pair, F.col("load_dt").alias("new_load_dt")), pair, "left")
            .withColumn("change", F.when(F.col("new_load_dt").isNull(), "removed").when(
                F.col("new_load_dt") > F.col("old_load_dt"), "moved"))
            .where(F.col("change").isNotNull())
        )
        store.write(run, "changes", changes.select(*CHANGE_COLUMNS))
        store.record(run, ["link", "satellite", "quarantine", "changes", *(f"{t}_taken_back" for t in ("staging", "link", "satellite"))],
                     note=f"withdrawn: {source}")
    return store.spark.read.schema(CHANGE_SCHEMA).parquet(f"{store.root}/changes/run={run}")
