"""Vault loads while the hubs still grow: events of unknown users or groups wait until their pair can be linked.

A hub row counts from its own load time on.  Every nightly load takes the rows that
still wait together with its own, links the pairs that both hubs know by now, and
stores the rows of linked pairs.  All others are the new waiting table.  Link,
satellite and waiting table change together (see ``sources.runs``), so a
stopped load is repeated without losing or repeating a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.functions.keys import hash_key
from vaultline.operators import vault
from vaultline.operators.skew import counted_lookup
from vaultline.operators.staging import STAGING_COLUMNS, STAGING_SCHEMA, load_id, staged, ts_literal
from vaultline.session import ensure_checkpoint_dir
from vaultline.sources.buckets import BUCKETS, BucketedTable
from vaultline.sources.runs import RunStore, StoredTable

PAIR = ["user_id", "group_id"]
ARRIVED_SCHEMA = (
    f"{vault.LINK_KEY} bigint, hk_user_id bigint, hk_group_id bigint, known_since timestamp_ntz, {STAGING_SCHEMA}"
)


def replay_store(spark: SparkSession, root: str) -> RunStore:
    return RunStore(spark, root, {
        "link": StoredTable(vault.LINK_SCHEMA, vault.LINK_KEY, BUCKETS),
        "satellite": StoredTable(vault.SATELLITE_SCHEMA, vault.LINK_KEY, BUCKETS),
        "waiting": StoredTable(STAGING_SCHEMA),
    })


def known_since(hub: DataFrame, key: str, hash_key: str) -> DataFrame:
    """Per business id the hub row that was loaded first: ``key, hash_key, <key>_since``."""
    first = hub.groupBy(key).agg(F.min(F.struct("load_dt", hash_key)).alias("_first"))
    return first.select(key, F.col(f"_first.{hash_key}").alias(hash_key), F.col("_first.load_dt").alias(f"{key}_since"))


def keyed_rows(rows: DataFrame, h_users: DataFrame, h_groups: DataFrame) -> DataFrame:
    """Staged rows with both hub keys, the link key, and the time since when both hubs know the pair (NULL: never).

    Rows of unknown ids get a key of their own ids in place of the link key, which spreads them.
    """
    groups = known_since(h_groups, "group_id", "hk_group_id")
    found = counted_lookup(rows, groups, ["group_id"], ["user_id"], how="left").join(
        known_since(h_users, "user_id", "hk_user_id"), "user_id", "left")
    known = F.col("hk_user_id").isNotNull() & F.col("hk_group_id").isNotNull()
    key = F.when(known, hash_key("hk_user_id", "hk_group_id")).otherwise(F.xxhash64(*PAIR))
    return found.select(key.alias(vault.LINK_KEY), "hk_user_id", "hk_group_id",
                        F.when(known, F.greatest("user_id_since", "group_id_since")).alias("known_since"), *STAGING_COLUMNS)


def with_linking_load(rows: DataFrame, link: DataFrame, loads: list) -> DataFrame:
    """Keyed rows with the load that links their pair: ``linked_at`` (NULL: not yet), and whether it ``is_new``.

    ``loads`` are the load times of this run in order.
    """
    joins = F.when(F.col("event").isin(*vault.JOIN_EVENTS), F.col("load_dt"))
    rows = rows.withColumn("_joined", F.min(joins).over(Window.partitionBy(vault.LINK_KEY, *PAIR)))
    can_link = F.col("_joined").isNotNull() & F.col("known_since").isNotNull()
    ready = F.greatest("_joined", "known_since")
    first_load = F.array_min(F.filter(F.array(*[ts_literal(x) for x in loads]), lambda x: x >= ready))
    return rows.join(*vault.same_link(rows, link, F.col("load_dt").alias("_linked")), "left").select(
        rows["*"], F.coalesce("_linked", F.when(can_link, first_load)).alias("linked_at"), F.col("_linked").isNull().alias("is_new"))


def load_run(store: RunStore, delivery: DataFrame, h_users: DataFrame, h_groups: DataFrame, loads: list,
             load_src: str = "s3") -> None:
    """Load one run of nightly deliveries, each row as its own load would store it, and record it.

    The run's rows are moved to the buckets of link and satellite once; all else happens where they lie.
    """
    run = load_id(loads[0])
    rows = store.latest("waiting").unionByName(staged(delivery).select(*STAGING_COLUMNS))
    arrived = BucketedTable(store.spark, f"{store.root}/arrived", ARRIVED_SCHEMA, vault.LINK_KEY)
    arrived.write(keyed_rows(rows, h_users, h_groups), run)
    rows = with_linking_load(arrived.read(only_load=run), store.read("link"), loads)
    linked = rows.where(F.col("linked_at").isNotNull())
    new = linked.where("is_new").groupBy(vault.LINK_KEY, "hk_user_id", "hk_group_id").agg(F.min("linked_at").alias("load_dt"))
    store.write(run, "link", new.withColumn("load_src", F.lit(load_src)))
    history = linked.select(
        vault.LINK_KEY, "user_id_from", "event", F.col("datetime").alias("event_dt"),
        F.greatest("load_dt", "linked_at").alias("load_dt"))
    store.write(run, "satellite", vault.not_stored_before(history, store.read("satellite")).select(
        vault.LINK_KEY, "user_id_from", "event", "event_dt", "load_dt", F.lit(load_src).alias("load_src")))
    store.write(run, "waiting", rows.where(F.col("linked_at").isNull()).select(*STAGING_COLUMNS))
    store.record(run, ["link", "satellite", "waiting"], note=load_id(loads[-1]))


def replay_loads(store: RunStore, log: DataFrame, h_users: DataFrame, h_groups: DataFrame, loads_per_run: int = 1) -> None:
    """Load every nightly delivery of ``log`` that no recorded run has taken yet, oldest first.

    ``loads_per_run`` loads share one run; each keeps its own load time, so the
    stored rows are the same for any number.
    """
    ensure_checkpoint_dir(store.spark)
    done = max((r.note for r in store.recorded()), default="")
    # One load time per night: a bounded list that drives the runs.
    times = [r.load_dt for r in log.select("load_dt").distinct().orderBy("load_dt").collect() if load_id(r.load_dt) > done]
    for i in range(0, len(times), loads_per_run):
        loads = times[i:i + loads_per_run]
        delivery = log.where(F.col("load_dt").between(ts_literal(loads[0]), ts_literal(loads[-1])))
        load_run(store, delivery, h_users, h_groups, loads)


def waiting_report(store: RunStore, log: DataFrame, h_users: DataFrame, h_groups: DataFrame) -> DataFrame:
    """Per pair that ever joined: its first load, the load that linked it, and how many of its rows had to wait."""
    link = store.read("link").select("hk_user_id", "hk_group_id", F.col("load_dt").alias("linked_load_dt"))
    groups = known_since(h_groups, "group_id", "hk_group_id").select("group_id", "hk_group_id")
    linked = counted_lookup(link, groups, ["hk_group_id"], ["hk_user_id"]).join(
        known_since(h_users, "user_id", "hk_user_id"), "hk_user_id").select(*PAIR, "linked_load_dt")
    joins = F.when(F.col("event").isin(*vault.JOIN_EVENTS), F.col("load_dt"))
    early = F.col("linked_load_dt").isNull() | (F.col("load_dt") < F.col("linked_load_dt"))
    return (
        staged(log).join(linked, PAIR, "left").groupBy("group_id", "user_id")
        .agg(F.min(joins).alias("first_load_dt"), F.first("linked_load_dt").alias("linked_load_dt"),
             F.count_if(early).alias("waited_rows"))
        .where(F.col("first_load_dt").isNotNull())
    )
