"""Incremental Data Vault loads: the user-group link and its membership-history satellite.

Both loads are insert-only.  The link gets one row per (user, group) pair that
joined or created a group and is known to both hubs; the satellite gets every
staged event of a linked pair that is not stored yet.

Scale notes: the log is reduced to distinct (user_id, group_id) pairs with a
map-side partial aggregation *before* any hub lookup, so the hub joins see one
row per pair instead of one per event.  The satellite then joins the full log
to the pair-to-link-key map on the composite (user_id, group_id) key, which
spreads a hot group across many tasks instead of sending all its rows to one.
Hub joins are left to adaptive execution, which broadcasts a hub only when its
measured size is under the broadcast threshold and splits skewed partitions
otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.functions.keys import hash_key
from vaultline.operators.skew import counted_lookup, salted_lookup
from vaultline.operators.staging import with_lineage
from vaultline.sources.buckets import BUCKETS, BucketedTable

LINK_KEY = "hk_l_user_group_activity"
LINK_COLUMNS = [LINK_KEY, "hk_user_id", "hk_group_id", "load_dt", "load_src"]
SATELLITE_COLUMNS = [LINK_KEY, "user_id_from", "event", "event_dt", "load_dt", "load_src"]
LINK_SCHEMA = (
    "hk_l_user_group_activity bigint, hk_user_id bigint, hk_group_id bigint, "
    "load_dt timestamp_ntz, load_src string"
)
SATELLITE_SCHEMA = (
    "hk_l_user_group_activity bigint, user_id_from bigint, event string, event_dt timestamp_ntz, "
    "load_dt timestamp_ntz, load_src string"
)
KEYED_SCHEMA = (
    "hk_l_user_group_activity bigint, hk_user_id bigint, hk_group_id bigint, user_id_from bigint, event string, "
    "event_dt timestamp_ntz, load_dt timestamp_ntz"
)
JOIN_EVENTS = ("add", "create")


def user_hub(h_users: DataFrame) -> DataFrame:
    """Business id to hash key of users, repeated hub rows once."""
    return h_users.select("user_id", "hk_user_id").distinct()


def group_hub(h_groups: DataFrame) -> DataFrame:
    """Business id to hash key of groups, repeated hub rows once."""
    return h_groups.select("group_id", "hk_group_id").distinct()


def joined_pairs(staging: DataFrame, events=JOIN_EVENTS) -> DataFrame:
    """Distinct (user_id, group_id) pairs with a join or create event."""
    return staging.where(F.col("event").isin(*events)).select("user_id", "group_id").distinct()


def pair_hub_keys(pairs: DataFrame, h_users: DataFrame, h_groups: DataFrame) -> DataFrame:
    """Attach both hub keys to id pairs; pairs unknown to either hub are dropped.

    The group lookup is salted by user: a group holding a large share of all
    pairs is spread over many tasks (see ``operators.skew``).
    """
    with_user = pairs.join(user_hub(h_users), "user_id")
    return salted_lookup(with_user, group_hub(h_groups), ["group_id"], ["user_id"])


def link_candidates(staging: DataFrame, h_users: DataFrame, h_groups: DataFrame) -> DataFrame:
    """Every qualifying pair with its link key (before comparing with the stored link)."""
    keyed = pair_hub_keys(joined_pairs(staging), h_users, h_groups)
    return keyed.select(hash_key("hk_user_id", "hk_group_id").alias(LINK_KEY), "hk_user_id", "hk_group_id")


def link_delta(
    staging: DataFrame,
    h_users: DataFrame,
    h_groups: DataFrame,
    existing: DataFrame | None,
    load_dt,
    load_src: str = "s3",
) -> DataFrame:
    """Link rows to append: qualifying pairs not in ``existing``, stamped with the load."""
    rows = link_candidates(staging, h_users, h_groups)
    if existing is not None:
        rows = rows.join(*same_link(rows, existing), "left_anti")
    return with_lineage(rows, load_dt, load_src).select(*LINK_COLUMNS)


def _equal_beside_key(a: Column, b: Column) -> Column:
    """``a = b`` as a condition beside the join key.

    As an equality it would become a part of the key, and tables dealt into buckets
    by the link key alone would be shuffled again.
    """
    return a.between(b, b)


def same_link(rows: DataFrame, link: DataFrame, *more: Column) -> tuple[DataFrame, Column]:
    """The link's keys, renamed, with ``more`` columns, and the condition that joins them to ``rows`` by link key and pair."""
    stored = link.select(F.col(LINK_KEY).alias("_hk"), F.col("hk_user_id").alias("_u"), F.col("hk_group_id").alias("_g"), *more)
    same = (rows[LINK_KEY] == stored["_hk"]) & _equal_beside_key(rows["hk_user_id"], stored["_u"])
    return stored, same & _equal_beside_key(rows["hk_group_id"], stored["_g"])


def link_key_map(staging: DataFrame, h_users: DataFrame, h_groups: DataFrame, link: DataFrame) -> DataFrame:
    """(user_id, group_id) to link key, for every staged pair present in ``link``."""
    pairs = staging.select("user_id", "group_id").distinct()
    keyed = pair_hub_keys(pairs, h_users, h_groups).withColumn(LINK_KEY, hash_key("hk_user_id", "hk_group_id"))
    return keyed.join(*same_link(keyed, link), "left_semi").select("user_id", "group_id", LINK_KEY)


def satellite_rows(staging: DataFrame, h_users: DataFrame, h_groups: DataFrame, link: DataFrame) -> DataFrame:
    """One history row per staged event of a linked pair, repeats kept."""
    keys = link_key_map(staging, h_users, h_groups, link)
    return staging.join(keys, ["user_id", "group_id"]).select(
        LINK_KEY, "user_id_from", "event", F.col("datetime").alias("event_dt")
    )


def _anti_on_history(rows: DataFrame, existing: DataFrame, null_safe: bool, earlier_loads: bool = False) -> DataFrame:
    """Rows that are not stored yet; with ``earlier_loads``, stored rows of a row's own load do not count."""
    ex = existing.select(
        F.col(LINK_KEY).alias("_hk"), F.col("event").alias("_event"), F.col("event_dt").alias("_event_dt"),
        F.col("load_dt").alias("_load_dt"),
    )
    if null_safe:
        cond = (
            (rows[LINK_KEY] == ex["_hk"])
            & (_equal_beside_key(rows["event"], ex["_event"]) | (rows["event"].isNull() & ex["_event"].isNull()))
            & (_equal_beside_key(rows["event_dt"], ex["_event_dt"]) | (rows["event_dt"].isNull() & ex["_event_dt"].isNull()))
        )
    else:
        # Plain equality: a NULL event or time never matches, so such rows are inserted again.
        cond = (
            (rows[LINK_KEY] == ex["_hk"])
            & _equal_beside_key(rows["event"], ex["_event"])
            & _equal_beside_key(rows["event_dt"], ex["_event_dt"])
        )
    if earlier_loads:
        cond = cond & (ex["_load_dt"] < rows["load_dt"])
    return rows.join(ex, cond, "left_anti")


def satellite_delta(
    staging: DataFrame,
    h_users: DataFrame,
    h_groups: DataFrame,
    link: DataFrame,
    existing: DataFrame | None,
    load_dt,
    load_src: str = "s3",
    idempotent: bool = False,
) -> DataFrame:
    """Satellite rows to append.

    Default: every linked staged event whose (link key, event, time) is not
    stored; NULL never equals anything, so NULL-event or NULL-time rows are
    appended on every run.  ``idempotent=True`` keeps one row per key with NULL
    equal to NULL and the smallest inviter, and appends only keys not stored.
    """
    rows = satellite_rows(staging, h_users, h_groups, link)
    if idempotent:
        rows = rows.groupBy(LINK_KEY, "event", "event_dt").agg(F.min("user_id_from").alias("user_id_from"))
    if existing is not None:
        rows = _anti_on_history(rows, existing, null_safe=idempotent)
    return with_lineage(rows, load_dt, load_src).select(*SATELLITE_COLUMNS)


class VaultStore:
    """Stored link and satellite tables under one folder, both dealt into buckets by the link key.

    Each load writes only its own partition, and reads the others; a rerun of
    the same load rewrites its partition instead of adding to it, so a restart
    after a failure leaves no duplicates.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.links = BucketedTable(spark, f"{self.root}/l_user_group_activity", LINK_SCHEMA, LINK_KEY, buckets)
        self.history = BucketedTable(spark, f"{self.root}/s_auth_history", SATELLITE_SCHEMA, LINK_KEY, buckets)

    def link(self, exclude_load: str | None = None) -> DataFrame:
        return self.links.read(exclude_load)

    def satellite(self, exclude_load: str | None = None) -> DataFrame:
        return self.history.read(exclude_load)

    def load_link(self, staging, h_users, h_groups, load: str, load_dt, load_src: str = "s3") -> int:
        """Append the link rows of one load; returns the number of rows written."""
        delta = link_delta(staging, h_users, h_groups, self.link(exclude_load=load), load_dt, load_src)
        return self.links.write(delta, load)

    def load_satellite(
        self, staging, h_users, h_groups, load: str, load_dt, load_src: str = "s3", idempotent: bool = False
    ) -> int:
        """Append the satellite rows of one load, after the link of the same load."""
        delta = satellite_delta(
            staging,
            h_users,
            h_groups,
            self.link(),
            self.satellite(exclude_load=load),
            load_dt,
            load_src,
            idempotent=idempotent,
        )
        return self.history.write(delta, load)

    def link_rows_of(self, load: str) -> DataFrame:
        return self.links.read(only_load=load)

    def satellite_rows_of(self, load: str) -> DataFrame:
        return self.history.read(only_load=load)


def keyed_rows(staging: DataFrame, h_users: DataFrame, h_groups: DataFrame) -> DataFrame:
    """Every staged row whose user and group are known, with both hub keys and the link key (``KEYED_SCHEMA``).

    Rows move once, to their users; the groups, which are few, come to them.
    """
    rows = staging.select("group_id", "user_id", "user_id_from", "event", F.col("datetime").alias("event_dt"), "load_dt")
    rows = counted_lookup(rows, group_hub(h_groups), ["group_id"], ["user_id"]).drop("group_id").join(user_hub(h_users), "user_id")
    return rows.select(hash_key("hk_user_id", "hk_group_id").alias(LINK_KEY), "hk_user_id", "hk_group_id",
                       "user_id_from", "event", "event_dt", "load_dt")


def link_by_load(staging: DataFrame, h_users: DataFrame, h_groups: DataFrame, existing: DataFrame | None,
                 load_src: str = "s3") -> DataFrame:
    """Link rows for a run of several nightly loads at once, as if loaded one by one.

    ``staging`` keeps each row's own ``load_dt``.  A new pair is stamped with
    the first load that brought a qualifying event for it, which is the load
    that would have inserted it in a load-by-load run.
    """
    firsts = (
        staging.where(F.col("event").isin(*JOIN_EVENTS))
        .groupBy("user_id", "group_id")
        .agg(F.min("load_dt").alias("load_dt"))
    )
    keyed = pair_hub_keys(firsts, h_users, h_groups)
    return new_links(keyed.withColumn(LINK_KEY, hash_key("hk_user_id", "hk_group_id")), existing, load_src)


def new_links(joins: DataFrame, existing: DataFrame | None, load_src: str = "s3") -> DataFrame:
    """Link rows of the pairs in ``joins`` (keyed rows of qualifying events) that are not in ``existing``."""
    rows = joins.groupBy(LINK_KEY, "hk_user_id", "hk_group_id").agg(F.min("load_dt").alias("load_dt"))
    if existing is not None:
        rows = rows.join(*same_link(rows, existing), "left_anti")
    return rows.select(LINK_KEY, "hk_user_id", "hk_group_id", "load_dt", F.lit(load_src).alias("load_src"))


def satellite_by_load(staging: DataFrame, h_users: DataFrame, h_groups: DataFrame, link: DataFrame,
                      existing: DataFrame | None, load_src: str = "s3") -> DataFrame:
    """Satellite rows for a run of several nightly loads, as if loaded one by one.

    ``link`` holds every pair linked so far with the ``load_dt`` that linked
    it.  A staged row is kept when its pair was linked at or before its own
    load.  A row with a non-NULL event and time is inserted only at the first
    load that carries its (link, event, time) key, all copies of that load
    included, and only when no earlier load stored the key, so a load may come in
    several parts; rows with a NULL event or time are inserted every time, as
    plain equality never matches them.
    """
    pairs = pair_hub_keys(staging.select("user_id", "group_id").distinct(), h_users, h_groups).withColumn(
        LINK_KEY, hash_key("hk_user_id", "hk_group_id"))
    linked = same_link(pairs, link, F.col("load_dt").alias("_linked_at"))
    keys = pairs.join(*linked).select("user_id", "group_id", LINK_KEY, "_linked_at")
    rows = staging.join(keys, ["user_id", "group_id"]).withColumnRenamed("datetime", "event_dt")
    return _new_history(rows, existing, load_src)


def history_of_keyed(keyed: DataFrame, link: DataFrame, existing: DataFrame | None, load_src: str = "s3") -> DataFrame:
    """``satellite_by_load`` for rows that have their keys already (see ``keyed_rows``)."""
    linked = same_link(keyed, link, F.col("load_dt").alias("_linked_at"))
    return _new_history(keyed.join(*linked), existing, load_src)


def _new_history(rows: DataFrame, existing: DataFrame | None, load_src: str) -> DataFrame:
    """Satellite rows of keyed rows that came with or after the load that linked their pair (``_linked_at``)."""
    rows = rows.where(F.col("load_dt") >= F.col("_linked_at")).select(LINK_KEY, "user_id_from", "event", "event_dt", "load_dt")
    rows = not_stored_before(rows, existing)
    return rows.select(LINK_KEY, "user_id_from", "event", "event_dt", "load_dt", F.lit(load_src).alias("load_src"))


def not_stored_before(rows: DataFrame, existing: DataFrame | None) -> DataFrame:
    """History rows, each with the load that stores it, that no earlier load has stored.

    Of equal (link, event, time) keys only the rows of the first load stay, all its
    copies included.  NULL equals nothing, so rows with a NULL event or time always stay.
    """
    comparable = F.col("event").isNotNull() & F.col("event_dt").isNotNull()
    first_load = F.min("load_dt").over(Window.partitionBy(LINK_KEY, "event", "event_dt"))
    rows = rows.withColumn("_first", F.when(comparable, first_load)).where(
        F.col("_first").isNull() | (F.col("load_dt") == F.col("_first"))
    )
    if existing is not None:
        rows = _anti_on_history(rows, existing, null_safe=False, earlier_loads=True)
    return rows
