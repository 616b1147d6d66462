"""Cohort engagement reports: oldest groups, members, message authors and conversion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.operators.vault import LINK_KEY


def distinct_groups(h_groups: DataFrame) -> DataFrame:
    """The group hub with repeated rows counted once."""
    return h_groups.select("hk_group_id", "group_id", "registration_dt").distinct()


def oldest_groups(h_groups: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` earliest-registered groups, NULL times last, ties by smaller hash key.

    Sort plus limit plans as a per-partition top-k followed by a merge of at
    most ``k`` rows per partition; the result is bounded by ``k``.
    """
    order = [F.asc_nulls_last("registration_dt"), F.asc("hk_group_id")]
    top = distinct_groups(h_groups).orderBy(*order).limit(k)
    # Ranking k rows in one window partition is bounded work.
    return top.withColumn("cohort_rank", F.row_number().over(Window.orderBy(*order)))


def group_authors(dialogs: DataFrame, authors: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Distinct message authors per group: ``hk_group_id, cnt_users_in_group_with_messages``.

    With ``groups`` (a bounded cohort) the dialogs are restricted to it first by
    a broadcast semi join, before the message join shuffles anything.
    """
    d = dialogs.select("hk_group_id", "hk_message_id")
    if groups is not None:
        d = d.join(F.broadcast(groups.select("hk_group_id")), "hk_group_id", "left_semi")
    a = authors.select("hk_message_id", "hk_user_id")
    return (
        d.join(a, "hk_message_id")
        .groupBy("hk_group_id")
        .agg(F.count_distinct("hk_user_id").alias("cnt_users_in_group_with_messages"))
    )


def group_members(link: DataFrame, satellite: DataFrame | None = None, members: str = "linked") -> DataFrame:
    """Distinct members per group from the link: ``hk_group_id, cnt_added_users``.

    ``members='linked'`` counts every user in the link with the group (a create
    counts as joining, leaves never reduce the count).  ``members='added'``
    counts only users whose link has an ``add`` event in ``satellite``.
    """
    rows = link.select(LINK_KEY, "hk_group_id", "hk_user_id")
    if members == "added":
        if satellite is None:
            raise ValueError("members='added' needs the satellite")
        added = satellite.where(F.col("event") == "add").select(LINK_KEY)
        rows = rows.join(added, LINK_KEY, "left_semi")
    elif members != "linked":
        raise ValueError(f"unknown members mode {members!r}")
    return rows.groupBy("hk_group_id").agg(F.count_distinct("hk_user_id").alias("cnt_added_users"))


def rounded_percent(part: str, whole: str) -> Column:
    """``100 * part / whole`` rounded half up to 2 decimals, exactly, as double; 0 when whole is 0.

    Integer arithmetic: floor((20000 * part + whole) / (2 * whole)) / 100.
    """
    scaled = F.expr(f"(20000 * `{part}` + `{whole}`) div (2 * `{whole}`)")
    return F.when(F.col(whole) > 0, scaled / F.lit(100.0)).otherwise(F.lit(0.0))


def conversion_table(groups: DataFrame, members: DataFrame, authors: DataFrame, bounded: bool = False,
                     key: str | list[str] = "hk_group_id") -> DataFrame:
    """Members and authors per group of ``groups`` (zeros kept) and their conversion.

    ``bounded=True`` states that ``groups`` is a small cohort; the per-group
    counts then hold at most one row per cohort group and are broadcast.
    """
    if bounded:
        members, authors = F.broadcast(members), F.broadcast(authors)
    out = (
        groups.join(members, key, "left")
        .join(authors, key, "left")
        .withColumn("cnt_added_users", F.coalesce("cnt_added_users", F.lit(0)).cast("long"))
        .withColumn(
            "cnt_users_in_group_with_messages",
            F.coalesce("cnt_users_in_group_with_messages", F.lit(0)).cast("long"),
        )
    )
    return out.withColumn("group_conversion", rounded_percent("cnt_users_in_group_with_messages", "cnt_added_users"))


def cohort_members(
    cohort: DataFrame, link: DataFrame, satellite: DataFrame | None = None, members: str = "linked"
) -> DataFrame:
    """Members of each cohort group, zeros kept, largest first."""
    keys = cohort.select("hk_group_id")
    scoped = link.join(F.broadcast(keys), "hk_group_id", "left_semi")
    counts = group_members(scoped, satellite, members)
    return (
        keys.join(F.broadcast(counts), "hk_group_id", "left")
        .select("hk_group_id", F.coalesce("cnt_added_users", F.lit(0)).cast("long").alias("cnt_added_users"))
        .orderBy(F.desc("cnt_added_users"), F.asc("hk_group_id"))
    )


def group_conversion(
    cohort: DataFrame,
    link: DataFrame,
    dialogs: DataFrame,
    authors: DataFrame,
    satellite: DataFrame | None = None,
    members: str = "linked",
) -> DataFrame:
    """Authors as a percentage of members for each cohort group, highest first.

    Authors need not be members, so the percentage may exceed 100.
    """
    keys = cohort.select("hk_group_id")
    scoped = link.join(F.broadcast(keys), "hk_group_id", "left_semi")
    m = group_members(scoped, satellite, members)
    a = group_authors(dialogs, authors, keys)
    return (
        conversion_table(keys, m, a, bounded=True)
        .select("hk_group_id", "cnt_added_users", "cnt_users_in_group_with_messages", "group_conversion")
        .orderBy(F.desc("group_conversion"), F.asc("hk_group_id"))
    )


def top_k(df: DataFrame, measure: str, k: int = 10, key: str = "hk_group_id") -> DataFrame:
    """The ``k`` rows with the largest ``measure``, ties by smaller ``key``."""
    return df.orderBy(F.desc(measure), F.asc(key)).limit(k)
