"""Approximate jobs: distinct counts, size quantiles, heavy groups and similar groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.operators import reports as rep
from vaultline.operators import rolling
from vaultline.operators import sketches as sk
from vaultline.operators.skew import join_in_parts
from vaultline.plans.common import link_of, tables
from vaultline.session import work_dir


def approx_members_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct linked members per group."""
    link = link_of(tables(spark, tables_dir))
    return sk.approx_distinct_per_group(link, "hk_group_id", "hk_user_id").withColumnRenamed(
        "estimate", "members_estimate")


def approx_authors_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct message authors per group."""
    t = tables(spark, tables_dir)
    pairs = join_in_parts(t.l_groups_dialogs.select("hk_group_id", "hk_message_id"),
                          t.l_user_message.select("hk_message_id", "hk_user_id"), "hk_message_id")
    return sk.approx_distinct_per_group(pairs, "hk_group_id", "hk_user_id").withColumnRenamed(
        "estimate", "authors_estimate")


def approx_group_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of group size in linked members."""
    sizes = rep.group_members(link_of(tables(spark, tables_dir)))
    return sk.approx_quantiles(sizes, "cnt_added_users").select(
        "quantile", F.col("value").cast("long").alias("members"))


def heavy_groups_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups carrying at least one percent of all log events, in one bounded-memory pass."""
    log = tables(spark, tables_dir).group_log
    return sk.heavy_hitters(log.where(F.col("group_id").isNotNull()), "group_id", share=0.01)


def similar_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of groups with largely overlapping linked memberships."""
    link = link_of(tables(spark, tables_dir))
    pairs = sk.similar_sets(link, "hk_group_id", "hk_user_id")
    return pairs.select(
        F.col("a").alias("hk_group_id_a"), F.col("b").alias("hk_group_id_b"),
        F.col("jaccard").alias("jaccard_estimate"))


def rolling_active_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct authors per group over 30 days, from messages that arrive in one load a year."""
    t = tables(spark, tables_dir)
    store = rolling.author_store(spark, work_dir(spark, "rolling_active_authors"))
    year = F.year("load_dt")
    for r in t.h_dialogs.select(year.alias("year")).distinct().orderBy("year").collect():
        rolling.add_messages(store, f"year-{r.year}", t.l_groups_dialogs, t.l_user_message, t.h_dialogs.where(year == r.year))
    return rolling.rolling_authors(store).withColumnRenamed("authors_estimate", "authors_30d_estimate")
