"""Invitation-graph jobs: tree depth, cascade size and communities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultline.operators import graphs
from vaultline.plans.common import tables
from vaultline.session import ensure_checkpoint_dir


def invite_tree_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depth of each member in their group's invitation tree (NULL on or into a cycle)."""
    ensure_checkpoint_dir(spark)
    forest = graphs.invitation_forest(tables(spark, tables_dir).group_log)
    return graphs.tree_depths(forest).select("group_id", "user_id", "inviter", "depth")


def invite_cascade_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everyone each root member brought into a group directly or through others."""
    ensure_checkpoint_dir(spark)
    forest = graphs.invitation_forest(tables(spark, tables_dir).group_log)
    return graphs.cascades(graphs.tree_depths(forest))


def invite_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Communities of users connected by invitations across all groups."""
    ensure_checkpoint_dir(spark)
    return graphs.invite_communities(tables(spark, tables_dir).group_log)
