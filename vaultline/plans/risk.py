"""Leave-risk job: train on past spells, score every current member."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.operators import membership as mem
from vaultline.operators import messages as msg
from vaultline.operators import risk
from vaultline.operators.skew import salted_lookup
from vaultline.operators.vault import group_hub, user_hub
from vaultline.plans.common import tables
from vaultline.session import work_dir


def member_messages(t) -> DataFrame:
    """Messages with the business ids of their author and group (through the hubs)."""
    gm = msg.group_messages(t.l_groups_dialogs, t.l_user_message, t.h_dialogs)
    known = gm.join(user_hub(t.h_users), "hk_user_id")
    # One group can hold a large share of all messages, so its lookups are spread by user and time.
    return salted_lookup(known, group_hub(t.h_groups), ["hk_group_id"], ["user_id", "message_ts"]).select(
        "group_id", "user_id", "message_ts")


def risk_inputs(spark: SparkSession, tables_dir: str):
    """Spells, the end of the data, and snapshot features (training and current)."""
    t = tables(spark, tables_dir)
    spells = risk.numbered_spells(mem.spells(t.group_log))
    # One value: the newest event time, the "now" of the data.
    as_of = t.group_log.agg(F.max("datetime")).first()[0]
    snaps = risk.member_months(spells, as_of)
    stored = work_dir(spark, "leave_risk_model") + "/snapshots"
    # Training reads its rows several times; stored, the joins behind them run once.
    risk.spell_snapshots(snaps, risk.message_months(member_messages(t))).write.parquet(stored)
    rows = risk.snapshot_features(spark.read.parquet(stored))
    # Current members are scored at the month boundary after the end of the data, like the snapshots.
    now = F.col("snap") == risk.scoring_month(as_of)
    feats, now_feats = rows.where(~now), rows.where(now)
    return feats, now_feats, as_of


def leave_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk that each current member leaves their group within 30 days."""
    feats, now_feats, as_of = risk_inputs(spark, tables_dir)
    model = risk.fit(risk.labelled(feats, as_of), work_dir(spark, "leave_risk_model") + "/model")
    scored = risk.risk_scores(model, now_feats)
    return scored.select(
        "group_id", "user_id", "spell_start", "tenure_days", F.col("user_msgs").alias("messages_last_month"),
        "group_size", "risk")
