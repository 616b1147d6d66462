"""Leave-risk model: how likely a current member is to leave the group within a horizon.

Training examples are monthly snapshots of past membership spells: at the
first day of every month a pair was a member, the label says whether the
spell ended within the horizon.  Snapshots whose horizon reaches past the end
of the data are left out (their outcome is unknown).  Features describe the
member at the snapshot: tenure, earlier spells in the group, how many members
and how many messages the group had, how many groups the user was in, and the
user's own messages in the group during the month before.  A Spark ML
logistic regression learns the risk; every spell still open at the end of the
data is scored with features taken at that time.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.operators.skew import salted_lookup
from vaultline.operators.staging import ts_literal

FEATURES = ["log_tenure", "prior_spells", "log_group_size", "log_user_groups", "log_user_msgs", "log_group_msgs",
            "active_last_month"]
HORIZON_DAYS = 30


def numbered_spells(spells: DataFrame) -> DataFrame:
    """Add ``prior_spells``: how many earlier spells the user had in the group."""
    earlier = F.row_number().over(Window.partitionBy("group_id", "user_id").orderBy("spell_start")) - 1
    return spells.withColumn("prior_spells", earlier)


def member_months(spells: DataFrame, as_of) -> DataFrame:
    """Numbered spells with ``snaps``: the month starts at which the pair was a member (up to ``as_of``).

    A spell still open also gets the month after ``as_of``, at which its member is
    scored.  Spells without any month are left out.
    """
    end = F.coalesce(F.col("spell_end"), ts_literal(as_of))
    first = F.add_months(F.trunc("spell_start", "month"), 1)
    none = F.array().cast("array<date>")
    months = F.when(first <= F.to_date(end), F.sequence(first, F.to_date(end), F.expr("INTERVAL 1 MONTH"))).otherwise(none)
    held = F.filter(months, lambda m: m.cast("timestamp_ntz") < end)
    now = F.when(F.col("spell_end").isNull(), F.array(scoring_month(as_of))).otherwise(none)
    return spells.select(
        "group_id", "user_id", "spell_start", "spell_end", "prior_spells", F.concat(held, now).alias("snaps")
    ).where(F.size("snaps") > 0)


def scoring_month(as_of) -> Column:
    """The month start after the end of the data, at which current members are scored."""
    return F.add_months(F.trunc(ts_literal(as_of), "month"), 1)


def message_months(messages: DataFrame) -> DataFrame:
    """Messages per (group_id, user_id, month after the one they were sent in)."""
    return messages.groupBy(
        "group_id", "user_id", F.add_months(F.trunc("message_ts", "month"), 1).alias("snap")
    ).agg(F.count(F.lit(1)).alias("user_msgs"))


def _by_month(counts: DataFrame, keys: list[str], count: str, name: str) -> DataFrame:
    """One row per key with its counts as a map from month to count."""
    entries = F.collect_list(F.struct("snap", F.col(count).cast("int")))
    return counts.where(F.col("snap").isNotNull()).groupBy(*keys).agg(F.map_from_entries(entries).alias(name))


def _spells_by_month(snaps: DataFrame, key: str, name: str) -> DataFrame:
    """One row per key with the number of its spells in every month, as a map.

    Only the first month of a spell and the month after its last one are
    summed up, not every month between them.
    """
    last = F.element_at("snaps", -1)
    steps = F.array(F.struct(F.col("snaps")[0].alias("snap"), F.lit(1).alias("d")),
                    F.struct(F.add_months(last, 1).alias("snap"), F.lit(-1).alias("d")))
    changes = snaps.select(key, F.inline(steps)).groupBy(key, "snap").agg(F.sum("d").cast("int").alias("d"))
    per_key = changes.groupBy(key).agg(
        F.collect_list(F.struct("snap", "d")).alias("_c"),
        F.sequence(F.min("snap"), F.max("snap"), F.expr("INTERVAL 1 MONTH")).alias("_m"))
    held = F.transform("_m", lambda m: F.aggregate(
        "_c", F.lit(0), lambda n, c: n + F.when(c["snap"] <= m, c["d"]).otherwise(0)))
    return per_key.select(key, F.map_from_arrays("_m", held).alias(name))


def spell_snapshots(snaps: DataFrame, msgs: DataFrame) -> DataFrame:
    """Each spell of ``member_months`` with one array of counts per feature, an entry for every month in ``snaps``.

    Spells are joined as they are, one row each; they become one row per month
    only in ``snapshot_features``, where nothing is moved any more.
    """
    def at_snaps(name: str) -> Column:
        return F.transform("snaps", lambda m: F.coalesce(F.col(name)[m], F.lit(0)))

    group_msgs = msgs.groupBy("group_id", "snap").agg(F.sum("user_msgs").alias("group_msgs"))
    groups = _spells_by_month(snaps, "group_id", "group_size").join(
        _by_month(group_msgs, ["group_id"], "group_msgs", "group_msgs"), "group_id", "left")
    f = snaps.join(_by_month(msgs, ["group_id", "user_id"], "user_msgs", "user_msgs"), ["group_id", "user_id"], "left")
    f = f.withColumn("user_msgs", at_snaps("user_msgs")).join(_spells_by_month(snaps, "user_id", "user_groups"), "user_id")
    # One group may hold a large share of members, so its counts are joined with a salted lookup.
    f = salted_lookup(f.withColumn("user_groups", at_snaps("user_groups")), groups, ["group_id"], ["user_id"])
    return f.withColumns({"group_size": at_snaps("group_size"), "group_msgs": at_snaps("group_msgs")})


def snapshot_features(spell_rows: DataFrame) -> DataFrame:
    """One row per spell and month of ``spell_snapshots``, with the features at that month."""
    counts = ["user_msgs", "user_groups", "group_size", "group_msgs"]
    months = F.arrays_zip(F.col("snaps").alias("snap"), *counts)
    f = spell_rows.select("group_id", "user_id", "spell_start", "spell_end", "prior_spells", F.inline(months))
    tenure = F.datediff(F.col("snap"), F.to_date("spell_start"))
    return f.withColumns({
        "tenure_days": tenure,
        **{c: F.col(c).cast("long") for c in counts},
        "log_tenure": F.log1p(tenure.cast("double")),
        "prior_spells": F.col("prior_spells").cast("double"),
        "log_group_size": F.log1p(F.col("group_size").cast("double")),
        "log_user_groups": F.log1p(F.col("user_groups").cast("double")),
        "log_user_msgs": F.log1p(F.col("user_msgs").cast("double")),
        "log_group_msgs": F.log1p(F.col("group_msgs").cast("double")),
        "active_last_month": (F.col("user_msgs") > 0).cast("double"),
    })


def labelled(features: DataFrame, as_of, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Snapshots whose whole horizon has passed, with ``label`` 1.0 when the spell ended within it.

    A later snapshot is left out even if the member has left already: those who
    stayed are not known yet, so only leavers would remain.
    """
    horizon_end = F.col("snap").cast("timestamp_ntz") + F.expr(f"INTERVAL {horizon_days} DAYS")
    left = F.col("spell_end").isNotNull() & (F.col("spell_end") < horizon_end)
    return features.where(horizon_end <= ts_literal(as_of)).withColumn("label", left.cast("double"))


def fit(train: DataFrame, path: str) -> PipelineModel:
    """Fit the pipeline, store it at ``path`` and return the stored model.

    Scoring uses the reloaded model, which carries no training summary (and
    so no reference to the training data or its session).
    """
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]
    Pipeline(stages=stages).fit(train).write().overwrite().save(path)
    return PipelineModel.load(path)


def risk_scores(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``risk``, the predicted probability of leaving within the horizon."""
    return model.transform(rows).withColumn("risk", vector_to_array("probability")[1])
