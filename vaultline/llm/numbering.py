"""Gapless numbers within groups of any size, without bringing a group together in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.session import ensure_checkpoint_dir


def number_within(rows: DataFrame, group: Column, order: Column, name: str = "slot") -> DataFrame:
    """Add column ``name``: 0, 1, 2, ... within each value of ``group``.

    The rows (keep them narrow) are checkpointed once.  Each (group, input
    partition) pair is then numbered by itself and shifted by the rows that the
    group has in earlier partitions, so no task holds more of a group than one
    input partition does.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    fixed = rows.select("*", group.alias("_group"), order.alias("_order"), F.spark_partition_id().alias("_part")).checkpoint()
    counts = fixed.groupBy("_group", "_part").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select(
        F.col("_group").alias("_g"), F.col("_part").alias("_p"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift")
    )
    within = F.row_number().over(Window.partitionBy("_group", "_part").orderBy("_order"))
    return (
        fixed.withColumn("_at", within)
        .join(shifts, F.col("_group").eqNullSafe(F.col("_g")) & (F.col("_part") == F.col("_p")))
        .withColumn(name, (F.col("_shift") + F.col("_at") - 1).cast("long"))
        .drop("_group", "_order", "_part", "_g", "_p", "_shift", "_at")
    )
