"""Salted lookups give the rows of a plain join and spread a hot key over many tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import bag
from vaultline.operators.skew import salted_lookup


def test_salted_lookup_equals_join_and_spreads_hot_key(spark):
    # Made-up data: key 1 holds a third of the rows; key 9 has no match in the small side.
    big = spark.createDataFrame([(1, u) for u in range(3000)] + [(k % 50 + 2, u) for k, u in enumerate(range(6000))]
                                + [(9, 1)], "g long, u long")
    small = spark.createDataFrame([(g, g * 10) for g in range(1, 60) if g != 9], "g long, hk long")
    for how in ("inner", "left", "left_semi"):
        got = [tuple(r) for r in salted_lookup(big, small, ["g"], ["u"], how=how).collect()]
        want = [tuple(r) for r in big.join(small, "g", how).collect()]
        assert bag(got) == bag(want)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = salted_lookup(big, small, ["g"], ["u"]).where(F.col("g") == 1)
        per_task = joined.groupBy(F.spark_partition_id().alias("p")).count().collect()
        assert len(per_task) >= 6 and max(r["count"] for r in per_task) < 3000 / 3
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
