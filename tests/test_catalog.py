"""Table definitions and column-list appends on catalog tables; re-tiering of stored partitions."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import functions as F

from vaultline.operators.tiers import TieredTable
from vaultline.sources import catalog


def test_create_and_insert_with_defaults(spark):
    spec = catalog.TableSpec(
        name="group_log_" + uuid.uuid4().hex[:8],
        columns=catalog.GROUP_LOG.columns,
        bucket_by=("group_id",), buckets=4, sort_by=("datetime",),
    )
    catalog.create_table(spark, spec, tempfile.mkdtemp(prefix="cat-"), replace=True)
    rows = spark.createDataFrame([(7, 8, None, "add", dt.datetime(2024, 1, 1))],
                                 "group_id long, user_id long, user_id_from long, event string, datetime timestamp_ntz")
    catalog.insert_columns(spark, rows, spec, ["group_id", "user_id", "user_id_from", "event", "datetime"])
    got = spark.table(spec.name).first()
    assert got.load_src == "s3" and got.load_dt is not None and got.event == "add"
    comments = {r.col_name: r.comment for r in spark.sql(f"DESCRIBE TABLE {spec.name}").collect()}
    assert comments["event"] == "create, add or leave"


def test_retier_moves_days_into_months(spark):
    root = tempfile.mkdtemp(prefix="tiers-")
    # Made-up rows on three dates.
    df = spark.createDataFrame([(dt.datetime(2024, 5, 20, 1),), (dt.datetime(2024, 5, 21, 2),), (dt.datetime(2023, 1, 5),)],
                               "datetime timestamp_ntz")
    table = TieredTable(spark, root, df.schema, "datetime", ("datetime",))
    table.write(df, "2024-06-01")
    before = {str(r.partition_date): r.tier for r in table.read("2024-06-01").collect()}
    assert before == {"2024-05-20": "day", "2024-05-21": "day", "2023-01-01": "month"}
    table.advance("2024-06-01", "2024-09-01")
    after = table.read("2024-09-01")
    parts = {str(r.partition_date): r.tier for r in after.select("partition_date", "tier").distinct().collect()}
    assert parts == {"2024-05-01": "month", "2023-01-01": "month"}
    assert after.count() == 3 and after.where(F.col("datetime").isNull()).count() == 0
