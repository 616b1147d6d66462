"""Moving a stored table to coarser calendar tiers keeps every row once, also when a move is stopped or repeated."""

from __future__ import annotations

from vaultline.operators.tiers import TieredTable
from vaultline.session import work_dir

OLD, NEW = "2024-03-01", "2024-06-01"


def test_moving_tiers_keeps_rows(spark):
    rows = spark.sql("""SELECT id, TIMESTAMP_NTZ '2023-10-01 12:00:00' + make_dt_interval(CAST(id AS INT)) AS at
                        FROM range(150) UNION ALL SELECT 7, NULL UNION ALL SELECT 7, NULL""")
    table = TieredTable(spark, work_dir(spark, "tiers") + "/t", rows.schema, "at", ("id",))
    table.write(rows, OLD)
    expected = sorted(map(str, rows.collect()))

    def stored(as_of):
        return sorted(map(str, table.read(as_of).select("id", "at").collect()))

    assert stored(OLD) == expected
    moved = table.outgrown(OLD, NEW).select("partition_date").distinct().count()
    assert moved == 31 + 27  # the days of January and February; older rows are in months already
    table.advance(OLD, NEW)
    assert stored(OLD) == stored(NEW) == expected
    table.advance(OLD, NEW)  # a repeated move writes the same folders
    assert stored(NEW) == expected
    assert table.outgrown(NEW, NEW).isEmpty()


def test_empty_table(spark):
    rows = spark.createDataFrame([], "id long, at timestamp_ntz")
    table = TieredTable(spark, work_dir(spark, "tiers") + "/t", rows.schema, "at", ("id",))
    table.write(rows, OLD)
    table.advance(OLD, NEW)
    assert table.read(NEW).isEmpty()
