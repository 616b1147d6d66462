"""Calendar-tier layout of stored tables: write partitioned by tier date, and re-tier as time passes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from vaultline.functions.calendar import calendar_tier, tier_partition


def with_tier(df: DataFrame, ts_col: str, as_of) -> DataFrame:
    """Add ``tier`` and ``partition_date`` of ``ts_col``'s date relative to ``as_of``."""
    d = F.to_date(ts_col)
    return df.withColumns({"tier": calendar_tier(d, as_of), "partition_date": tier_partition(d, as_of)})


@dataclass(frozen=True)
class TieredTable:
    """A Parquet table whose folders are calendar tiers: days for recent rows, then months, then years.

    ``schema`` is that of the rows, ``ts_col`` the time that places them.  Rows with
    equal ``keys`` share one of ``buckets`` files per partition, sorted by time.
    As time passes, partitions are copied to coarser tiers and nothing is deleted:
    a reader takes only the folders whose tier is right for its ``as_of``.  So
    every row is readable exactly once, before, during and after a move.
    """

    spark: SparkSession
    path: str
    schema: StructType
    ts_col: str
    keys: tuple[str, ...]
    buckets: int = 8

    def write(self, rows: DataFrame, as_of) -> None:
        """Replace the table by ``rows``."""
        self._store(rows, as_of, "static")

    def _store(self, rows: DataFrame, as_of, overwrite: str) -> None:
        bucket = F.pmod(F.hash(*self.keys), F.lit(self.buckets))
        (
            with_tier(rows, self.ts_col, as_of)
            .withColumn("_bucket", bucket)
            .hint("rebalance", "partition_date", "_bucket")  # a large bucket is split over several tasks
            .sortWithinPartitions("partition_date", self.ts_col)
            .drop("_bucket")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", overwrite)
            .partitionBy("tier", "partition_date")
            .parquet(self.path)
        )

    def read(self, as_of) -> DataFrame:
        """The rows with their ``tier`` and ``partition_date``, as laid out for ``as_of``."""
        schema = StructType([*self.schema.fields, StructField("tier", StringType()), StructField("partition_date", DateType())])
        stored = self.spark.read.schema(schema).parquet(self.path)
        return stored.where(F.col("tier").eqNullSafe(calendar_tier("partition_date", as_of)))

    def outgrown(self, old_as_of, as_of) -> DataFrame:
        """The rows whose tier changes when ``old_as_of`` advances to ``as_of``; other partitions are not read."""
        return self.read(old_as_of).where(~F.col("tier").eqNullSafe(calendar_tier("partition_date", as_of)))

    def advance(self, old_as_of, as_of) -> None:
        """Lay the table out for a later ``as_of``, rewriting only partitions whose tier changes.

        A stopped run can be repeated: it writes the same folders again.
        """
        self._store(self.outgrown(old_as_of, as_of).select(*self.schema.names), as_of, "dynamic")


def write_clustered(
    df: DataFrame, table: str, path: str, ts_col: str, as_of, buckets: int, bucket_cols=("group_id", "user_id")
) -> None:
    """Store ``df`` as a catalog table: tier-date partitions, hash buckets, rows sorted by time.

    Bucketing by (group_id, user_id) lets later joins and aggregations on those
    keys skip the shuffle; sorting by time gives Parquet min/max statistics
    that skip row groups for time-range filters.
    """
    (
        with_tier(df, ts_col, as_of)
        .repartition(buckets, *bucket_cols)  # one task per bucket, so each date and bucket is one file
        .write.mode("overwrite")
        .partitionBy("partition_date")
        .bucketBy(buckets, *bucket_cols)
        .sortBy(ts_col)
        .option("path", path)
        .saveAsTable(table)
    )
