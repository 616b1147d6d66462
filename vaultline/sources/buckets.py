"""Stored tables dealt into buckets by a key, so that loads join them without moving what is stored."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from vaultline.session import is_missing_path

BUCKETS = 16


class BucketedTable:
    """A Parquet table at ``path``: a folder per load, in it one file per bucket of ``key``, sorted by it.

    Two tables with the same number of buckets join on their keys where they lie; a new
    delivery is the only side that moves.  The number of buckets is for life: choose
    it so that a bucket of the largest load fits a task.  Writing a load again replaces only that load.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str, buckets: int = BUCKETS):
        self.spark, self.path, self.schema, self.key, self.buckets = spark, path.rstrip("/"), schema, key, buckets
        self.name = f"vaultline_{hashlib.md5(self.path.encode()).hexdigest()[:16]}"
        self.columns = [c.strip().split(" ")[0] for c in schema.split(",")]

    def _open(self) -> None:
        """Declare the table in this session's catalog, with the loads that are stored already."""
        if not self.spark.catalog.tableExists(self.name):
            self.spark.sql(
                f"CREATE TABLE {self.name} ({self.schema}, load_id string) USING parquet PARTITIONED BY (load_id) "
                f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.buckets} BUCKETS LOCATION '{self.path}'")
            try:
                self.spark.read.schema(self.schema).parquet(self.path)
            except AnalysisException as error:
                if not is_missing_path(error):
                    raise
            else:
                self.spark.sql(f"ALTER TABLE {self.name} RECOVER PARTITIONS")

    def write(self, rows: DataFrame, load: str) -> int:
        """Store one load; returns its number of rows, counted while they are written."""
        self._open()
        seen, folder = Observation(f"{self.name} {load}"), f"{self.path}/load_id={load}"
        # The load's folder is written as a table of its own: Spark refuses to overwrite a table that its rows come from.
        (rows.select(*self.columns).repartition(self.buckets, self.key)
         .observe(seen, F.count(F.lit(1)).alias("rows"))
         .write.mode("overwrite").bucketBy(self.buckets, self.key).sortBy(self.key)
         .option("path", folder).saveAsTable(f"{self.name}_new"))
        self.spark.sql(f"DROP TABLE {self.name}_new")  # the declaration only; the files stay
        self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS PARTITION (load_id = '{load}')")
        self.spark.catalog.refreshTable(self.name)
        return int(seen.get.get("rows", 0))

    def read(self, exclude_load: str | None = None, only_load: str | None = None,
             only_loads: list[str] | None = None) -> DataFrame:
        self._open()
        rows = self.spark.table(self.name)
        if exclude_load is not None:
            rows = rows.where(F.col("load_id") != exclude_load)
        if only_load is not None:
            rows = rows.where(F.col("load_id") == only_load)
        if only_loads is not None:
            rows = rows.where(F.col("load_id").isin(only_loads))
        return rows.select(*self.columns)
