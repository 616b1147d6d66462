"""Streams over the membership log: delivered as one file per nightly load, in load order.

A micro-batch holds one or more whole loads (``loads_per_batch`` files).  The
per-batch logic keeps each row's own ``load_dt``, so results equal a
load-by-load run while the number of batches stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from vaultline.operators import vault
from vaultline.operators.staging import LOG_COLUMNS, STAGING_COLUMNS, clean_events, staged, ts_literal
from vaultline.plans.staging import lateness_days
from vaultline.session import is_missing_path
from vaultline.sources.buckets import BUCKETS, BucketedTable
from vaultline.streaming.sinks import BatchTable, run_to_end

LOG_SCHEMA = (
    "group_id bigint, user_id bigint, user_id_from bigint, event string, datetime timestamp_ntz, "
    "load_dt timestamp_ntz, load_src string"
)
DEDUP_SCHEMA = (
    "group_id bigint, user_id bigint, user_id_from bigint, event string, datetime timestamp_ntz, "
    "first_load_dt timestamp_ntz"
)
HOURLY_SCHEMA = (
    "group_id bigint, window_start timestamp_ntz, window_end timestamp_ntz, events bigint, adds bigint, leaves bigint"
)
COUNTS_SCHEMA = "hk_group_id bigint, members bigint, updated_at timestamp_ntz"


def read_log_stream(spark: SparkSession, folder: str, loads_per_batch: int = 128) -> DataFrame:
    """The log folder as a stream; files are taken oldest first, ``loads_per_batch`` per micro-batch."""
    return (
        spark.readStream.schema(LOG_SCHEMA)
        .option("maxFilesPerTrigger", loads_per_batch)
        .option("maxFileAge", "100000d")
        .option("recursiveFileLookup", "true")
        .parquet(folder)
        .select(*LOG_SCHEMA_COLUMNS)
    )


LOG_SCHEMA_COLUMNS = [c.strip().split(" ")[0] for c in LOG_SCHEMA.split(",")]


def _start(stream: DataFrame, fn, checkpoint: str):
    return stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start()


def dedup_stream(spark: SparkSession, stream: DataFrame, root: str, horizon_days: int = 60) -> DataFrame:
    """Emit each event (cleaned) on its first arrival; returns all emissions.

    An event is remembered while its time is within ``horizon_days`` of the
    newest time seen in earlier batches.  Emissions are stored partitioned by
    event day and batch, so a batch reads only the days inside the horizon
    (partition pruning): the state it consults stays bounded however long the
    stream runs.  Rows without a time are deduplicated within their own load.
    """
    emitted = f"{root}/emitted"
    schema = DEDUP_SCHEMA + ", event_day date, batch_id int"
    seen_max = BatchTable(spark, f"{root}/_newest", "newest timestamp_ntz")

    def read(exclude: int, since=None) -> DataFrame:
        try:
            df = spark.read.schema(schema).parquet(emitted)
        except AnalysisException as error:
            if not is_missing_path(error):
                raise
            return spark.createDataFrame([], schema)
        df = df.where(F.col("batch_id") != exclude)
        if since is not None:
            df = df.where(F.col("event_day") >= since)
        return df

    def step(batch: DataFrame, batch_id: int) -> None:
        ev = clean_events(batch).select(*LOG_COLUMNS, "load_dt")
        scope = F.when(F.col("datetime").isNull(), F.col("load_dt"))
        first = ev.groupBy(*LOG_COLUMNS, scope.alias("_scope")).agg(F.min("load_dt").alias("first_load_dt"))
        newest = seen_max.read(exclude=batch_id).agg(F.max("newest")).first()[0]
        since = None if newest is None else F.date_sub(F.to_date(ts_literal(newest)), horizon_days)
        earlier = read(batch_id, since).where(F.col("event_day").isNotNull())
        e = earlier.select(*[F.col(c).alias(f"_{c}") for c in LOG_COLUMNS])
        cond = None
        for c in LOG_COLUMNS:
            part = first[c].eqNullSafe(e[f"_{c}"])
            cond = part if cond is None else cond & part
        timed = first.where(F.col("datetime").isNotNull()).join(e, cond, "left_anti")
        untimed = first.where(F.col("datetime").isNull())
        new = timed.unionByName(untimed).select(*LOG_COLUMNS, "first_load_dt")
        (new.withColumns({"event_day": F.to_date("datetime"), "batch_id": F.lit(batch_id)})
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("event_day", "batch_id").parquet(emitted))
        seen_max.write(batch.agg(F.max("datetime").alias("newest")), batch_id)

    run_to_end(_start(stream, step, f"{root}/_checkpoint"))
    return spark.read.schema(schema).parquet(emitted).select(*LOG_COLUMNS, "first_load_dt")


def hourly_activity_stream(spark: SparkSession, stream: DataFrame, root: str,
                           max_late_days: int = 2) -> tuple[DataFrame, DataFrame]:
    """Hourly counts per group, each window closed once; returns (counts, dropped late rows).

    Rows more than ``max_late_days`` late (by their load) are left out and
    written to a separate table.  Loads arrive in order, so the newest load
    tells which hours can no longer change; a wrong event time closes nothing.
    Each batch stores the hours that it closes (``final``) and those still open,
    and reads only the open ones of the batch before it.  The counts returned
    are all closed hours and those still open when the stream ends.
    """
    windows = BatchTable(spark, f"{root}/hourly", HOURLY_SCHEMA + ", final boolean")
    dropped = BatchTable(spark, f"{root}/dropped_late", LOG_SCHEMA + ", lateness_days int")
    hour, counted = ["group_id", "window_start", "window_end"], ["events", "adds", "leaves"]

    def step(batch: DataFrame, batch_id: int) -> None:
        rows = clean_events(batch).where(
            F.col("group_id").isNotNull() & F.col("user_id").isNotNull() & F.col("datetime").isNotNull()
            & F.col("event").isNotNull()
        ).withColumn("lateness_days", lateness_days())
        late = F.col("lateness_days") > max_late_days
        dropped.write(rows.where(late), batch_id)
        fresh = rows.where(~late).groupBy("group_id", F.window("datetime", "1 hour").alias("w")).agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("event") == "add").alias("adds"),
            F.count_if(F.col("event") == "leave").alias("leaves"),
        ).select("group_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *counted)
        still_open = windows.read(with_batch=True).where((F.col("batch_id") == batch_id - 1) & ~F.col("final"))
        newest = batch.agg(F.max("load_dt")).first()[0]
        # An hour is closed once its rows would be too late for the newest load.
        final = F.lit(False) if newest is None else F.datediff(
            F.date_sub(F.to_date(ts_literal(newest)), 1), F.to_date("window_start")) > max_late_days
        merged = still_open.select(*hour, *counted).unionByName(fresh).groupBy(*hour).agg(
            *[F.sum(c).alias(c) for c in counted])
        windows.write(merged.withColumn("final", final), batch_id)

    run_to_end(_start(stream, step, f"{root}/_checkpoint"))
    stored = windows.read(with_batch=True)
    last = stored.agg(F.max("batch_id")).first()[0]
    return stored.where(F.col("final") | (F.col("batch_id") == F.lit(last))).select(*hour, *counted), dropped.read()


class VaultStream:
    """Link, satellite and member counts kept current from the streamed log.

    Link and satellite are stored in buckets by the link key.  A batch gets its keys and is
    moved to those buckets once (``arrived``); both loads then work where the rows lie.
    Member counts are the stored ones plus the batch's new links.
    """

    def __init__(self, spark: SparkSession, root: str, h_users: DataFrame, h_groups: DataFrame, buckets: int = BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.h_users, self.h_groups = h_users, h_groups
        self.arrived = BucketedTable(spark, f"{self.root}/arrived", vault.KEYED_SCHEMA, vault.LINK_KEY, buckets)
        self.link = BucketedTable(spark, f"{self.root}/link", vault.LINK_SCHEMA, vault.LINK_KEY, buckets)
        self.satellite = BucketedTable(spark, f"{self.root}/satellite", vault.SATELLITE_SCHEMA, vault.LINK_KEY, buckets)
        self.counts = BatchTable(spark, f"{self.root}/member_counts", COUNTS_SCHEMA)

    def step(self, batch: DataFrame, batch_id: int) -> None:
        load = f"batch-{batch_id}"
        staging = staged(batch).select(*STAGING_COLUMNS)
        self.arrived.write(vault.keyed_rows(staging, self.h_users, self.h_groups), load)
        arrived = self.arrived.read(only_load=load)
        joins = arrived.where(F.col("event").isin(*vault.JOIN_EVENTS))
        self.link.write(vault.new_links(joins, self.link.read(exclude_load=load)), load)
        self.satellite.write(vault.history_of_keyed(arrived, self.link.read(), self.satellite.read(exclude_load=load)), load)
        new = self.link.read(only_load=load).groupBy("hk_group_id").agg(
            F.count(F.lit(1)).alias("members"), F.max("load_dt").alias("updated_at"))
        before = self.counts.latest(["hk_group_id"], exclude=batch_id).join(new, "hk_group_id", "left_semi")
        self.counts.write(new.unionByName(before).groupBy("hk_group_id").agg(
            F.sum("members").alias("members"), F.max("updated_at").alias("updated_at")), batch_id)

    def run(self, stream: DataFrame) -> None:
        run_to_end(_start(stream, self.step, f"{self.root}/_checkpoint"))
