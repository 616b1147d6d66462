"""Staging of the membership log: cleaning, key checks, lineage and the full-refresh write."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.text import clean_event
from vaultline.sources.runs import RunStore, StoredTable

# Column order of the staging table.
STAGING_COLUMNS = ["group_id", "user_id", "user_id_from", "event", "datetime", "load_dt", "load_src"]
LOG_COLUMNS = ["group_id", "user_id", "user_id_from", "event", "datetime"]
STAGING_SCHEMA = (
    "group_id bigint, user_id bigint, user_id_from bigint, event string, datetime timestamp_ntz, "
    "load_dt timestamp_ntz, load_src string"
)

# Loads are aborted once this many rows are refused.
REJECT_MAX = 10000


def ts_literal(value) -> Column:
    """A zone-less timestamp literal from a ``datetime`` or ISO text."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if not isinstance(value, str):
        value = value.isoformat(sep=" ")
    # Text, not a Python datetime: a zone-less value must not pass through any time zone.
    return F.lit(value).cast("timestamp_ntz")


def clean_events(log: DataFrame) -> DataFrame:
    """The log with its event column cleaned; every row stays, other columns unchanged."""
    return log.withColumn("event", clean_event("event"))


def has_keys() -> Column:
    return F.col("group_id").isNotNull() & F.col("user_id").isNotNull()


def staged(log: DataFrame) -> DataFrame:
    """Staging view of a log: rows with both ids, event cleaned, repeats kept."""
    return clean_events(log.where(has_keys()))


def with_lineage(df: DataFrame, load_dt, load_src: str = "s3") -> DataFrame:
    """Stamp the load time and source system on every row."""
    return df.withColumns({"load_dt": ts_literal(load_dt), "load_src": F.lit(load_src)})


def load_id(load_dt) -> str:
    """Identifier of a load, its time as ``yyyyMMdd_HHmmss``."""
    if isinstance(load_dt, str):
        load_dt = _dt.datetime.fromisoformat(load_dt)
    return load_dt.strftime("%Y%m%d_%H%M%S")


def split_keys(delivery: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a delivery into rows with both ids and rows refused for a missing key."""
    accepted = delivery.where(has_keys())
    rejected = delivery.where(~has_keys()).withColumn("rejected_reason", F.lit("null_key"))
    return accepted, rejected


def staging_rows(delivery: DataFrame, load_dt, load_src: str = "s3") -> DataFrame:
    """Accepted rows of one delivery in staging form: event cleaned, lineage stamped."""
    accepted, _ = split_keys(delivery)
    return with_lineage(clean_events(accepted.select(*LOG_COLUMNS)), load_dt, load_src).select(*STAGING_COLUMNS)


class RejectLimitExceeded(RuntimeError):
    """Raised when a load refuses at least the allowed number of rows."""


def check_reject_limit(reject_count: int, reject_max: int = REJECT_MAX) -> None:
    if reject_count >= reject_max:
        raise RejectLimitExceeded(f"{reject_count} rows refused; the limit is {reject_max}")


def _staging_store(spark: SparkSession, root: str) -> RunStore:
    return RunStore(spark, f"{root}/staging", {"group_log": StoredTable(STAGING_SCHEMA)})


def replace_staging(rows: DataFrame, root: str, load: str, expected: int | None = None) -> DataFrame:
    """Full refresh of the staging table under ``root``: write new folders, then switch readers to them at once.

    A stop at any point leaves the old or the new table.  Raises, and keeps the old
    table, when other than ``expected`` rows were written.
    """
    store = _staging_store(rows.sparkSession, root)
    run = f"{load}-{len(store.recorded()) + 1}"
    written = store.write(run, "group_log", rows.select(*STAGING_COLUMNS))
    if expected is not None and written != expected:
        raise RuntimeError(f"{expected} rows accepted, {written} written")
    store.record(run, ["group_log"])
    return store.latest("group_log")


def read_staging(spark: SparkSession, root: str) -> DataFrame:
    """The staging table under ``root`` as last replaced; empty before the first load."""
    return _staging_store(spark, root).latest("group_log")


def write_loads(rows: DataFrame, path: str, loads: list, loads_per_write: int = 100) -> DataFrame:
    """Store each load in a folder of its own; returns ``load_dt, written``, counted while the rows are written."""
    counts = []
    for i in range(0, len(loads), loads_per_write):
        some = loads[i:i + loads_per_write]
        seen = Observation(f"loads from {load_id(some[0])}")
        per_load = [F.count_if(F.col("load_dt") == ts_literal(x)).alias(f"n{j}") for j, x in enumerate(some)]
        (rows.where(F.col("load_dt").between(ts_literal(some[0]), ts_literal(some[-1])))
         .withColumn("load_id", F.date_format("load_dt", "yyyyMMdd_HHmmss")).observe(seen, *per_load)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_id").parquet(path))
        found = seen.get
        counts += [(x, int(found.get(f"n{j}", 0))) for j, x in enumerate(some)]
    return rows.sparkSession.createDataFrame(counts, "load_dt timestamp_ntz, written long")
