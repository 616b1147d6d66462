"""Building blocks shared by the jobs: staging, the link and the satellite over a whole log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultline.operators import vault
from vaultline.operators.staging import staged
from vaultline.sources.tables import SourceTables

# Load time the packaged jobs stamp on what they load, so that their output is repeatable.
RUN_TIME = "2024-03-02 03:00:00"
RUN_SOURCE = "s3"


def tables(spark: SparkSession, tables_dir: str) -> SourceTables:
    return SourceTables(spark, tables_dir)


def staging_of(t: SourceTables) -> DataFrame:
    """The staged log: rows with both ids, event cleaned, repeats kept."""
    return staged(t.group_log)


def link_of(t: SourceTables, staging: DataFrame | None = None, load_dt=RUN_TIME) -> DataFrame:
    """The link an incremental load from empty would store for ``staging`` (default: the whole log)."""
    s = staging if staging is not None else staging_of(t)
    return vault.link_delta(s, t.h_users, t.h_groups, None, load_dt, RUN_SOURCE)


def satellite_of(t: SourceTables, staging: DataFrame | None = None, link: DataFrame | None = None,
                 load_dt=RUN_TIME) -> DataFrame:
    """The satellite a load from empty would store for ``staging`` and its link."""
    s = staging if staging is not None else staging_of(t)
    lk = link if link is not None else link_of(t, s, load_dt)
    return vault.satellite_delta(s, t.h_users, t.h_groups, lk, None, load_dt, RUN_SOURCE)
