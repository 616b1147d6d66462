"""Access to the warehouse's input tables, stored as Parquet."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession


class SourceTables:
    """The input tables under one folder, each ``<root>/<name>.parquet``.

    Reads are lazy; Catalyst prunes columns and pushes filters into each scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    @cached_property
    def group_log(self) -> DataFrame:
        return self.table("group_log")

    @cached_property
    def h_users(self) -> DataFrame:
        return self.table("h_users")

    @cached_property
    def h_groups(self) -> DataFrame:
        return self.table("h_groups")

    @cached_property
    def h_dialogs(self) -> DataFrame:
        return self.table("h_dialogs")

    @cached_property
    def l_user_message(self) -> DataFrame:
        return self.table("l_user_message")

    @cached_property
    def l_groups_dialogs(self) -> DataFrame:
        return self.table("l_groups_dialogs")

    @cached_property
    def landing_files(self) -> DataFrame:
        return self.table("landing_files")
