"""Catalog tables of the warehouse: typed definitions with defaults and comments, and appends by column list.

A ``TableSpec`` holds what a warehouse DDL declares: columns with types,
NOT NULL, defaults and comments, and the physical layout (partition column,
hash buckets, sort order).  Parquet does not enforce NOT NULL or keys; the
loads refuse such rows and ``operators.quality`` audits them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    type: str
    not_null: bool = False
    default: str | None = None
    comment: str | None = None

    def ddl(self) -> str:
        parts = [f"`{self.name}`", self.type]
        if self.default is not None:
            parts.append(f"DEFAULT {self.default}")
        if self.comment is not None:
            parts.append("COMMENT '" + self.comment.replace("'", "\\'") + "'")
        return " ".join(parts)


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    partition_by: tuple[str, ...] = ()
    bucket_by: tuple[str, ...] = ()
    buckets: int = 0
    sort_by: tuple[str, ...] = ()
    comment: str | None = None
    keys: tuple[str, ...] = field(default=())

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.not_null]


def create_table(spark: SparkSession, spec: TableSpec, location: str, replace: bool = False) -> None:
    """Create the table as a Parquet table at ``location`` (dropping it first when ``replace``)."""
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {spec.name}")
    cols = ",\n  ".join(c.ddl() for c in spec.columns)
    clauses = ["USING parquet"]
    if spec.partition_by:
        clauses.append("PARTITIONED BY (" + ", ".join(spec.partition_by) + ")")
    if spec.bucket_by and spec.buckets:
        sort = f" SORTED BY ({', '.join(spec.sort_by)})" if spec.sort_by else ""
        clauses.append(f"CLUSTERED BY ({', '.join(spec.bucket_by)}){sort} INTO {spec.buckets} BUCKETS")
    if spec.comment:
        clauses.append("COMMENT '" + spec.comment.replace("'", "\\'") + "'")
    clauses.append(f"LOCATION '{location}'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {spec.name} (\n  {cols}\n) " + " ".join(clauses))


def insert_columns(spark: SparkSession, df: DataFrame, spec: TableSpec, columns: list[str]) -> None:
    """``INSERT INTO table (columns) SELECT ...``: omitted columns take their declared defaults."""
    view = f"_insert_{spec.name.replace('.', '_')}"
    df.select(*columns).createOrReplaceTempView(view)
    cols = ", ".join(f"`{c}`" for c in columns)
    spark.sql(f"INSERT INTO {spec.name} ({cols}) SELECT {cols} FROM {view}")
    spark.catalog.dropTempView(view)


GROUP_LOG = TableSpec(
    name="group_log",
    columns=(
        ColumnSpec("group_id", "BIGINT", not_null=True, comment="group business id"),
        ColumnSpec("user_id", "BIGINT", not_null=True, comment="user who created, joined or left"),
        ColumnSpec("user_id_from", "BIGINT", comment="inviter; NULL when the user joined unaided"),
        ColumnSpec("event", "VARCHAR(10)", comment="create, add or leave"),
        ColumnSpec("datetime", "TIMESTAMP_NTZ", comment="event time"),
        ColumnSpec("load_dt", "TIMESTAMP_NTZ", default="LOCALTIMESTAMP()", comment="load time"),
        ColumnSpec("load_src", "VARCHAR(20)", default="'s3'", comment="source system"),
    ),
    bucket_by=("group_id", "user_id"), buckets=16, sort_by=("datetime",),
    comment="staged membership log, replaced on each load",
)

L_USER_GROUP_ACTIVITY = TableSpec(
    name="l_user_group_activity",
    columns=(
        ColumnSpec("hk_l_user_group_activity", "BIGINT", not_null=True, comment="link hash key"),
        ColumnSpec("hk_user_id", "BIGINT", not_null=True, comment="user hub key"),
        ColumnSpec("hk_group_id", "BIGINT", not_null=True, comment="group hub key"),
        ColumnSpec("load_dt", "TIMESTAMP_NTZ", comment="load time"),
        ColumnSpec("load_src", "VARCHAR(20)", comment="source system"),
    ),
    bucket_by=("hk_l_user_group_activity",), buckets=16, sort_by=("load_dt",),
    keys=("hk_l_user_group_activity",), comment="user-group link, insert-only",
)

S_AUTH_HISTORY = TableSpec(
    name="s_auth_history",
    columns=(
        ColumnSpec("hk_l_user_group_activity", "BIGINT", not_null=True, comment="link hash key"),
        ColumnSpec("user_id_from", "BIGINT", comment="inviter"),
        ColumnSpec("event", "VARCHAR(10)", comment="create, add or leave"),
        ColumnSpec("event_dt", "TIMESTAMP_NTZ", comment="event time"),
        ColumnSpec("load_dt", "TIMESTAMP_NTZ", comment="load time"),
        ColumnSpec("load_src", "VARCHAR(20)", comment="source system"),
    ),
    bucket_by=("hk_l_user_group_activity",), buckets=16, sort_by=("load_dt",),
    comment="membership history of the link, insert-only",
)

WAREHOUSE = (GROUP_LOG, L_USER_GROUP_ACTIVITY, S_AUTH_HISTORY)
