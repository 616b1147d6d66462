"""Catalog job: recreate the warehouse tables as declared, load them, and describe what is stored."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.operators.staging import LOG_COLUMNS
from vaultline.plans.common import link_of, satellite_of, staging_of, tables
from vaultline.session import work_dir
from vaultline.sources.catalog import GROUP_LOG, L_USER_GROUP_ACTIVITY, S_AUTH_HISTORY, TableSpec, create_table, insert_columns

DATABASE = "vaultline_warehouse"


def describe_table(spark: SparkSession, spec: TableSpec, name: str) -> DataFrame:
    """One row per column of a stored table: its declaration and how many values it holds."""
    types = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE {spec.name}").collect()}
    stored = spark.table(spec.name)
    declared = F.array(*[
        F.struct(
            F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"), F.lit(i).alias("position"),
            F.lit(types[f.name]).alias("data_type"), F.lit(f.name in spec.required).alias("required"),
            F.lit(f.metadata["CURRENT_DEFAULT"].strip("'") if "CURRENT_DEFAULT" in f.metadata else None).cast("string").alias("default_value"),
            F.lit(f.metadata.get("comment")).alias("comment"), F.col(f.name).alias("filled_rows"),
        )
        for i, f in enumerate(stored.schema.fields, start=1)
    ])
    return stored.agg(*[F.count(c).alias(c) for c in stored.columns]).select(F.inline(declared))


def table_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recreate staging, link and satellite in the catalog, load them, and list their columns.

    The tables live in a database of their own, so no table of the same name elsewhere is touched.
    """
    t = tables(spark, tables_dir)
    root = work_dir(spark, "table_catalog")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE}")
    loads = [
        (GROUP_LOG, staging_of(t), LOG_COLUMNS),
        (L_USER_GROUP_ACTIVITY, link_of(t), L_USER_GROUP_ACTIVITY.column_names),
        (S_AUTH_HISTORY, satellite_of(t), S_AUTH_HISTORY.column_names),
    ]
    described = []
    for declared, rows, columns in loads:
        spec = replace(declared, name=f"{DATABASE}.{declared.name}")
        create_table(spark, spec, f"{root}/{declared.name}", replace=True)
        insert_columns(spark, rows, spec, columns)
        described.append(describe_table(spark, spec, declared.name))
    return reduce(DataFrame.unionByName, described)
