"""Run one job from the command line and show or store its result.

    python -m vaultline reports.group_conversion /data/tables
    python -m vaultline vault.link_incremental_load /data/tables --output /data/out/link

The job is ``<module>.<function>`` under ``vaultline.plans``; the session comes
from ``spark-submit`` or the environment (set ``spark.checkpoint.dir`` to a
folder every executor can reach for jobs that store tables).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

MODULES = ("reports", "vault", "staging", "membership", "graphs", "sketches", "risk", "tiers")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m vaultline", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job as <module>.<function>, module one of: " + ", ".join(MODULES))
    parser.add_argument("tables_dir", help="folder (any Hadoop URI) holding <table>.parquet inputs")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show (default 20)")
    args = parser.parse_args(argv)
    module, _, name = args.job.partition(".")
    if module not in MODULES or not name:
        parser.error(f"unknown job {args.job!r}")
    job = getattr(importlib.import_module(f"vaultline.plans.{module}"), name)
    spark = SparkSession.builder.appName(f"vaultline {args.job}").getOrCreate()
    result = job(spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
