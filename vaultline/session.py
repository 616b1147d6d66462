"""Session settings and the shared work folder the jobs write their tables to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    context).  Only a local-mode session without one gets a fresh private folder;
    on a cluster the setting is required, since a machine-local path would not
    be visible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="vaultline-")
    sc.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``Dataset.checkpoint`` usable: set the context's folder from the shared root."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_root(spark) + "/checkpoints")
    return sc.getCheckpointDir()


def is_missing_path(error: AnalysisException) -> bool:
    """Whether a read failed because nothing was stored there yet; any other failure is a real one."""
    return error.getCondition() == "PATH_NOT_FOUND"


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    ensure_checkpoint_dir(spark)
    return f"{shared_root(spark)}/vaultline/{name}-{uuid.uuid4().hex[:12]}"
