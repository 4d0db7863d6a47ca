"""Session settings the jobs rely on: where state and lineage cuts are kept."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def state_root(spark: SparkSession) -> str:
    """Shared folder for job state: the session's checkpoint directory.

    Falls back to ``<warehouse>/_state`` when the session names no checkpoint
    directory; on a cluster both are shared storage.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_state"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable, keeping a directory the session already has.

    A Spark Connect session has no SparkContext here; it checkpoints to the
    server's ``spark.checkpoint.dir``, which is returned as is.
    """
    try:
        sc = spark.sparkContext
    except Exception:  # Spark Connect: the server owns the checkpoint directory
        return state_root(spark)
    current = sc.getCheckpointDir()
    if current:
        return current
    root = state_root(spark) + "/rdd-checkpoints"
    sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the state root for one run of ``job``."""
    return f"{state_root(spark)}/{job}/{uuid.uuid4().hex}"
