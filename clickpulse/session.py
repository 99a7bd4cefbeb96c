"""Session-level helpers: the shared checkpoint folder and per-run work folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    When neither the setting nor the context names one and Spark runs in local
    mode, a private folder is created for this session; on a cluster an unset
    folder is an error, because a machine-local folder does not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder for this cluster")
        configured = tempfile.mkdtemp(prefix="clickpulse-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    path = os.path.join(root, f"{purpose}-{uuid.uuid4().hex}")
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match ``pattern`` on any storage that Spark reads."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return [status.getPath().toString() for status in found or []]
