"""Working folders for jobs that write intermediate or output tables.

Jobs write under the folder the cluster names in ``spark.checkpoint.dir``
(a shared file system), each run in a fresh sub-folder.  Only a local-mode
session without that setting gets a private temporary folder, registered as
its checkpoint directory so later calls agree.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (set for local sessions if unset)."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base:
        return base.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    base = tempfile.mkdtemp(prefix="dwell-")
    spark.sparkContext.setCheckpointDir(base)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """A ``file:`` URI as a plain local path (other schemes unchanged)."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path
