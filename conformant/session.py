"""Session settings the library relies on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
_local_roots: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The folder named by the session's ``spark.checkpoint.dir``, where jobs put work tables and stream checkpoints.

    All executors must share it. A session on one machine (``local`` master) may leave it unset and gets a
    temporary folder; on a cluster that is an error, because each executor would write to a disk of its own.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None) or _local_roots.get(id(context))
    if not root:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError(f"{CHECKPOINT_KEY} is not set; point it at a folder that all executors share")
        root = _local_roots[id(context)] = tempfile.mkdtemp(prefix="conformant-checkpoints-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
