"""Session helpers: shared checkpoint and scratch folders.

Iterative jobs cut their lineage with ``DataFrame.checkpoint()`` and streaming
jobs keep progress in a checkpoint folder. Both must live on storage that every
executor and a restarted driver can see, so the root is taken from the session
(``spark.checkpoint.dir``). Only a local-mode session without that setting gets
a private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, setting it up if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at shared storage visible to all executors"
            )
        configured = tempfile.mkdtemp(prefix="kestrel-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused path under the shared checkpoint folder for a written table."""
    root = checkpoint_root(spark)
    return join_path(root, f"{label}-{uuid.uuid4().hex}")


def join_path(root: str, *parts: str) -> str:
    """Join path pieces for both local paths and URIs such as ``hdfs://``."""
    if "://" in root:
        return "/".join([root.rstrip("/"), *parts])
    return os.path.join(root, *parts)


def local_path(path: str) -> str | None:
    """The local file-system path behind ``path``, or None for remote storage."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
        return path
    if "://" in path:
        return None
    return path
