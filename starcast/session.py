"""Session-level helpers: the shared checkpoint folder and job-owned output folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or a directory already set on the
    context). On a ``local`` master with neither set, a fresh folder under the
    system temp directory is used, since there the driver's disk is the cluster's
    disk. On a real cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir appends a per-application subfolder; reuse its parent.
        return os.path.dirname(current.rstrip("/"))
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set: point it at a folder shared by the cluster"
            )
        configured = tempfile.mkdtemp(prefix="starcast-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return configured


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable (see :func:`checkpoint_root`)."""
    checkpoint_root(spark)


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    root = checkpoint_root(spark)
    return os.path.join(root, "starcast", job, uuid.uuid4().hex)
