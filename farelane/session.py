"""Session settings and the shared work folder of a job run."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "farelane.work.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    Read from ``spark.checkpoint.dir`` (or a directory set on the context);
    the context is made to use it, so ``DataFrame.checkpoint()`` works.
    When neither is set and the session runs in local mode, a fresh local
    folder is created and set; on a cluster a shared folder is required,
    because a machine-local path is invisible to other executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="farelane-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def work_dir(spark: SparkSession) -> str:
    """Root for layers and stream state: ``farelane.work.dir`` or the checkpoint folder."""
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_dir(spark)}/farelane"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the work root for one run of ``name``."""
    return f"{work_dir(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"
