"""Session settings and the shared working folder for materialized state."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that write tables, checkpoints or streaming state put them below this folder, so
    that every executor (and a restarted job) sees the same files. The setting is read from
    the session; it must be set by whoever deploys the job.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        checkpoint = spark.sparkContext.getCheckpointDir()
        if checkpoint:
            value = checkpoint
    if not value:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
            )
        # In local mode every task runs on this machine, so a local folder is shared by all.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="eventide-"))
        value = spark.sparkContext.getCheckpointDir()
    if not spark.sparkContext.getCheckpointDir():
        # DataFrame.checkpoint writes below the context's folder; point it at the shared one.
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared folder for one run of ``job``."""
    path = f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def configure(spark: SparkSession) -> SparkSession:
    """Settings every job relies on: UTC session time and adaptive execution."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark
