"""Spark session settings the jobs are written for."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# SQL settings the jobs assume. Dates are computed in UTC, adaptive execution
# re-plans joins from runtime sizes (broadcasting a side only once its measured
# size is under the threshold) and splits skewed shuffle partitions.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(app_name: str = "subtally", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings in ``SESSION_SETTINGS``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(SESSION_SETTINGS)
    settings["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for stored tables and checkpoints.

    It is the session's checkpoint directory (``spark.checkpoint.dir``). A
    local session without one gets a fresh folder under the system temp dir;
    a cluster session without one is an error, because a machine-local folder
    is not visible to every executor.
    """
    sc = spark.sparkContext
    current = sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="subtally-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under ``shared_dir`` for one run of a job."""
    return os.path.join(shared_dir(spark), "subtally", f"{name}-{uuid.uuid4().hex[:12]}")
