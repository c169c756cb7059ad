"""Session helpers: a tuned local session for tests and benchmarks, and the shared
folder that jobs use to cut lineage and stage written tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def local_session(shared: str, app: str = "marketpanel", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with adaptive execution on and the UI off, whose jobs stage tables below ``shared``."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.checkpoint.dir", shared)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir).

    Neither being set is an error: a folder that only one machine sees would not survive the loss of an
    executor.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        _ensure_context_dir(spark, conf_dir)
        return conf_dir.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def _ensure_context_dir(spark: SparkSession, path: str) -> None:
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the shared folder for one job's output."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
