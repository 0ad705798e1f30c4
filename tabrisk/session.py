"""Session helpers: shared folders for checkpoints and job outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_CONF = "tabrisk.output.dir"


def build_session(app_name: str = "tabrisk", master: str | None = None, shuffle_partitions: int = 8) -> SparkSession:
    """A session with the settings the jobs assume: UTC clock, adaptive execution, no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster (``spark.checkpoint.dir``).

    When the session names none, a local run gets a private folder; on a cluster that is an error, since
    the machines would not share it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local[") and sc.master != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    if not configured:
        configured = tempfile.mkdtemp(prefix="tabrisk-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Folder for tables the jobs write: ``tabrisk.output.dir`` or a folder beside the checkpoints."""
    configured = spark.conf.get(OUTPUT_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/tabrisk-output"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unique location under the output root for one run of a job."""
    return f"{output_root(spark)}/{name}/{uuid.uuid4().hex}"


def job_path(spark: SparkSession, *parts: str) -> str:
    """A stable location under the output root (rewritten by each run of its job)."""
    return "/".join([output_root(spark), *parts])


def strip_scheme(path: str) -> str:
    """Local file path of a ``file:`` URI, for the few helpers that touch the file system."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.normpath(path)
