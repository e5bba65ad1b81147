"""Session construction and shared scratch locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "carelake", master: str | None = None,
                  shuffle_partitions: int | None = None, driver_memory: str | None = "16g") -> SparkSession:
    """Create or reuse a session with the settings the library relies on.

    UTC session time, ANSI semantics and adaptive execution (partition
    coalescing, skew-join splitting, runtime broadcast of small sides).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.ansi.enabled", "true")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if driver_memory and (master or "").startswith("local"):
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def compile_wide_rows(spark: SparkSession) -> None:
    """Let work on wide tables run as machine code, in this session.

    The Java runtime only interprets methods over 8000 bytes, and one generated method
    for all columns of a claim line is larger; Spark then splits it into smaller ones.
    """
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory). Only a local-mode session without one gets a fresh
    temporary folder; a cluster without the setting is an error, because a
    machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running carelake jobs")
    local = tempfile.mkdtemp(prefix="carelake-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one job's written tables."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/carelake-{label}-{uuid.uuid4().hex[:12]}"
