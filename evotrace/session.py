"""Session helpers: a tuned local session for tests and the command line, and
access to the shared folder used to cut lineage."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "evotrace", checkpoint_dir: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or return) a session with the settings the jobs are written for.

    AQE stays on so that shuffle partitions coalesce and skewed join partitions
    split at run time; the session clock is UTC because log clocks are UTC wall
    time. ``checkpoint_dir`` is only applied when the cluster has not named one.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not shared_dir(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, or None."""
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:  # sessions without a SparkContext handle read the setting only
        found = None
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or None


def is_local(spark: SparkSession) -> bool:
    """True for a session running in one local process."""
    return spark.conf.get("spark.master", "").startswith("local")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's checkpoint and output.

    It lies below the session's shared checkpoint folder. Only a local session
    without one falls back to a temporary folder, since its disk is the only one.
    """
    base = shared_dir(spark)
    if not base:
        if not is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for what jobs write")
        base = tempfile.mkdtemp(prefix="evotrace-")
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a job's table to a fresh folder below the shared one and return it as read back."""
    out = os.path.join(work_dir(df.sparkSession, name), name)
    df.write.parquet(out)
    return df.sparkSession.read.schema(df.schema).parquet(out)


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of an intermediate table that several branches of a plan read.

    The rows are written to the session's shared checkpoint folder and read back,
    so later branches start from them instead of re-planning (and re-running)
    everything upstream, and a lost executor costs only work done after this
    point. Without a shared folder the frame is returned as it is: still right,
    only recomputed per branch.
    """
    if shared_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df
