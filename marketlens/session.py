"""Spark session settings for the jobs, and the shared folder for stored state."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for. AQE re-plans joins from real sizes (it only
# broadcasts a side whose measured size is under the threshold), splits skewed
# join partitions and coalesces small shuffle partitions toward the advisory
# size; scans read 256 MB splits. On a cluster, set spark.sql.shuffle.partitions
# to a few times the total cores and let AQE coalesce from there.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256MB",
    "spark.sql.files.maxPartitionBytes": "256MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "marketlens",
                  conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables.

    It is the session's ``spark.checkpoint.dir`` (or the context's checkpoint
    folder). Only a local-mode session without one gets a fresh private folder,
    because a machine-local folder is not shared by a cluster's executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder that every "
            "executor can reach before running jobs that store state")
    root = tempfile.mkdtemp(prefix="marketlens-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` stored in the shared checkpoint folder, cut from its lineage."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def job_folder(spark: SparkSession, name: str, *parts: str) -> str:
    """A folder under the shared checkpoint root for one named job."""
    return "/".join([checkpoint_root(spark), "marketlens", name, *parts])


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, never used folder under the shared root (one per run)."""
    return job_folder(spark, name, uuid.uuid4().hex)


def path_token(path: str) -> str:
    """A short stable token naming a data folder, for per-input state folders."""
    import hashlib

    return hashlib.sha1(os.path.abspath(path).encode()).hexdigest()[:12]
