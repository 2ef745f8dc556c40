"""Session settings and the shared folder used for written tables and checkpoints."""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC for any zoned value, and adaptive execution for skewed keys
# and small shuffles.  Writes choose static or dynamic partition overwrite per write.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


# Settings fixed when the application starts: files of checkpointed tables are removed once nothing
# refers to them.
STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "postpulse", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**STARTUP_SETTINGS, **SESSION_SETTINGS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_session_settings(spark: SparkSession) -> None:
    """Apply the job settings to an existing session (entry points call this, operators never do)."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Written tables and reliable checkpoints go here, never to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write tables need a shared folder")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for one job over one input location, inside the shared folder.

    The name depends only on the job and its input, so a rerun finds its earlier output.
    """
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return posixpath.join(shared_dir(spark), "postpulse", job, digest)
