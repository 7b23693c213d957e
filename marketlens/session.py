"""Session settings the operators are tuned for, and the shared checkpoint folder."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. Adaptive execution re-plans joins at run time
# (broadcasting a side only once its measured size is below the threshold,
# splitting skewed partitions of sort-merge joins) and coalesces small shuffles.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Checkpointed intermediates (see functions.ordering) are removed once unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "marketlens", **conf: str) -> SparkSession:
    """Create or return a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep streaming progress and intermediate tables there, so they
    survive the loss of executors. The setting must be present: a
    machine-local default would not be visible to the other machines.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job state")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def lasting_path(spark: SparkSession, name: str, root: str) -> str:
    """The folder below the checkpoint root where a job on the tables below ``root`` keeps its results; the same for every run."""
    return f"{checkpoint_root(spark)}/{name}-{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:12]}"
