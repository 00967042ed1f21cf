"""Session helpers: the shared checkpoint folder and recommended settings."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings the jobs are designed for. AQE re-plans joins and coalesces partitions at run
# time, and its skew-join rule splits the partitions of hot keys (one card can hold a
# tenth of all listings). Dynamic partition overwrite lets a rerun replace only its dates.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
}


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder the session checkpoints to, registered with the SparkContext.

    Taken from ``spark.checkpoint.dir`` when the cluster sets it. Only a local session
    without that setting gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder all executors share")
        configured = tempfile.mkdtemp(prefix="slabstack-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder under the checkpoint folder for one run's tables."""
    base = spark.conf.get(CHECKPOINT_CONF, None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/slabstack-runs/{label}-{uuid.uuid4().hex[:12]}"


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the run-time settings the jobs assume, where the session allows it."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
