"""Session settings and the shared folder for written tables and checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings the jobs are tuned for: adaptive execution re-plans joins and
# partition counts from run-time sizes, splits skewed join partitions, and
# broadcasts a join side only when its measured size is under the threshold.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.autoBroadcastJoinThreshold": "64MB",
    # Start from many shuffle partitions and let adaptive execution merge them
    # to the advisory size, so one setting fits small and very large inputs.
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256MB",
    "spark.sql.files.maxPartitionBytes": "256MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "trialrecon", **conf: str) -> SparkSession:
    """A session with the recommended settings; ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Written tables and streaming checkpoints go there, never to a
    machine-local temporary folder, so they survive the loss of an executor.
    A session in local mode without the setting (a laptop or a test) gets a
    fresh temporary folder, registered as its checkpoint folder; a cluster
    session without it is an error.
    """
    value = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if value:
        return value
    if spark.sparkContext.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="trialrecon-")
        spark.sparkContext.setCheckpointDir(local)
        return spark.sparkContext.getCheckpointDir() or local
    raise RuntimeError(f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder shared by the cluster")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_dir(spark), job, uuid.uuid4().hex)
