"""Session settings and shared working folders.

Jobs write intermediate and output tables under the shared folder that the
cluster names in ``spark.checkpoint.dir``; they never fall back to a
machine-local temporary folder on a cluster.  Only a local-mode session
without that setting (a laptop or a test) gets a fresh temporary folder.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger("orderlake")

# Settings these jobs are designed for: adaptive execution re-plans joins and
# partition counts at run time and splits skewed shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


# For the streaming jobs: state (seen file names, distinct (state, person)
# pairs) grows with the data, so keep it in RocksDB rather than on the JVM
# heap.  Set before a query first starts; a checkpoint keeps its provider.
STREAMING_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings in :data:`RECOMMENDED_CONF`."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)


def use_small_batches(spark: SparkSession) -> None:
    """From now on, pass rows to Python in batches of about 4 MB.

    Spark's default of up to 64 MB is held several times over, by the worker and
    by the executor, for every Python step of every running task.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, shared by driver and executors."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderlake-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under :func:`shared_dir`."""
    return f"{shared_dir(spark).rstrip('/')}/orderlake/{job}/{uuid.uuid4().hex}"
