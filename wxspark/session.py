"""Session settings every job relies on, and the shared work folder.

Jobs work in UTC and write microsecond timestamps. Intermediate tables and
checkpoints go under the folder the cluster names in ``spark.checkpoint.dir``;
a fresh sub-folder is taken per run so runs never collide.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Runtime settings the jobs' semantics depend on.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs need (UTC, microsecond Parquet times, AQE)."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def scale_settings(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 * 1024**2) -> dict[str, str]:
    """Sizing settings for a run over ``input_bytes`` of Parquet on ``total_cores`` executor cores.

    Scan splits and post-shuffle partitions aim at ``target_partition_bytes``,
    so a task's share fits executor memory without spilling much. The initial
    shuffle partition count starts high enough for the largest stage, and AQE
    coalesces small ones and splits skewed ones at runtime.
    """
    partitions = max(2 * total_cores, -(-int(input_bytes) // target_partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
        "spark.sql.parquet.aggregatePushdown": "true",
    }


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the folder already registered with the
    context); only when a local session has neither (a local run, a test) is
    a private folder created and registered. A cluster session without one is
    an error: its executors need shared storage.
    """
    sc = spark.sparkContext
    registered = sc._jsc.sc().getCheckpointDir()
    current = registered.get() if registered.isDefined() else None
    root = spark.conf.get("spark.checkpoint.dir", None) or current
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on storage shared by the cluster")
        root = tempfile.mkdtemp(prefix="wxspark-checkpoints-")
    if current is None:
        sc.setCheckpointDir(root)
        if not spark.conf.get("spark.checkpoint.dir", None):
            # Spark registers a fresh sub-folder of the one given; later calls find that one.
            root = sc._jsc.sc().getCheckpointDir().get()
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"
