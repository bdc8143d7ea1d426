"""Session settings the jobs rely on, and shared folders for durable state."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: adaptive execution (runtime broadcast decisions
# based on measured sizes, skew splitting, partition coalescing), ANSI casts so
# bad input fails loudly, and UTC so epoch conversions never depend on a zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state (deduplication keys, window counts) lives in RocksDB,
    # off the JVM heap, so large state does not cause garbage-collection stalls.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

TARGET_PARTITION_BYTES = 256 * 1024 * 1024
# A shuffle has (map tasks) x (partitions) blocks, which Spark's driver tracks
# and which must not become tiny; beyond these numbers tasks grow instead.
MAX_SCAN_TASKS = 100_000
MAX_SHUFFLE_PARTITIONS = 20_000


def sized_conf(scanned_bytes: int, shuffled_bytes: int | None = None) -> dict[str, str]:
    """Partition settings for a job that reads ``scanned_bytes`` and shuffles
    at most ``shuffled_bytes`` at once (default: a tenth of what it reads, as
    filters, column pruning and partial aggregation leave far less).

    Tasks aim at 256 MB.  A scan of 100 TB gets splits of 1 GB and its
    shuffles of 10 TB 20,000 partitions of about 0.5 GB; adaptive execution joins
    small partitions and splits skewed ones around the same size.
    """
    shuffled = -(-scanned_bytes // 10) if shuffled_bytes is None else shuffled_bytes
    split = max(TARGET_PARTITION_BYTES, -(-scanned_bytes // MAX_SCAN_TASKS))
    partition = max(TARGET_PARTITION_BYTES, -(-shuffled // MAX_SHUFFLE_PARTITIONS))
    return {
        "spark.sql.files.maxPartitionBytes": str(split),
        "spark.sql.shuffle.partitions": str(max(1, -(-shuffled // partition))),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition),
    }


def build_session(master: str | None = None, app_name: str = "lakeloom",
                  extra_conf: dict | None = None) -> SparkSession:
    """Create or return a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` as the cluster sets it.  When the
    setting is absent in a local session, a folder under the warehouse
    directory is used; a cluster must name a folder that all its machines
    share.  The setting itself is never changed, since Spark refuses runtime
    changes to it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    root = configured or os.path.join(warehouse_root(spark), "_checkpoints")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def warehouse_root(spark: SparkSession) -> str:
    """The catalog's warehouse folder, without a ``file:`` scheme prefix."""
    root = spark.conf.get("spark.sql.warehouse.dir")
    return root[len("file:"):] if root.startswith("file:") else root


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one run."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")

