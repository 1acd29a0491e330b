"""Spark session settings and the shared folders jobs write to."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins from real sizes
# (broadcast only when the shuffled side is proven small, sort-merge otherwise), splits
# skewed join partitions and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Stream state (seen order records, master group maxima) grows with the history:
    # keep it in RocksDB on local disk with incremental changelog checkpoints.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "ordermill",
    shuffle_partitions: int | None = None,
    conf: dict | None = None,
) -> SparkSession:
    """A session with the recommended settings; ``master`` is left to spark-submit if None."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (conf or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse directory, where layer tables live by default."""
    root = spark.conf.get("spark.sql.warehouse.dir")
    if root.startswith("file:") and not root.startswith("file:/"):
        root = "file:" + os.path.abspath(root[len("file:"):])
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    When the session names none, a folder under the warehouse is used (and set as the
    context's checkpoint folder where the session has one), so checkpoints stay on shared
    storage rather than on one machine's disk.
    """
    try:
        context = spark.sparkContext
    except Exception:  # sessions without a local SparkContext, such as Spark Connect
        context = None
    current = context.getCheckpointDir() if context is not None else None
    if current:
        return current.rstrip("/")
    named = spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse_root(spark)}/_checkpoints"
    if context is not None:
        context.setCheckpointDir(named)
    return named.rstrip("/")
