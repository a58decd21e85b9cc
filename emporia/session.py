"""Spark session settings and the shared work folder.

The library never assumes a local disk: tables and stream checkpoints live under
the folder that the cluster names in ``spark.checkpoint.dir``. Jobs that need it stop
with a message when it is unset.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the library relies on: UTC dates, adaptive execution with skew handling, and a
# RocksDB state store so large streaming state (event-id deduplication) spills to disk.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Grouping whole rows keeps what a task reads in its memory, unpacked to many times its size on disk.
    "spark.sql.files.maxPartitionBytes": "32m",
    # The same holds for what it gets from a shuffle.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    # Listing the days of a table takes a few tasks, not one for each day.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None, app_name: str = "emporia",
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings this library expects.

    The master and the number of shuffle partitions stay as submitted unless they are given."""
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    apply_session_settings(spark)
    return spark


def apply_session_settings(spark: SparkSession) -> None:
    """Pin the runtime settings every job depends on (time zone, AQE)."""
    for key, value in RECOMMENDED_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder that the session names; an error when it names none."""
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


def new_work_root(spark: SparkSession, label: str = "run") -> str:
    """A fresh folder under the shared checkpoint folder for one job run."""
    return f"{ensure_checkpoint_dir(spark)}/emporia/{label}-{uuid.uuid4().hex[:12]}"
