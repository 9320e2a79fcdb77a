"""Session settings the operators rely on, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings every job of the library is tuned for.  Adaptive execution
#: coalesces small shuffle partitions and splits skewed join partitions at run
#: time; the session zone only affects how timestamps print, never a bucket.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
}

#: For streams that keep more keys than executors have memory for: state on local
#: disk (RocksDB), of which each micro-batch saves only the changes.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def apply_large_state_conf(spark: SparkSession) -> SparkSession:
    """Set :data:`LARGE_STATE_CONF`, before the first start of a stream; restarts keep the store they began with."""
    for key, value in LARGE_STATE_CONF.items():
        spark.conf.set(key, value)
    return spark


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    """Set :data:`RECOMMENDED_CONF` on a running session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` from the session (or the directory already
    registered on the SparkContext).  Raises when neither is set, because
    lineage must only be cut into storage every executor can reach.
    """
    sc = spark.sparkContext
    registered = sc.getCheckpointDir()
    if registered:
        return registered
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        master = sc.master or ""
        if master != "local" and not master.startswith("local["):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by "
                "all executors"
            )
        # A single-machine session: its local disk is the shared storage.
        import tempfile

        configured = tempfile.mkdtemp(prefix="tidemark-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/tidemark-{name}-{uuid.uuid4().hex}"
