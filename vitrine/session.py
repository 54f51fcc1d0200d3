"""Spark session helpers: sensible defaults and the shared checkpoint folder."""

from __future__ import annotations

import itertools
import os
import tempfile
import threading

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# coalesces partitions from runtime statistics, and splits skewed partitions
# (one seller carries a tenth of all order lines).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (de-duplication keys, per-order reviews) grows with the
    # data; RocksDB keeps it off the JVM heap and checkpoints it incrementally.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "vitrine", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``; it is read from the
    session. Only when it is unset (a local run) is a fresh scratch folder
    created and registered, so that lineage can still be cut reliably.
    """
    sc = spark.sparkContext
    with _LOCK:
        current = sc.getCheckpointDir()
        if current:
            return current
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir must name a shared folder on a cluster")
            configured = tempfile.mkdtemp(prefix="vitrine-ckpt-")
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    unique = f"{name}-{os.getpid()}-{next(_counter)}-{os.urandom(4).hex()}"
    return os.path.join(base, unique) if "://" not in base else f"{base.rstrip('/')}/{unique}"


# Shared by the threads that build independent tables side by side.
_LOCK = threading.Lock()
_counter = itertools.count(1)
