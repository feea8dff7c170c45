"""Spark session settings and the shared working folder.

Jobs that write snapshots, stream checkpoints or lineage cuts put them under
the folder named by ``spark.checkpoint.dir``. On a cluster that folder is
shared storage that every executor can reach; it is never a machine-local
temporary folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings for large inputs: adaptive execution re-plans joins at runtime
# (broadcasting sides that turn out small, splitting skewed partitions and
# coalescing tiny ones), so the operators state no partition counts.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "kerbside",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint setting.

    Reads ``SparkContext.getCheckpointDir()`` first (set by
    ``setCheckpointDir``), then the ``spark.checkpoint.dir`` setting.
    """
    folder = None
    try:
        folder = spark.sparkContext.getCheckpointDir()
    except Exception:
        folder = None
    if folder:
        # The context appends a per-application folder; use its parent so
        # runs of different applications share one root.
        folder = folder.rstrip("/").rsplit("/", 1)[0]
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "reachable by every executor")
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``Dataset.checkpoint()`` usable, keeping any folder already set.

    Sessions without a local ``SparkContext`` handle take the folder from the
    ``spark.checkpoint.dir`` setting on the server side.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        return shared_dir(spark)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark).rstrip("/") + "/rdd")
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    root = shared_dir(spark).rstrip("/")
    return f"{root}/kerbside/{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str | None:
    """The filesystem path behind a ``file:`` or bare path, else None."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return os.path.abspath(path)
