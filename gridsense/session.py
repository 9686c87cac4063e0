"""Session construction and the shared folder for written tables and checkpoints."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC times, adaptive execution with skew handling, no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app: str = "gridsense",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Returns a session with the settings the library expects."""
    builder = SparkSession.builder.appName(app)
    conf.setdefault("spark__driver__memory", "8g")
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only a local
    session may fall back to a private temporary folder; on a cluster an unset folder is an error,
    because a machine-local path would not survive the loss of an executor.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="gridsense-")
        spark.sparkContext.setCheckpointDir(root)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Makes sure ``DataFrame.checkpoint`` has a folder, and returns it."""
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of a job.

    Every run gets its own folder, so reruns never read or overwrite another run's files.
    """
    path = os.path.join(shared_root(spark), "gridsense", f"{name}-{uuid.uuid4().hex[:12]}")
    return path


def lasting_workspace(spark: SparkSession, name: str, tables_dir: str) -> str:
    """The folder that all sessions with the same shared root use for ``name`` over one set of tables."""
    key = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return os.path.join(shared_root(spark), "gridsense", f"{name}-of-{key}")
