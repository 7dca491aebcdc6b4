"""Session set-up and the shared working folder.

Jobs that must materialise data (checkpoints, written tables, snapshots,
manifests) put it under the folder named by ``spark.checkpoint.dir``.  On a
cluster that setting must name shared storage; it is read from the session
and only filled in here when it is unset on a local master, as in tests and
single-machine runs.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "tidemark",
                  shuffle_partitions: int | None = None, **extra_conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Without ``shuffle_partitions`` the number of partitions is the cluster's own setting.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in extra_conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _configured_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    for getter in (lambda: spark.conf.get("spark.checkpoint.dir", None),
                   lambda: sc.getConf().get("spark.checkpoint.dir")):
        try:
            value = getter()
        except Exception:
            value = None
        if value:
            return value
    return None


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, making sure checkpoint() can use it.

    On a local master with nothing configured, a fresh folder is created and
    registered; on a cluster the setting is required.
    """
    root = _configured_dir(spark)
    sc = spark.sparkContext
    if root is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir must name shared storage on a cluster")
        root = tempfile.mkdtemp(prefix="tidemark-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    path = os.path.join(root, "tidemark-work", f"{purpose}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
