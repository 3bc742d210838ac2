"""Session settings and shared work folders.

Jobs that write tables or checkpoints put them under the cluster's shared
checkpoint folder (`spark.checkpoint.dir`), each run in a fresh subfolder.
Only a local-mode session without that setting gets a private temporary one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone: all log timestamps are UTC wall-clock values."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    A local-mode session without the setting gets a fresh temporary folder;
    on a cluster the setting is required, since executors must share it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        root = spark.sparkContext.getCheckpointDir()
        if not root:
            root = tempfile.mkdtemp(prefix="crawlscope-")
            spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make `DataFrame.checkpoint()` usable: point it at the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/checkpoints")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder for one run of one job under the shared root."""
    return f"{shared_root(spark)}/crawlscope-runs/{label}-{uuid.uuid4().hex[:12]}"
