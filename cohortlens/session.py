"""Session defaults and the shared working folder of a run."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC days, adaptive execution with skew splitting, no web UI.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(master: str | None = None, app: str = "cohortlens", shuffle_partitions: int | None = None,
                driver_memory: str | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    for k, v in SESSION_DEFAULTS.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables (``spark.checkpoint.dir``).

    Only a local session (tests, a laptop) that names none gets a fresh local folder; a cluster
    session must name a shared one, since executors on other machines read what is written.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="cohortlens-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one run's outputs; never reused, never cleared."""
    return f"{shared_root(spark)}/cohortlens/{label}-{uuid.uuid4().hex[:12]}"


def local_path(uri: str) -> str | None:
    """The local path of a ``file:`` URI or plain path, else None."""
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri if os.path.isabs(uri) else None


def materialize(df, label: str = "stage"):
    """Cut lineage by writing ``df`` as Parquet under the shared folder and reading it back.

    One job writes it (an eager ``checkpoint`` would compute the plan twice), the copy survives the
    loss of executors, and the re-read carries file statistics that adaptive execution uses to
    choose join strategies.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
