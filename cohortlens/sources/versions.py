"""Versioned table folders: a rewrite adds a version, nothing is deleted.

Every write goes to ``<path>/v-<id>`` (ids sort by time) and is recorded in the append-only
``<path>/_versions`` log once complete; readers take the latest recorded version, so a
half-written version is never read and earlier versions stay on storage.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _versions(path: str) -> str:
    return f"{path}/_versions"


def new_version(path: str) -> str:
    """A fresh folder for the next version of what is at ``path``; it counts once it is recorded."""
    return f"{path}/v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def record_version(spark: SparkSession, path: str, folder: str) -> None:
    """Make ``folder``, complete by now, the version that readers of ``path`` get."""
    vid = folder.rsplit("/v-", 1)[1]
    spark.createDataFrame([(vid,)], "version string").write.mode("append").parquet(_versions(path))


def write_version(df: DataFrame, path: str, fmt: str = "parquet", partition_by: str | None = None,
                  options: dict | None = None) -> str:
    """Write ``df`` as a new version of the table at ``path`` and record it; returns its folder."""
    folder = new_version(path)
    w = df.write.mode("errorifexists").options(**(options or {}))
    if partition_by:
        w = w.partitionBy(partition_by)
    w.format(fmt).save(folder)
    record_version(df.sparkSession, path, folder)
    return folder


def current_version(spark: SparkSession, path: str) -> str:
    """Folder of the latest recorded version of the table at ``path``."""
    vid = spark.read.parquet(_versions(path)).agg(F.max("version").alias("v")).first()["v"]
    return f"{path}/v-{vid}"
