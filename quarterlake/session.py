"""Spark session helpers."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "quarterlake",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    Timestamps are handled in UTC; adaptive execution coalesces small
    shuffle partitions and splits skewed join partitions at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep state write below this folder, which on a
    cluster is a shared file system visible to every executor. When the
    session names none and runs in local mode (tests, a workstation), a new
    temporary folder is taken for this session; on a cluster a missing
    setting is an error rather than a silent fall-back to a machine-local
    folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set for this session")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quarterlake-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")
