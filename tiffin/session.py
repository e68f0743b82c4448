"""Spark session defaults and the shared work folder.

Jobs never pick a machine-local folder on a cluster.  Anything they write
(reports, state, staged tables) goes under the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach.  Only a local-mode
session without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here is designed for: adaptive execution (partition
# coalescing, runtime broadcast within the size threshold, skew splitting),
# and UTC so order times keep the fields they were written with.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "tiffin", master: str | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    """A session with ``RECOMMENDED_CONF`` plus ``conf`` (which wins)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if a local session lacks one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="tiffin-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A stable path under the shared work folder, for outputs a job replaces on rerun."""
    root = checkpoint_root(spark)
    return "/".join([root.rstrip("/"), "tiffin", *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the shared work folder."""
    return work_dir(spark, *parts, uuid.uuid4().hex)


def local_path(path: str) -> str | None:
    """The local file-system path behind ``path``, or None for remote stores."""
    if path.startswith("file:"):
        return path[len("file:"):].replace("///", "/", 1) if path.startswith("file:///") else path[len("file:"):]
    if "://" in path:
        return None
    return os.path.abspath(path)
