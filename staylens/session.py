"""Session helpers: where jobs write their tables and how a session is configured."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs write stage tables, reports, models and stream checkpoints below it so every
    executor and a restarted driver can read them.  The configured folder is used as given
    (not the per-application subfolder Spark creates inside it), so a restarted application
    finds the outputs and checkpoints of the one before.  On a cluster the setting is
    required; only a local-mode session without it gets a private folder.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not path and sc.master.startswith("local"):
        # A single-machine session has no shared storage to name; a private folder serves.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="staylens-"))
        path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder that every executor can reach"
        )
    return path.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    """A stable path under the shared folder, so a rerun overwrites instead of appending."""
    return "/".join([shared_dir(spark), "staylens", *parts])


def run_path(spark: SparkSession, *parts: str) -> str:
    """A fresh path under the shared folder, unique to this call."""
    return output_path(spark, *parts, uuid.uuid4().hex[:12])


def source_key(source_dir: str) -> str:
    """A short, path-safe name for a source folder, used to keep outputs of sources apart."""
    norm = os.path.normpath(source_dir)
    tail = "_".join(norm.strip("/").split("/")[-2:]) or "root"
    safe = "".join(ch if ch.isalnum() or ch in "-_." else "_" for ch in tail)
    digest = hashlib.md5(norm.encode("utf-8")).hexdigest()[:8]
    return f"{safe}-{digest}"
