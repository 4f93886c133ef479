"""Where jobs keep the tables, checkpoints and scratch data they write.

All writes go below one shared folder: the checkpoint directory the session names in
``spark.checkpoint.dir``. On a cluster that folder lives on storage every executor can reach, so
tables written there survive lost executors and can be read by later jobs. Spark adds a
subfolder per application, so a table replaced there was written by the same application.
Only a local session that has none gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, set up if the session has none yet.

    A configured ``spark.checkpoint.dir`` is honoured as is. Without one, a local session gets a
    fresh folder; a cluster session raises, because a folder on the driver's disk would not be
    visible to executors.
    """
    sc = _context(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if sc is None:
        # A remote session has no context here; its configuration names the folder.
        if not configured:
            raise RuntimeError("spark.checkpoint.dir is not set: name a folder on shared storage")
        return configured.rstrip("/")
    root = sc.getCheckpointDir()
    if root is None:
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidewater-"))
        else:
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a folder on shared storage for tables "
                "and checkpoints"
            )
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def _context(spark: SparkSession):
    try:
        return spark.sparkContext
    except Exception:
        return None


def default_parallelism(spark: SparkSession) -> int:
    """How many tasks the session runs at once by default."""
    sc = _context(spark)
    if sc is not None:
        return sc.defaultParallelism
    return int(spark.conf.get("spark.default.parallelism", "8"))


def lake_path(spark: SparkSession, *parts: str) -> str:
    """A stable path below the shared root, e.g. ``lake_path(spark, "exports", "listings")``."""
    return "/".join([shared_root(spark), "lake", *parts])


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared root for one run of a job.

    Jobs that need an empty table and checkpoint (a stream started over, a new versioned table)
    take a fresh folder instead of deleting an old one.
    """
    return "/".join([shared_root(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}"])
