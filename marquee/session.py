"""Shared storage for checkpoints and job outputs.

Jobs that cut lineage or write intermediate tables put them under the folder
named by ``spark.checkpoint.dir``, which on a cluster is shared storage that
survives the loss of an executor. Without that setting a local session uses a
folder under its SQL warehouse; a cluster session fails, because executors
could not see each other's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared work folder: ``spark.checkpoint.dir``, or in local mode a warehouse folder if unset.

    The session's SparkContext is given a checkpoint directory under that
    folder when it has none, so ``DataFrame.checkpoint`` and model
    checkpoints work.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not spark.conf.get("spark.master", "local").startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_marquee_work"
    root = root.rstrip("/")
    context = _context(spark)
    if context is not None and context.getCheckpointDir() is None:
        context.setCheckpointDir(root + "/rdd-checkpoints")
    return root


def _context(spark: SparkSession):
    """The session's SparkContext, or None for a remote (Spark Connect) session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def default_parallelism(spark: SparkSession, fallback: int = 8) -> int:
    """The cluster's default parallelism, from the context or the session config."""
    context = _context(spark)
    if context is not None:
        return context.defaultParallelism
    return int(spark.conf.get("spark.default.parallelism", str(fallback)))


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the work root for one run of a job."""
    return f"{work_root(spark)}/{name}/{uuid.uuid4().hex}"
