"""Where jobs put the tables they write.

Jobs that materialise results (snapshots, prepared tables, resumable ingest state) need a
folder every executor can reach.  On a cluster that is the shared folder named by
``spark.checkpoint.dir``; the library reads it from the session and never falls back to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder configured as ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder (for example on HDFS "
            "or object storage) so jobs can write their tables and checkpoints there"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job."""
    return "/".join([checkpoint_root(spark), "blotter", *parts, uuid.uuid4().hex])


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.checkpoint`` at the configured folder when it is not yet set."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark) + "/blotter/rdd")
