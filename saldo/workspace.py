"""Where jobs keep intermediate tables, checkpoints and stores.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir`` (or set
with ``SparkContext.setCheckpointDir``).  Only a local-mode session without that
setting gets a fresh private folder, so tests and single-machine runs work too.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; in local mode one is created if unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a shared folder reachable by every executor"
        )
    folder = tempfile.mkdtemp(prefix="saldo-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    return _join(root, f"{purpose}-{uuid.uuid4().hex[:12]}")


def _join(root: str, name: str) -> str:
    if "://" in root or root.startswith("file:"):
        return root.rstrip("/") + "/" + name
    return os.path.join(root, name)


def materialize(df, purpose: str):
    """Write ``df`` to a fresh folder under the checkpoint root and read it back.

    This cuts the lineage like ``DataFrame.checkpoint()`` (a lost executor rereads
    files instead of recomputing the plan), and also works in sessions where
    ``checkpoint()`` cannot serialize its plan.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)
