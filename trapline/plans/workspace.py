"""Where jobs write: a fresh folder under the session's checkpoint directory.

On a cluster ``spark.checkpoint.dir`` names shared storage that survives the
loss of any executor, so written tables and stream checkpoints live there and
never in a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of one job (not created yet)."""
    return f"{checkpoint_root(spark)}/trapline/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.setCheckpointDir`` at the configured folder (for ``DataFrame.checkpoint``)."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark) + "/rdd")
