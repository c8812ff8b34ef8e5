"""Session helpers: scratch locations for written tables and checkpoints."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs cut lineage and write their intermediate tables there, so that a lost executor never loses
    state that lived only on its local disk.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; configure a shared folder for checkpoints and job tables"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/assay/{name}-{uuid.uuid4().hex}"
