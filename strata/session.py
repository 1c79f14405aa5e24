"""Where jobs keep intermediate tables: the session's shared checkpoint folder.

On a cluster ``spark.checkpoint.dir`` names a folder every executor can
reach; jobs never fall back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; raise if the session has none."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by all executors")
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the checkpoint folder for one job run."""
    return f"{checkpoint_root(spark)}/strata-{label}-{uuid.uuid4().hex[:12]}"
