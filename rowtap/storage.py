"""Locations for the files jobs write: logs, quarantine and state tables.

Everything goes below the shared folder the cluster names in
``spark.checkpoint.dir``, so that every executor and a restarted driver see the
same files. A session without that setting may only run in local mode, where a
private folder is made for it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder of this session, from ``spark.checkpoint.dir``.

    When the setting is missing and Spark runs in local mode, a new private folder
    is created and registered as the checkpoint folder. On a cluster the setting is
    required, because a machine-local folder would not be visible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="rowtap-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder name for one run of a job below the shared root."""
    return f"{shared_root(spark)}/rowtap/{purpose}-{uuid.uuid4().hex}"
