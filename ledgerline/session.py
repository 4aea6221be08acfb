"""Session helpers: a fixed UTC zone and the shared folder for written state.

Jobs that write tables (runs, upserts, streams) need a folder every executor
can reach.  That folder is the one the cluster names in ``spark.checkpoint.dir``
(or the SparkContext checkpoint directory).  Only a local-mode session without
one gets a private folder, which is what tests and single-machine use need.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Days, labels and timestamps are defined in UTC for every job."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, creating one only in local mode."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors "
            "before running jobs that write state"
        )
    root = tempfile.mkdtemp(prefix="ledgerline-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    path = f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
