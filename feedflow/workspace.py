"""Where jobs keep the tables they write.

Jobs write their outputs (store, rejects, feeds, models) under the shared
folder the cluster names in `spark.checkpoint.dir`, so that a lost executor
never takes an intermediate result with it. Each run gets its own folder,
and nothing here ever deletes a path.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session; in local mode, when it is unset, a new private
    temporary folder is set as the checkpoint folder. On a cluster an unset
    folder is an error, because machine-local folders are not shared.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.sparkContext.getCheckpointDir()
        except Exception:
            configured = None
    if configured:
        return configured
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="feedflow-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return os.path.join(shared_dir(spark), "feedflow", job, uuid.uuid4().hex)

