"""Where jobs keep the files they write when the caller names no folder.

Jobs that store data (exports, saved ledgers, ingestion batches, stream
checkpoints) write under the session's shared work folder: the folder the
cluster names in ``spark.checkpoint.dir``.  Only a session in local mode, where
all tasks share one disk, may leave it unset; the SQL warehouse folder is used
then.  Every run takes a fresh sub-folder, so no job ever writes over
another's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root and spark.sparkContext.master.split("[")[0] == "local":
        root = spark.conf.get("spark.sql.warehouse.dir")
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the work root, named after ``name``."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex}"
