"""Reuse of an intermediate result by several jobs.

A result that feeds more than one job is checkpointed to the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), which cuts its lineage so a lost
executor recomputes from the checkpoint instead of from the raw tables.  When
no checkpoint folder is configured the result is only persisted.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def checkpoint_dir(spark) -> str | None:
    """The session's checkpoint folder, registering spark.checkpoint.dir if needed.

    Only a local-mode session without the setting gets a fresh temporary
    folder of its own; a cluster session without it gets None.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and sc.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="stintwise-")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def reuse(df: DataFrame) -> DataFrame:
    """Materialise df once for several consumers, cutting lineage when possible."""
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def stored(df: DataFrame) -> DataFrame:
    """Write `df` as Parquet below the checkpoint folder and read it back.

    Like a checkpoint it survives lost executors, but it is compressed by column and
    later reads skip the columns they do not need.
    """
    folder = checkpoint_dir(df.sparkSession)
    if not folder:
        return reuse(df)
    path = f"{folder}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
