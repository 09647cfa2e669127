"""Shared scratch locations for written intermediate tables.

Jobs that must cut lineage or hand a table to a later job write it below the
folder the cluster names in ``spark.checkpoint.dir``: a shared file system that
survives the loss of an executor. A machine-local temporary folder would not.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Read from the session (``spark.checkpoint.dir``). When it is unset and the
    session runs in local mode, where every task shares one machine, a fresh
    local folder is taken; on a cluster an unset folder is an error, since
    scratch tables must live on storage that outlives an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir (a shared folder) before running jobs that write scratch tables")
        import tempfile
        root = tempfile.mkdtemp(prefix="kinship-scratch-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_scratch(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path below the checkpoint folder (not created yet)."""
    return os.path.join(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet below the checkpoint folder and read it back.

    Cuts lineage like a reliable checkpoint but computes the plan only once,
    and later readers get column pruning and filter pushdown on the table.
    """
    spark = df.sparkSession
    path = new_scratch(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
