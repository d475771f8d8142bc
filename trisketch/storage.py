"""Where jobs keep intermediate tables, state and outputs.

Intermediate results that several branches of a job reuse, stream state and written outputs go to
the shared folder the cluster names in ``spark.checkpoint.dir``, so that they survive the loss of
an executor.  Nothing is ever written to a machine-local temporary folder, and nothing outside a
folder created by the same run is removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for reliable checkpoints, from the session's settings."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir (a folder every executor can reach) "
                           "before running jobs that keep state or reuse intermediates")
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/trisketch/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and store it as a table in the shared folder.

    Used where several branches of one job read the same intermediate, so it is computed once,
    and a lost executor re-reads it from shared storage instead of recomputing its whole lineage.
    Spark plans what follows by the stored table's real size.  A checkpoint would hand on the size
    estimated from its inputs, which multiplies with every join: in a loop, the estimate's digits and
    the time to plan a step then grow exponentially.
    A DataFrame this function returned is passed through unchanged.
    """
    if getattr(df, "_trisketch_stored", False):
        return df
    path = fresh_folder(df.sparkSession, "step")
    df.write.parquet(path)
    done = df.sparkSession.read.schema(df.schema).parquet(path)
    done._trisketch_stored = True
    return done


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as parquet to a new path and return a reader over what was written."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
