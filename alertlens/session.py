"""Where jobs keep their outputs, state and lineage cuts.

Jobs write into the shared folder the cluster names in ``spark.checkpoint.dir``
(or the one set with ``SparkContext.setCheckpointDir``), so that every executor
sees the same files and a lost executor never loses state.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder.

    Raises when the session names none: a machine-local fallback would break
    on a cluster, so the caller must configure one.
    """
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    context_dir = spark.sparkContext.getCheckpointDir()
    if context_dir:
        return context_dir.rstrip("/")
    raise RuntimeError(
        "No shared folder: set spark.checkpoint.dir or call "
        "SparkContext.setCheckpointDir before running alertlens jobs"
    )


def job_folder(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A folder for one job's outputs under the shared root.

    A job that must be rerunnable in place passes a fixed ``run`` name; one
    that only needs scratch space gets a fresh name per call.
    """
    return f"{shared_root(spark)}/alertlens/{job}/{run or uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return it read back from the checkpoint folder.

    The frame is persisted while the reliable checkpoint is written, so its
    plan runs once; later plans that use the result several times read the
    checkpoint files instead of recomputing (or rescanning) its inputs. Meant
    for small intermediate results such as rollups.
    """
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and return it read from there.

    Unlike an aggregate or a checkpoint, stored files have a known size, by
    which Spark decides whether to broadcast a table.
    """
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
