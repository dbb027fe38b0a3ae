"""Intermediate tables in the session's shared folder.

Writing a result and reading it back cuts the lineage, so that a lost executor
costs a re-read of files and not a second run of tokenizers or hash loops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from alertlens.session import job_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and return it read from there."""
    path = f"{job_folder(df.sparkSession, 'llm')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
