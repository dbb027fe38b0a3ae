"""Token counts of texts, kept in a cache so that no text is encoded twice.

The cache is a Parquet table with one row per distinct content and tokenizer:
``content`` and ``tokenizer`` are SHA-256 digests, ``n_tokens`` the count. A
run looks its documents up there, encodes one copy of each content that is
missing, and appends the new counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlens.llm.tokenizer import encode

CACHE_SCHEMA = "content binary, tokenizer binary, n_tokens long"


def whole_text(text: Column) -> Column:
    """The content that is encoded: the text itself, with null as the empty text."""
    return F.coalesce(text, F.lit(""))


def content_digest(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


def read_cache(spark: SparkSession, path: str) -> DataFrame:
    """The cache at ``path``, without rows if nothing is stored there yet."""
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    cache_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalised=whole_text,
) -> DataFrame:
    """Return ``id, n_bytes, n_tokens`` for every row of ``docs``.

    ``normalised`` maps the text column to the content that is digested and
    encoded. It may fold texts together only where the tokenizer gives them
    the same count, as lower-casing does for a lower-casing tokenizer.

    A null text counts as empty: zero bytes and zero tokens. Repeated rows give
    repeated results, and a null id stays null. An empty table gives an empty
    result. Should two runs append the same content at once, either row serves.
    """
    spark = docs.sparkSession
    version = hashlib.sha256(Path(tokenizer_path).read_bytes()).digest()
    content = normalised(F.col(text_col))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [len(ids) for ids in encode(tokenizer_path, batch.column(1).to_pylist())]
            columns = [
                batch.column(0),
                pa.array([version] * len(counts), pa.binary()),
                pa.array(counts, pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["content", "tokenizer", "n_tokens"])

    def known() -> DataFrame:
        own = read_cache(spark, cache_path).where(F.col("tokenizer") == F.lit(version))
        return own.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))

    texts = docs.select(content.alias("text")).select(content_digest(F.col("text")).alias("content"), "text")
    misses = texts.join(known(), "content", "left_anti")
    distinct = misses.groupBy("content").agg(F.first("text").alias("text"))
    distinct.mapInArrow(counted, CACHE_SCHEMA).write.mode("append").parquet(cache_path)
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        content_digest(content).alias("content"),
    )
    return rows.join(known(), "content", "left").select("id", "n_bytes", "n_tokens")
