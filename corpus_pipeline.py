"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, table folder) and
returns the documents that it keeps, with the columns that they came with; the
last one returns the packed pieces. ``run`` applies them to the ``documents``
table and writes every stage's result before the next one reads it.

Columns of the documents, whatever their names, pass through unchanged but for
the text. Documents with a null text, or one without letters, are in no
language and go in the first stage. Rows that repeat an id stay or go
together. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlens.llm import decontaminate, language, packing, queries, simhash, storage, surrogates

#: A text is rejected when no language has this share of its words.
LEAST_LANGUAGE_SHARE = 0.35


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that are mostly in one of the labelled languages; null and letterless texts go."""
    name, score = storage.free_name(docs, "language"), storage.free_name(docs, "share")
    named = language.identify(docs, language.train(docs), name_col=name, score_col=score)
    known = (F.col(name) != language.UNKNOWN) & (F.col(score) >= LEAST_LANGUAGE_SHARE)
    return named.where(known).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of every group of near copies, the one with the smallest id."""
    return simhash.keep_one(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a benchmark item; items without text are in none."""
    return decontaminate.without_leaks(docs, queries.table(spark, root, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data and secrets by surrogates; every document stays."""
    return surrogates.replace_entities(docs, queries.surrogate_key())


def sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents' tokens into training sequences; an empty text has its end token only."""
    return packing.pack(docs, queries.tokenizer_file()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", known_language),
    ("near_duplicates", near_duplicates),
    ("benchmark_leaks", benchmark_leaks),
    ("personal_data", personal_data),
    ("sequences", sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = queries.table(spark, root, "documents")
    for name, stage in STAGES:
        docs = storage.stored(stage(spark, docs, root), name)
    return docs
