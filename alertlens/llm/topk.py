"""Exact top-k search by inner product, one term at a time.

Vectors are stored as postings: for each component (term), the rows that have a
non-zero weight there. A query adds its weight times the postings of each of
its own terms into an array of scores, one per row. The best k of a block are
then selected, and the blocks' selections merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows whose scores are held at once, and queries that are scored against them together.
BLOCK_ROWS = 2048
QUERY_ROWS = 1024
#: Queries that all tasks get at once.
QUERIES_SENT = 1 << 15


def quantised(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component; null if one is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return F.when(usable, whole)


def _matrix(rows: pa.Array) -> np.ndarray:
    """Vectors as a matrix; shorter ones are filled up with zeros, which add nothing."""
    sizes = np.diff(rows.offsets.to_numpy())
    out = np.zeros((len(sizes), max(sizes, default=0)), dtype=np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = rows.flatten().to_numpy()
    return out


def block_scores(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of every query with every row, accumulated term by term."""
    scores = np.zeros((len(queries), len(rows)), dtype=np.int64)
    for term in range(min(queries.shape[1], rows.shape[1])):
        asking = np.flatnonzero(queries[:, term])
        posted = np.flatnonzero(rows[:, term])
        product = queries[asking, term, None] * rows[posted, term]
        if len(posted) == len(rows) and len(asking) == len(queries):
            scores += product
        else:
            scores[np.ix_(asking, posted)] += product
    return scores


def select_best(
    scores: np.ndarray, query_ids: np.ndarray, row_ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best rows of each query, other than itself, ties to the smaller id.

    Rows must be ordered by id. An id that occurs more than once counts once,
    with its best score.
    """
    starts = np.flatnonzero(np.r_[True, row_ids[1:] != row_ids[:-1]])
    if len(starts) < len(row_ids):
        scores, row_ids = np.maximum.reduceat(scores, starts, axis=1), row_ids[starts]
    own = query_ids[:, None] == row_ids
    # Scores and places in one number: the places break ties.
    order = np.arange(len(row_ids)) - scores * len(row_ids)
    order[own] = np.iinfo(np.int64).max
    take = min(k, len(row_ids))
    best = np.argpartition(order, take - 1, axis=1)[:, :take]
    asked = np.repeat(np.arange(len(query_ids)), take)
    found = best.ravel()
    keep = ~own[asked, found]
    asked, found = asked[keep], found[keep]
    return query_ids[asked], row_ids[found], scores[asked, found]


def merged(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best of several selections for each query; an id that is in more than one counts once."""
    query, ids, scores = (np.concatenate(column) for column in zip(*found))
    order = np.lexsort((-scores, ids, query))
    query, ids, scores = query[order], ids[order], scores[order]
    first = np.r_[True, (query[1:] != query[:-1]) | (ids[1:] != ids[:-1])][: len(query)]
    query, ids, scores = query[first], ids[first], scores[first]
    order = np.lexsort((ids, -scores, query))
    order = order[np.arange(len(order)) - np.searchsorted(query, query) < k]
    return query[order], ids[order], scores[order]


def nearest(queries: DataFrame, rows: DataFrame, k: int = 5) -> DataFrame:
    """Return ``query_id, rank, id, score``: the k rows with the highest inner product.

    Both inputs have ``id`` and ``vector``, an array of whole numbers below
    2^20 in size. A query's own id is never among its results; with fewer than
    k others, all are returned. Ties go to the smaller id.

    Rows with a null id or vector take no part. An id that occurs more than
    once stands for all of its vectors and is listed once, with its best score.
    Vectors of unequal length are compared over the shorter length. Empty
    inputs give an empty result.

    The rows are dealt to tasks once and stay there. Queries are sent to all
    tasks, ``QUERIES_SENT`` at a time, and each task returns its best k rows
    for each of them.
    """
    queries = queries.where("id IS NOT NULL AND vector IS NOT NULL").select("id", "vector")
    rows = rows.where("id IS NOT NULL AND vector IS NOT NULL").select("id", "vector")
    spark = rows.sparkSession
    passes = -(-queries.count() // QUERIES_SENT)
    dealt = rows.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "id")
    found = spark.createDataFrame([], "query_id long, id long, score long")
    for number in range(passes):
        part = queries.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == number).toArrow().combine_chunks()
        if len(part):
            found = found.union(_scored(dealt, part["id"].to_numpy(), _matrix(part["vector"].combine_chunks()), k))
    found = found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "id", "score")


def _scored(rows: DataFrame, asked: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """Every task's best k rows for each query."""
    sent = rows.sparkSession.sparkContext.broadcast((asked, queries))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, queries = sent.value
        best = []
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                block = batch.slice(start, BLOCK_ROWS).sort_by("id")
                ids, vectors = block.column(0).to_numpy(), _matrix(block.column(1))
                for low in range(0, len(asked), QUERY_ROWS):
                    some = slice(low, low + QUERY_ROWS)
                    best.append(select_best(block_scores(queries[some], vectors), asked[some], ids, k))
                best = [merged(best, k)]
        for columns in best:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["query_id", "id", "score"])

    return rows.mapInArrow(score, "query_id long, id long, score long")
