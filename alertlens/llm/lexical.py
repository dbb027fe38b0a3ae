"""Rank documents for many queries at once, working out what the queries share only once.

The queries' terms are merged into a graph of sums. Terms that occur in the
same queries are one sum, and sums that often stand side by side are merged
into further ones. Each block of documents fills one array of partial scores
per group of terms, adds arrays along the graph, and so reaches the scores of
all queries with far fewer additions than term by term.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertlens.llm.storage import stored
from alertlens.llm.words import PLAIN_WORDS, groups, hashed_words

#: Queries that are scored in one pass over the documents, and documents whose scores are held at once.
QUERIES_AT_ONCE = 1024
BLOCK_ROWS = 1024


class SharedSums(NamedTuple):
    """Which partial sums make up the queries' scores.

    ``group`` names the sum that each term adds to. Every pair of ``merged``
    defines one more sum, numbered on from the groups, and ``parts`` lists the
    sums of each query.
    """

    group: np.ndarray
    merged: list[tuple[int, int]]
    parts: list[list[int]]

    def scores(self, gains: np.ndarray, terms: np.ndarray, places: np.ndarray, rows: int) -> np.ndarray:
        """Every query's score in each of ``rows`` documents: ``gains`` of ``terms`` at ``places``."""
        leaves = int(self.group.max(initial=-1)) + 1
        sums = np.zeros((leaves + len(self.merged), rows), dtype=np.int64)
        np.add.at(sums, (self.group[terms], places), gains)
        for at, (one, other) in enumerate(self.merged, leaves):
            np.add(sums[one], sums[other], out=sums[at])
        return np.stack([sums[own].sum(axis=0) for own in self.parts])


def share_sums(queries: list[np.ndarray], terms: int) -> SharedSums:
    """Mine what ``queries``, each a list of distinct term numbers, have in common."""
    users: list[list[int]] = [[] for _ in range(terms)]
    for query, own in enumerate(queries):
        for term in own:
            users[term].append(query)
    numbers: dict[tuple[int, ...], int] = {}
    group = np.array([numbers.setdefault(tuple(own), len(numbers)) for own in users], dtype=np.int64)
    # Widely used sums come first, so that queries have the same neighbours in the same order.
    parts: list[list[int]] = [[] for _ in queries]
    for own, number in sorted(numbers.items(), key=lambda item: (-len(item[0]), item)):
        for query in own:
            parts[query].append(number)
    merged: list[tuple[int, int]] = []
    while True:
        pairs = Counter(pair for own in parts for pair in set(zip(own, own[1:])))
        taken: dict[int, int] = {}
        for (one, other), times in sorted(pairs.items(), key=lambda item: (-item[1], item)):
            if times > 1 and one not in taken and other not in taken:
                taken[one] = taken[other] = len(numbers) + len(merged)
                merged.append((one, other))
        if not taken:
            return SharedSums(group, merged, parts)
        for own in parts:
            at = 0
            while at + 1 < len(own):
                new = taken.get(own[at])
                if new is not None and merged[new - len(numbers)] == (own[at], own[at + 1]):
                    own[at : at + 2] = [new]
                at += 1


def _term_sets(items: DataFrame) -> DataFrame:
    """``query, term``: the distinct terms of each item's text, as hashes."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in groups(pc.ascii_lower(batch.column(1))):
                terms, first = hashed_words(part, PLAIN_WORDS)
                owner = batch.column(0).take(pa.array(start + np.repeat(np.arange(len(part)), np.diff(first))))
                yield pa.RecordBatch.from_arrays([owner, pa.array(terms.view(np.int64))], ["query", "term"])

    return items.mapInArrow(found, "query long, term long").distinct()


def _postings(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """``id, words, terms, times``: each text's length in terms, and how often it has those in ``known``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in groups(pc.ascii_lower(batch.column(1))):
                words, first = hashed_words(part, PLAIN_WORDS)
                at = np.searchsorted(known, words).clip(0, max(len(known) - 1, 0))
                hit = np.flatnonzero(known[at] == words) if len(known) else np.zeros(0, np.int64)
                text = np.searchsorted(first, hit, "right") - 1
                pairs, times = np.unique(text * max(len(known), 1) + at[hit], return_counts=True)
                text, term = np.divmod(pairs, max(len(known), 1))
                ends = pa.array(np.searchsorted(text, np.arange(len(part) + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(values, pa.int32())) for values in (term, times)]
                columns = [batch.column(0).slice(start, len(part)), pa.array(np.diff(first), pa.int64()), *lists]
                yield pa.RecordBatch.from_arrays(columns, ["id", "words", "terms", "times"])

    return docs.mapInArrow(counted, "id long, words long, terms array<int>, times array<int>")


def keep_best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Where the ``k`` highest scores of every query stand, ties to the smaller id."""
    order = np.lexsort((ids, -scores, query))
    query = query[order]
    order = order[np.arange(len(query)) - np.searchsorted(query, query) < k]
    order.sort()
    return order


def _search(docs: DataFrame, queries: dict[int, list[int]], k: int) -> DataFrame:
    """``query, id, score``: the best ``k`` documents of every task for some queries."""
    known = np.unique(np.array([term for own in queries.values() for term in own], dtype=np.int64).view(np.uint64))
    postings = stored(_postings(docs, known), "postings")
    texts, words = postings.where("words > 0").agg(F.count("*"), F.coalesce(F.sum("words"), F.lit(0))).first()
    holding = np.zeros(len(known), dtype=np.int64)
    for term, n in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weight = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * int(n) + 1))) for n in holding], dtype=np.int64)
    numbers = np.array(list(queries), dtype=np.int64)
    sums = share_sums([np.searchsorted(known, np.array(own, dtype=np.int64).view(np.uint64)) for own in queries.values()], len(known))
    plan = docs.sparkSession.sparkContext.broadcast((sums, weight, numbers))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, weight, numbers = plan.value
        best = [np.zeros(0, np.int64) for _ in range(3)]
        least = np.ones(len(numbers), dtype=np.int64)
        for whole in batches:
            for start in range(0, len(whole), BLOCK_ROWS):
                batch = whole.slice(start, BLOCK_ROWS)
                ids, length = (batch.column(i).to_numpy() for i in range(2))
                place = np.repeat(np.arange(len(batch)), np.diff(batch.column(2).offsets.to_numpy()))
                term, times = (batch.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
                size = 50 + 50 * length * texts // max(words, 1)
                gains = weight[term] * (1_000_000_000 * times // (1000 * times + 20 * size[place]))
                scores = sums.scores(gains, term, place, len(batch))
                query, row = np.nonzero(scores >= least[:, None])
                best = [np.concatenate(pair) for pair in zip(best, (query, ids[row], scores[query, row]))]
                chosen = keep_best(*best, k)
                best = [values[chosen] for values in best]
                full = np.flatnonzero(np.bincount(best[0], minlength=len(numbers)) == k)
                lowest = np.full(len(numbers), np.iinfo(np.int64).max)
                np.minimum.at(lowest, best[0], best[2])
                least[full] = lowest[full]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (numbers[best[0]], best[1], best[2])], ["query", "id", "score"])

    return postings.where("id IS NOT NULL").mapInArrow(scored, "query long, id long, score long")


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = 50, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """Return ``query, rank, id, score``: the ``k`` best documents for each item's text.

    Terms are runs of letters and digits, A-Z in lower case. A term counts for
    more if few documents hold it, and less for each repetition and in long
    documents; ``score`` adds up the item's terms, once each, in whole numbers.
    Documents that share no term with an item aren't listed. Ties go to the
    smaller id.

    A null text has no terms. Rows of ``docs`` with a null id count in the
    statistics but aren't listed; repeated rows count and are listed as often
    as they occur. Items with a null id take no part, and an id that occurs
    more than once is one item with the terms of all its texts. Empty tables
    give an empty result.

    Items are read in groups of ``QUERIES_AT_ONCE``, each with a pass of its
    own, so what every task gets has a bound. A task keeps ``k`` documents for
    each item of the group; those of all tasks are merged at the end.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    items = items.select(F.col(item_col).cast("long").alias("query"), F.col(text_col).alias("text"))
    sets = stored(_term_sets(items.where("query IS NOT NULL AND text IS NOT NULL")), "terms")
    passes = -(-sets.select("query").distinct().count() // QUERIES_AT_ONCE)
    found = docs.sparkSession.createDataFrame([], "query long, id long, score long")
    for number in range(passes):
        part = sets.where(F.pmod(F.xxhash64("query"), F.lit(passes)) == number)
        queries: dict[int, list[int]] = {}
        for query, term in part.orderBy("query", "term").toLocalIterator():
            queries.setdefault(query, []).append(term)
        if queries:
            found = found.union(_search(docs, queries, k))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query", "rank", "id", "score")
