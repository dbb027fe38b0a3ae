"""Approximate nearest neighbours by cross-polytope hashing.

Sign flips and fast Hadamard transforms turn vectors about at random, once for
each table. A table files every vector under the signed axis that it then lies
nearest to. A query looks under several axes of each table, nearest ones first,
and compares itself with all vectors it finds there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertlens.llm.storage import stored

TABLES = 4
#: Vectors of one axis that are held at once, and queries that are compared with them together.
SLICE_ROWS = 1 << 15
QUERY_ROWS = 64
#: How many queries are compared with all rows to find out how many axes to look under.
SAMPLE_QUERIES = 128
#: The share of their true neighbours that must lie under these axes.
SAMPLE_RECALL = 0.95


def _matrix(rows: pa.Array, width: int) -> np.ndarray:
    """Vectors as a matrix of doubles, filled up with zeros."""
    sizes = np.diff(rows.offsets.to_numpy())
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = rows.flatten().to_numpy()
    return out


def axis_nearness(vectors: np.ndarray, table: int) -> np.ndarray:
    """How near each vector, turned as in ``table``, lies to every signed axis: first all +, then all -."""
    rows, width = vectors.shape
    signs = np.random.default_rng([7, table]).choice([-1.0, 1.0], (3, width))
    for flip in signs:
        vectors = vectors * flip
        half = 1
        while half < width:
            pairs = vectors.reshape(rows, -1, 2, half)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows, width)
            half *= 2
        vectors = vectors / np.sqrt(width)
    return np.concatenate([vectors, -vectors], axis=1)


def own_spots(vectors: np.ndarray) -> np.ndarray:
    """The spot of every vector in each table; a table has two spots for each axis."""
    nearest = [axis_nearness(vectors, table).argmax(axis=1) for table in range(TABLES)]
    return np.stack(nearest, axis=1) + np.arange(TABLES) * 2 * vectors.shape[1]


def probed_spots(vectors: np.ndarray, probes: int) -> np.ndarray:
    """The spots that each query looks at: its ``probes`` nearest ones of every table."""
    near = [np.argsort(-axis_nearness(vectors, table), axis=1, kind="stable")[:, :probes] for table in range(TABLES)]
    return np.concatenate([spots + table * 2 * vectors.shape[1] for table, spots in enumerate(near)], axis=1)


def nearest_rows(
    asked: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, id and cosine of the ``k`` nearest rows of each query, other than itself, ties to the smaller id.

    ``ids`` must be sorted. An id that occurs more than once counts once, with its best cosine.
    """
    sizes = np.linalg.norm(queries, axis=1), np.linalg.norm(rows, axis=1)
    rough = (queries / sizes[0][:, None]) @ (rows / sizes[1][:, None]).T
    rough[asked[:, None] == ids] = -np.inf
    starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
    by_id = np.maximum.reduceat(rough, starts, axis=1) if len(starts) < len(ids) else rough
    take = min(k, by_id.shape[1])
    least = np.partition(by_id, -take, axis=1)[:, -take] - 1e-9
    query, row = np.nonzero((rough >= least[:, None]) & (rough > -np.inf))
    # A matrix product may round equal vectors apart; adding up term by term doesn't.
    exact = np.zeros(len(query))
    for term in range(rows.shape[1]):
        exact += queries[query, term] * rows[row, term]
    exact /= sizes[0][query] * sizes[1][row]
    order = np.lexsort((-exact, ids[row], query))
    query, row, exact = query[order], row[order], exact[order]
    first = np.r_[True, (query[1:] != query[:-1]) | (ids[row[1:]] != ids[row[:-1]])][: len(query)]
    query, row, exact = query[first], row[first], exact[first]
    order = np.lexsort((ids[row], -exact, query))
    order = order[np.arange(len(query)) - np.searchsorted(query, query) < k]
    return asked[query[order]], ids[row[order]], exact[order]


def _table(asked, ids, scores) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (asked, ids, scores)], ["query_id", "id", "score"])


def _best(found: DataFrame, k: int) -> DataFrame:
    found = found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def needed_probes(queries: DataFrame, index: DataFrame, width: int, k: int) -> int:
    """How many spots of each table hold ``SAMPLE_RECALL`` of the true neighbours of some queries.

    The sample has ``SAMPLE_QUERIES`` queries, chosen by a hash of their ids,
    which are compared with every row.
    """
    sample = queries.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_QUERIES).select("id", "vector").toArrow().combine_chunks()
    if not len(sample):
        return 1
    asked, own = sample["id"].to_numpy(), _matrix(sample["vector"].combine_chunks(), width)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                batch = batch.sort_by("id")
                yield _table(*nearest_rows(asked, own, batch.column(0).to_numpy(), _matrix(batch.column(1), width), k))

    found = _best(index.select("id", "vector").mapInArrow(compared, "query_id long, id long, score double"), k)
    pairs = found.join(index.select("id", "spots"), "id").select("query_id", "spots").toArrow()
    if not len(pairs):
        return 1
    places = np.argsort(probed_spots(own, 2 * width).reshape(len(own), TABLES, -1), axis=2)
    query = np.argsort(asked)[np.searchsorted(np.sort(asked), pairs["query_id"].to_numpy())]
    spots = np.array(pairs["spots"].to_pylist()) - np.arange(TABLES) * 2 * width
    # The best place of a neighbour's spot over all tables, counted from 1.
    place = places[query[:, None], np.arange(TABLES), spots].min(axis=1) + 1
    return int(np.quantile(place, SAMPLE_RECALL, method="higher"))


def _search(queries: DataFrame, index: DataFrame, held: np.ndarray, width: int, probes: int, k: int) -> DataFrame:
    """The best ``k`` rows of every spot that a query looks at."""
    # Spots with many rows are cut into slices, numbered from first[spot] on.
    slices = -(-held // SLICE_ROWS)
    first = np.cumsum(slices) - slices

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spots = batch.column(2).flatten().to_numpy().reshape(len(batch), TABLES)
            salt = batch.column(3).to_numpy()[:, None]
            yield _spread(batch, first[spots] + salt % slices[spots], np.full(len(batch), TABLES), False)

    def looking(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), QUERY_ROWS):
                batch = whole.slice(start, QUERY_ROWS)
                spots = probed_spots(_matrix(batch.column(1), width), probes)
                many = slices[spots]
                steps = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many.ravel(), many.ravel())
                yield _spread(batch, np.repeat(first[spots].ravel(), many.ravel()) + steps, many.sum(axis=1), True)

    def _spread(batch: pa.RecordBatch, slots: np.ndarray, many: np.ndarray, asks: bool) -> pa.RecordBatch:
        row = pa.array(np.repeat(np.arange(len(batch)), many))
        columns = [pa.array(slots.ravel()), pa.array(np.full(len(row), asks)), batch.column(0).take(row), batch.column(1).take(row)]
        return pa.RecordBatch.from_arrays(columns, ["slot", "asks", "id", "vector"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each slot's rows come first and are kept while its queries pass by."""
        slot, parts, ids, rows = None, [], None, None
        for batch in batches:
            slots, asks = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            edges = np.flatnonzero(np.r_[True, (slots[1:] != slots[:-1]) | (asks[1:] != asks[:-1]), True][: len(slots)])
            for low, high in zip(edges, [*edges[1:], len(slots)]):
                own, vectors = batch.column(2)[low:high].to_numpy(), _matrix(batch.column(3)[low:high], width)
                if slots[low] != slot:
                    slot, parts, ids, rows = slots[low], [], None, None
                if not asks[low]:
                    parts.append((own, vectors))
                    continue
                if rows is None:
                    if not parts:
                        continue
                    ids, rows = (np.concatenate(column) for column in zip(*parts))
                    order, parts = np.argsort(ids, kind="stable"), []
                    ids, rows = ids[order], rows[order]
                for start in range(0, len(own), QUERY_ROWS):
                    part = slice(start, start + QUERY_ROWS)
                    yield _table(*nearest_rows(own[part], vectors[part], ids, rows, k))

    kind = index.schema["vector"].dataType.simpleString()
    schema = f"slot long, asks boolean, id long, vector {kind}"
    rows = index.select("id", "vector", "spots", F.pmod(F.xxhash64("id"), F.lit(1 << 30)).alias("salt")).mapInArrow(filed, schema)
    both = rows.union(queries.select("id", "vector").mapInArrow(looking, schema))
    met = both.repartition("slot").sortWithinPartitions("slot", "asks")
    return _best(met.mapInArrow(compared, "query_id long, id long, score double"), k)


def search(queries: DataFrame, rows: DataFrame, k: int = 5) -> DataFrame:
    """Return ``query_id, rank, id, score``: the ``k`` rows found nearest to each query by cosine.

    Both inputs have ``id`` and ``vector``, an array of numbers. A query's own
    id is never among its results. Every query gets ``k`` results, or all other
    rows if they are fewer. Scores are exact, only neighbours may be missed:
    the search looks under as many axes as hold 95% of the true neighbours of
    a sample of queries. Vectors in clear groups need few, evenly spread ones
    a fifth of all axes or more.

    Vectors that are null, all zero, or hold a null, infinity or NaN take no
    part, nor do null ids. Shorter vectors count as filled up with zeros. An
    id that occurs more than once stands for all of its vectors and is listed
    once, with its best score. Ties go to the smaller id. Empty inputs give an
    empty result.

    An axis with many rows, such as copies of one vector, is cut into slices
    of bounded size that different tasks compare.
    """
    size = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    usable = F.col("id").isNotNull() & (size > 0) & (size < float("inf"))
    queries, rows = (df.where(usable).select(F.col("id").cast("long"), "vector") for df in (queries, rows))
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    longest = max(longest, queries.agg(F.max(F.size("vector"))).first()[0] or 0)
    width = 1 << max(longest - 1, 0).bit_length()

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spots = own_spots(_matrix(batch.column(1), width))
            ends = pa.array(np.arange(len(batch) + 1) * TABLES, pa.int32())
            lists = pa.ListArray.from_arrays(ends, pa.array(spots.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["id", "vector", "spots"])

    kind = rows.schema["vector"].dataType.simpleString()
    index = stored(rows.mapInArrow(placed, f"id long, vector {kind}, spots array<long>"), "spots")
    held = np.zeros(TABLES * 2 * width, dtype=np.int64)
    for spot, n in index.select(F.explode("spots").alias("spot")).groupBy("spot").count().collect():
        held[spot] = n
    probes = needed_probes(queries, index, width, k)
    found = stored(_search(queries, index, held, width, probes, k), "neighbours")
    # Queries that found too few look under every axis.
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = stored(queries.join(full, "id", "left_anti"), "short")
    if not short.isEmpty():
        found = found.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti").select(found.columns)
        found = found.union(_search(short, index, held, width, 2 * width, k).select(found.columns))
    return found.select("query_id", "rank", "id", "score")
